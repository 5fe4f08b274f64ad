"""Detect benchmark passages in documents with a prefix-filtered set join in pure Spark SQL.

Each benchmark window is a set of positional shingles. A document span that contains ``k`` of a
window's ``n`` shingles must contain one of any ``n - k + 1`` of them (Chaudhuri, Ganti and
Kaushik, ICDE 2006). Only that prefix of the rarest shingles is joined, so common phrases generate
no candidates. Hashes are used only to generate candidates, which are verified on the actual words.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode_outer,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from coverbook.frames import union_all, filter_without_pushdown
from coverbook.llm.columns import row_key, temp_column_name
from coverbook.operators.bloom import split_by_keys
from coverbook.operators.skew import skew_join
from coverbook.sources.scratch import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3

# A document is contaminated if at least one in this many of its words matches the benchmark.
WORDS_PER_HIT = 20

# The benchmark index is broadcast up to this size; larger indexes use a shuffle join.
BROADCAST_BYTES = 64 << 20

# Upper bounds on the overhead per index entry and per word in it, excluding the text itself.
_ENTRY_BYTES, _WORD_BYTES = 128, 16

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    words_per_hit: int = WORDS_PER_HIT,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or all of a shorter item, with ASCII
    letters lowercased. It occurs wherever at least a ``containment`` fraction of its shingles match
    by position; the default requires an exact match. Adds ``n_words``; ``hits``, the word ranges of
    all occurrences; ``n_hit``, the number of words they cover; ``item_ids``, sorted; and
    ``contaminated``.

    Null and empty texts have no words, so such documents are clean and such items match nothing.
    An item with a null id produces hits but isn't listed; a duplicate item is listed once. Each
    document row is evaluated on its own text, even if its id is null or duplicated.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    key = row_key(id_col, text_col)
    text = col(text_col).cast("string")
    corpus = docs.select(key.alias("key"), _words(text).alias("words"))
    item_windows = materialize(_extract_item_windows(benchmark, window_words))
    windows = _deduplicate_windows(item_windows, containment)
    occurrences = materialize(_find_occurrences(corpus, windows, broadcast_bytes))

    key_col = temp_column_name()
    hits_col = temp_column_name()
    doc_hits = materialize(_aggregate_hits(occurrences, item_windows)).toDF(
        key_col, hits_col
    )
    # Few documents have hits, so prefilter to keep the other texts out of the join's shuffle.
    candidates, clean = split_by_keys(
        docs.withColumn(key_col, key), doc_hits, [key_col]
    )
    annotated = union_all([clean, candidates.join(doc_hits, key_col, "left")])
    annotated = annotated.withColumn("n_words", size(_words(text)).cast("long"))
    n_hit = coalesce(col(hits_col)["n_hit"], lit(0))
    result_columns = {
        "hits": coalesce(col(hits_col)["hits"], array()),
        "n_hit": n_hit,
        "item_ids": coalesce(col(hits_col)["item_ids"], array()),
        "contaminated": (n_hit > 0) & (words_per_hit * n_hit >= col("n_words")),
    }
    return annotated.withColumns(result_columns).drop(key_col, hits_col)


def _words(text: Column) -> Column:
    """Split text into words (none for null). Mapping separators to spaces avoids a regex split."""
    normalized = translate(
        coalesce(text, lit("")),
        ascii_uppercase + SEPARATORS,
        ascii_lowercase + " " * len(SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _extract_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    words = _words(col("text").cast("string"))
    items = benchmark.select("item_id", words.alias("words")).where(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = F.slice("words", "first", window_words)
    window_id = sha2(array_join(window, " "), 256)
    exploded = items.withColumn("first", explode(starts))
    return exploded.select(
        "item_id", window_id.alias("window_id"), window.alias("window")
    )


def _deduplicate_windows(item_windows: DataFrame, containment: float) -> DataFrame:
    """Deduplicate windows and add the shingle ``width``, shingle count and matches ``needed``."""
    width = least(size("window"), lit(SHINGLE_WORDS))
    num_shingles = size("window") - width + 1
    min_matches = ceil(num_shingles * lit(containment).cast("decimal(10,9)"))
    windows = item_windows.select("window_id", "window").distinct()
    shingle_columns = {"width": width, "shingles": num_shingles, "needed": min_matches}
    return materialize(windows.withColumns(shingle_columns))


def _shingle_hash(words_col: str, position_col: str) -> Column:
    """Hash the ``width`` words starting at the given position."""
    shingle_words = [
        when(col("width") > offset, get(words_col, col(position_col) + offset))
        for offset in range(SHINGLE_WORDS)
    ]
    return xxhash64("width", *shingle_words).alias("shingle")


def _extract_corpus_shingles(corpus: DataFrame, widths: Sequence[int]) -> DataFrame:
    # A non-outer posexplode would get an inferred filter, which tokenizes every text again.
    exploded = corpus.select("*", posexplode_outer("words").alias("place", "word"))
    with_width = exploded.withColumn(
        "width", explode(lit(list(widths)).cast("array<int>"))
    )
    length = size("words").alias("length")
    return with_width.select(
        "key", "words", length, "place", _shingle_hash("words", "place")
    )


def _find_occurrences(
    corpus: DataFrame, windows: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return the word range, ``start`` to ``end``, of each window occurrence in a document."""
    widths, index_bytes = _collect_index_stats(windows)
    use_broadcast = index_bytes <= broadcast_bytes
    shingles = _extract_corpus_shingles(corpus, widths)
    prefixes = materialize(_build_prefix_index(windows, shingles, use_broadcast))
    if use_broadcast:
        # A broadcast join needs no shuffle, so candidates keep their document's words.
        candidates = _filter_within_bounds(
            shingles.join(broadcast(prefixes), "shingle")
        )
    else:
        probes = shingles.select("key", "length", "place", "shingle")
        candidates = _filter_within_bounds(
            skew_join(probes, prefixes, "shingle", spread_by="key")
        )
        candidates = corpus.join(candidates, "key")
    return _verified(candidates)


def _verified(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose word span matches enough of the window's shingles by position."""

    def shingle_matches(position: Column) -> Column:
        return F.slice("stretch", position, "width") == F.slice(
            "window", position, "width"
        )

    span = F.slice("words", col("start") + 1, size("window"))
    num_matches = size(F.filter(sequence(lit(1), "shingles"), shingle_matches))
    # Pushed into the join, this predicate would disable codegen and copy the words for every probe.
    verified = filter_without_pushdown(
        candidates.withColumn("stretch", span), num_matches >= col("needed")
    )
    end = col("start") + size("window")
    return verified.select("key", "window_id", "start", end.alias("end"))


def _collect_index_stats(windows: DataFrame) -> tuple[list[int], int]:
    """Return the shingle widths in use and an upper bound on the prefix index size in bytes."""
    text_bytes = octet_length(array_join("window", ""))
    entry_bytes = _ENTRY_BYTES + _WORD_BYTES * size("window") + text_bytes
    num_entries = col("shingles") - col("needed") + 1
    widths, index_bytes = windows.agg(
        collect_set("width"), F.sum(entry_bytes * num_entries)
    ).first()
    return sorted(widths), index_bytes or 0


def _build_prefix_index(
    windows: DataFrame, corpus_shingles: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Select each window's shingles with the lowest corpus frequency, with their ``offset``."""
    exploded = windows.withColumn(
        "offset", explode(sequence(lit(0), col("shingles") - 1))
    )
    entries = exploded.select("*", _shingle_hash("window", "offset"))
    corpus_hashes = corpus_shingles.select("shingle")
    window_hashes = entries.select("shingle").distinct()
    if use_broadcast:
        counts = (
            corpus_hashes.join(broadcast(window_hashes), "shingle", "left_semi")
            .groupBy("shingle")
            .count()
        )
    else:
        counts = (
            corpus_hashes.groupBy("shingle")
            .count()
            .join(window_hashes, "shingle", "left_semi")
        )
    with_counts = skew_join(
        entries, materialize(counts), "shingle", "left", spread_by="window_id"
    )
    by_frequency = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked = with_counts.withColumn("rank", row_number().over(by_frequency))
    in_prefix = col("rank") <= col("shingles") - col("needed") + 1
    return ranked.where(in_prefix & col("count").isNotNull()).drop("rank", "count")


def _filter_within_bounds(matches: DataFrame) -> DataFrame:
    """Keep matches where the window, aligned on the shingle, fits within the document."""
    max_start = col("length") - size("window")
    aligned = matches.withColumn("start", col("place") - col("offset"))
    return aligned.where((max_start >= 0) & col("start").between(0, max_start))


def _aggregate_hits(occurrences: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return one row per document with hits. Array sizes are bounded by word and item counts."""
    window_items = item_windows.select("window_id", "item_id")
    with_items = skew_join(occurrences, window_items, "window_id", spread_by="key")
    aggregated = with_items.groupBy("key").agg(
        array_sort(collect_set(struct("start", "end"))).alias("hits"),
        array_sort(collect_set("item_id")).alias("item_ids"),
    )
    positions = flatten(
        transform("hits", lambda hit: sequence(hit["start"], hit["end"] - 1))
    )
    n_hit = size(array_distinct(positions)).cast("long").alias("n_hit")
    return aggregated.select("key", struct("hits", n_hit, "item_ids").alias("found"))
