"""Jobs that apply each operator to a whole corpus with production settings.

A corpus is a directory with the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Every
job returns one row per document or page. Jobs that write files create a new directory unless
``output`` is given.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from coverbook.llm import decontamination, pieces, quality, sharding, simhash, warc
from coverbook.llm.archive import Archive
from coverbook.llm.language import LanguageModel
from coverbook.llm.secret_patterns import PATTERNS
from coverbook.llm.secret_scan import SecretScanner
from coverbook.llm.token_store import TokenStore, ids_crc32
from coverbook.llm.toxicity import ToxicityModel
from coverbook.sources.scratch import materialize, resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
NUM_SHARDS = 8


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute each document's metrics and whether it is kept within its language and source."""
    scored = quality.score_quality(read_table(spark, corpus, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def document_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to its text."""
    encoded = pieces.encode(read_table(spark, corpus, "documents"), PIECE_MODEL)
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def archived_pages(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, then read back and describe their WARC records."""
    archive = Archive(spark, resolve_output_folder(spark, output))
    archive.write_pages(read_table(spark, corpus, "pages"))
    return warc.describe_records(archive.records()).drop("record_id", "uri")


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Identify each document's languages. A quarter is ``held_out`` of training for evaluation."""
    docs = read_table(spark, corpus, "documents").withColumn("held_out", in_fold(2, 4))
    predictions = LanguageModel.fit(docs.where(~col("held_out"))).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")


def stored_token_ids(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Store each document's token ids and return their location and checksum."""
    store = TokenStore(spark, resolve_output_folder(spark, output))
    store.write(read_table(spark, corpus, "documents"), BYTE_TOKENIZER, EOS_TOKEN_ID)
    return store.read().withColumn("ids_crc32", ids_crc32(col("ids"))).drop("ids")


def document_secrets(spark: SparkSession, corpus: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    docs = read_table(spark, corpus, "documents")
    scanned = SecretScanner.fit(docs).scan(docs)
    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, corpus, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_toxicity(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity. A third is ``held_out`` of training for evaluation."""
    docs = read_table(spark, corpus, "documents")
    held_out = in_fold(1, 3)
    model = ToxicityModel.fit(
        docs, read_table(spark, corpus, "labels").where(~held_out)
    )
    scored = model.score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def document_shards(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Assign each document a shard and position (``slot``), and write the slot map to ``output``.

    A document's size is its byte length plus a separator. Shards are balanced by bytes, so
    ``grown_shard`` can't be derived from the id alone. Identical texts share a shard if they fit
    in one.
    """
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    doc_stats = read_table(spark, corpus, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("text_hash"),
    )
    doc_stats = materialize(doc_stats)
    store = sharding.SlotMapStore(spark, resolve_output_folder(spark, output))
    slot_map = store.create(doc_stats, col("size"), NUM_SHARDS, group_col="text_hash")
    assigned = sharding.with_positions(
        slot_map.assign(doc_stats), ["doc_id", "text_hash"], NUM_SHARDS
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs = read_table(spark, corpus, "documents")
    items = read_table(spark, corpus, "benchmark")
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
