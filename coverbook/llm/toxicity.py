"""Toxicity scoring based on the log-likelihood ratio of toxic and non-toxic language models.

Both are Kneser-Ney models over a shared vocabulary of words that are significantly more frequent in
toxic texts. A word too rare to reach significance, such as one form of an inflected insult, backs
off to a stem that pools the counts of such words. All other words map to one out-of-vocabulary
symbol, since sampling noise and differences in topic and language would otherwise mask the signal.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    col,
    concat,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    when,
    xxhash64,
)

from coverbook.llm.arrays import HASH_MULTIPLIER, owners, sum_segments, to_numpy
from coverbook.llm.columns import (
    Batches,
    apply_batched,
    map_batches,
    slices,
    sanitize_text,
)
from coverbook.llm.kneser_ney import START_SYMBOL, KneserNey, encode_ngrams
from coverbook.llm.sampling import sample_bottom_k
from coverbook.llm.words import Words, word_hashes
from coverbook.sources.scratch import materialize

THRESHOLD = 0.7
EXAMPLES_PER_CLASS = 25_000

# Minimum G-test statistic and toxic to non-toxic rate ratio for a word to enter the vocabulary.
MIN_SIGNIFICANCE = 12.0
MIN_RATE_RATIO = 4.0

# Word occurrences are deduplicated on this many preceding words, so copied text can't inflate counts.
CONTEXT_WORDS = 3

# Prefix lengths used as candidate stems, and the suffix that marks a vocabulary entry as a stem.
STEM_LETTERS = range(4, 9)
STEM_MARK = "-"

# Log ratios beyond this are compressed before calibration. Otherwise a few texts that repeat
# one insult would flatten the curve for all texts that use it once.
LINEAR_RATIO = 0.02

_OOV_SYMBOL = START_SYMBOL + 1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and non-toxic language models, with a logistic calibration of their log ratio."""

    vocabulary: pa.Array
    models: KneserNey
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        examples_per_class: int = EXAMPLES_PER_CLASS,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ToxicityModel":
        """Fit the model on the documents that ``labels`` marks as ``toxic`` 1 or 0.

        Up to ``examples_per_class`` ids per class are sampled by hash. Classes are reweighted to
        their original proportions, so sampling doesn't bias the scores. Null labels and ids are
        ignored, and an id with both labels is toxic. If the classes are indistinguishable, such as
        when one is missing, every text gets the same score. With no examples that score is 0.5.

        The model stores every significant word and every trigram of the examples, so
        ``examples_per_class`` also controls its size.
        """
        hashed_labels = materialize(_labels_with_sample_hash(labels, id_col))
        examples = materialize(
            _sample_examples(docs, hashed_labels, examples_per_class, id_col, text_col)
        )
        vocabulary = _select_toxic_vocabulary(examples)
        model = cls(vocabulary, _train_language_models(examples, vocabulary))
        ratios = examples.select("toxic", model._log_ratio(examples, "text")).toArrow()
        scaled_ratios = np.arcsinh(ratios[1].to_numpy() / LINEAR_RATIO)
        toxic = ratios[0].to_numpy()
        class_weights = _compute_class_weights(hashed_labels, examples_per_class)
        slope, intercept = _calibrate(scaled_ratios, toxic, class_weights[toxic])
        return replace(model, slope=slope, intercept=intercept)

    def score(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Add ``log_ratio``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

        The log ratio is the toxic minus the non-toxic log-likelihood, averaged over all words in
        the text. A null text, or one with no words, counts as a single out-of-vocabulary word.
        """
        with_ratio = docs.withColumn("log_ratio", self._log_ratio(docs, text_col))
        scaled_ratio = asinh(col("log_ratio") / LINEAR_RATIO)
        score = 1 / (1 + exp(-(self.slope * scaled_ratio + self.intercept)))
        return with_ratio.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )

    def log_ratios(self, texts: pa.Array) -> pa.Array:
        """Compute the ``log_ratio`` of each text in a batch."""
        keys, offsets = _text_ngrams(texts, self.vocabulary)
        encoded = pa.array(keys).dictionary_encode()
        non_toxic, toxic = np.log(
            self.models.probabilities(encoded.dictionary.to_numpy())
        )
        ngram_log_ratios = (toxic - non_toxic)[encoded.indices.to_numpy()]
        return pa.array(
            sum_segments(ngram_log_ratios, offsets, np.float64) / np.diff(offsets)
        )

    def _log_ratio(self, docs: DataFrame, text_col: str) -> Column:
        model = docs.sparkSession.sparkContext.broadcast(self)
        return apply_batched(
            lambda texts: model.value.log_ratios(texts),
            sanitize_text(text_col),
            "double",
        )


def _labels_with_sample_hash(labels: DataFrame, id_col: str) -> DataFrame:
    valid_labels = (
        labels.select(id_col, col("toxic").cast("int")).toDF("id", "toxic").dropna()
    )
    deduplicated = valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    return deduplicated.withColumn("lot", xxhash64("id"))


def _compute_class_weights(hashed_labels: DataFrame, per_class: int) -> np.ndarray:
    """Return each class's inverse sampling rate, which is 1 if all its ids are sampled."""
    class_counts = hashed_labels.agg(
        *[count_if(col("toxic") == label) for label in (0, 1)]
    ).first()
    return np.maximum(np.array(class_counts) / max(per_class, 1), 1)


def _sample_examples(
    docs: DataFrame,
    hashed_labels: DataFrame,
    per_class: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    non_toxic, toxic = (
        sample_bottom_k(hashed_labels.where(col("toxic") == label), "lot", per_class)
        for label in (0, 1)
    )
    texts = docs.select(id_col, text_col).toDF("id", "text")
    sampled = texts.join(broadcast(non_toxic.union(toxic)), "id")
    return sampled.select("toxic", sanitize_text("text").alias("text"))


def _select_toxic_vocabulary(examples: DataFrame) -> pa.Array:
    """Select the words, and stems of the remaining words, that are overrepresented in toxic texts."""
    occurrences = map_batches(
        examples, _words_in_context, "word string, toxic int, context int"
    )
    # Partition by context too, so that the most frequent word doesn't end up in one task.
    count_exprs = [
        count_if(col("toxic") == label).alias(f"in_{label}") for label in (0, 1)
    ]
    counts = materialize(occurrences.distinct().groupBy("word").agg(*count_exprs))
    totals = counts.agg(F.sum("in_0"), F.sum("in_1")).first()
    if not all(totals):
        return pa.array([], pa.large_string())

    word_stats = _with_significance(counts, totals)
    is_significant = col("significance").isNotNull()
    stem_stats = _with_significance(
        _aggregate_by_stem(word_stats.where(~is_significant)), totals
    )
    significant = (
        word_stats.unionByName(stem_stats).where(is_significant).select("word")
    )
    return pa.array(
        sorted(word for (word,) in significant.collect()), pa.large_string()
    )


def _aggregate_by_stem(counts: DataFrame) -> DataFrame:
    """Sum word counts by candidate stem."""
    exploded = counts.withColumn("letters", explode(lit(list(STEM_LETTERS))))
    stem = concat(left("word", "letters"), lit(STEM_MARK))
    stem_counts = (
        exploded.where(length("word") >= col("letters"))
        .groupBy(stem)
        .sum("in_0", "in_1")
    )
    return stem_counts.toDF("word", "in_0", "in_1")


def _with_significance(counts: DataFrame, totals: Sequence[int]) -> DataFrame:
    """Add the G-test statistic as ``significance``, or null if it or the rate ratio is too low."""
    observed = [col("in_0"), col("in_1")]
    rates = [count / total for count, total in zip(observed, totals)]
    pooled = sum(observed) / sum(totals)
    terms = [
        when(n > 0, n * log(rate / pooled)).otherwise(0)
        for n, rate in zip(observed, rates)
    ]
    statistic = 2 * sum(terms)
    is_significant = (rates[1] >= MIN_RATE_RATIO * rates[0]) & (
        statistic >= MIN_SIGNIFICANCE
    )
    return counts.withColumn("significance", when(is_significant, statistic))


def _train_language_models(examples: DataFrame, vocabulary: pa.Array) -> KneserNey:
    def count_ngrams(batches: Batches) -> Batches:
        for texts, labels in _labelled_slices(batches):
            keys, offsets = _text_ngrams(texts, vocabulary)
            encoded, toxic = pa.array(keys).dictionary_encode(), labels[owners(offsets)]
            indices = encoded.indices.to_numpy()
            batch_counts = {
                f"in_{label}": np.bincount(indices, toxic == label) for label in (0, 1)
            }
            yield pa.record_batch({"ngram": encoded.dictionary, **batch_counts})

    partial_counts = map_batches(
        examples, count_ngrams, "ngram long, in_0 double, in_1 double"
    )
    counts = (
        partial_counts.groupBy("ngram")
        .sum("in_0", "in_1")
        .toDF(*partial_counts.columns)
    )
    keys, *by_class = (column.to_numpy() for column in counts.toArrow().columns)
    return KneserNey(keys, np.stack(by_class), _symbol_count(vocabulary))


def _symbol_count(vocabulary: pa.Array) -> int:
    return _OOV_SYMBOL + 1 + len(vocabulary)


def _labelled_slices(batches: Batches) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for rows in slices(batch["text"]):
            yield batch["text"][rows], batch["toxic"][rows].to_numpy()


def _words_in_context(batches: Batches) -> Batches:
    for texts, labels in _labelled_slices(batches):
        words = Words.split(texts)
        normalized_words = words.letters()
        text_indices = owners(words.offsets)
        hashes = word_hashes(normalized_words)[words.codes]
        positions = np.arange(len(hashes)) - words.offsets[text_indices]
        context = np.zeros(len(hashes), np.uint64)
        for lag in range(1, CONTEXT_WORDS + 1):
            context = (
                context ^ np.roll(hashes, lag) * (positions >= lag)
            ) * HASH_MULTIPLIER
        occurrences = {
            "word": normalized_words.cast(pa.string()).take(words.codes),
            "toxic": labels[text_indices],
            "context": (context >> 32).astype(np.int32),
        }
        yield pa.record_batch(occurrences).filter(pc.not_equal(occurrences["word"], ""))


def _text_ngrams(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded n-grams, at least one per text, and each text's offset into them."""
    words = Words.split(texts)
    vocab_ids = _lookup_vocabulary_ids(vocabulary, words.letters())
    is_empty = np.diff(words.offsets) == 0
    symbols = (
        np.insert(vocab_ids[words.codes], words.offsets[:-1][is_empty], -1)
        + _OOV_SYMBOL
        + 1
    )
    offsets = words.offsets + np.cumsum(np.insert(is_empty, 0, False))
    return encode_ngrams(symbols, offsets, _symbol_count(vocabulary)), offsets


def _lookup_vocabulary_ids(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, falling back to its longest known stem, then to -1."""
    stems = pc.if_else(
        pc.ends_with(vocabulary, STEM_MARK), pc.utf8_rtrim(vocabulary, STEM_MARK), None
    )
    vocab_ids = pc.index_in(words, vocabulary)
    for stem_length in sorted(
        pc.unique(pc.utf8_length(stems)).drop_null().to_pylist(), reverse=True
    ):
        prefixes = pc.utf8_slice_codeunits(words, 0, stem_length)
        vocab_ids = pc.coalesce(vocab_ids, pc.index_in(prefixes, stems))
    return to_numpy(vocab_ids.fill_null(-1))


def _calibrate(
    ratios: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling, whose label smoothing keeps both finite.

    ``sample_weights`` holds the number of documents that each example represents.
    """
    n_toxic = sample_weights @ labels
    n_non_toxic = sample_weights @ (1 - labels)
    intercept_only = np.array([0.0, np.log((n_toxic + 1) / (n_non_toxic + 1))])
    if not (n_toxic and n_non_toxic and ratios.std() > 0):
        return tuple(intercept_only.tolist())
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    inputs = np.column_stack([ratios, np.ones(len(ratios))])

    def loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = intercept_only
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -inputs @ coefs))
        hessian = inputs.T * sample_weights * probs * (1 - probs) @ inputs
        step = np.linalg.pinv(hessian) @ inputs.T @ (sample_weights * (targets - probs))
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return tuple((coefs if coefs[0] > 0 else intercept_only).tolist())
