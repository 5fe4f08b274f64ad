"""Identify the languages in a document and estimate their proportions.

Each document is modelled as a mixture: every word comes from one language, with a likelihood based
on its character n-grams (following Lui, Lau and Baldwin, TACL 2014).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coverbook.llm.arrays import (
    HASH_MULTIPLIER,
    to_code_points,
    lengths_to_offsets,
    owners,
    records,
    slice_by_weight,
    sum_segments,
)
from coverbook.llm.columns import (
    Batches,
    apply_batched,
    map_batches,
    slices,
    sanitize_text,
    expand_struct,
)
from coverbook.llm.mixtures import Evidence, select_mixtures
from coverbook.llm.words import Words
from coverbook.sources.scratch import materialize

UNDETERMINED = "und"

NGRAM_LENGTH = 3
BUCKET_BITS = 18
SMOOTHING = 0.05

# The model uses 1 MB per language.
MAX_LANGUAGES = 200

# Likelihood floor: names and loanwords occur in any language, so no word should rule one out.
FOREIGN_WORD_ODDS = 1e-3

# Maximum size of the likelihood matrix (words x languages) per batch.
_MAX_CELLS_PER_BATCH = 2 << 20

# Number of languages whose counts are collected to the driver at once (about 100 MB at most).
_LANGUAGES_PER_BATCH = 16

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, one row per language. Buckets not ``seen`` are zero."""

    languages: list[str]
    log_probabilities: np.ndarray
    seen: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> "LanguageModel":
        """Fit a model from the hashed n-gram counts of all documents with a language label."""
        labelled = docs.select(col(lang_col).cast("string"), sanitize_text(text_col))
        labelled = labelled.toDF("lang", "text").where(col("lang").isNotNull())
        partial_counts = map_batches(
            labelled, _count_ngrams, "lang string, bucket long, count double"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
        )
        lang_rows = (
            counts.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} languages")

        languages = [name for (name,) in lang_rows]
        probs = _collect_count_matrix(counts, languages)
        probs /= probs.sum(axis=1, keepdims=True)
        # Smooth towards the mean over all languages to avoid bias from training set size.
        mean_probs = probs.sum(axis=0) / max(1, len(languages))
        probs += SMOOTHING * mean_probs
        return cls(
            languages, np.log(probs, out=probs, where=mean_probs > 0), mean_probs > 0
        )

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``languages`` (each language's share of the words).

        The prediction is the language with the largest share, with ties broken by name. The score,
        from 0 to 1, is that share, reduced if another language is about as likely or if the text
        has unseen n-grams. If the text is null or has no letters, or the model was fitted on no
        data, the result is ``und`` with a score of 0 and no languages.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        predictions = apply_batched(
            lambda texts: model.value.predict(texts),
            sanitize_text(text_col),
            _RESULT_SCHEMA,
        )
        return expand_struct(docs, predictions)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output columns of ``identify`` for a batch of texts."""
        shares = np.zeros((len(self.languages), len(texts)))
        scores = np.zeros(len(texts))
        if self.languages:
            shares, scores = self._infer(Words.split(texts))
        text_idx, lang_idx = np.nonzero(shares.T)
        order = np.lexsort((-shares[lang_idx, text_idx], text_idx))
        labels = pa.array([*self.languages, UNDETERMINED])
        lang_shares = records(
            lang=labels.take(lang_idx[order]), share=shares[lang_idx, text_idx][order]
        )
        offsets = lengths_to_offsets(np.count_nonzero(shares, axis=0))
        return records(
            lang_pred=labels.take(
                np.vstack([shares, ~shares.any(axis=0)]).argmax(axis=0)
            ),
            score=np.clip(scores, 0, 1),
            languages=pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), lang_shares
            ),
        )

    def _infer(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        buckets, word_offsets = _hash_ngrams(words.letters())
        log_probs = np.stack(
            [
                sum_segments(row[buckets], word_offsets, np.float32)
                for row in self.log_probabilities
            ]
        )
        likelihoods = np.exp(log_probs - log_probs.max(axis=0)) + FOREIGN_WORD_ODDS
        ngram_counts = np.diff(word_offsets)[words.codes]
        seen_counts = sum_segments(
            sum_segments(self.seen[buckets], word_offsets)[words.codes], words.offsets
        )
        coverage = seen_counts / np.maximum(
            sum_segments(ngram_counts, words.offsets), 1
        )

        codes = words.codes[ngram_counts > 0]
        lengths = sum_segments(ngram_counts > 0, words.offsets)
        offsets = lengths_to_offsets(lengths)
        shares = np.zeros((len(self.languages), len(lengths)))
        confidence = np.zeros(len(lengths))
        for batch in slice_by_weight(
            lengths, _MAX_CELLS_PER_BATCH // len(self.languages)
        ):
            batch_likelihoods = likelihoods.take(
                codes[offsets[batch.start] : offsets[batch.stop]], axis=1
            )
            shares[:, batch], confidence[batch] = select_mixtures(
                Evidence(batch_likelihoods, lengths[batch])
            )
        return shares, shares.max(axis=0) * confidence * coverage


def _collect_count_matrix(counts: DataFrame, languages: list[str]) -> np.ndarray:
    """Collect a language-by-bucket count matrix, in batches as rows use more memory than cells."""
    matrix = np.zeros((len(languages), 1 << BUCKET_BITS), np.float32)
    for start in range(0, len(languages), _LANGUAGES_PER_BATCH):
        batch_languages = languages[start : start + _LANGUAGES_PER_BATCH]
        batch = counts.where(col("lang").isin(batch_languages)).toArrow()
        lang_idx = pc.index_in(batch["lang"], pa.array(languages, batch["lang"].type))
        matrix[lang_idx.to_numpy(), batch["bucket"].to_numpy()] = batch[
            "count"
        ].to_numpy()
    return matrix


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the padded n-gram centred on each letter, and the word offsets."""
    code_points, offsets = to_code_points(words)
    padding = NGRAM_LENGTH // 2
    starts = np.arange(len(code_points)) + padding * owners(offsets)
    padded = np.zeros(len(code_points) + padding * len(offsets), np.uint64)
    padded[starts + padding] = code_points
    hashes = np.zeros(len(code_points), np.uint64)
    for i in range(NGRAM_LENGTH):
        hashes = (hashes + padded[starts + i]) * HASH_MULTIPLIER
    return (hashes >> (64 - BUCKET_BITS)).astype(np.int64), offsets


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(1 << BUCKET_BITS)
            for chunk in slices(texts):
                words = Words.split(texts[chunk])
                buckets, word_offsets = _hash_ngrams(words.letters())
                frequencies = np.repeat(np.bincount(words.codes), np.diff(word_offsets))
                counts += np.bincount(buckets, frequencies, len(counts))
            nonzero = np.flatnonzero(counts)
            columns = {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": counts[nonzero],
            }
            yield pa.record_batch(columns)
