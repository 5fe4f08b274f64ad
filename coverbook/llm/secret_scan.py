"""Credential detection and redaction using regexes and a conditional random field (CRF)."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from coverbook.llm import crf
from coverbook.llm.arrays import flatten, lengths_to_offsets, is_utf8_start_byte
from coverbook.llm.columns import apply_batched, sanitize_text
from coverbook.llm.sampling import sample_bottom_k
from coverbook.llm.secret_examples import generate_training_examples
from coverbook.llm.secret_features import extract_token_features, tokenize
from coverbook.llm.secret_patterns import (
    CRF_KIND,
    Span,
    sort_spans,
    may_match,
    find_pattern_spans,
)

PLACEHOLDER = "[REDACTED]"

# Training set size for the tagger. Examples are generated from passages of sampled documents.
TRAINING_EXAMPLES = 6_000
SAMPLE_DOCUMENTS = 3_000
PASSAGE_CHARACTERS = 160

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects three common kinds of secret by regex, with a CRF tagger for those they miss."""

    tagger: crf.ChainModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_documents: int = SAMPLE_DOCUMENTS,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "SecretScanner":
        """Train the tagger on one short passage from each of up to ``sample_documents`` texts.

        Sampling is hash-based, so it is independent of row order. Passages are labelled by regex
        and augmented with synthetic secrets. An empty input trains on synthetic data alone.
        """
        corpus_df = docs.select(id_col, sanitize_text(text_col)).toDF("id", "text")
        passages = _sample_passages(corpus_df, sample_documents)
        texts, spans = zip(
            *generate_training_examples(passages, max(TRAINING_EXAMPLES, len(passages)))
        )
        text_array = pa.array(texts)
        tokens = tokenize(text_array)
        starts, ends = _to_code_point_offsets(
            text_array, np.stack([tokens.starts, tokens.ends])
        )
        tags = np.full(len(starts), crf.OUTSIDE)
        for text_offset, secrets in zip(
            lengths_to_offsets(list(map(len, texts))), spans
        ):
            for _, start, end in sorted(secrets, key=lambda span: -span.start):
                first_token = np.searchsorted(ends, text_offset + start, "right")
                span_tags = tags[
                    first_token : np.searchsorted(starts, text_offset + end)
                ]
                span_tags[:], span_tags[:1] = crf.INSIDE, crf.BEGIN
        cardinalities, features = zip(*extract_token_features(text_array, tokens))
        return cls(
            crf.ChainModel.fit(np.stack(features), cardinalities, tags, tokens.offsets)
        )

    def scan(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``secrets`` column of (``kind``, ``start``, ``end``) spans, sorted by start.

        Offsets are in code points. All regex spans are included, even if they overlap; CRF spans
        are dropped when contained in a regex span. Regex spans cover the full match, so an
        assignment's span starts at its key. Null or empty texts have no spans.
        """
        broadcast_scanner = docs.sparkSession.sparkContext.broadcast(self)
        secrets = apply_batched(
            lambda texts: broadcast_scanner.value.find(texts),
            sanitize_text(text_col),
            _SPANS_SCHEMA,
        )
        return docs.withColumn("secrets", secrets)

    def redact(
        self, docs: DataFrame, placeholder: str = PLACEHOLDER, text_col: str = "text"
    ) -> DataFrame:
        """Replace each secret with ``placeholder``, merging overlapping spans.

        For assignments, only the value is redacted. Null texts are preserved.
        """
        broadcast_scanner = docs.sparkSession.sparkContext.broadcast(self)

        def redact_batch(texts: pa.Array) -> pa.Array:
            """Redact texts, returning null for unchanged ones to avoid serializing them back."""
            redacted_texts = [
                _redact_spans(text.as_py(), spans, placeholder) if spans else None
                for text, spans in zip(
                    texts, broadcast_scanner.value._spans(texts, whole=False)
                )
            ]
            return pa.array(redacted_texts, pa.string())

        redacted = apply_batched(redact_batch, sanitize_text(text_col), "string")
        return docs.withColumn(text_col, coalesce(redacted, text_col))

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the ``secrets`` spans for a batch of texts."""
        return pa.array(self._spans(texts, whole=True), _SPANS_ARROW_TYPE)

    def _spans(self, texts: pa.Array, whole: bool) -> list[list[Span]]:
        pattern_spans = defaultdict(list)
        for row in np.flatnonzero(may_match(texts)).tolist():
            pattern_spans[row] = find_pattern_spans(texts[row].as_py(), whole)
        crf_spans = self._tagged_spans(texts)
        return [
            _merge_spans(pattern_spans[row], crf_spans[row])
            for row in range(len(texts))
        ]

    def _tagged_spans(self, texts: pa.Array) -> dict[int, list[Span]]:
        tokens, spans = tokenize(texts), defaultdict(list)
        features = (values for _, values in extract_token_features(texts, tokens))
        first_tokens, last_tokens = crf.tags_to_spans(
            self.tagger.decode(features, tokens.offsets)
        )
        rows = np.searchsorted(tokens.offsets, first_tokens, "right") - 1
        byte_offsets = np.stack(
            [
                flatten(texts)[1][rows],
                tokens.starts[first_tokens],
                tokens.ends[last_tokens],
            ]
        )
        for row, text_offset, start, end in zip(
            rows.tolist(), *_to_code_point_offsets(texts, byte_offsets).tolist()
        ):
            spans[row].append(Span(CRF_KIND, start - text_offset, end - text_offset))
        return spans


def _sample_passages(corpus_df: DataFrame, sample_size: int) -> list[str]:
    max_start = greatest(length("text") - PASSAGE_CHARACTERS, lit(1))
    start = pmod(xxhash64("text"), max_start).cast("int") + 1
    passage = substring("text", start, PASSAGE_CHARACTERS)
    candidates_df = corpus_df.select(xxhash64("id", "text"), passage).toDF(
        "lot", "passage"
    )
    sampled_rows = sample_bottom_k(candidates_df, "lot", sample_size).collect()
    # Drop the first and last words, which may be truncated.
    return list(
        dict.fromkeys(" ".join(text.split(" ")[1:-1]) for _, text in sampled_rows)
    )


def _to_code_point_offsets(texts: pa.Array, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in the concatenated texts to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(~is_utf8_start_byte(flatten(texts)[0])), byte_offsets
    )


def _merge_spans(pattern_spans: list[Span], crf_spans: list[Span]) -> list[Span]:
    merged, max_end = [], 0
    for span in sort_spans(pattern_spans + crf_spans):
        if span.kind != CRF_KIND or span.end > max_end:
            merged.append(span)
            max_end = max(max_end, span.end)
    return merged


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, max_end = [], 0
    for _, start, end in spans:
        if start >= max_end:
            parts += text[max_end:start], placeholder
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]
