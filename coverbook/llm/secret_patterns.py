"""Regex-based secret detection."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverbook.llm.arrays import to_numpy

# Span kind for secrets detected only by the CRF tagger.
CRF_KIND = "crf"

_ASSIGNMENT_PREFIX = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""

# Maps each kind to (regex, minimum secret length). Group 1 captures the secret.
PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PREFIX + r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]{16,})"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
KINDS = (*PATTERNS, CRF_KIND)


class Span(NamedTuple):
    """A detected secret in the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, breaking ties in ``KINDS`` order."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_pattern_spans(text: str, whole: bool = False) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that meet its minimum secret length.

    Spans cover only the secret, or the full match (including an assignment's key) if ``whole``.
    """
    return [
        Span(kind, *match.span(0 if whole else 1))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]


def may_match(texts: pa.Array) -> np.ndarray:
    """Flag candidate texts for ``find_pattern_spans`` using a single, much faster regex pass."""
    combined_pattern = "|".join(pattern.pattern for pattern, _ in PATTERNS.values())
    return to_numpy(pc.match_substring_regex(texts, combined_pattern))
