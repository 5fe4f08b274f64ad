"""Normalize codes, names and email addresses. Only U+0020 is treated as a space."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, initcap, lit, lower, trim, upper, when

# Placeholders the source system uses for missing text values.
MISSING_TOKENS = ("N/A", "NULL", "")

# Maps each warehouse gender code to its source values.
GENDER_SPELLINGS = {"MALE": ("M", "Male"), "FEMALE": ("F", "Female")}
UNKNOWN_GENDER = "UNKNOWN"


def standard_code(text: Column) -> Column:
    """Trim and uppercase a code."""
    return upper(trim(text))


def proper_name(text: Column) -> Column:
    """Trim a name and convert each space-separated word to title case."""
    return initcap(trim(text))


def standard_email(text: Column) -> Column:
    """Trim and lowercase an email address without validating its format."""
    return lower(trim(text))


def is_missing_token(text: Column) -> Column:
    """Check whether the text exactly matches a missing-value token, including case and spaces."""
    return text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~is_missing_token(text), text)


def has_text(text: Column) -> Column:
    """Check whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def recode(
    text: Column, values_by_code: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map text to a code by exact match, using ``default`` for null or unmatched values."""
    matches = [
        when(text.isin(*values), code) for code, values in values_by_code.items()
    ]
    return coalesce(*matches, lit(default))


def standard_gender(text: Column) -> Column:
    """Map a source value to its warehouse gender code.

    Apply to raw values only: the output codes are not source values, so this is not idempotent.
    """
    return recode(text, GENDER_SPELLINGS, UNKNOWN_GENDER)
