"""Flag documents whose text statistics are outliers for their language and source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    lit,
    log,
    sqrt,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from coverbook.llm import robust_covariance
from coverbook.llm.text_statistics import STATISTICS, with_statistics
from coverbook.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Fraction of a normally distributed cohort that would be kept.
CONFIDENCE = 0.999

# Smaller cohorts are too easily dominated by low-quality documents.
MIN_COHORT_SIZE = 50

# (numerator, denominator, standard deviation floor of the transformed ratio) for each feature.
# Repetition has a higher floor because one repeated line is a large fraction of a short text.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.07),
    ("n_dup_lines", "n_words", 0.07),
    ("n_repeat_words", "n_words", 0.13),
    ("n_upper_words", "n_words", 0.07),
    ("n_letterless_words", "n_words", 0.07),
)

# Standard deviation floor for the log of the mean word length.
_LENGTH_FLOOR = 0.05


def score_quality(
    docs: DataFrame,
    cohort_cols: Sequence[str] = ("lang", "source"),
    confidence: float = CONFIDENCE,
    min_cohort_size: int = MIN_COHORT_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, statistics, ``base_failed``, ``kept`` and ``distance``.

    Short texts (including null and empty ones) and mostly repetitive texts fail the base rules.
    The rest are used to fit a robust centre and covariance per cohort, and are kept unless their
    Mahalanobis ``distance`` makes them outliers. A cohort that is too small falls back to the next
    broader one: its language, then the whole corpus. If that is also too small, the distance is
    null and only the base rules apply.

    Every distinct text counts towards its cohort's estimate, even if others have the same
    statistics. Exact duplicates count once, so repeated low-quality text cannot skew the estimate.
    Null is a valid language or source, ids may be null or duplicated, and other columns are ignored.
    """
    labels = [col(name).cast("string") for name in cohort_cols]
    cohort_keys = [
        to_json(array(lit(""), *labels[:depth])) for depth in range(len(labels) + 1)
    ]
    texts = docs.select(id_col, array(*reversed(cohort_keys)), text_col).toDF(
        "id", "cohorts", "text"
    )
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    stats = materialize(with_statistics(hashed).drop("text"))

    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    scored = stats.withColumns(
        {"base_failed": failed, "vector": when(~failed, _feature_vector())}
    )
    cohort_rows = scored.where(~failed).withColumn("cohort", explode("cohorts"))
    deduplicated = materialize(
        cohort_rows.select("cohort", "text_hash", "vector").distinct()
    )
    floors = [_LENGTH_FLOOR, *[floor for *_, floor in _RATIO_FEATURES]]
    estimates = robust_covariance.fit(
        deduplicated, floors, min_cohort_size, spread_by="text_hash"
    )

    distance_cols = [f"distance_{level}" for level in range(len(cohort_keys))]
    for level, name in enumerate(distance_cols):
        with_cohort = scored.withColumn("cohort", col("cohorts")[level])
        scored = estimates.with_distance(with_cohort, "id").withColumnRenamed(
            "distance", name
        )
    squared_distance = coalesce(*distance_cols)
    is_outlier = squared_distance > robust_covariance.chi_square_quantile(
        confidence, len(floors)
    )
    return scored.select(
        col("id").alias(id_col),
        *STATISTICS,
        "base_failed",
        (~failed & ~coalesce(is_outlier, lit(False))).alias("kept"),
        sqrt(squared_distance).alias("distance"),
    )


def _feature_vector() -> Column:
    """Build a vector of length-independent features, transformed to be approximately normal."""
    ratios = [asin(sqrt(try_divide(num, denom))) for num, denom, _ in _RATIO_FEATURES]
    return array(log(try_divide("word_chars", "n_words")), *ratios)
