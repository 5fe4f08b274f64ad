"""Distributed minimum covariance determinant (MCD) estimation for many cohorts of any size.

A concentration step (Rousseeuw and Van Driessen, Technometrics 1999) computes the mean and
covariance of the rows closest to the previous estimate, which lowers the determinant. Each step is
a single aggregation: moments are pre-aggregated by cohort and narrow distance bin (``ring``) before
the shuffle, then each cohort's bins are accumulated in order of increasing distance. No task ever
needs to hold all of a cohort's rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    log1p,
    percentile_approx,
)

from coverbook.frames import partition_by_row_count
from coverbook.llm.workers import distribute_sources
from coverbook.operators.skew import skew_join
from coverbook.sources.scratch import materialize, materialize_with_count

SUPPORT_FRACTION = 0.6
MAX_ITERATIONS = 30

# Stop iterating when no cohort's log-determinant decreases by more than this.
TOLERANCE = 0.01

# Rows in the same bin have distances within about 1% of each other and are treated as ties.
BINS_PER_LOG_UNIT = 64

# The final reweighting step includes all rows within this chi-square quantile.
REWEIGHTING_QUANTILE = 0.975

# Maximum number of cohorts for a broadcast join. Each estimate is under 1 KB.
BROADCAST_COHORTS = 20_000

_NORMAL_IQR = 1.349
_MAX_BINS = 16 * BINS_PER_LOG_UNIT


@dataclass(frozen=True)
class CovarianceEstimates:
    """Each cohort's ``centre`` and ``whitener`` (the inverse Cholesky factor of its covariance)."""

    table: DataFrame
    cohorts: int
    dimensions: int

    def with_distance(
        self, rows: DataFrame, spread_by: str, *extra_cols: str
    ) -> DataFrame:
        """Add the squared Mahalanobis ``distance`` of ``vector`` and the estimate's ``extra_cols``.

        The added columns are null if the ``cohort`` has no estimate.
        """
        n_dims = self.dimensions
        centred = [f"(vector[{j}] - centre[{j}])" for j in range(n_dims)]
        whitened = [
            " + ".join(
                f"whitener[{i * n_dims + j}] * {centred[j]}" for j in range(i + 1)
            )
            for i in range(n_dims)
        ]
        distance = expr(" + ".join(f"pow({term}, 2)" for term in whitened))
        table = self.table.select("cohort", "centre", "whitener", *extra_cols)
        if self.cohorts <= BROADCAST_COHORTS:
            joined = rows.join(broadcast(table), "cohort", "left")
        else:
            joined = skew_join(rows, table, "cohort", "left", spread_by=spread_by)
        return joined.withColumn("distance", distance).drop("centre", "whitener")


def fit(
    rows: DataFrame,
    floors: Sequence[float],
    least_rows: int,
    support: float = SUPPORT_FRACTION,
    spread_by: str = "vector",
) -> CovarianceEstimates:
    """Fit estimates to all ``vector`` values of each ``cohort`` with at least ``least_rows`` rows.

    Fitting starts from the medians and keeps the closest ``support`` fraction of the rows, so the
    rest can be arbitrary outliers. Rows tied at the cutoff split the remaining weight. ``floors``
    are standard deviations that regularise each dimension, so that a nearly constant one doesn't
    turn every differing row into an outlier. When a large cohort must be split across tasks, it is
    salted with a hash of the ``spread_by`` column.
    """
    distribute_sources(rows.sparkSession)
    estimates = _initial_estimates(rows, floors, least_rows)
    if not estimates.cohorts:
        return estimates
    factor = _consistency_factor(support, len(floors))
    for _ in range(MAX_ITERATIONS):
        updated = _concentration_step(
            rows, spread_by, estimates, floors, support, factor
        )
        table, n_improved = materialize_with_count(updated, col("gain") > TOLERANCE)
        estimates = CovarianceEstimates(table, estimates.cohorts, len(floors))
        if not n_improved:
            break
    reach = chi_square_quantile(REWEIGHTING_QUANTILE, len(floors))
    factor = _consistency_factor(REWEIGHTING_QUANTILE, len(floors))
    table = materialize(
        _concentration_step(rows, spread_by, estimates, floors, support, factor, reach)
    )
    return CovarianceEstimates(table, estimates.cohorts, len(floors))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    log_terms = [
        (shape + k) * math.log(half) - half - math.lgamma(shape + k + 1)
        for k in range(1000)
    ]
    return sum(map(math.exp, log_terms))


def chi_square_quantile(share: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < share else (low, middle)
        )
    return high


def _consistency_factor(share: float, n_dims: int) -> float:
    """Return the covariance correction for a normal distribution truncated to its central ``share``."""
    return share / chi_square_cdf(chi_square_quantile(share, n_dims), n_dims + 2)


def _initial_estimates(
    rows: DataFrame, floors: Sequence[float], least_rows: int
) -> CovarianceEstimates:
    """Initialise from each dimension's median and interquartile range, assuming independence."""
    n_dims = len(floors)
    quartiles = [
        percentile_approx(col("vector")[i], [0.25, 0.5, 0.75], 200)
        for i in range(n_dims)
    ]
    summary = rows.groupBy("cohort").agg(
        array(*quartiles).alias("q"), count("*").alias("rows")
    )
    diagonal = [
        f"1 / hypot((q[{i}][2] - q[{i}][0]) / {_NORMAL_IQR}, {floor})"
        for i, floor in enumerate(floors)
    ]
    cells = [
        diagonal[i] if i == j else "0d" for i in range(n_dims) for j in range(n_dims)
    ]
    initial = summary.where(col("rows") >= least_rows).selectExpr(
        "cohort",
        "transform(q, quartiles -> quartiles[1]) AS centre",
        f"array({', '.join(cells)}) AS whitener",
        "double('inf') AS log_determinant",
    )
    return CovarianceEstimates(*materialize_with_count(initial), n_dims)


def _concentration_step(
    rows: DataFrame,
    spread_by: str,
    estimates: CovarianceEstimates,
    floors: Sequence[float],
    support: float,
    factor: float,
    reach: float = 0.0,
) -> DataFrame:
    """Refit on the closest ``support`` fraction and any rows within squared distance ``reach``."""
    distances = estimates.with_distance(rows, spread_by, "log_determinant")
    distance_bin = F.floor(log1p("distance") * BINS_PER_LOG_UNIT).alias("ring")
    matched = distances.where(col("log_determinant").isNotNull())
    bin_moments = matched.groupBy("cohort", "log_determinant", distance_bin).agg(
        _moments(len(floors))
    )
    estimate_cohort = partial(
        _estimate_from_bins, np.array(floors), support, factor, reach
    )
    schema = "cohort string, centre array<double>, whitener array<double>"
    schema += ", log_determinant double, gain double"
    updated = bin_moments.groupBy("cohort").applyInArrow(
        lambda table: estimate_cohort(table), schema
    )
    return partition_by_row_count(updated, estimates.cohorts * _MAX_BINS)


def _moments(n_dims: int) -> Column:
    """Sum the outer products of (1, vector), keeping only the lower triangle."""
    terms = ["1d", *(f"vector[{i}]" for i in range(n_dims))]
    products = [f"sum({a} * {b})" for i, a in enumerate(terms) for b in terms[: i + 1]]
    return expr(f"array({', '.join(products)})").alias("moments")


def _estimate_from_bins(
    floors: np.ndarray, support: float, factor: float, reach: float, rings: pa.Table
) -> pa.Table:
    rings = rings.sort_by("ring")
    moments = np.array(rings["moments"].to_pylist())
    counts = moments[:, 0]
    weights = np.clip(
        (math.ceil(support * counts.sum()) - np.cumsum(counts)) / counts + 1, 0, 1
    )
    weights[rings["ring"].to_numpy() + 1 <= math.log1p(reach) * BINS_PER_LOG_UNIT] = 1

    means = np.zeros((len(floors) + 1, len(floors) + 1))
    means[np.tril_indices_from(means)] = weights @ moments / (weights @ counts)
    means += np.tril(means, -1).T
    centre = means[0, 1:]
    covariance = factor * (means[1:, 1:] - np.outer(centre, centre)) + np.diag(
        floors**2
    )
    cholesky_factor = np.linalg.cholesky(covariance)
    log_determinant = 2 * np.log(np.diag(cholesky_factor)).sum()
    return pa.table(
        {
            "cohort": rings["cohort"][:1],
            "centre": [centre],
            "whitener": [np.linalg.inv(cholesky_factor).ravel()],
            "log_determinant": [log_determinant],
            "gain": [rings["log_determinant"][0].as_py() - log_determinant],
        }
    )
