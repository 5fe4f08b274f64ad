"""Deduplicate rows by key, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from coverbook.operators.skew import HotKeys

# The columns that order versions of a source record. The update timestamp is compared as a
# string, so malformed values also sort deterministically.
VERSION_ORDER = ("update_timestamp", "extract_date")


def get_ranking_columns(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str] = VERSION_ORDER
) -> list[str]:
    """Return ``order_by`` followed by the other non-key columns, left to right, as tiebreakers.

    Only identical rows tie, so the result doesn't depend on input order.
    """
    return [
        *order_by,
        *(name for name in columns if name not in keys and name not in order_by),
    ]


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the full highest-ranking row for each key; nulls rank lowest.

    Partial aggregation means each task shuffles at most one row per key, however many it reads.
    """
    latest = F.max(struct(*get_ranking_columns(df.columns, keys, order_by))).alias(
        "_best"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "_best.*").select(*df.columns)


def repartition_for_ranking(
    versions: DataFrame,
    hot_keys: HotKeys,
    num_partitions: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Repartition by key, first reducing hot keys to their latest version per ``group_cols``.

    Ranking sorts all rows in a task, which directly after a scan is an entire input split. Only
    hot keys are deduplicated that early, so that no task receives all of their versions.
    """
    if hot_keys:
        latest_hot_rows = get_latest_by_key(
            versions.where(hot_keys.is_hot()), [hot_keys.key, *group_cols]
        )
        versions = versions.where(~hot_keys.is_hot()).unionByName(latest_hot_rows)
    return versions.repartition(num_partitions, hot_keys.key)
