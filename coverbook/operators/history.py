"""SCD Type 2 validity periods built from versioned rows, and as-of joins against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from coverbook.frames import union_all
from coverbook.operators.latest import get_latest_by_key
from coverbook.operators.ordered import (
    OrderedGroups,
    lead_value,
    last_non_null,
    previous,
    running_sum,
)
from coverbook.operators.skew import HotKeys

VALID_FROM = "valid_from"
IS_CHANGE = "is_change"


def deduplicate_versions(versions: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Keep the highest-ranking version for each key and ``valid_from``."""
    if not hot_keys:
        # Partition by key so this aggregation and the downstream windows share one shuffle.
        versions = versions.repartition(hot_keys.key)
    return get_latest_by_key(versions, [hot_keys.key, VALID_FROM])


def mark_changes(
    versions: DataFrame, hot_keys: HotKeys, tracked_cols: Sequence[str]
) -> OrderedGroups:
    """Set ``is_change`` on each key's first version and on versions that change a tracked column.

    ``versions`` must have one row per key and ``valid_from``. The comparison is null-safe.
    """
    state = struct(*tracked_cols)
    timeline = OrderedGroups.of(versions, hot_keys, [VALID_FROM]).scan(
        state_before=previous(state)
    )
    return timeline.with_columns(**{IS_CHANGE: ~state.eqNullSafe(col("state_before"))})


def build_validity_periods(
    versions: DataFrame, hot_keys: HotKeys, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one numbered row per change, with an exclusive ``valid_to`` (null if current)."""
    periods = (
        mark_changes(
            versions.select(hot_keys.key, VALID_FROM, *tracked_cols),
            hot_keys,
            tracked_cols,
        )
        .where(col(IS_CHANGE))
        .scan(version_no=running_sum(lit(1)), valid_to=lead_value(col(VALID_FROM)))
        .rows()
    )
    version_no = col("version_no").cast("int")
    return periods.select(
        hot_keys.key, version_no, *tracked_cols, VALID_FROM, "valid_to"
    )


def join_as_of(
    events: DataFrame,
    periods: DataFrame,
    hot_keys: HotKeys,
    *,
    event_time: str,
    event_id: str
) -> DataFrame:
    """Join each event to its key's period at the event time, with nulls if none has started.

    Each key's periods must be contiguous. Events and period starts are unioned into one timeline,
    which avoids a per-key Cartesian product of events and periods.
    """
    value_cols = [
        name
        for name in periods.columns
        if name not in (hot_keys.key, VALID_FROM, "valid_to")
    ]
    period_starts = periods.select(
        hot_keys.key,
        col(VALID_FROM).alias(event_time),
        lit(False).alias("_is_event"),
        struct(*value_cols).alias("_period"),
    )
    timeline = union_all([events.withColumn("_is_event", lit(True)), period_starts])
    return (
        OrderedGroups.of(timeline, hot_keys, [event_time, "_is_event", event_id])
        .scan(_in_force=last_non_null(col("_period")))
        .rows()
        .where("_is_event")
        .select(*events.columns, "_in_force.*")
    )
