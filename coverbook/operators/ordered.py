"""Skew-safe window functions, such as running sums, lag and lead within each key.

A window sends all rows of a key to one task, so only non-skewed keys use a plain window here.
Hot keys are range-partitioned into slices of consecutive rows. The window runs within each
slice, and one summary row per slice propagates its state to the other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from coverbook.frames import join_null_safe
from coverbook.operators.skew import HotKeys
from coverbook.sources.scratch import materialize

_SLICE_COL = "_slice"


@dataclass(frozen=True)
class _WindowFrames:
    """Window specs that share the same partitioning and ordering."""

    group: Sequence[str]
    order: Sequence[str]

    def ascending(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)

    def up_to_here(self) -> WindowSpec:
        return self.ascending().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def before(self) -> WindowSpec:
        return self.ascending().rowsBetween(Window.unboundedPreceding, -1)

    def after(self) -> WindowSpec:
        """Return a frame over the following rows, in descending order.

        An expanding frame is evaluated in linear time; a shrinking frame is not.
        """
        descending = Window.partitionBy(*self.group).orderBy(*map(desc, self.order))
        return descending.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed so that it can be computed per slice."""

    within: Callable[[_WindowFrames], Column]
    summarise: Callable[[Column], Column]
    carry: Callable[[Column, _WindowFrames], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the per-key cumulative sum of a non-null value, current row included."""
    return WindowScan(
        within=lambda frames: F.sum(value).over(frames.up_to_here()),
        summarise=lambda sort_key: F.sum(value),
        carry=lambda slice_sum, frames: F.sum(slice_sum).over(frames.before()),
        combine=lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


def last_non_null(value: Column) -> WindowScan:
    """Build a scan for the last non-null value at or before the current row."""
    return WindowScan(
        within=lambda frames: last(value, ignorenulls=True).over(frames.up_to_here()),
        summarise=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda slice_last, frames: last(slice_last, ignorenulls=True).over(
            frames.before()
        ),
    )


def next_non_null(value: Column) -> WindowScan:
    """Build a scan for the first non-null value after the current row."""
    return WindowScan(
        within=lambda frames: last(value, ignorenulls=True).over(frames.after()),
        summarise=lambda sort_key: min_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda slice_first, frames: last(slice_first, ignorenulls=True).over(
            frames.after()
        ),
    )


def previous(value: Column) -> WindowScan:
    """Build a ``lag`` scan over a non-null value; each key's first row gets null."""
    return replace(
        last_non_null(value), within=lambda frames: lag(value).over(frames.ascending())
    )


def lead_value(value: Column) -> WindowScan:
    """Build a ``lead`` scan over a non-null value; each key's last row gets null."""
    return replace(
        next_non_null(value), within=lambda frames: lead(value).over(frames.ascending())
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and sorted by columns that uniquely identify a row within its group."""

    key: str
    order: Sequence[str]
    _ordinary: DataFrame
    _sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Group ``df`` by the key column of ``hot_keys``."""
        if not hot_keys:
            return cls(hot_keys.key, order_by, df, None)
        df, is_hot = materialize(df), hot_keys.is_hot()
        return cls(
            hot_keys.key,
            order_by,
            df.where(~is_hot),
            _assign_slices(df.where(is_hot), hot_keys.key, order_by),
        )

    def scan(self, **scans: WindowScan) -> "OrderedGroups":
        """Add one column per scan."""
        frames = _WindowFrames([self.key], self.order)
        columns = {name: scan.within(frames) for name, scan in scans.items()}
        sliced = None if self._sliced is None else self._scan_slices(scans)
        return replace(
            self, _ordinary=self._ordinary.withColumns(columns), _sliced=sliced
        )

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        """Add columns computed from row-level expressions."""
        return self._each(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows; subsequent scans see only the matching rows."""
        return self._each(lambda df: df.where(condition))

    def reorder(self, order_by: Sequence[str]) -> "OrderedGroups":
        """Change the sort order within groups. Non-skewed keys are re-sorted without a shuffle."""
        if self._sliced is None:
            return replace(self, order=order_by)
        return replace(
            self,
            order=order_by,
            _sliced=_assign_slices(self._sliced, self.key, order_by),
        )

    def rows(self) -> DataFrame:
        if self._sliced is None:
            return self._ordinary
        return self._ordinary.unionByName(self._sliced.drop(_SLICE_COL))

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        sliced = None if self._sliced is None else transform(self._sliced)
        return replace(self, _ordinary=transform(self._ordinary), _sliced=sliced)

    def _scan_slices(self, scans: Mapping[str, WindowScan]) -> DataFrame:
        slice_keys = [self.key, _SLICE_COL]
        row_frames = _WindowFrames(slice_keys, self.order)
        summary_frames = _WindowFrames([self.key], [_SLICE_COL])
        sort_key = struct(*self.order)
        summaries = self._sliced.groupBy(*slice_keys).agg(
            *[scan.summarise(sort_key).alias(name) for name, scan in scans.items()]
        )
        carry_cols = [
            scan.carry(col(name), summary_frames).alias(name)
            for name, scan in scans.items()
        ]
        # Safe to broadcast at any scale: one row per (hot key, slice), a few per shuffle partition.
        carry_df = broadcast(
            summaries.select(*slice_keys, struct(*carry_cols).alias("_carried"))
        )
        result_cols = {
            name: scan.combine(scan.within(row_frames), col("_carried")[name])
            for name, scan in scans.items()
        }
        return (
            join_null_safe(self._sliced, carry_df, slice_keys)
            .withColumns(result_cols)
            .drop("_carried")
        )


def _assign_slices(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Tag rows with their range partition id and materialize, as bounds vary between plans."""
    partitioned = df.repartitionByRange(key, *order_by)
    return materialize(partitioned.withColumn(_SLICE_COL, spark_partition_id()))
