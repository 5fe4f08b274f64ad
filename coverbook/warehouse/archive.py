"""Archive old fact partitions, storing each policy state once with its date range."""

import logging
from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sort_array,
)
from pyspark.sql.types import StructType

from coverbook.frames import create_literal_df, dealt_by, diff_rows
from coverbook.periods import REPORT_DAY, days_through
from coverbook.plans.book import Book
from coverbook.schemas import DATE
from coverbook.sources.catalog import (
    ExternalTable,
    TableDefinition,
    build_commented_schema,
)
from coverbook.warehouse.backfill import FIRST_CATCH_UP_DAY, backfill_days
from coverbook.warehouse.checks import TotalsDiffer
from coverbook.warehouse.journal import exclusive_run
from coverbook.warehouse.tables import POLICY_FACT, Warehouse

log = logging.getLogger(__name__)

RETENTION_DAYS = 3

_STATE_SCHEMA = POLICY_FACT.schema[:-1]
_SPAN_SCHEMA = build_commented_schema(
    ("first_date", DATE, "The first archived day of this state"),
    (
        "last_date",
        DATE,
        "The last one; the state holds on every archived day in between",
    ),
)
FACT_ARCHIVE = TableDefinition(
    "fact_policy_archive",
    "One row per policy and run of archived days on which its fact row didn't change.",
    StructType([*_STATE_SCHEMA, *_SPAN_SCHEMA]),
)
ARCHIVED_DAYS = TableDefinition(
    "archived_days",
    "The run days that the fact's archive can give back.",
    build_commented_schema(("processing_date", DATE, "The run day")),
)


class FactArchive:
    """Manages the archive of a warehouse's fact table and the list of archived days."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spans = ExternalTable(warehouse, FACT_ARCHIVE)
        self._days = ExternalTable(warehouse, ARCHIVED_DAYS)

    def days(self) -> list[date]:
        """Return the archived days in ascending order."""
        return sorted(day for (day,) in self._days.read().collect())

    def retire(self, retention_days: int = RETENTION_DAYS) -> list[date]:
        """Archive all but the latest ``retention_days`` fact partitions and return the days moved.

        A partition is removed only after verifying that the archive reproduces it exactly, so an
        interrupted run is safe to retry. A day present in both tables is re-archived from the
        fact table. Retired partition folders are kept under ``_superseded``.
        """
        fact = self.warehouse.fact
        with exclusive_run(self.warehouse):
            fact.create()
            fact.discover_partitions()
            row_counts = fact.partition_sizes()
            expired_days = sorted(row_counts)[
                : max(0, len(row_counts) - retention_days)
            ]
            if not expired_days:
                return []
            all_days = sorted({*self.days(), *expired_days})
            expired_row_count = sum(row_counts[day] for day in expired_days)
            self.spans.replace(
                self._spans_with(expired_days, all_days, expired_row_count)
            )
            days_df = create_literal_df(
                fact.spark, [(day,) for day in all_days], ARCHIVED_DAYS.schema
            )
            self._days.replace(days_df)
            self._require_days(expired_days, expired_row_count)
            fact.retire_partitions(expired_days)
        return expired_days

    def restore(self, day: date) -> int:
        """Restore an archived day to the fact table and return its row count."""
        if day not in self.days():
            raise FileNotFoundError(f"{day} is not in the archive")
        with exclusive_run(self.warehouse):
            return self.warehouse.fact.replace_partitions(self.fact_on([day]), [day])

    def fact_on(
        self, days: Sequence[date], spans: DataFrame | None = None
    ) -> DataFrame:
        """Rebuild fact rows for archived ``days`` from ``spans``, by default the full archive."""
        spans = self.spans.read() if spans is None else spans
        first_date = col("first_date")
        last_date = col("last_date")
        days_in_span = F.filter(
            _date_array(days), lambda day: day.between(first_date, last_date)
        )
        return spans.select(
            *_STATE_SCHEMA.names, explode(days_in_span).alias("processing_date")
        )

    def _require_days(self, days: Sequence[date], row_count: int) -> None:
        """Raise unless the archive exactly reproduces the ``row_count`` fact rows for ``days``.

        Both sides are co-partitioned by the state columns, so the comparison needs no extra
        shuffle and each span is exploded into days only in the task that compares it.
        """
        repartition_by_state = partial(
            dealt_by, columns=_STATE_SCHEMA.names, expected=2 * row_count
        )
        overlaps = (col("first_date") <= max(days)) & (col("last_date") >= min(days))
        restored = self.fact_on(
            days, repartition_by_state(self.spans.read().where(overlaps))
        )
        if diff_rows(
            restored, repartition_by_state(self.warehouse.fact_on(*days))
        ).count():
            raise TotalsDiffer(
                "the archive doesn't give back the days that it was to take"
            )

    def _spans_with(
        self, new_days: Sequence[date], all_days: Sequence[date], new_row_count: int
    ) -> DataFrame:
        """Return the archive with ``new_days`` added, merging adjacent spans of the same state."""
        unchanged_ranges = [
            list(group)
            for is_new, group in groupby(all_days, new_days.__contains__)
            if not is_new
        ]
        bounds = arrays_zip(
            *[
                _date_array([days[index] for days in unchanged_ranges])
                for index in (0, -1)
            ]
        )
        spans_with_bounds = self.spans.read().select(
            "*", inline(bounds).alias("since", "until")
        )
        clipped_start = greatest("first_date", "since")
        clipped_end = least("last_date", "until")
        segments = spans_with_bounds.where(clipped_start <= clipped_end).select(
            *_STATE_SCHEMA.names, clipped_start, clipped_end
        )
        new_segments = self.warehouse.fact_on(*new_days).select("*", "processing_date")
        segments = segments.union(new_segments).toDF(*FACT_ARCHIVE.schema.names)
        segments = dealt_by(
            segments, _STATE_SCHEMA.names, self.spans.read().count() + new_row_count
        )

        states = segments.groupBy(*_STATE_SCHEMA.names).agg(
            collect_set(_count_days_before(col("first_date"), all_days)).alias(
                "starts"
            ),
            collect_set(_count_days_before(date_add("last_date", 1), all_days)).alias(
                "stops"
            ),
        )
        starts = array_except("starts", "stops")
        stops = array_except("stops", "starts")
        merged_ranges = arrays_zip(sort_array(starts), sort_array(stops))
        return states.select("*", inline(merged_ranges).alias("start", "stop")).select(
            *_STATE_SCHEMA.names,
            _date_array(all_days)[col("start")].alias("first_date"),
            _date_array(all_days)[col("stop") - 1].alias("last_date"),
        )


def archive_fact_days(
    spark: SparkSession,
    raw_base: str,
    warehouse: Warehouse | None = None,
    first_day: date = FIRST_CATCH_UP_DAY,
    last_day: date = REPORT_DAY,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Backfill the warehouse, archive all but the latest fact partitions and return the archive."""
    archive = FactArchive(warehouse or Warehouse(spark))
    backfill_days(Book(spark, raw_base), archive.warehouse, first_day, last_day)
    log.info(
        "archived: %s", ", ".join(map(str, archive.retire(retention_days))) or "nothing"
    )
    return archive.spans.read()


def _date_array(days: Sequence[date]) -> Column:
    return expr(f"array({', '.join(repr(str(day)) for day in days)})").cast(
        "array<date>"
    )


def _count_days_before(date_col: Column, days: Sequence[date]) -> Column:
    """Count how many of the sorted ``days`` precede ``date_col``.

    The date must fall between ``days[0]`` and the day after ``days[-1]``, inclusive.
    """
    calendar = days_through(days[0], days[-1] + timedelta(days=1))
    counts = expr(
        f"array({', '.join(str(bisect_left(days, day)) for day in calendar)})"
    )
    return counts[datediff(date_col, lit(days[0]))]
