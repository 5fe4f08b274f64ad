"""Incremental loads that merge batches of extracts into tables instead of fully reloading them."""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, trunc, when
from pyspark.sql.types import StructType

from coverbook.frames import cached, fields, filter_without_pushdown
from coverbook.operators.bloom import observe_approx_key_count
from coverbook.operators.history import IS_CHANGE, VALID_FROM, mark_changes
from coverbook.operators.latest import get_ranking_columns
from coverbook.operators.ordered import next_non_null
from coverbook.operators.skew import HotKeys
from coverbook.operators.upserts import UpsertTable
from coverbook.operators.views import publish_view
from coverbook.plans.book import Book, Source, open_book, with_valid_from
from coverbook.plans.entities import CUSTOMERS, POLICIES, Entity
from coverbook.schemas import BOOLEAN, DATE, TIMESTAMP, INT, build_schema
from coverbook.sources.catalog import Database
from coverbook.sources.folders import replace_folder
from coverbook.sources.scratch import resolve_output_folder
from coverbook.stages.validate import quarantine_path

CONTACT_COLUMNS = (
    "email",
    "street_address",
    "city",
    "state_province",
    "postal_code",
    "country",
)

# Analyst-facing view of the stored customer versions.
CONTACT_HISTORY_QUERY = (
    f"SELECT customer_id, {VALID_FROM}, valid_to, valid_to IS NULL AS is_current, "
    f"{', '.join(CONTACT_COLUMNS)} FROM {{rows}} WHERE {IS_CHANGE}"
)

BATCH_INTERVALS = ("day", "week", "month", "quarter", "year")


@dataclass(frozen=True)
class Batch:
    """The extracts from one calendar period that have not yet been merged into a table."""

    period_start: date
    first_drop: date
    last_drop: date

    @property
    def number(self) -> int:
        """The last extract date as yyyyMMdd, so a table's last batch is its high-water mark."""
        return int(f"{self.last_drop:%Y%m%d}")

    def cleansed(self, book: Book, entity: Entity) -> DataFrame:
        return entity.cleanse(book.drops(entity, self.first_drop, self.last_drop))


def get_pending_batches(
    book: Book, entity: Entity, table: UpsertTable, batch_length: str
) -> list[Batch]:
    """Return the extract batches after the table's last committed batch, oldest first."""
    if batch_length not in BATCH_INTERVALS:
        raise ValueError(
            f"the batch length must be one of {', '.join(BATCH_INTERVALS)}"
        )
    extract_date = col("extract_date")
    last_batch = table.last_batch()
    raw_df = book.drops(
        entity,
        last_batch and date.fromisoformat(f"{last_batch:08d}") + timedelta(days=1),
    )
    period = (
        extract_date if batch_length == "day" else trunc(extract_date, batch_length)
    )
    periods_df = raw_df.groupBy(period).agg(F.min(extract_date), F.max(extract_date))
    return [Batch(*row) for row in sorted(periods_df.collect())]


def current_policy_table(spark: SparkSession, base: str) -> UpsertTable:
    """Return the table of each policy's latest valid row, insert batch and update count."""
    audit_fields = build_schema(inserted_batch=DATE, times_replaced=INT)
    schema = StructType([*POLICIES.cleansed_schema(spark), *audit_fields])
    return UpsertTable(spark, f"{base}/merged_policies", schema, ["policy_id"])


def upsert_policies(
    table: UpsertTable, batch: Batch, valid_df: DataFrame, key_count: int | None = None
) -> None:
    """Insert new policies, and update existing ones where the incoming row ranks higher."""
    rank_columns = get_ranking_columns(valid_df.columns, table.keys)
    existing, incoming = col("old"), col("offer")
    paired_df = table.pair_up(
        valid_df.select(*table.keys, *rank_columns), key_count=key_count
    )
    inserted_batch = coalesce(existing["inserted_batch"], lit(batch.period_start))
    times_replaced = coalesce(existing["times_replaced"] + 1, lit(0))
    table.update(
        batch.number,
        filter_without_pushdown(paired_df, incoming > fields("old", rank_columns)),
        incoming.withField("inserted_batch", inserted_batch).withField(
            "times_replaced", times_replaced
        ),
    )


def merge_policy_changes(
    spark: SparkSession,
    source: Source,
    out_base: str | None = None,
    batch_length: str = "quarter",
    marts: Database | None = None,
) -> DataFrame:
    """Merge pending extracts into the current-policy table batch by batch, and return its rows.

    A late-arriving stale version never overwrites a newer one, so ``batch_length`` affects only
    the audit columns. Each batch's rejected rows go to a separate quarantine folder. If ``marts``
    is given, a view of the table is published there under this job's name.
    """
    base = resolve_output_folder(spark, out_base)
    book = open_book(spark, source)
    table = current_policy_table(spark, base)
    if marts:
        publish_view(table, marts, "merge_policy_changes")

    def quarantine(batch: Batch, batch_df: DataFrame) -> None:
        rejects_path = (
            f"{quarantine_path(base, POLICIES)}/first_drop={batch.first_drop}"
        )
        replace_folder(POLICIES.rejected(batch_df), rejects_path)

    for batch in get_pending_batches(book, POLICIES, table, batch_length):
        with cached(batch.cleansed(book, POLICIES)) as batch_df:
            # Quarantine before the upsert, because a committed batch is never reprocessed.
            key_count = observe_approx_key_count(
                partial(quarantine, batch), batch_df, POLICIES.key
            )
            upsert_policies(table, batch, POLICIES.valid(batch_df), key_count)
    return table.read()


def customer_timeline_table(spark: SparkSession, base: str) -> UpsertTable:
    """Return the table of all customer versions. Rows with ``is_change`` start a validity period.

    Unchanged versions are stored too, because a late-arriving row that sorts immediately before
    one can turn it into a change.
    """
    scd_fields = build_schema(
        **{VALID_FROM: TIMESTAMP, IS_CHANGE: BOOLEAN, "valid_to": TIMESTAMP}
    )
    schema = StructType([*CUSTOMERS.cleansed_schema(spark), *scd_fields])
    return UpsertTable(
        spark, f"{base}/customer_history", schema, ["customer_id", VALID_FROM]
    )


def merge_versions(
    table: UpsertTable,
    batch: int,
    versions_df: DataFrame,
    hot_keys: HotKeys,
    tracked_columns: Sequence[str],
) -> None:
    """Merge a batch of timestamped versions, recomputing validity only for the affected keys."""
    rank_columns = get_ranking_columns(versions_df.columns, table.keys)
    merged_df = (
        table.pair_up(versions_df.select(*table.keys, *rank_columns), sharing=hot_keys)
        .withColumn("best", greatest(fields("old", rank_columns), "offer"))
        .select(*table.keys, "old", "best.*")
    )
    next_change = next_non_null(when(col(IS_CHANGE), col(VALID_FROM)))
    timeline = mark_changes(merged_df, hot_keys, tracked_columns).scan(
        valid_to=next_change
    )
    table.update(batch, timeline.rows(), struct(*table.values))


def merge_customer_history(
    spark: SparkSession,
    source: Source,
    out_base: str | None = None,
    batch_length: str = "quarter",
    marts: Database | None = None,
) -> DataFrame:
    """Incrementally update and return the SCD Type 2 history of customer contact details.

    Late-arriving rows are ordered by update time and may split or correct closed validity periods.
    If ``marts`` is given, a view of the history is published there under this job's name.
    """
    book = open_book(spark, source)
    table = customer_timeline_table(spark, resolve_output_folder(spark, out_base))
    if marts:
        publish_view(table, marts, "merge_customer_history", CONTACT_HISTORY_QUERY)
    hot_keys = book.hot_keys("customer_id", CUSTOMERS)
    for batch in get_pending_batches(book, CUSTOMERS, table, batch_length):
        versions_df = with_valid_from(batch.cleansed(book, CUSTOMERS)).dropna(
            subset="customer_id"
        )
        # Cache for the multi-pass lookup of existing customers, which the initial load skips.
        with cached(versions_df) if table.last_batch() else nullcontext():
            merge_versions(table, batch.number, versions_df, hot_keys, CONTACT_COLUMNS)
    return spark.sql(CONTACT_HISTORY_QUERY, rows=table.read(col(IS_CHANGE)))
