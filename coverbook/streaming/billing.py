"""Streaming jobs for payments and premium schedules."""

from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coverbook.frames import diff_rows, fields, create_empty_df, union_all
from coverbook.functions.money import as_total, total
from coverbook.functions.times import utc_day
from coverbook.operators.bloom import observe_approx_key_count
from coverbook.operators.latest import get_ranking_columns
from coverbook.operators.upserts import SIGN, UpsertTable
from coverbook.periods import REPORT_DAY
from coverbook.plans.entities import PAYMENTS, SCHEDULES, Entity
from coverbook.plans.settlement import is_billed, is_received, with_outstanding
from coverbook.schemas import AMOUNT, BIGINT, DATE, STRING, TOTAL, build_schema
from coverbook.streaming.base import TableJob


class DailyCollections(TableJob):
    """Maintains the premium collected per day and payment method.

    A reversal is deducted from the total for the original payment date.
    """

    name = "daily-collections"

    TOTALS = build_schema(
        paid_date=DATE, payment_method=STRING, payments=BIGINT, collected=TOTAL
    )

    @cached_property
    def payments(self) -> UpsertTable:
        return self.current_table(PAYMENTS)

    @cached_property
    def table(self) -> UpsertTable:
        path = f"{self.out_base}/daily_collections"
        return UpsertTable(
            self.spark, path, self.TOTALS, ["paid_date", "payment_method"]
        )

    def source(self) -> DataFrame:
        return self.cleansed_stream(PAYMENTS)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.refine(PAYMENTS, self.payments, batch_df, batch)
        settled = self.payments.changes(batch).where(col("payment_status") == "SETTLED")
        deltas = settled.select(
            utc_day(col("paid_at")).alias("paid_date"),
            "payment_method",
            col(SIGN).alias("payments"),
            (col("amount") * col(SIGN)).alias("collected"),
        )
        self.table.add_to_totals(batch, deltas, count="payments")


class _Step(NamedTuple):
    """A micro-batch ID and a report day, which together form an upsert table's batch number."""

    batch: int
    day: date

    @classmethod
    def last_of(cls, table: UpsertTable) -> "_Step | None":
        if table.last_batch() is None:
            return None
        batch, day = divmod(table.last_batch(), 10**8)
        return cls(batch, date.fromisoformat(f"{day:08d}"))

    @property
    def number(self) -> int:
        return int(f"{self.batch}{self.day.isoformat().replace('-', '')}")


class OpenInstallments(TableJob):
    """Matches the schedule and payment streams to maintain a table of unpaid installments.

    Schedules and payments can arrive in either order. A reversal reopens an installment, and an
    amount due of 0 closes it. When restarted with a later report day, the job advances the table
    to that day without reprocessing old files.
    """

    name = "open-installments"

    OPEN = build_schema(
        schedule_id=BIGINT,
        policy_id=BIGINT,
        due_date=DATE,
        amount_due=AMOUNT,
        amount_paid=TOTAL,
        outstanding=AMOUNT,
    )

    def __init__(
        self,
        spark: SparkSession,
        raw_base: str,
        out_base: str,
        files_per_batch: int | None = None,
        report_day: date = REPORT_DAY,
    ):
        super().__init__(spark, raw_base, out_base, files_per_batch)
        self.report_day = report_day
        self.payments = self.current_table(PAYMENTS)
        account_schema = StructType(
            [*SCHEDULES.cleansed_schema(spark), *build_schema(amount_paid=TOTAL)]
        )
        self.accounts = UpsertTable(
            spark, f"{out_base}/installments", account_schema, ["schedule_id"]
        )
        self.table = UpsertTable(
            spark, f"{out_base}/open_installments", self.OPEN, ["schedule_id"]
        )
        if (last_step := _Step.last_of(self.accounts)) and last_step.day > report_day:
            raise ValueError(
                f"{out_base} is at {last_step.day} and can't go back to {report_day}"
            )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        self._move_day_on()
        return super().start(trigger_interval)

    def source(self) -> DataFrame:
        """Union both streams so that a single checkpoint determines the files in each batch."""
        return union_all(
            self.cleansed_stream(entity).select(struct("*").alias(entity.name))
            for entity in (SCHEDULES, PAYMENTS)
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        def select_entity(entity: Entity, df: DataFrame) -> DataFrame:
            return df.where(col(entity.name).isNotNull()).select(f"{entity.name}.*")

        def quarantine_schedules(df: DataFrame) -> None:
            self.quarantine(SCHEDULES, select_entity(SCHEDULES, df), batch)

        # Only this pass reads the files. It caches both streams and estimates their key count.
        schedule_id = coalesce("schedules.schedule_id", "payments.schedule_id")
        key_count = observe_approx_key_count(
            quarantine_schedules, batch_df, schedule_id
        )
        self.refine(PAYMENTS, self.payments, select_entity(PAYMENTS, batch_df), batch)
        last_step = _Step.last_of(self.accounts)
        step = _Step(batch, last_step.day if last_step else self.report_day)
        receipts = self.payments.changes(batch).where(is_received(step.day))
        self._update_accounts(
            step,
            SCHEDULES.valid(select_entity(SCHEDULES, batch_df)),
            receipts,
            key_count,
        )
        self._move_day_on()

    def _move_day_on(self) -> None:
        """Sync open installments with the accounts, then advance both to the report day.

        The day only advances between batches, never while a batch is partially applied.
        """
        self._update_list()
        last_step = _Step.last_of(self.accounts)
        if (
            last_step
            and last_step.day < self.report_day
            and last_step.batch == self.payments.last_batch()
        ):
            new_receipts = self.payments.read(
                is_received(self.report_day) & ~is_received(last_step.day)
            )
            empty_schedules = create_empty_df(
                self.spark, SCHEDULES.cleansed_schema(self.spark)
            )
            step = _Step(last_step.batch, self.report_day)
            self._update_accounts(
                step, empty_schedules, new_receipts.withColumn(SIGN, lit(1))
            )
            self._update_list()

    def _update_list(self) -> None:
        step = _Step.last_of(self.accounts)
        synced_step = _Step.last_of(self.table)
        if step == synced_step:
            return
        is_open = is_billed(step.day) & (
            col("amount_due") > as_total(col("amount_paid"))
        )
        if synced_step and synced_step.day != step.day:
            open_installments = with_outstanding(self.accounts.read(is_open)).select(
                *self.OPEN.names
            )
            self.table.commit(
                step.number, diff_rows(open_installments, self.table.read(), SIGN)
            )
        else:
            # Open installments are a filter of the accounts, so apply that filter to the changes.
            changes = self.accounts.changes(step.number).where(is_open)
            self.table.commit(step.number, with_outstanding(changes))

    def _update_accounts(
        self,
        step: _Step,
        schedules: DataFrame,
        receipts: DataFrame,
        key_count: int | None = None,
    ) -> None:
        """Upsert each installment's latest schedule version, if any, and its total amount paid."""
        ranking_cols = get_ranking_columns(schedules.columns, self.accounts.keys)
        updates = [
            schedules.select("schedule_id", struct(*ranking_cols).alias("version")),
            receipts.select("schedule_id", (col("amount") * col(SIGN)).alias("paid")),
        ]

        def aggregate_updates(row: Column) -> Column:
            return struct(
                F.max(row["version"]).alias("best"), total(row["paid"]).alias("paid")
            )

        latest_version = greatest(fields("old", ranking_cols), "offer.best")
        amount_paid = as_total(col("old.amount_paid")) + col("offer.paid")
        pairs = self.accounts.pair_up(
            union_all(updates), aggregate_updates, key_count=key_count
        )
        self.accounts.update(
            step.number, pairs, latest_version.withField("amount_paid", amount_paid)
        )
