"""Streaming jobs for policy changes."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, when

from coverbook.frames import create_empty_df
from coverbook.functions.money import mean_amount, to_cents
from coverbook.operators.bloom import prefilter_by_keys
from coverbook.operators.rules import ERRORS_COL, add_errors_field
from coverbook.operators.upserts import SIGN, UpsertTable
from coverbook.plans.entities import CUSTOMERS, POLICIES
from coverbook.plans.star import get_distinct_customer_ids
from coverbook.schemas import BIGINT, STRING, TOTAL, build_schema
from coverbook.sources.files import Location
from coverbook.sources.folders import read_or_create_table
from coverbook.sources.raw import read_raw
from coverbook.stages.validate import quarantine_path, write_valid_and_rejected
from coverbook.streaming.base import StreamingJob, TableJob


class PolicyValidation(StreamingJob):
    """Cleanses and validates incoming policy rows, writing to the valid and quarantine folders.

    Each batch adds a subfolder to both and logs the number of rows written to each.
    """

    name = "policy-validation"

    def source(self) -> DataFrame:
        return self.cleansed_stream(POLICIES)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        valid_path, rejected_path = (
            f"{folder}/batch={batch}" for folder in self._folders()
        )
        write_valid_and_rejected(
            POLICIES.valid(batch_df),
            POLICIES.rejected(batch_df),
            valid_path,
            rejected_path,
        )

    def result(self) -> DataFrame:
        """Return all valid and quarantined rows. Valid rows have an empty errors array."""
        schema = add_errors_field(POLICIES.cleansed_schema(self.spark))
        folders = [
            path for path in self._folders() if Location(self.spark, path).exists()
        ]
        if not folders:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
        return df.withColumn(ERRORS_COL, coalesce(ERRORS_COL, array()))

    def _folders(self) -> tuple[str, str]:
        return f"{self.out_base}/{POLICIES.name}", quarantine_path(
            self.out_base, POLICIES
        )


class CurrentPolicies(TableJob):
    """Maintains the latest valid row for each policy, ignoring late-arriving older versions."""

    name = "current-policies"

    @cached_property
    def policies(self) -> UpsertTable:
        return self.current_table(POLICIES)

    def source(self) -> DataFrame:
        return self.cleansed_stream(POLICIES)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.refine(POLICIES, self.policies, batch_df, batch)

    @property
    def table(self) -> UpsertTable:
        return self.policies


class StatusSummary(CurrentPolicies):
    """Updates the status summary incrementally, moving changed policies between status groups.

    A policy is counted only if its customer is in the raw customers table under
    ``customers_base``, which defaults to ``raw_base``. Customer IDs are snapshotted when the job
    is first created, and that snapshot is reused on later runs.
    """

    name = "status-summary"

    MEASURES = {"policies": BIGINT, "priced": BIGINT, "premium": TOTAL}
    HOLDINGS = build_schema(policy_status=STRING, customer_id=BIGINT, **MEASURES)
    TOTALS = build_schema(policy_status=STRING, **MEASURES, customers=BIGINT)

    def __init__(
        self,
        spark: SparkSession,
        raw_base: str,
        out_base: str,
        files_per_batch: int | None = None,
        customers_base: str | None = None,
    ):
        super().__init__(spark, raw_base, out_base, files_per_batch)

        def read_customer_ids() -> DataFrame:
            return get_distinct_customer_ids(
                read_raw(spark, customers_base or raw_base, CUSTOMERS.raw_table)
            )

        self.known_customers = read_or_create_table(
            spark, out_base, "known_customers", read_customer_ids
        )
        self.holdings = UpsertTable(
            spark,
            f"{out_base}/holdings",
            self.HOLDINGS,
            ["policy_status", "customer_id"],
        )
        self.totals = UpsertTable(
            spark, f"{out_base}/totals", self.TOTALS, ["policy_status"]
        )

    @cached_property
    def table(self) -> UpsertTable:
        schema = self._presented(create_empty_df(self.spark, self.TOTALS)).schema
        return UpsertTable(
            self.spark, f"{self.out_base}/summary", schema, ["policy_status"]
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        super().apply(batch_df, batch)
        self.holdings.add_to_totals(
            batch, self._policy_movements(batch), count="policies"
        )
        self.totals.add_to_totals(
            batch, self._holder_movements(batch), count="policies"
        )
        self.table.commit(batch, self._presented(self.totals.changes(batch), SIGN))

    @staticmethod
    def _presented(totals: DataFrame, *extra_cols: str) -> DataFrame:
        priced_count = col("priced")
        premium = col("premium")
        return totals.select(
            *extra_cols,
            "policy_status",
            col("policies").alias("total_policies"),
            when(priced_count > 0, premium).alias("total_premium_value"),
            mean_amount(premium, priced_count).alias("average_premium"),
            col("customers").alias("distinct_customer_count"),
        )

    def _policy_movements(self, batch: int) -> DataFrame:
        """Convert a batch's policy changes to signed deltas keyed by status and customer."""
        sign = col(SIGN)
        premium = to_cents(col("premium_amount"))
        return self.policies.changes(batch).select(
            *self.holdings.keys,
            sign.alias("policies"),
            when(premium.isNotNull(), sign).alias("priced"),
            (premium * sign).alias("premium"),
        )

    def _holder_movements(self, batch: int) -> DataFrame:
        """Convert a batch's ``holdings`` changes to signed deltas for the per-status totals.

        ``holdings`` has one row per customer and status with at least one policy, so counting its
        rows gives the distinct customer count for each status.
        """
        sign = col(SIGN)
        changes = self.holdings.changes(batch)
        customer_ids = prefilter_by_keys(self.known_customers, changes, ["customer_id"])
        changes = changes.join(customer_ids, "customer_id", "semi")
        signed_measures = [(col(name) * sign).alias(name) for name in self.MEASURES]
        return changes.select(
            "policy_status", *signed_measures, sign.alias("customers")
        )
