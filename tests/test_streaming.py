import logging
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from coverbook.crosscheck import statement
from coverbook.frames import diff_rows
from coverbook.operators.views import restore_views
from coverbook.sources.catalog import Database
from coverbook.streaming.billing import DailyCollections, OpenInstallments
from coverbook.streaming.policies import (
    CurrentPolicies,
    PolicyValidation,
    StatusSummary,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_column, values
from tests.support.rows import (
    add_file,
    add_file_missing_column,
    customer,
    day,
    payment,
    policy,
    schedule,
)
from tests.support.work import measure_execution

REFERENCE_QUERIES = {
    PolicyValidation: "policies_with_errors",
    CurrentPolicies: "current_policies",
    StatusSummary: "live_status_summary",
    DailyCollections: "collections_by_day",
    OpenInstallments: "open_installments",
}


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory):
    """Split each edge-case table across three files and return the base path."""
    raw_base = tmp_path_factory.mktemp("arrivals")
    for entity, rows in generate_edge_case_tables().items():
        for part in range(3):
            add_file(raw_base, f"{entity}_raw", rows[part::3])
    return str(raw_base)


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_stream_matches_batch_result_after_micro_batch_replay(
    spark, arrivals, out, job
):
    class FailingJob(job):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped before the batch was committed")

    with pytest.raises(StreamingQueryException, match="stopped before"):
        FailingJob(spark, arrivals, out, files_per_batch=1).drain()
    result_df = job(spark, arrivals, out, files_per_batch=1).drain()
    assert_matches_sql(result_df, arrivals, statement(REFERENCE_QUERIES[job]))


def test_rejects_output_folder_owned_by_another_job(spark, empty, out):
    OpenInstallments(spark, empty, out)
    with pytest.raises(
        ValueError, match="job open-installments, not daily-collections"
    ):
        DailyCollections(spark, empty, out)


def test_open_installments_report_day_only_moves_forward(spark, raw, out):
    def get_open_installments(report_day):
        job = OpenInstallments(spark, raw_base, out, report_day=day(report_day))
        return values(job.drain(), "schedule_id", "outstanding")

    raw_base = raw(
        schedules=[schedule(1), schedule(2), schedule(3, due="2017-04-01")],
        payments=[
            payment(1, "2017-03-20"),
            payment(2, "2017-03-25", 30.0, schedule_id=2),
        ],
    )
    assert get_open_installments("2017-03-10") == [(1, 100), (2, 100)]
    assert get_open_installments("2017-04-02") == [(2, 70), (3, 100)]
    add_file(raw_base, "payments_raw", [payment(3, "2017-04-02", 5.0, schedule_id=3)])
    assert get_open_installments("2017-04-02") == [(2, 70), (3, 95)]
    with pytest.raises(ValueError, match="can't go back to 2017-03-10"):
        get_open_installments("2017-03-10")


def test_file_with_missing_column_fails_stream(spark, raw, out):
    raw_base = raw(policies=[policy(1)])
    add_file_missing_column(
        raw_base, "policies_raw", policy(2), "premium_amount", "short.parquet"
    )
    job = CurrentPolicies(spark, raw_base, out)
    with pytest.raises(
        StreamingQueryException, match="short.parquet: column premium_amount"
    ):
        job.drain()
    assert job.result().isEmpty()


def test_view_is_updated_after_each_batch_and_can_be_restored(spark, arrivals, out):
    marts, view_matches = Database(spark, out), []
    view_name = f"{marts.name}.stream_current_policies"

    class ViewCheckingJob(CurrentPolicies):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            view_matches.append(
                diff_rows(spark.table(view_name), self.result()).isEmpty()
            )

    job = ViewCheckingJob(spark, arrivals, out, files_per_batch=2).published_in(marts)
    assert spark.table(view_name).isEmpty()
    result_df = job.drain()
    assert view_matches == [True, True]
    spark.sql(f"DROP VIEW {view_name}")
    assert restore_views(Database(spark, out)) == ["stream_current_policies"]
    assert spark.newSession().table(view_name).count() == result_df.count()


def test_each_batch_logs_row_counts(spark, raw, out, caplog):
    with caplog.at_level(logging.INFO, "coverbook"):
        PolicyValidation(
            spark, raw(policies=[policy(1), policy(1), policy(None)]), out
        ).drain()
    assert "batch=0: 2 valid rows, 1 invalid rows" in caplog.text


def test_status_change_updates_policy_and_customer_counts(spark, raw, out):
    def get_summary():
        result_df = StatusSummary(spark, raw_base, out).drain()
        return values(
            result_df, "policy_status", "total_policies", "distinct_customer_count"
        )

    raw_base = raw(
        policies=[policy(1, "PENDING"), policy(2), policy(3)], customers=[customer(1)]
    )
    assert get_summary() == [("ACTIVE", 2, 1), ("PENDING", 1, 1)]
    changes = [
        policy(1, written="2017-02-01"),
        policy(2, holder=404, written="2017-02-01"),
        policy(3, "LAPSED", written="2017-02-01"),
        policy(3, None, written="2017-03-01"),
    ]
    add_file(raw_base, "policies_raw", changes)
    assert get_summary() == [("ACTIVE", 1, 1), ("LAPSED", 1, 1)]
    assert collect_column(
        spark.read.parquet(f"{out}/policies_quarantined"), "policy_id"
    ) == [3]


def test_reversal_retracts_payment_from_original_payment_date(spark, raw, out):
    raw_base = raw(payments=[payment(1, "2017-03-01"), payment(2, "2017-03-02", 40.0)])
    assert DailyCollections(spark, raw_base, out).drain().count() == 2
    add_file(
        raw_base, "payments_raw", [payment(1, status="REVERSED", written="2017-08-01")]
    )
    assert values(DailyCollections(spark, raw_base, out).drain()) == [
        (day("2017-03-02"), "CARD", 1, Decimal("40.00"))
    ]


def test_installment_closes_and_reopens_as_rows_arrive(spark, raw, out):
    raw_base = raw()

    def ingest_and_get_balances(table, row):
        add_file(raw_base, table, [row])
        return collect_column(
            OpenInstallments(spark, raw_base, out).drain(), "outstanding"
        )

    later_update = {"written": "2017-08-01"}
    assert ingest_and_get_balances("payments_raw", payment(1, amount=60.0)) == []
    assert ingest_and_get_balances("schedules_raw", schedule(1)) == [40]
    assert ingest_and_get_balances(
        "payments_raw", payment(1, status="REVERSED", **later_update)
    ) == [100]
    assert (
        ingest_and_get_balances(
            "schedules_raw", schedule(1, amount=0.0, **later_update)
        )
        == []
    )


def test_installment_batch_is_not_rescanned_for_row_count(spark, raw, out, as_if_large):
    rows_read = []

    class InstrumentedJob(OpenInstallments):
        def apply(self, batch_df, batch_id):
            metrics = measure_execution(
                spark, lambda: OpenInstallments.apply(self, batch_df, batch_id)
            )
            rows_read.append(metrics.rows_read)

    raw_base = raw(schedules=[schedule(1)])
    OpenInstallments(spark, raw_base, out).drain()
    add_file(
        raw_base, "payments_raw", [payment(key, amount=0.03) for key in range(1_000)]
    )
    assert values(
        InstrumentedJob(spark, raw_base, out).drain(), "schedule_id", "outstanding"
    ) == [(1, 70)]
    # One scan of the input file, plus two of the changed payments (for the filter and the upsert).
    assert 0 < sum(rows_read) < 3 * 1_000 + 50


def test_open_installments_handles_empty_batches_null_ids_and_duplicates(
    spark, raw, out, as_if_large
):
    def ingest_and_get_balances(schedules, payments):
        add_file(raw_base, "schedules_raw", schedules)
        add_file(raw_base, "payments_raw", payments)
        return values(
            OpenInstallments(spark, raw_base, out).drain(), "schedule_id", "outstanding"
        )

    raw_base = raw()
    partial_payment = payment(1, amount=30.0)
    assert ingest_and_get_balances([schedule(1), schedule(1)], [partial_payment]) == [
        (1, 70)
    ]
    assert ingest_and_get_balances([], []) == [(1, 70)]
    edge_cases = [
        partial_payment,
        partial_payment,
        payment(None),
        payment(2, schedule_id=None),
    ]
    assert ingest_and_get_balances([schedule(None)], edge_cases) == [(1, 70)]
    assert collect_column(
        spark.read.parquet(f"{out}/schedules_quarantined"), "schedule_id"
    ) == [None]
    assert collect_column(
        spark.read.parquet(f"{out}/payments_quarantined"), "payment_id"
    ) == [None]
