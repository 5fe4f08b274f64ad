from datetime import datetime

import pytest

from coverbook.plans.book import Book
from coverbook.warehouse.merges import merge_customer_history, merge_policy_changes
from tests.support.compare import collect_column, get_file_mtimes, values
from tests.support.rows import add_file, customer, day, policy
from tests.support.work import measure_execution


def noon(month):
    return datetime(2017, month, 1, 12)


def test_incremental_merge_matches_full_deduplication(spark, awkward):
    merged_df = merge_policy_changes(spark, awkward, batch_length="year")
    expected_df = Book(spark, awkward).policies
    assert values(merged_df, *expected_df.columns) == values(expected_df)


def test_merge_resumes_after_last_applied_extract(spark, raw, out):
    raw_base = raw(
        policies=[policy(1, written="2017-02-01"), policy(2), policy(7, premium=-1.0)]
    )
    merge_policy_changes(spark, raw_base, out)
    mtimes_before = get_file_mtimes(out)
    merge_policy_changes(spark, raw_base, out)
    assert get_file_mtimes(out) == mtimes_before

    changes = [
        policy(1, "PENDING", written="2017-01-15", dropped="2017-04-02"),
        policy(2, "LAPSED", written="2017-04-02"),
        policy(3, written="2017-04-03"),
        policy(8, premium=-1.0, written="2017-04-03"),
    ]
    add_file(raw_base, "policies_raw", changes)
    merged_df = merge_policy_changes(spark, raw_base, out)
    assert values(
        merged_df, "policy_id", "policy_status", "inserted_batch", "times_replaced"
    ) == [
        (1, "ACTIVE", day("2017-01-01"), 0),
        (2, "LAPSED", day("2017-01-01"), 1),
        (3, "ACTIVE", day("2017-04-01"), 0),
    ]
    assert collect_column(
        spark.read.parquet(f"{out}/policies_quarantined"), "policy_id"
    ) == [7, 8]


def test_late_arrival_splits_validity_period_and_restores_collapsed_version(
    spark, raw, out
):
    def merge_and_get_periods():
        return values(
            merge_customer_history(spark, raw_base, out),
            "valid_from",
            "valid_to",
            "city",
        )

    raw_base = raw(
        customers=[customer(1, written="2017-01-01"), customer(1, written="2017-03-01")]
    )
    assert merge_and_get_periods() == [(noon(1), None, "Eastfield")]
    late_row = customer(1, city="Westholm", written="2017-02-01", dropped="2017-05-01")
    add_file(raw_base, "customers_raw", [late_row])
    assert merge_and_get_periods() == [
        (noon(1), noon(2), "Eastfield"),
        (noon(2), noon(3), "Westholm"),
        (noon(3), None, "Eastfield"),
    ]


def test_customer_batch_is_scanned_once_in_merge_step(spark, raw, out, as_if_large):
    merge_customer_history(spark, raw(customers=[customer(1), customer(-1)]), out)
    changes = [
        customer(key, city=None, written="2017-05-01") for key in (None, 1, *range(997))
    ]
    raw_base = raw(
        customers=[*changes, customer(1, written="2017-05-02", update_timestamp=None)]
    )
    metrics = measure_execution(
        spark, lambda: merge_customer_history(spark, raw_base, out)
    )
    history_df = merge_customer_history(spark, raw_base, out).where(
        "customer_id IN (-1, 1)"
    )
    assert values(history_df, "customer_id", "valid_from", "valid_to", "city") == [
        (-1, noon(1), None, "Eastfield"),
        (1, noon(1), noon(5), "Eastfield"),
        (1, noon(5), None, None),
    ]
    # One scan each for hot key detection, batch listing and the merge, plus two existing rows.
    assert metrics.rows_read < 3 * 1_000 + 20


def test_rejects_unknown_batch_length(spark, empty):
    with pytest.raises(ValueError, match="batch length"):
        merge_policy_changes(spark, empty, batch_length="fortnight")
