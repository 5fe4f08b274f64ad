from datetime import datetime

from coverbook.warehouse.history import fact_snapshot_diff, policy_history
from tests.support.compare import values
from tests.support.rows import customer, policy


def test_history_skips_unchanged_rows_and_orders_late_arrivals_by_event_time(
    spark, raw
):
    raw_base = raw(
        policies=[
            policy(1, "PENDING", written="2017-01-01", dropped="2017-09-01"),
            policy(1, "ACTIVE", written="2017-02-01"),
            policy(1, "active", written="2017-03-01", premium=100.004, coverage_id=2),
            policy(1, "CANCELLED", update_timestamp="04/01/2017"),
            policy(1, "LAPSED", written="2017-05-01"),
        ]
    )
    assert values(
        policy_history(spark, raw_base), "version_no", "policy_status", "valid_to"
    ) == [
        (1, "PENDING", datetime(2017, 2, 1, 12)),
        (2, "ACTIVE", datetime(2017, 5, 1, 12)),
        (3, "LAPSED", None),
    ]


def test_snapshot_diff_reports_added_removed_and_changed_rows(spark, raw):
    later_update = {"written": "2017-10-01"}
    raw_base = raw(
        policies=[
            *[policy(policy_id) for policy_id in (2, 3, 4)],
            policy(1, **later_update),
            policy(2, holder=404, **later_update),
            policy(3, "LAPSED", end_date=None, **later_update),
            policy(4, coverage_details="reworded", **later_update),
        ],
        customers=[customer(1)],
    )
    diff_df = fact_snapshot_diff(spark, raw_base)
    assert values(diff_df, "policy_id", "change_type", "changed_columns") == [
        (1, "ADDED", []),
        (2, "REMOVED", []),
        (3, "CHANGED", ["policy_status", "end_date"]),
    ]
