import math
from decimal import Decimal

from coverbook.quality.arrivals import drop_volume_check, late_arrivals
from coverbook.quality.effects import cleansing_impact, quarantine_repair_times
from coverbook.quality.losses import orphan_policies, reconcile_raw_to_fact
from coverbook.quality.profiles import approx_heavy_keys, profile_raw_tables
from coverbook.quality.versions import conflicting_versions, stale_policies
from tests.support.compare import values
from tests.support.rows import add_file, customer, day, payment, policy


def test_reconciliation_assigns_one_outcome_per_raw_row(spark, raw):
    raw_base = raw(
        policies=[
            policy(1, premium=10.0),
            policy(1, premium=10.0),
            policy(1, premium=-3.0, written="2017-02-01"),
            policy(2, premium=1e11),
            policy(3, holder=None, premium=5.005),
            policy(4, holder=404, premium=1.0),
        ],
        customers=[customer(1), customer(None)],
    )
    assert values(reconcile_raw_to_fact(spark, raw_base)) == [
        ("LOADED", 2, Decimal("10.00"), 1),
        ("NO_CUSTOMER", 2, Decimal("6.01"), 0),
        ("QUARANTINED", 1, Decimal("-3.00"), 0),
        ("SUPERSEDED", 1, Decimal("10.00"), 0),
    ]
    assert values(orphan_policies(spark, raw_base), "policy_id", "reason") == [
        (3, "NULL_CUSTOMER"),
        (4, "UNKNOWN_CUSTOMER"),
    ]


def test_redelivered_duplicates_are_not_conflicts(spark, raw):
    raw_base = raw(
        policies=[
            *[policy(1), policy(1, " active", dropped="2017-03-01")],
            *[policy(2), policy(2), policy(2, "LAPSED")],
            *[policy(3), policy(3, premium=1.0), policy(3, written="2017-02-01")],
        ]
    )
    conflicts_df = conflicting_versions(spark, raw_base).drop("update_timestamp")
    assert values(conflicts_df) == [(2, 3, 2, True), (3, 2, 2, False)]


def test_policy_is_stale_only_if_rejected_row_is_strictly_newer(spark, raw):
    raw_base = raw(
        policies=[
            *[policy(1), policy(1, None)],
            *[policy(2), policy(2, None, written="2017-02-01")],
            *[policy(3, None), policy(3, None)],
        ]
    )
    assert values(
        stale_policies(spark, raw_base), "policy_id", "problem", "blocking_rows"
    ) == [
        (2, "STALE", 1),
        (3, "MISSING", 2),
    ]


def test_rejected_row_is_repaired_by_next_extract_with_valid_row(spark, raw):
    raw_base = raw(
        policies=[
            *[
                policy(1, None),
                policy(1, written="2017-01-04"),
                policy(1, written="2017-03-01"),
            ],
            *[
                policy(2, None, premium=-1.0),
                policy(2),
                policy(2, written="2017-01-11"),
            ],
            policy(3, None),
            policy(None),
        ]
    )
    assert values(quarantine_repair_times(spark, raw_base)) == [
        ("NegativePremium", 1, 1, 10.0, 10),
        ("NullPolicyId", 1, 0, None, None),
        ("NullPolicyStatus", 3, 2, 6.5, 10),
    ]


def test_cleansing_impact_counts_each_value_once(spark, raw):
    raw_base = raw(
        policies=[policy(1), policy(2, "active", premium=math.nan, end_date="--")]
    )
    counts = {
        column: rest for _, column, *rest in cleansing_impact(spark, raw_base).collect()
    }
    # Counts, in order: nulled, filled, rewritten, unchanged.
    assert counts["policy_status"] == [0, 0, 1, 1]
    assert counts["premium_amount"] == [0, 1, 0, 1]
    assert counts["end_date"] == [1, 0, 1, 0]
    assert counts["gender"] == [0, 0, 0, 0]


def test_profile_counts_nans_and_signed_zeros_as_one_distinct_value_each(spark, raw):
    amounts = [math.nan, math.nan, 0.0, -0.0, None]
    methods = ["N/A", "", "𝄞𝄞𝄞𝄞", None, None]
    rows = [
        payment(1, amount=amt, payment_method=method)
        for amt, method in zip(amounts, methods)
    ]
    profile_df = profile_raw_tables(spark, raw(payments=rows), ["payments_raw"])
    stats = {column: rest for _, column, *rest in profile_df.collect()}
    # Stats, in order: rows, nulls, distinct values, null placeholder tokens, max length.
    assert stats["amount"] == [5, 1, 2, None, None]
    assert stats["payment_method"] == [5, 2, 3, 2, 4]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, raw):
    key_counts = {-1: 20_000, -2: 300, -3: 149, None: 5_000}
    keys = [key for key, count in key_counts.items() for _ in range(count)] + list(
        range(39_551)
    )
    raw_base = raw()
    for part in range(4):
        add_file(
            raw_base,
            "payments_raw",
            [payment(1, policy_id=key) for key in keys[part::4]],
        )
    hot_keys = values(
        approx_heavy_keys(spark, raw_base), "key_value", "approx_rows", "total_rows"
    )
    assert [key for key, _, _ in hot_keys] == [-2, -1]
    for key, approx_rows, total_rows in hot_keys:
        assert total_rows == 60_000
        assert abs(approx_rows - key_counts[key]) <= 0.0025 * total_rows


def test_change_is_late_when_delay_exceeds_allowed_lag(spark, raw):
    rows = [
        policy(1, dropped="2017-01-03"),
        policy(2, dropped="2017-01-04"),
        policy(3, written="2017-01-06", dropped="2017-01-04"),
        policy(4, update_timestamp="2017-01-01"),
    ]
    assert values(late_arrivals(spark, raw(policies=rows))) == [
        ("policies_raw", day("2017-01-01"), 4, 1, 1, 3, 1.0)
    ]


def test_extract_volume_is_compared_to_trailing_median(spark, raw):
    daily_counts = [50, 4, 8, 13, 0, 2]
    rows = [
        policy(1, written=f"2017-01-0{day_of_month}")
        for day_of_month, count in enumerate(daily_counts, 1)
        for _ in range(count)
    ]
    volume_checks = values(drop_volume_check(spark, raw(policies=rows)))
    assert [row[2:] for row in volume_checks] == [
        (4, None, "OK"),
        (8, 4.0, "OK"),
        (13, 6.0, "HIGH"),
        (0, 8.0, "MISSING"),
        (2, 6.0, "LOW"),
    ]
