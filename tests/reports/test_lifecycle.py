import pytest

from coverbook.reports.lifecycle import (
    in_force_movements,
    lapse_survival,
    status_transitions,
)
from coverbook.reports.portfolio import month_end_book
from coverbook.reports.renewals import renewal_chains, renewal_retention, renewals_due
from tests.support.compare import values
from tests.support.rows import customer, day, policy, renewal, schedule


@pytest.fixture
def eventful_life(raw):
    return raw(
        policies=[
            policy(1, "PENDING", written="2017-01-01"),
            policy(1, written="2017-01-03"),
            policy(1, premium=120.0, written="2017-01-04"),
            policy(1, "LAPSED", premium=120.0, written="2017-01-13"),
            policy(1, premium=90.0, written="2017-01-14 00:00:00"),
        ]
    )


def test_status_duration_is_not_reset_by_non_status_changes(spark, eventful_life):
    transitions_df = status_transitions(spark, eventful_life)
    assert values(transitions_df, "from_status", "to_status", "mean_days") == [
        (None, "PENDING", None),
        ("ACTIVE", "LAPSED", 10.0),
        ("LAPSED", "ACTIVE", 0.5),
        ("PENDING", "ACTIVE", 2.0),
    ]


def test_in_force_movements_are_signed(spark, eventful_life):
    assert values(
        in_force_movements(spark, eventful_life), "movement", "policies", "premium"
    ) == [
        ("ACTIVATION", 1, 100),
        ("LAPSE", -1, -120),
        ("PREMIUM_CHANGE", 0, 20),
        ("REINSTATEMENT", 1, 90),
    ]


def test_cumulative_movements_reconcile_with_month_end_snapshots(spark, awkward):
    movements = in_force_movements(spark, awkward).collect()
    snapshots = (
        month_end_book(spark, awkward).where("policy_status = 'ACTIVE'").collect()
    )
    assert snapshots
    for snapshot in snapshots:
        movements_to_date = [
            row for row in movements if row.month_start <= snapshot.month_end
        ]
        assert sum(row.policies for row in movements_to_date) == snapshot.policies
        assert sum(row.premium for row in movements_to_date) == snapshot.total_premium


def test_censored_policy_leaves_risk_set_without_lowering_survival(spark, raw):
    raw_base = raw(
        policies=[
            *map(policy, (1, 2, 3, 4)),
            policy(1, "LAPSED", written="2017-01-31 11:59:59"),
            policy(1, written="2017-02-10"),
            policy(2, "CANCELLED", written="2017-01-31 12:00:00"),
            policy(3, "LAPSED", written="2017-03-10"),
            policy(5, "LAPSED"),
        ]
    )
    assert values(lapse_survival(spark, raw_base)) == [
        (2017, 0, 4, 1, 0, 0.75),
        (2017, 1, 3, 0, 1, 0.75),
        (2017, 2, 2, 1, 0, 0.375),
        (2017, 12, 1, 0, 1, 0.375),
    ]


def test_retention_counts_renewed_policy_once_and_ignores_self_renewals(spark, raw):
    raw_base = raw(
        policies=[policy(1, "EXPIRED"), policy(2, "EXPIRED", premium=30.0)],
        customers=[customer(1)],
        endorsements=[
            renewal(1, 8, continues=1),
            renewal(2, 9, continues=1),
            renewal(3, 2, 2),
        ],
    )
    assert values(renewal_retention(spark, raw_base)) == [
        (day("2017-12-01"), None, 2, 1, 0.5, 30)
    ]


def test_renewals_due_returns_unrenewed_policies_expiring_within_window(spark, raw):
    end_dates = ["2018-01-01", "2018-01-02", "2018-03-03", "2018-03-04", "2018-02-01"]
    raw_base = raw(
        policies=[
            policy(key, term=("2017-01-01", end)) for key, end in enumerate(end_dates)
        ],
        customers=[customer(1)],
        schedules=[schedule(1), schedule(2)],
        endorsements=[renewal(1, 9, continues=4)],
    )
    assert values(
        renewals_due(spark, raw_base), "policy_id", "days_left", "outstanding"
    ) == [
        (1, 0, 200),
        (2, 60, 0),
    ]


def test_renewal_chains_traverse_unknown_policies_and_detect_cycles(spark, raw):
    edges = [(3, 2), (2, 1), (3, 7), (4, 5), (5, 6), (6, 5)]
    raw_base = raw(
        policies=list(map(policy, (1, 3, 4))),
        endorsements=[
            renewal(endorsement_id, *edge) for endorsement_id, edge in enumerate(edges)
        ],
    )
    assert values(renewal_chains(spark, raw_base)) == [
        (1, 1, 0, False),
        (3, 1, 2, False),
        (4, None, None, True),
    ]
