from coverbook.reports.billing import (
    allocate_payments,
    arrears_aging,
    installment_settlement,
    monthly_collections,
    payments_with_policy_state,
    policy_ledger,
)
from tests.support.compare import values
from tests.support.rows import customer, day, payment, policy, schedule


def test_installment_is_settled_when_cumulative_payments_reach_amount_due(spark, raw):
    base_path = raw(
        schedules=[
            schedule(1),
            schedule(2),
            schedule(3, amount=0.0),
            schedule(4, "2017-04-01"),
        ],
        payments=[
            payment(1, "2017-02-20", 60.0),
            payment(2, "2017-03-02", 40.0, "FAILED"),
            payment(3, "2017-03-06", 40.0),
            payment(4, "2017-03-09", 5.0),
            payment(5, "2017-03-31 23:59:59", 30.0, schedule_id=2),
            payment(6, "2017-04-01 00:00:00", 70.0, schedule_id=2),
        ],
    )
    settlement_df = installment_settlement(spark, base_path, day("2017-03-31"))
    assert values(settlement_df.drop("policy_id", "due_date", "amount_due")) == [
        (1, 105, 0, day("2017-03-06"), 5),
        (2, 30, 70, None, 30),
    ]


def test_aging_bucket_bounds_are_inclusive(spark, raw):
    # These are 0, 30, 31, 90 and 91 days before the report date.
    due_dates = ["2018-01-02", "2017-12-03", "2017-12-02", "2017-10-04", "2017-10-03"]
    base_path = raw(
        policies=[policy(1)],
        customers=[customer(1)],
        schedules=[*map(schedule, range(5), due_dates), schedule(9, policy_id=404)],
    )
    assert values(arrears_aging(spark, base_path)) == [
        (None, "91+", 1, 1, 100),
        ("ACTIVE", "0-30", 2, 1, 200),
        ("ACTIVE", "31-60", 1, 1, 100),
        ("ACTIVE", "61-90", 1, 1, 100),
        ("ACTIVE", "91+", 1, 1, 100),
    ]


def test_ledger_posts_amounts_due_before_same_day_payments(spark, raw):
    base_path = raw(
        schedules=[schedule(8), schedule(9, "2017-04-01")],
        payments=[payment(1, amount=130.0)],
    )
    assert values(
        policy_ledger(spark, base_path), "entry_date", "entry_type", "balance"
    ) == [
        (day("2017-03-01"), "DUE", 100),
        (day("2017-03-01"), "PAYMENT", -30),
        (day("2017-04-01"), "DUE", 70),
    ]


def test_payments_are_allocated_to_oldest_installment_regardless_of_schedule_id(
    spark, raw
):
    base_path = raw(
        schedules=[schedule(8, "2017-04-01"), schedule(9, "2017-03-01")],
        payments=[
            payment(1, amount=130.0, schedule_id=8),
            payment(2, schedule_id=None),
        ],
    )
    assert values(allocate_payments(spark, base_path).drop("policy_id")) == [
        (1, 8, 30),
        (1, 9, 100),
        (2, None, 30),
        (2, 8, 70),
    ]


def test_payment_at_change_timestamp_gets_new_policy_state(spark, raw):
    timestamps = ["2016-12-31 12:00:00", "2017-03-01 11:59:59", "2017-03-01 12:00:00"]
    base_path = raw(
        policies=[policy(1), policy(1, "LAPSED", written="2017-03-01 12:00:00")],
        payments=list(map(payment, range(3), timestamps)),
    )
    payments_df = payments_with_policy_state(spark, base_path)
    assert values(payments_df, "payment_id", "version_no", "policy_status") == [
        (0, None, None),
        (1, 1, "ACTIVE"),
        (2, 2, "LAPSED"),
    ]


def test_reversal_reduces_payment_month_total_and_ytd_resets_each_year(spark, raw):
    rows = [
        payment(1, "2016-12-05", 10.0),
        payment(2, "2017-01-05", 20.0),
        payment(3, "2017-02-05", 40.0),
        payment(4, "2017-02-06", 80.0),
        payment(4, "2017-02-06", 80.0, "REVERSED", written="2017-06-01"),
    ]
    monthly_df = monthly_collections(spark, raw(payments=rows))
    assert values(
        monthly_df, "month_start", "reversed", "collected", "collected_ytd"
    ) == [
        (day("2016-12-01"), 0, 10, 10),
        (day("2017-01-01"), 0, 20, 20),
        (day("2017-02-01"), 1, 40, 60),
    ]
