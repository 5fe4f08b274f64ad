from decimal import Decimal

from coverbook.reports.portfolio import (
    earned_premium,
    month_end_book,
    portfolio_cube,
    quarterly_enrollment_report,
    unearned_premium_reserve,
)
from tests.support.compare import values
from tests.support.rows import coverage, customer, day, policy


def test_customer_counts_as_new_only_in_quarter_of_first_policy(spark, raw):
    q2_start_term = ("2017-04-01", "2017-12-31")
    raw_base = raw(
        policies=[
            *[
                policy(1),
                policy(2),
                policy(3, term=q2_start_term),
                policy(4, holder=2, term=q2_start_term),
            ],
            policy(5, holder=2, effective_date=None),
        ],
        customers=[customer(1), customer(2)],
    )
    report_df = quarterly_enrollment_report(spark, raw_base)
    assert values(
        report_df, "quarter_start", "enrollments", "customers", "new_customers"
    ) == [
        (None, 1, 1, 0),
        (day("2017-01-01"), 2, 1, 1),
        (day("2017-04-01"), 2, 2, 1),
    ]


def test_cube_subtotals_count_distinct_customers_and_differ_from_null_groups(
    spark, raw
):
    raw_base = raw(
        policies=[policy(1), policy(2, "LAPSED"), policy(3, coverage_id=404)],
        customers=[customer(1)],
        coverages=[coverage(1)],
    )
    subtotals_df = portfolio_cube(spark, raw_base).where("total_level IN (3, 7)")
    assert values(
        subtotals_df, "total_level", "product_line", "policies", "customers"
    ) == [
        (3, None, 1, 1),
        (3, "TERM LIFE", 2, 1),
        (7, None, 3, 1),
    ]


def test_earned_and_unearned_premium_sum_to_total_premium(spark, raw):
    raw_base = raw(
        policies=[
            policy(1, premium=80.0, term=("2017-01-22", "2017-03-02")),
            policy(2, premium=7.0, term=("2017-06-01", "2017-06-30")),
            policy(3, term=("2017-01-01", "9999-12-31")),
        ],
        customers=[customer(1)],
    )
    earned_df = earned_premium(spark, raw_base, day("2017-01-01"), day("2017-02-01"))
    assert values(earned_df, "exposure_days", "earned_premium") == [
        (10, 20.0),
        (28, 56.0),
    ]
    assert values(unearned_premium_reserve(spark, raw_base, day("2017-02-28"))) == [
        (None, 2, Decimal("87.00"), Decimal("11.00"))
    ]


def test_month_end_book_assigns_midnight_change_to_new_month(spark, raw):
    raw_base = raw(
        policies=[
            policy(1, written="2016-05-01"),
            policy(1, "LAPSED", written="2017-02-01 00:00:00"),
            policy(2, written="2017-01-31 23:59:59"),
            policy(2, "LAPSED", written="2017-03-15"),
        ]
    )
    assert values(
        month_end_book(spark, raw_base, day("2017-01-01"), day("2017-04-01"))
    ) == [
        (day("2017-01-31"), "ACTIVE", 2, 1, 200),
        (day("2017-02-28"), "ACTIVE", 1, 1, 100),
        (day("2017-02-28"), "LAPSED", 1, 1, 100),
        (day("2017-03-31"), "LAPSED", 2, 1, 200),
        (day("2017-04-30"), "LAPSED", 2, 1, 200),
    ]
