import pytest

from coverbook.periods import days_through
from coverbook.plans.book import Book
from coverbook.warehouse.backfill import (
    backfill_days,
    fact_rows_per_day,
    register_day_partitions,
    restate_day,
)
from tests.support.compare import values
from tests.support.rows import customer, day, policy
from tests.support.settings import settings
from tests.support.work import measure_execution

THIRD, FOURTH, FIFTH, SIXTH = days_through(day("2017-01-03"), day("2017-01-06"))


@pytest.fixture
def book(spark, raw):
    raw_base = raw(
        policies=[
            policy(1, "PENDING", written="2017-01-01"),
            policy(1, "ACTIVE", written="2017-01-02"),
            policy(1, "LAPSED", written="2017-01-02 13:00:00", dropped="2017-01-04"),
            policy(2, holder=2, written="2017-01-01"),
        ],
        customers=[customer(1), customer(2, written="2017-01-04")],
    )
    return Book(spark, raw_base)


@pytest.fixture
def hundred_policies(spark, raw):
    policies = [policy(key, holder=key) for key in range(100)]
    return Book(
        spark, raw(policies=policies, customers=[customer(key) for key in range(100)])
    )


@pytest.fixture
def hundred_rows_a_task(monkeypatch):
    monkeypatch.setattr("coverbook.frames.ROWS_PER_TASK", 100)


@pytest.mark.parametrize("size", [400, 1_600])
def test_rows_per_task_stay_bounded_as_policy_count_grows(
    spark, raw, hundred_rows_a_task, size
):
    policies = [policy(key, holder=key) for key in range(size)]
    book = Book(
        spark, raw(policies=policies, customers=[customer(key) for key in range(50)])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spans_df = book.fact_spans([THIRD, FOURTH])
        assert (
            measure_execution(spark, spans_df.collect).most_rows_shuffled_to_a_task
            < 150
        )
    assert values(spans_df, "policy_id", "since", "until") == [
        (key, 0, 1) for key in range(50)
    ]
