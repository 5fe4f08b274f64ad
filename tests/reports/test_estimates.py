"""Compare approximate aggregates with exact values on groups too large for sketches to be exact."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from coverbook.reports.estimates import (
    approx_distinct_customers,
    approx_premium_quantiles,
)
from tests.support.compare import values
from tests.support.rows import add_file, coverage, customer, policy, write_raw

CUSTOMER_COUNT = 30_000


@pytest.fixture(scope="module")
def policies():
    rng = random.Random(11)
    return [
        policy(
            key,
            "ACTIVE" if key else "",
            holder=rng.randrange(CUSTOMER_COUNT) if key % 3 else 0,
            premium=round(rng.expovariate(0.01), 2),
            term=(rng.choice(["2016-05-01", "2017-01-31", "2017-02-01"]), "2018-01-01"),
            coverage_id=rng.choice([1, 1, 1, None]),
        )
        for key in range(60_000)
    ]


@pytest.fixture(scope="module")
def base(tmp_path_factory, policies):
    invalid_policy = policy(-1, premium=1e11, effective_date=None)
    raw_base = write_raw(
        tmp_path_factory.mktemp("estimates"),
        policies=[invalid_policy],
        customers=list(map(customer, range(CUSTOMER_COUNT))),
        coverages=[coverage(1)],
    )
    for file_index in range(4):
        add_file(raw_base, "policies_raw", policies[file_index::4])
    return raw_base


def test_approx_distinct_customers_within_five_percent_at_every_rollup_level(
    spark, base, policies
):
    customer_ids = defaultdict(list)
    for row in policies:
        for period in (row["effective_date"][:7], row["effective_date"][:4], "ALL"):
            customer_ids[row["policy_status"], period].append(row["customer_id"])

    actual = values(approx_distinct_customers(spark, base))
    assert [row[:2] for row in actual] == sorted(customer_ids)
    for status, period, count, estimate in actual:
        assert count == len(customer_ids[status, period])
        assert estimate == pytest.approx(
            len(set(customer_ids[status, period])), rel=0.05
        )


def test_approx_quantiles_are_input_values_within_rank_error_bound(
    spark, base, policies
):
    premiums = defaultdict(list)
    for row in sorted(policies, key=lambda row: row["premium_amount"]):
        product_line = row["coverage_id"] and "TERM LIFE"
        premiums[product_line, row["policy_status"]].append(row["premium_amount"])

    actual = values(approx_premium_quantiles(spark, base))
    assert len(actual) == 5 * len(premiums)
    for product_line, status, percentile, count, premium in actual:
        group = premiums[product_line, status]
        min_rank = bisect_left(group, float(premium)) + 1
        max_rank = bisect_right(group, float(premium))
        tolerance = count / 1000 + 1
        assert count == len(group)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
