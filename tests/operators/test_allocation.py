import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from coverbook.operators.allocation import AllocationQueue, allocate_fifo
from coverbook.operators.skew import HotKeys
from tests.support.compare import values


def reference_allocate(credits, debts):
    """Allocate credits to debts sequentially, in FIFO order within each account."""
    outstanding = {debt_id: amount for _, _, debt_id, amount in debts}
    for account, _, credit_id, remaining in sorted(credits):
        for debt_account, _, debt_id, _ in sorted(debts):
            allocated = (
                min(remaining, outstanding[debt_id]) if debt_account == account else 0
            )
            if allocated:
                yield account, credit_id, debt_id, allocated
                remaining -= allocated
                outstanding[debt_id] -= allocated
        if remaining:
            yield account, credit_id, None, remaining


@pytest.mark.parametrize("pieces", [{}, {1: 8}], ids=["ordinary", "hot"])
def test_fifo_allocation_matches_sequential_reference(spark, as_if_large, pieces):
    rng = random.Random(5)
    amounts = [Decimal(text) for text in ("0.01", "5", "10", "12.34", "40")]

    def generate_entries(accounts):
        return [
            (rng.choice(accounts), rng.randrange(20), entry_id, rng.choice(amounts))
            for entry_id in range(200)
        ]

    def make_queue(rows, id_col):
        schema = f"account int, turn int, {id_col} bigint, amount decimal(12,2)"
        return AllocationQueue(
            spark.createDataFrame(rows, schema), id_col, col("turn"), "amount"
        )

    # Account 4 has only credits and account 5 has only debts.
    credits = generate_entries([1, 1, 1, 2, 3, 4])
    debts = generate_entries([1, 1, 1, 2, 3, 5])
    hot_keys = HotKeys("account", pieces)
    actual = values(
        allocate_fifo(make_queue(credits, "paid"), make_queue(debts, "due"), hot_keys)
    )
    assert sorted(actual, key=str) == sorted(
        [
            (*ids, amount.quantize(Decimal("0.01")))
            for *ids, amount in reference_allocate(credits, debts)
        ],
        key=str,
    )
