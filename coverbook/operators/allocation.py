"""First-in, first-out (FIFO) allocation of credits to debts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from coverbook.operators.ordered import (
    OrderedGroups,
    lead_value,
    last_non_null,
    running_sum,
)
from coverbook.operators.skew import HotKeys
from coverbook.schemas import AMOUNT


@dataclass(frozen=True)
class AllocationQueue:
    """Positive monetary amounts, ordered within each account by an integer sort key, then id."""

    rows: DataFrame
    id: str
    order: Column
    amount: str


def allocate_fifo(
    credits: AllocationQueue, debts: AllocationQueue, hot_keys: HotKeys
) -> DataFrame:
    """Allocate each account's credits to its outstanding debts in FIFO order.

    Returns the account, both ids and ``allocated``; surplus credit has a null debt id.

    Running totals map an account's credits and debts to intervals on the same axis. Each segment
    between adjacent endpoints belongs to one credit and one debt, so two sorts find all
    allocations, and the result has no more rows than the input.
    """
    is_credit = col("is_credit")
    cents = col("cents")
    entries = _to_ledger_entries(credits, hot_keys.key, True).unionByName(
        _to_ledger_entries(debts, hot_keys.key, False)
    )
    running_totals = OrderedGroups.of(
        entries, hot_keys, ["is_credit", "turn", "id"]
    ).scan(
        credited=running_sum(when(is_credit, cents).otherwise(0)),
        owed=running_sum(when(~is_credit, cents).otherwise(0)),
    )
    end = when(is_credit, col("credited")).otherwise(col("owed"))
    # In descending endpoint order, the last credit and debt seen are the ones covering a segment.
    segments = (
        running_totals.with_columns(end=end, downwards=-end)
        .reorder(["downwards", "is_credit"])
        .scan(
            credit=last_non_null(when(is_credit, col("id"))),
            debt=last_non_null(when(~is_credit, col("id"))),
            start=lead_value(col("end")),
        )
        .rows()
    )
    allocated_cents = col("end") - coalesce("start", lit(0))
    return segments.where((allocated_cents > 0) & col("credit").isNotNull()).select(
        hot_keys.key,
        col("credit").alias(credits.id),
        col("debt").alias(debts.id),
        (allocated_cents.cast("decimal(12,0)") / 100).cast(AMOUNT).alias("allocated"),
    )


def _to_ledger_entries(
    queue: AllocationQueue, account_col: str, is_credit: bool
) -> DataFrame:
    return queue.rows.select(
        account_col,
        lit(is_credit).alias("is_credit"),
        queue.order.cast("bigint").alias("turn"),
        col(queue.id).alias("id"),
        (col(queue.amount) * 100).cast("bigint").alias("cents"),
    )
