import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from coverbook.operators.ordered import (
    OrderedGroups,
    lead_value,
    last_non_null,
    next_non_null,
    previous,
    running_sum,
)
from coverbook.operators.skew import HotKeys
from tests.support.compare import values

pytestmark = pytest.mark.parametrize(
    "hot",
    [HotKeys("key", {}), HotKeys("key", {0: 8, 1: 2, 99: 2})],
    ids=["ordinary", "hot"],
)

SCHEMA = "key int, turn int, amount int, note int"


def make_sparse_rows():
    """Return rows sorted by `key` and `turn`, with `note` null throughout some slices."""
    rng = random.Random(3)
    return sorted(
        (
            rng.choice([0, 0, 0, 1, 2, 3]),
            seq,
            rng.randint(-9, 9),
            None if seq % 97 else seq,
        )
        for seq in range(1, 600)
    )


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


def first_non_null_note(rows):
    return next((note for *_, note in rows if note is not None), None)


def test_scans_match_sequential_reference_per_key(spark, as_if_large, hot):
    rows = make_sparse_rows()
    expected = [
        (
            *row,
            sum(amount for _, _, amount, _ in group[: i + 1]),
            group[i - 1][1] if i else None,
            group[i + 1][1] if i + 1 < len(group) else None,
            first_non_null_note(reversed(group[: i + 1])),
            first_non_null_note(group[i + 1 :]),
        )
        for group in group_by_key(rows)
        for i, row in enumerate(group)
    ]
    result = OrderedGroups.of(spark.createDataFrame(rows, SCHEMA), hot, ["turn"]).scan(
        so_far=running_sum(col("amount")),
        turn_before=previous(col("turn")),
        turn_after=lead_value(col("turn")),
        last_note=last_non_null(col("note")),
        next_note=next_non_null(col("note")),
    )
    assert values(result.rows()) == expected


def test_scan_respects_preceding_filter_and_reorder(spark, as_if_large, hot):
    rows = make_sparse_rows()
    expected = [
        (key, seq, len(group) - i)
        for group in group_by_key(row for row in rows if row[2] > 0)
        for i, (key, seq, _, _) in enumerate(group)
    ]
    result = (
        OrderedGroups.of(spark.createDataFrame(rows, SCHEMA), hot, ["turn"])
        .where(col("amount") > 0)
        .with_columns(backwards=-col("turn"))
        .reorder(["backwards"])
        .scan(from_end=running_sum(lit(1)))
    )
    assert values(result.rows(), "key", "turn", "from_end") == expected
