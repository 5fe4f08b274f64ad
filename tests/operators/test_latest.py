import random

import pytest

from coverbook.operators.latest import repartition_for_ranking, get_latest_by_key
from coverbook.operators.skew import find_hot_keys
from tests.support.compare import largest_task_share, values

SCHEMA = "id int, version string, size int, colour string"


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_by_key_returns_whole_rows_regardless_of_input_order(spark, partitions):
    expected = [
        (1, "b", None, None),
        (2, "a", 2, "amber"),
        (3, None, 1, "red"),
        (4, "𝄞", 1, "red"),
    ]
    superseded = [
        (1, "a", 9, "red"),
        (1, None, 9, "red"),
        (2, "a", 1, "red"),
        (2, "a", 2, None),
        (3, None, None, "red"),
        # Strings sort by code point. In UTF-16 order this row would be the latest.
        (4, "\uff5e", 1, "red"),
    ]
    rows = expected * 2 + superseded
    random.Random(partitions).shuffle(rows)
    versions_df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    assert values(get_latest_by_key(versions_df, ["id"], ["version"])) == expected


def test_hot_key_is_reduced_before_repartitioning_and_keeps_latest_rows(
    spark, as_if_large
):
    versions_df = spark.range(6_000).selectExpr(
        "greatest(id - 5000, 0) AS key",
        "id % 3 AS period",
        "string(id % 7) AS update_timestamp",
        "DATE '2017-01-01' AS extract_date",
    )
    repartitioned_df = repartition_for_ranking(
        versions_df, find_hot_keys(versions_df, "key", 10), 10, ["period"]
    )
    assert largest_task_share(repartitioned_df) < 2 / 10
    keys = ["key", "period"]
    assert values(get_latest_by_key(repartitioned_df, keys)) == values(
        get_latest_by_key(versions_df, keys)
    )
