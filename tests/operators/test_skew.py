import pytest
from pyspark.sql.functions import expr, spark_partition_id

from coverbook.operators.skew import (
    find_hot_keys,
    fits_broadcast,
    join_many_to_many,
    skew_join,
)
from tests.support.compare import largest_task_share, values
from tests.support.settings import settings
from tests.support.work import measure_execution

ROW_COUNT = 6_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key = expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id END")
    return spark.range(ROW_COUNT).select(key.alias("key"), "id")


def test_hot_keys_include_null_and_split_count_scales_with_frequency(
    skewed, as_if_large
):
    split_counts = find_hot_keys(skewed, "key").pieces
    assert set(split_counts) == {7, None}
    assert split_counts[7] > split_counts[None] > 1


def test_small_table_has_no_hot_keys(skewed):
    assert not find_hot_keys(skewed, "key")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_plain_join(spark, skewed, any_size, how):
    labels = [
        (7, "hot"),
        (7, "hot again"),
        (8, "ordinary"),
        (None, "no key"),
        (-1, "unused"),
    ]
    lookup_df = spark.createDataFrame(labels, "key bigint, label string")
    joined_df = skew_join(skewed, lookup_df, "key", how, spread_by="id")
    assert values(joined_df) == values(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_with_task_count_is_balanced_and_matches_plain_join(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(ROW_COUNT // 2).toDF("key")
    joined_df = skew_join(skewed, lookup_df, "key", how, spread_by="id", tasks=20)
    assert values(joined_df) == values(skewed.join(lookup_df, "key", how))
    assert joined_df.rdd.getNumPartitions() == 20
    avg_rows_per_task = (ROW_COUNT + ROW_COUNT // 2) / 20
    assert (
        measure_execution(spark, joined_df.collect).most_rows_shuffled_to_a_task
        < 2 * avg_rows_per_task
    )


def test_skew_join_splits_hot_key_across_tasks(spark, skewed, as_if_large):
    joined_df = skew_join(
        skewed, spark.range(ROW_COUNT).toDF("key"), "key", "left", spread_by="id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < ROW_COUNT / 4


@pytest.mark.parametrize(
    ("policies", "versions"), [(100, 5_000), (1, 50_000), (20_000, 2)]
)
def test_many_to_many_join_is_balanced_with_skew_on_either_side(
    spark, as_if_large, policies, versions
):
    def make_skewed_df(hot_row_count, id_col):
        df = spark.range(hot_row_count + 500)
        return df.selectExpr(
            f"greatest(id - {hot_row_count} + 1, 0) AS key", f"id AS {id_col}"
        )

    joined_df = join_many_to_many(
        make_skewed_df(policies, "a"),
        make_skewed_df(versions, "b"),
        "key",
        spread_by="a",
    )
    assert (
        joined_df.count() == joined_df.distinct().count() == policies * versions + 500
    )
    assert largest_task_share(joined_df) < 2 / 8


def test_fits_broadcast_respects_size_threshold(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(1_000_000_000))
