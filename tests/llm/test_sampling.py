import pytest
from pyspark.sql.functions import lit, xxhash64

from coverbook.llm.sampling import sample_bottom_k


def with_sampling_hash(df):
    return df.select("id", xxhash64("id").alias("lot"))


@pytest.mark.parametrize(
    ("total", "count"), [(0, 5), (3, 5), (50_000, 1), (50_000, 400)]
)
def test_sample_matches_first_k_rows_of_full_sort(spark, total, count):
    df = with_sampling_hash(spark.range(total, numPartitions=7))
    assert sample_bottom_k(df, "lot", count).collect() == df.orderBy("lot").take(count)


def test_heavily_duplicated_row_is_sampled_once(spark):
    df = with_sampling_hash(spark.range(20_000))
    expected = df.orderBy("lot").take(50)
    duplicates_df = with_sampling_hash(
        spark.range(10_000).select(lit(expected[0].id).cast("long").alias("id"))
    )
    assert sample_bottom_k(df.union(duplicates_df), "lot", 50).collect() == expected
