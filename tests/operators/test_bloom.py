import pytest

from coverbook.operators.bloom import (
    observe_approx_key_count,
    prefilter_by_keys,
    split_by_keys,
)
from tests.support.compare import collect_column
from tests.support.work import measure_execution


def test_split_preserves_all_rows_and_has_no_false_negatives(spark, any_size):
    df = spark.range(5_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("key IS NULL OR key % 50 = 0")
    candidates, unmatched = (
        collect_column(part, "key") for part in split_by_keys(df, keys_df, ["key"])
    )
    assert len({*candidates, *unmatched}) == len(candidates) + len(unmatched) == 5_000
    assert (
        set(collect_column(keys_df, "key")) <= set(candidates) and len(candidates) < 110
    )


def test_filter_is_compact_with_low_false_positive_rate(spark, any_size):
    df = spark.range(1_000_000)
    keys_df = spark.range(500_000)

    def run_prefilter():
        assert 500_000 <= prefilter_by_keys(df, keys_df, ["id"]).count() < 515_000

    assert measure_execution(spark, run_prefilter).bytes_collected < 3 * 500_000


@pytest.mark.parametrize("key_count", [0, 100, 10**9])
def test_any_key_count_hint_avoids_extra_scan_without_false_negatives(
    spark, as_if_large, key_count
):
    df, keys_df = (
        spark.range(size).selectExpr("nullif(id, 0) AS key") for size in (1_000, 100)
    )

    def run_prefilter():
        candidates_df = prefilter_by_keys(df, keys_df, ["key"], key_count)
        assert set(collect_column(candidates_df, "key")) >= {None, *range(1, 100)}

    assert measure_execution(spark, run_prefilter).rows_read == 1_000 + 100


@pytest.mark.parametrize("size, keys", [(0, 0), (30, 3)])
def test_null_and_duplicate_keys_count_once_regardless_of_downstream_filter(
    spark, out, size, keys
):
    def write_filtered(observed_df):
        observed_df.where("key = 1").write.parquet(out)

    df = spark.range(size).selectExpr("nullif(id % 3, 0) AS key")
    assert observe_approx_key_count(write_filtered, df, "key") == keys
