from pathlib import Path

import pytest

from coverbook.quality.profiles import profile_raw_tables
from coverbook.schemas import RAW_SCHEMAS, SchemaMismatchError
from coverbook.sources.raw import RawTable, read_raw, read_raw_tables
from coverbook.stages.cleanse import cleanse_policies
from tests.support.compare import collect_column, values
from tests.support.rows import add_file, add_file_missing_column, day, policy


def test_missing_table_error_includes_table_name(spark, tmp_path):
    add_file(tmp_path, "policies_raw", [policy(1)])
    with pytest.raises(FileNotFoundError, match="payments_raw"):
        read_raw_tables(spark, str(tmp_path), ["policies_raw", "payments_raw"])


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, raw, out):
    df = read_raw(spark, raw(policies=[policy(1)]), "policies_raw")
    invalid_df = df.withColumn("premium_amount", df.premium_amount.cast("string")).drop(
        "end_date"
    )
    invalid_df.write.parquet(f"{out}/policies_raw")
    with pytest.raises(
        SchemaMismatchError, match="end_date is missing.*premium_amount is string"
    ):
        read_raw(spark, out, "policies_raw")


@pytest.mark.parametrize(
    ("name", "left_out", "job"),
    [
        ("0.parquet", "premium_amount", cleanse_policies),
        ("8.parquet", "premium_amount", profile_raw_tables),
        ("z.parquet", "premium_amount", cleanse_policies),
        ("z.parquet", "customer_id", cleanse_policies),
        ("z.parquet", "coverage_details", cleanse_policies),
        ("z.parquet", "extract_date", cleanse_policies),
    ],
)
def test_detects_column_missing_from_any_single_file(spark, raw, name, left_out, job):
    raw_base = raw(policies=[policy(1, premium=None)])
    for policy_id in range(4):
        add_file(raw_base, "policies_raw", [policy(policy_id, premium=float("nan"))])
    add_file_missing_column(raw_base, "policies_raw", policy(9), left_out, name)
    with pytest.raises(
        SchemaMismatchError, match=f"/{name}: column {left_out} is missing"
    ):
        job(spark, raw_base)


def test_date_range_read_prunes_date_folders(spark, tmp_path):
    for day_of_month in range(1, 6):
        rows = [policy(day_of_month, written=f"2017-01-0{day_of_month}")]
        add_file(tmp_path / "a b", "policies_raw", rows, f"2017/01/0{day_of_month}")
    table = RawTable(spark, str(tmp_path / "a b"), "policies_raw")
    rows = table.rows(day("2017-01-02"), day("2017-01-03"))
    assert collect_column(rows, "policy_id") == [2, 3]
    assert {Path(file).parent.name for file in rows.inputFiles()} == {"02", "03"}
    assert table.rows(last=day("2016-01-01")).isEmpty()


def test_reads_table_from_nested_date_folders(spark, tmp_path):
    add_file(tmp_path, "policies_raw", [policy(1)], "2016/12/31")
    add_file(tmp_path, "policies_raw", [policy(2)], "2017/01/01")
    assert collect_column(
        read_raw(spark, str(tmp_path), "policies_raw"), "policy_id"
    ) == [1, 2]


def test_reads_table_partitioned_by_extract_date(spark, raw, out):
    raw_base = raw(policies=[policy(1), policy(2, dropped="2017-05-05")])
    unpartitioned_df = read_raw(spark, raw_base, "policies_raw")
    unpartitioned_df.write.parquet(f"{out}/policies_raw", partitionBy="extract_date")
    assert not any(
        field.metadata for field in spark.read.parquet(f"{out}/policies_raw").schema
    )
    assert values(read_raw(spark, out, "policies_raw")) == values(unpartitioned_df)
    pruned_df = RawTable(spark, out, "policies_raw").rows(first=day("2017-02-01"))
    assert pruned_df.schema == RAW_SCHEMAS["policies_raw"]
    assert values(pruned_df) == values(unpartitioned_df)[1:]
    assert {Path(file).parent.name for file in pruned_df.inputFiles()} == {
        "extract_date=2017-05-05"
    }
