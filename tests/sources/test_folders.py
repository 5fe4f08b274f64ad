from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from coverbook.sources.files import JsonRecordStore
from coverbook.sources.folders import (
    replace_folder,
    replace_partitions,
    read_or_create_table,
)
from coverbook.sources.scratch import materialize, get_checkpoint_dir
from tests.support.compare import collect_column, values


def test_replace_folder_overwrites_data_and_returns_row_count(spark, out):
    assert replace_folder(spark.range(5), out) == 5
    assert replace_folder(spark.range(0), out) == 0
    assert spark.read.parquet(out).isEmpty()


def test_replaces_only_listed_partitions_and_clears_those_without_rows(spark, out):
    def write_partitions(rows, partitions):
        return replace_partitions(
            spark.createDataFrame(rows, "x string, p int"), out, "p", partitions
        )

    write_partitions([("old", 1), ("old", 2), ("old", 3)], [1, 2, 3])
    assert write_partitions([("new", 2)], [2, 3]) == {2: 1, 3: 0}
    assert values(spark.read.parquet(out)) == [("new", 2), ("old", 1)]


def test_table_is_recomputed_after_failed_write(spark, out):
    failing_expr = when(col("id") < 2, col("id")).otherwise(raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        read_or_create_table(
            spark, out, "ids", lambda: spark.range(3).select(failing_expr.alias("id"))
        )
    assert collect_column(
        read_or_create_table(spark, out, "ids", lambda: spark.range(2)), "id"
    ) == [0, 1]
    assert collect_column(
        read_or_create_table(spark, out, "ids", pytest.fail), "id"
    ) == [0, 1]


def test_concurrent_table_creation_keeps_first_commit(spark, out):
    def build_with_concurrent_write():
        read_or_create_table(spark, out, "ids", lambda: spark.range(1))
        return spark.range(5)

    assert collect_column(
        read_or_create_table(spark, out, "ids", build_with_concurrent_write), "id"
    ) == [0]
    assert len(list(Path(out).glob("ids-*"))) == 1


def test_record_store_rejects_overwrites(spark, out):
    store = JsonRecordStore(spark, out)
    assert store.last() is None
    store.add("002", {"value": "second"})
    store.add("001", {"value": "first"})
    with pytest.raises(FileExistsError):
        store.add("002", {"value": "again"})
    assert store.names() == ["001", "002"]
    assert store.last() == {"value": "second"}


def test_materialize_truncates_lineage_by_writing_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_column(materialized_df, "id") == [0, 1, 2]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_must_be_configured_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(make_cluster_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
