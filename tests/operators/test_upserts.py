from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, col

from coverbook.frames import create_literal_df
from coverbook.operators.upserts import SIGN, UpsertTable, list_superseded_batches
from coverbook.schemas import BIGINT, STRING, build_schema
from tests.support.compare import values
from tests.support.work import measure_execution

STOCK_SCHEMA = build_schema(item=STRING, pieces=BIGINT)


@pytest.fixture
def table(spark, out):
    return UpsertTable(spark, out, STOCK_SCHEMA, ["item"], max_folders=2)


def add(table, batch, *rows):
    table.add_to_totals(
        batch, create_literal_df(table.spark, rows, STOCK_SCHEMA), count="pieces"
    )


def test_batches_insert_update_and_delete_including_null_keys(table, any_size):
    add(table, 0, ("pen", 2), ("pen", 1), ("ink", 4), (None, 1), ("pad", 9))
    add(table, 1, ("pen", -3), ("cap", 5), (None, 1))
    assert values(table.read()) == [(None, 2), ("cap", 5), ("ink", 4), ("pad", 9)]
    assert values(table.changes(1), "item", "pieces", SIGN) == [
        (None, 1, -1),
        (None, 2, 1),
        ("cap", 5, 1),
        ("pen", 3, -1),
    ]


def test_batch_replay_is_idempotent(table):
    add(table, 0, ("pen", 2))
    add(table, 0, ("pen", 2))
    assert values(table.read()) == [("pen", 2)]


def test_partial_batch_is_ignored_and_overwritten_on_retry(table, out):
    add(table, 0, ("pen", 2))
    # Simulate a truncated file left behind by a killed writer.
    Path(out, "changes-1").mkdir()
    Path(out, "changes-1", "part-0.parquet").write_text("PAR1")
    assert values(table.read()) == [("pen", 2)]
    add(table, 1, ("pen", 1))
    assert values(table.read()) == [("pen", 3)]


def test_compaction_does_not_affect_existing_readers(table):
    add(table, 0, ("pen", 2), ("ink", 1))
    snapshot_df = table.read()
    add(table, 1, ("ink", -1))
    add(table, 2, ("pen", 1))
    assert all("net-2" in path for path in table.read().inputFiles())
    add(table, 3, ("pen", 1), ("ink", 7))
    assert values(table.read()) == [("ink", 7), ("pen", 4)]
    assert values(snapshot_df) == [("ink", 1), ("pen", 2)]


def test_compacting_small_batches_does_not_rewrite_large_batch(table):
    add(table, 0, *[(f"item {number}", number) for number in range(1, 5_001)])
    add(table, 1, ("item 1", -1), ("item 2", 1))
    add(table, 2, ("item 2", 1))
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "changes-0",
        "net-2",
    }
    assert values(table.read().where("pieces < 5")) == [
        ("item 2", 4),
        ("item 3", 3),
        ("item 4", 4),
    ]


def test_update_writes_only_changed_rows(spark, table, any_size):
    add(table, 0, ("pen", 2), ("ink", 1), ("pad", 9))
    updates_df = create_literal_df(
        spark, [("pen", 5), ("pen", 4), ("ink", 1)], STOCK_SCHEMA
    )
    table.update(1, table.pair_up(updates_df), coalesce("offer", "old"))
    assert values(table.changes(1)) == [("pen", 2, -1), ("pen", 5, 1)]
    assert values(table.read()) == [("ink", 1), ("pad", 9), ("pen", 5)]


@pytest.mark.parametrize("stored", [20_000, 200_000])
def test_only_batch_keys_are_shuffled_regardless_of_table_size(
    spark, table, as_if_large, stored
):
    stock_df = spark.range(stored).selectExpr("string(id) AS item", "1L AS pieces")
    table.add_to_totals(0, stock_df, count="pieces")
    assert 1_000 <= table.pair_up(stock_df.where("length(item) < 4")).count() < 1_010


def test_deltas_are_scanned_once_for_small_totals_table(spark, out):
    table = UpsertTable(spark, out, STOCK_SCHEMA, ["item"])
    add(table, 0, ("pen", 2), ("ink", 1), (None, 1))
    add(table, 1, ("ink", -1))
    deltas_df = spark.range(1_000).selectExpr(
        "if(id < 400, 'cap', NULL) AS item", "1L AS pieces"
    )
    metrics = measure_execution(
        spark, lambda: table.add_to_totals(2, deltas_df, count="pieces")
    )
    assert values(table.changes(2)) == [(None, 1, -1), (None, 601, 1), ("cap", 400, 1)]
    assert metrics.rows_read == 1_000 + 4


def test_filtered_read_excludes_superseded_rows(table):
    add(table, 0, ("pen", 2), ("ink", 2))
    add(table, 1, ("pen", 5))
    assert values(table.read(col("pieces") < 3)) == [("ink", 2)]


def test_compacted_batches_are_listed_as_superseded_and_skipped_by_sql(
    spark, table, out
):
    for batch in range(4):
        add(table, batch, ("pen", 1), ("ink", (-1) ** batch))
    dir_names = {
        Path(batch_dir).name for batch_dir in list_superseded_batches(spark, out)
    }
    assert dir_names == {"changes-0", "changes-1", "changes-2"}
    assert values(spark.sql(table.statement())) == [("pen", 4)]


def test_sql_returns_latest_row_per_key_unless_deleted(spark, out):
    table = UpsertTable(spark, out, STOCK_SCHEMA, ["item"])
    add(table, 0, ("pen", 2), ("ink", 1), ("pad", 1), (None, 1))
    add(table, 1, ("pen", -1), ("ink", -1), ("pad", -1), (None, 1), (None, 1))
    add(table, 2)
    add(table, 3, ("pad", 5))
    assert values(spark.sql(table.statement())) == [(None, 3), ("pad", 5), ("pen", 1)]


def test_sql_supports_column_pruning(spark, table, capsys):
    add(table, 0, ("pen", 2))
    spark.sql(f"SELECT item FROM ({table.statement()})").explain()
    assert (
        "ReadSchema: struct<item:string,_batch:bigint,_sign:int>"
        in capsys.readouterr().out
    )
