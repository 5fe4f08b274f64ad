import pytest
from pyspark.sql.functions import col, raise_error, when

from coverbook.schemas import INT, STRING, SchemaMismatchError
from coverbook.sources.catalog import (
    Database,
    ExternalTable,
    TableDefinition,
    build_commented_schema,
    publish_table,
)
from coverbook.warehouse.retention import list_superseded_folders
from tests.support.compare import collect_column, values

NOTES_TABLE = TableDefinition(
    "notes",
    "A reader's notes",
    build_commented_schema(("note", STRING, "What's written"), ("page", INT, "Where")),
    partition_column="page",
)


@pytest.fixture
def database(spark, out):
    return Database(spark, out)


@pytest.fixture
def table(spark, database):
    notes = ExternalTable(database, NOTES_TABLE)
    notes.replace_partitions(
        spark.createDataFrame([("a", 1), ("b", 2)], NOTES_TABLE.schema), [1, 2]
    )
    return notes


def test_table_is_external_partitioned_and_has_comments(spark, table, database):
    assert database.name in collect_column(spark.sql("SHOW DATABASES"), "namespace")
    metadata = spark.catalog.getTable(table.name)
    assert (metadata.tableType, metadata.description) == (
        "EXTERNAL",
        "A reader's notes",
    )
    columns = spark.catalog.listColumns(table.name)
    assert [(column.description, column.isPartition) for column in columns] == [
        ("What's written", False),
        ("Where", True),
    ]


def test_empty_partition_is_dropped_from_catalog(spark, table):
    table.replace_partitions(spark.createDataFrame([], NOTES_TABLE.schema), [2])
    assert collect_column(table.partitions(), "partition_name") == ["page=1"]
    assert values(table.read()) == [("a", 1)]


@pytest.mark.parametrize(
    "layout", ["page int, note string", "note int, page int", "page int"]
)
def test_schema_mismatch_raises_before_writing(spark, table, layout):
    with pytest.raises(SchemaMismatchError):
        table.replace_partitions(spark.createDataFrame([], layout), [1])
    assert table.read().count() == 2


def test_partitions_are_recovered_after_table_is_dropped(spark, table, database):
    spark.sql(f"DROP TABLE {table.name}")
    assert values(ExternalTable(database, NOTES_TABLE).read()) == [("a", 1), ("b", 2)]


def test_create_raises_if_table_exists_at_different_location(
    spark, table, tmp_path, database
):
    with pytest.raises(ValueError, match="lies at"):
        ExternalTable(
            Database(spark, str(tmp_path / "elsewhere"), database.name), NOTES_TABLE
        ).create()


def test_published_table_is_fully_overwritten_and_queryable_with_sql(spark, database):
    publish_table(spark.range(5), "ids", database)
    publish_table(spark.range(2), "ids", database)
    assert collect_column(spark.sql(f"SELECT id FROM {database.name}.ids"), "id") == [
        0,
        1,
    ]
    (superseded_folder,) = list_superseded_folders(spark, database.base)
    assert spark.read.parquet(f"{superseded_folder}/ids").count() == 5


def test_failed_write_leaves_table_unchanged(spark, database):
    publish_table(spark.range(3), "ids", database)
    failing_expr = when(col("id") < 7, col("id")).otherwise(
        raise_error("connection lost")
    )
    with pytest.raises(Exception, match="connection lost"):
        publish_table(spark.range(9).select(failing_expr.alias("id")), "ids", database)
    assert collect_column(spark.table(f"{database.name}.ids"), "id") == [0, 1, 2]


def test_replace_overwrites_all_partitions(spark, table):
    assert (
        table.replace(spark.createDataFrame([("c", 2), ("d", 3)], NOTES_TABLE.schema))
        == 2
    )
    assert table.partition_values() == ["2", "3"]
    assert values(table.read()) == [("c", 2), ("d", 3)]


def test_logs_when_catalog_is_not_persistent(database, caplog):
    database.create()
    assert "the catalog ends with this application" in caplog.text
