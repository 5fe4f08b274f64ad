"""Catalog views that let analysts query upsert tables with SQL."""

from dataclasses import asdict, dataclass

from pyspark.sql.types import StructType

from coverbook.operators.upserts import UpsertTable
from coverbook.sources.catalog import Database
from coverbook.sources.files import Location, JsonRecordStore

SELECT_ALL_QUERY = "SELECT * FROM {rows}"


@dataclass(frozen=True)
class _ViewDefinition:
    """Metadata needed to recreate a view in an empty catalog."""

    path: str
    schema: dict
    keys: list[str]
    query: str


def publish_view(
    table: UpsertTable, database: Database, name: str, query: str = SELECT_ALL_QUERY
) -> None:
    """Create a view over the table's current ``{rows}`` and refresh it after every commit.

    The view is pinned to one commit's folders, so it never exposes a partial batch or a
    retracted row.
    """
    path = Location(table.spark, table.path).qualified()
    definition = asdict(
        _ViewDefinition(path, table.schema.jsonValue(), table.keys, query)
    )
    definition_store = JsonRecordStore(table.spark, f"{database.base}/_views/{name}")
    if definition_store.last() != definition:
        definition_store.append(definition)

    def refresh() -> None:
        database.replace_view(name, query.format(rows=f"({table.statement()})"))

    table.after_commit = refresh
    refresh()


def restore_views(database: Database) -> list[str]:
    """Re-register the views published under the database's base path and return their names."""
    names = Location(database.spark, f"{database.base}/_views").names()
    for name in names:
        definition = _ViewDefinition(
            **JsonRecordStore(database.spark, f"{database.base}/_views/{name}").last()
        )
        schema = StructType.fromJson(definition.schema)
        table = UpsertTable(database.spark, definition.path, schema, definition.keys)
        publish_view(table, database, name, definition.query)
    return names
