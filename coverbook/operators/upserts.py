"""A keyed Parquet table that supports batch upserts without full rewrites (merge-on-read)."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from coverbook.frames import fields, create_empty_df, union_all, filter_without_pushdown
from coverbook.operators.bloom import is_broadcastable, prefilter_by_keys
from coverbook.operators.latest import get_latest_by_key, get_ranking_columns
from coverbook.operators.skew import HotKeys, skew_join
from coverbook.schemas import BIGINT, INT, build_schema
from coverbook.sources.files import Location, JsonRecordStore

BATCH = "_batch"
SIGN = "_sign"


class UpsertTable:
    """A merge-on-read table with one row per key, updated by numbered batches.

    Each batch writes one folder of retractions (``_sign`` -1) and insertions (+1), then a commit
    record. Write volume is therefore proportional to the changes, commits are atomic, and a
    replayed batch is skipped. Reads return the latest row for each key. Once there are more than
    ``max_folders`` folders, the newest are compacted into one; the originals stay on disk for
    in-flight readers. On a large table, a batch shuffles only the rows for its own keys.

    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_folders: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self.keys = list(keys)
        self.values = [name for name in schema.names if name not in keys]
        self.max_folders = max_folders
        self._signed = StructType(
            [*schema, *build_schema(**{BATCH: BIGINT, SIGN: INT})]
        )
        self._commits = JsonRecordStore(spark, f"{path}/_commits")
        self.after_commit: Callable[[], None] = lambda: None

    def last_batch(self) -> int | None:
        return self._head["batch"]

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a predicate pushed down to the scan.

        Pushdown is safe because a retraction has exactly the same values as the row it retracts.
        """
        changelog = self._read(_get_last_commit(self._commits)["folders"])
        changelog = changelog if where is None else changelog.where(where)
        latest = get_latest_by_key(changelog, self.keys, [BATCH, SIGN])
        return latest.where(col(SIGN) > 0).drop(BATCH, SIGN)

    def statement(self) -> str:
        """Return session-independent SQL that selects the rows as of the last commit.

        A query over it reads and shuffles only the keys and the columns it references.
        """
        if not self._folders():
            nulls = [
                f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self.schema
            ]
            return f"SELECT {', '.join(nulls)} WHERE false"
        path_glob = f"{Location(self.spark, self.path).qualified()}/{{{','.join(self._folders())}}}"
        keys = ", ".join(f"`{name}`" for name in self.keys)
        columns = ", ".join(f"`{name}`" for name in self.schema.names)
        row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {BATCH} DESC, {SIGN} DESC)"
        ranked = f"SELECT *, {row_number} AS _place FROM parquet.`{path_glob.replace('`', '``')}`"
        return f"SELECT {columns} FROM ({ranked}) WHERE _place = 1 AND {SIGN} > 0"

    def changes(self, batch: int) -> DataFrame:
        """Return the retractions and insertions of a committed batch, with their signs."""
        return self._read([f"changes-{batch}"]).drop(BATCH)

    def keep_latest(
        self, batch: int, versions: DataFrame, key_count: int | None = None
    ) -> None:
        """Upsert each key's latest incoming version if it ranks above the stored one."""
        ranking_cols = get_ranking_columns(self.schema.names, self.keys)
        pairs = self.pair_up(
            versions.select(*self.keys, *ranking_cols), key_count=key_count
        )
        self.update(batch, pairs, greatest(fields("old", ranking_cols), "offer"))

    def add_to_totals(self, batch: int, deltas: DataFrame, count: str) -> None:
        """Add signed deltas to stored totals. A row is deleted when its ``count`` reaches 0."""

        def sum_values(weight: Column) -> Column:
            sums = {
                name: F.sum(zeroifnull(name) * weight).alias(name)
                for name in self.values
            }
            return when(sums[count] != 0, struct(*sums.values()))

        # Prefiltering recomputes the deltas, which isn't worth it for a small totals table.
        stored = self._read(self._folders())
        if not is_broadcastable(stored):
            stored = self._stored_near(deltas)
        # The sign-weighted sum of a key's changelog rows equals its current row.
        old = sum_values(col(SIGN))
        new = sum_values(coalesce(SIGN, lit(1)))
        by_key = union_all([stored, deltas]).groupBy(*self.keys)
        self.update(batch, by_key.agg(old.alias("old"), new.alias("new")), col("new"))

    def pair_up(
        self,
        incoming: DataFrame,
        agg_func: Callable[[Column], Column] = F.max,
        sharing: HotKeys | None = None,
        key_count: int | None = None,
    ) -> DataFrame:
        """Return each key with two structs: ``old`` (stored values) and ``offer`` (incoming).

        Incoming rows are aggregated per key with ``agg_func``, and a missing side is null. Stored
        keys with no incoming row may also be returned; with ``sharing``, these are exactly the
        keys that match an incoming row on ``sharing.key``. Passing ``key_count``, the approximate
        number of incoming keys or of that column's values, avoids a scan of the incoming rows.
        """
        if sharing is None:
            stored = self._stored_near(incoming, key_count=key_count)
        else:
            stored = self._stored_sharing(incoming, sharing, key_count)
        incoming_value_cols = [
            name for name in incoming.columns if name not in self.keys
        ]
        sides = [
            stored.select(*self.keys, struct(BATCH, SIGN, *self.values).alias("last")),
            incoming.select(*self.keys, struct(*incoming_value_cols).alias("offer")),
        ]
        old = when(col("last")[SIGN] > 0, fields("last", self.values))
        return (
            union_all(sides)
            .groupBy(*self.keys)
            .agg(F.max("last").alias("last"), agg_func(col("offer")).alias("offer"))
            .select(*self.keys, old.alias("old"), "offer")
        )

    def update(self, batch: int, pairs: DataFrame, new: Column) -> None:
        """Set each key in ``pairs`` to the values of the struct ``new``; null deletes the key."""
        conformed_cols = {side: self._in_layout(side) for side in ("old", "new")}
        conformed = pairs.withColumn("new", new).withColumns(conformed_cols)
        changed = filter_without_pushdown(conformed, ~col("new").eqNullSafe(col("old")))
        changelog = changed.select(
            *self.keys, expr("stack(2, -1, old, 1, new)").alias(SIGN, "row")
        )
        self.commit(
            batch,
            changelog.where(col("row").isNotNull()).select(*self.keys, "row.*", SIGN),
        )

    def commit(self, batch: int, changes: DataFrame) -> None:
        """Commit a batch of changelog rows, skipping it if it was already committed."""
        last_batch = self.last_batch()
        if last_batch is not None and batch <= last_batch:
            return
        folders = [*self._folders(), self._write(f"changes-{batch}", batch, changes)]
        if len(folders) > self.max_folders:
            folders = self._net_newest(folders, batch)
        head = {"batch": batch, "folders": folders}
        self._commits.add(f"{batch:020d}", head)
        self._head = head
        self.after_commit()

    @cached_property
    def _head(self) -> dict:
        return _get_last_commit(self._commits)

    def _stored_near(
        self,
        incoming: DataFrame,
        keys: Sequence[str] = (),
        key_count: int | None = None,
    ) -> DataFrame:
        """Prefilter the changelog by the full or partial incoming keys; extra rows may remain."""
        stored = self._read(self._folders())
        if not self._folders():
            return stored
        return prefilter_by_keys(stored, incoming, keys or self.keys, key_count)

    def _stored_sharing(
        self, incoming: DataFrame, hot_keys: HotKeys, key_count: int | None
    ) -> DataFrame:
        """Semi-join the changelog to the incoming rows on one possibly skewed key column."""
        candidates = self._stored_near(incoming, [hot_keys.key], key_count)
        other_key = next(key for key in self.keys if key != hot_keys.key)
        incoming_keys = incoming.select(hot_keys.key).distinct()
        return skew_join(
            candidates,
            incoming_keys,
            hot_keys.key,
            "semi",
            spread_by=other_key,
            weigh=hot_keys,
        )

    def _in_layout(self, struct_col: str) -> Column:
        """Conform a struct to the table's value columns, matching their order and types."""
        value_schema = StructType([self.schema[name] for name in self.values])
        return when(
            col(struct_col).isNotNull(),
            fields(struct_col, self.values).cast(value_schema),
        )

    def _net_newest(self, folders: list[str], batch: int) -> list[str]:
        """Compact the newest folders, skipping leading ones larger than all later ones combined."""
        sizes = [
            Location(self.spark, f"{self.path}/{folder}").size() for folder in folders
        ]
        start = 0
        while start < len(folders) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        grouped = self._read(folders[start:]).groupBy(*self.schema.names)
        compacted = grouped.agg(F.sum(SIGN).cast(INT).alias(SIGN)).where(col(SIGN) != 0)
        return [*folders[:start], self._write(f"net-{batch}", batch, compacted)]

    def _folders(self) -> list[str]:
        return self._head["folders"]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self._signed)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(self._signed).parquet(*paths)

    def _write(self, folder: str, batch: int, df: DataFrame) -> str:
        batch_df = df.withColumn(BATCH, lit(batch).cast(BIGINT)).select(
            *self._signed.names
        )
        batch_df.write.parquet(f"{self.path}/{folder}", mode="overwrite")
        return folder


def list_superseded_batches(spark: SparkSession, path: str) -> list[str]:
    """List the folders of an upsert table that have been superseded by compaction."""
    head = _get_last_commit(JsonRecordStore(spark, f"{path}/_commits"))
    folders = Location(spark, path).folders("{changes,net}-*")
    unused = [
        folder for folder in folders if folder.rpartition("/")[2] not in head["folders"]
    ]
    return [
        folder
        for folder in unused
        if int(folder.rpartition("-")[2]) < (head["batch"] or 0)
    ]


def _get_last_commit(commits: JsonRecordStore) -> dict:
    return commits.last() or {"batch": None, "folders": []}
