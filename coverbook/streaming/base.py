"""Base classes for streaming jobs, handling sources, checkpoints, triggers and quarantine."""

import logging
from abc import ABC, abstractmethod
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coverbook.frames import cached
from coverbook.operators.bloom import observe_approx_key_count
from coverbook.operators.upserts import UpsertTable
from coverbook.operators.views import publish_view
from coverbook.plans.entities import Entity
from coverbook.sources.catalog import Database
from coverbook.sources.files import pin_settings
from coverbook.sources.folders import replace_folder
from coverbook.sources.raw import stream_raw
from coverbook.stages.validate import quarantine_path

log = logging.getLogger(__name__)


class StreamingJob(ABC):
    """Streams raw tables from ``raw_base`` and maintains output tables under ``out_base``.

    Each job needs its own ``out_base``. Recreating a job with that path resumes its checkpoint.
    """

    name: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        raw_base: str,
        out_base: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.raw_base = raw_base
        self.out_base = out_base
        self.files_per_batch = files_per_batch
        pin_settings(spark, out_base, job=self.name)

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Apply a micro-batch to the output tables. Must be idempotent, as batches can replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.source()
            .writeStream.foreachBatch(self._apply_cached)
            .option("checkpointLocation", f"{self.out_base}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> DataFrame:
        """Process all available files and return the result."""
        self.start().awaitTermination()
        return self.result()

    def cleansed_stream(self, entity: Entity) -> DataFrame:
        raw_stream = stream_raw(
            self.spark, self.raw_base, entity.raw_table, self.files_per_batch
        )
        return entity.cleanse(raw_stream)

    def current_table(self, entity: Entity) -> UpsertTable:
        """Return the upsert table holding an entity's latest valid row per key."""
        path = f"{self.out_base}/current_{entity.name}"
        return UpsertTable(
            self.spark, path, entity.cleansed_schema(self.spark), [entity.key]
        )

    def quarantine(self, entity: Entity, cleansed: DataFrame, batch: int) -> None:
        """Write a batch's rejected rows to a subfolder of the entity's quarantine."""
        rejected_path = f"{quarantine_path(self.out_base, entity)}/batch={batch}"
        count = replace_folder(entity.rejected(cleansed), rejected_path)
        log.info("%s, batch %d: %d rows quarantined", entity.name, batch, count)

    def refine(
        self, entity: Entity, table: UpsertTable, cleansed: DataFrame, batch: int
    ) -> None:
        """Upsert a batch's valid rows into an entity's current table and quarantine the rest.

        The quarantine write runs first and populates the batch's cache. If the writes ran
        concurrently, both would read and cleanse the files that aren't cached yet.
        """
        write_quarantine = partial(self.quarantine, entity, batch=batch)
        key_count = observe_approx_key_count(write_quarantine, cleansed, entity.key)
        table.keep_latest(batch, entity.valid(cleansed), key_count)

    def _apply_cached(self, batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df):
            self.apply(batch_df, batch)


class TableJob(StreamingJob):
    """A streaming job whose result is a single upsert ``table``."""

    table: UpsertTable

    def result(self) -> DataFrame:
        return self.table.read()

    def published_in(self, database: Database) -> Self:
        """Publish the result as a view, such as ``stream_status_summary``, refreshed each batch."""
        publish_view(self.table, database, f"stream_{self.name.replace('-', '_')}")
        return self
