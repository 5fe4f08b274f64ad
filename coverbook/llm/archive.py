"""A content-addressed web archive that deduplicates payloads and preserves exact record headers.

``payloads`` stores the bytes keyed and bucketed by their SHA-256 *address*. ``headers`` has one
row per record. Restoring the records therefore shuffles only the headers, never the payloads.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    length,
    lit,
    nullif,
    raise_error,
    sha1,
    sha2,
    struct,
    when,
    xxhash64,
)

from coverbook.llm import warc
from coverbook.operators.skew import find_hot_keys, skew_join, get_shuffle_partitions
from coverbook.sources.files import Location, JsonRecordStore
from coverbook.sources.scratch import materialize


def content_address(payload: Column) -> Column:
    """Return the payload's SHA-256 address, or null for an empty payload, which is not stored."""
    return when(length(payload) > 0, sha2(payload, 256))


@dataclass(frozen=True)
class Archive:
    """A write-once archive in a directory, readable only after the write has completed."""

    spark: SparkSession
    path: str

    def write_pages(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
    ) -> None:
        """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

        Among duplicate payloads of at least ``min_revisit_bytes``, the page with the largest id
        becomes the response record and the others become revisit records. Null html is treated as
        an empty payload, and a null id ranks lowest. Ties on id are broken by a hash; exact
        duplicate rows produce identical records. Other columns are ignored, and empty input
        produces an empty archive. ``captured_at`` defaults to the current time.
        """
        payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
        uri = warc.target_uri(col("url").cast("string"))
        captures = pages.select("page_id", uri.alias("uri"), payload.alias("payload"))
        captures = captures.withColumn("address", content_address(col("payload")))
        headers = _build_page_headers(
            captures, min_revisit_bytes, captured_at or datetime.now(UTC)
        )
        self._write(headers, captures)

    def write_records(self, records: DataFrame) -> None:
        """Write each binary WARC ``record`` of any type, as returned by ``warc.read_files``."""
        parts = warc.split_records(records).withColumn(
            "address", content_address(col("payload"))
        )
        self._write(parts, parts)

    def records(self) -> DataFrame:
        """Restore each ``record`` byte for byte. A missing or corrupt payload fails the job."""
        payloads = self.payloads()
        headers = self.spark.read.schema("header binary, address string").parquet(
            self._headers
        )
        address = col("address")
        joined = _join_payloads(headers.where(address.isNotNull()), payloads)
        error_message = concat(lit(f"{self.path} has lost the payload "), address)
        payload = when(content_address(col("payload")) == address, col("payload"))
        content = concat("header", payload.otherwise(raise_error(error_message)))
        restored = joined.select(content).union(
            headers.where(address.isNull()).select("header")
        )
        terminator = lit(warc.BLANK_LINE.encode())
        return restored.toDF("content").select(
            concat("content", terminator).alias("record")
        )

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``address``."""
        num_buckets = self._layout.read("layout")["buckets"]
        # Spark only reads bucketing metadata from the catalog; the plan stays valid after the drop.
        table = _unique_table_name()
        location = self._payloads.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} (address string, payload binary) USING parquet "
            f"CLUSTERED BY (address) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _write(self, headers: DataFrame, payloads: DataFrame) -> None:
        # One bucket per shuffle partition lets the write reuse the aggregation's partitioning.
        table = _unique_table_name()
        num_buckets = get_shuffle_partitions(payloads)
        headers.select("header", "address").write.parquet(
            self._headers, compression="zstd"
        )
        writer = (
            _deduplicate_payloads(payloads)
            .write.bucketBy(num_buckets, "address")
            .sortBy("address")
        )
        writer.saveAsTable(table, "parquet", path=self._payloads, compression="zstd")
        self.spark.sql(f"DROP TABLE {table}")
        self._layout.add("layout", {"buckets": num_buckets})

    @property
    def _headers(self) -> str:
        return f"{self.path}/headers"

    @property
    def _payloads(self) -> str:
        return Location(self.spark, f"{self.path}/payloads").qualified()

    @property
    def _layout(self) -> JsonRecordStore:
        return JsonRecordStore(self.spark, self.path)


def _build_page_headers(
    captures: DataFrame, min_revisit_bytes: int, captured_at: datetime
) -> DataFrame:
    """Build each page's header, detecting duplicates by digest to avoid shuffling payloads."""
    digest = coalesce("address", lit(""))
    page = struct(
        "page_id",
        warc.record_id(col("page_id"), col("uri"), digest).alias("record_id"),
        "uri",
        length("payload").alias("size"),
        sha1("payload").alias("sha1"),
    )
    pages = materialize(captures.select(digest.alias("digest"), page.alias("page")))
    by_digest = pages.where(col("page.size") >= min_revisit_bytes).groupBy("digest")
    digest_stats = by_digest.agg(
        F.max("page").alias("last"), count("*").alias("copies")
    )
    originals = materialize(digest_stats.where(col("copies") > 1).drop("copies"))
    original = when(col("last.record_id") != col("page.record_id"), col("last"))
    return skew_join(pages, originals, "digest", "left", spread_by="page").select(
        warc.page_header(col("page"), original, captured_at).alias("header"),
        when(original.isNull(), nullif("digest", lit(""))).alias("address"),
    )


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Keep one payload per address, failing if an independent checksum detects a collision."""
    checksum = xxhash64("payload")
    grouped = payloads.where(length("payload") > 0).groupBy("address")
    collision_error = raise_error(
        concat(lit("different payloads have the digest "), "address")
    )
    payload = when(F.min(checksum) == F.max(checksum), first("payload")).otherwise(
        collision_error
    )
    return grouped.agg(payload.alias("payload"))


def _join_payloads(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Left-join headers to the bucketed payloads, using a skew join for hot keys."""
    hot_keys = find_hot_keys(headers, "address")
    if not hot_keys:
        return headers.join(payloads, "address", "left")
    is_hot = col("address").isin(list(hot_keys.pieces))
    hot_payloads = payloads.where(is_hot)
    hot_joined = skew_join(
        headers.where(is_hot), hot_payloads, "address", "left", spread_by="header"
    )
    return (
        headers.where(~is_hot).join(payloads, "address", "left").unionByName(hot_joined)
    )


def _unique_table_name() -> str:
    return f"archive_payloads_{uuid4().hex}"
