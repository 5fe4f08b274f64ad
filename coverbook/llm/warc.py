"""Build, parse, read and write WARC 1.1 records (ISO 28500) as binary columns.

A record consists of a *header*, a *payload* and two CRLFs. The header here includes the HTTP
headers, since they differ between captures of the same content.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    get,
    least,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    position,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

from coverbook.llm.columns import SLICE_SIZE, Batches, map_batches
from coverbook.operators.skew import skew_join
from coverbook.sources.scratch import materialize

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The Base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)


def base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the Base32 encoding used in WARC headers."""
    parts = [
        lpad(conv(sha1.substr(start, 10), 16, 32), 8, "0") for start in range(1, 40, 10)
    ]
    return translate(concat(*parts), _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET)


def record_id(*key_cols: Column) -> Column:
    """Derive a deterministic UUID from the key columns, so that task retries produce the same id."""
    digest = sha2(to_json(array(*[col.cast("string") for col in key_cols])), 256)
    uuid_pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def target_uri(url: Column) -> Column:
    """Percent-encode whitespace that could break a header; null or empty becomes ``about:blank``."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def page_header(page: Column, original: Column, captured_at: datetime) -> Column:
    """Build a response record header, or a revisit header if ``original`` is not null.

    ``page`` and ``original`` are structs of ``record_id`` and ``uri``. ``page`` also has
    ``page_id``, and the ``size`` and hexadecimal ``sha1`` of its payload.
    """
    is_revisit = original.isNotNull()
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    media_type = lit("text/html; charset=utf-8")
    http_header = _format_header_block(
        "HTTP/1.1 200 OK", {"Content-Type": media_type, "Content-Length": page["size"]}
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["uri"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(page["sha1"])),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(page["size"]),
    }
    return concat(_format_header_block("WARC/1.1", fields), http_header).cast("binary")


def split_records(records: DataFrame) -> DataFrame:
    """Split each ``record`` into ``header``, ``payload`` and ``fields`` (its WARC headers as text).

    Null records are dropped.
    """
    # ISO-8859-1 has one byte per character, so character offsets equal byte offsets.
    non_null = records.where(F.col("record").isNotNull())
    parts = non_null.select("record", decode("record", "ISO-8859-1").alias("text"))
    parts = parts.withColumn("fields", substring_index("text", BLANK_LINE, 1))
    warc_header_end = length("fields") + len(BLANK_LINE)
    http_header_end = (
        position(lit(BLANK_LINE), "text", warc_header_end + 1) + len(BLANK_LINE) - 1
    )
    end = length("record") - len(BLANK_LINE)
    has_http = lower(_get_header_field("Content-Type")).startswith("application/http")
    parts = parts.withColumn(
        "cut", least(when(has_http, http_header_end).otherwise(warc_header_end), end)
    )
    return parts.select(
        "fields",
        substring("record", 1, F.col("cut")).alias("header"),
        substring("record", F.col("cut") + 1, end - F.col("cut")).alias("payload"),
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Build an index row for each ``record``, resolving revisits to their original records.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (a
    page id), ``record_id`` and ``uri``. Size and digest are computed from the payload itself, and
    are null for a revisit whose original is missing.
    """
    metadata = split_records(records).select(
        _get_header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
        _get_header_field("WARC-Type").alias("record_type"),
        _get_header_field("WARC-Record-ID").alias("record_id"),
        _get_header_field("WARC-Refers-To").alias("original_id"),
        encode(_get_header_field("WARC-Target-URI"), "ISO-8859-1")
        .cast("string")
        .alias("uri"),
        length("payload").cast("long").alias("size"),
        F.sha1("payload").alias("sha1"),
    )
    metadata = materialize(metadata)
    content = struct("page_id", "size", "sha1")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = metadata.where(is_revisit)
    non_revisits = metadata.where(~is_revisit)
    referenced_ids = revisits.select(F.col("original_id").alias("record_id")).distinct()
    originals = (
        non_revisits.groupBy("record_id")
        .agg(F.max(content))
        .join(referenced_ids, "record_id", "left_semi")
    )
    originals = materialize(originals.toDF("original_id", "content"))
    resolved = skew_join(
        revisits, originals, "original_id", "left", spread_by="record_id"
    )
    return resolved.unionByName(non_revisits.withColumn("content", content)).select(
        "page_id",
        F.col("content.size").alias("payload_bytes"),
        base32(F.col("content.sha1")).alias("payload_digest"),
        "record_type",
        when(is_revisit, F.col("content.page_id")).alias("refers_to"),
        "record_id",
        "uri",
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` from the plain or gzipped WARC files under a path, byte for byte.

    Each file is loaded whole, which Spark limits to 2 GB. A malformed file fails the job with an
    error naming the file.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, _parse_file_batches, "record binary")


def write_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory, with one WARC file per partition."""
    unterminated = substring("record", 1, length("record") - len(BLANK_LINE))
    lines = records.select(unterminated.cast("string"))
    lines.write.text(path, compression=compression, lineSep=BLANK_LINE)


def _format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format header lines followed by a blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws(LINE_END, lit(first_line), *lines), lit(BLANK_LINE))


def _get_header_field(name: str) -> Column:
    values = regexp_extract_all("fields", lit(rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)"), 1)
    return get(values, 0)


def _parse_file_batches(batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(*batch.columns):
            for record in _parse_records(path.as_py(), content.as_buffer()):
                buffer.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_SIZE:
                    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})
                    buffer, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})


def _parse_records(path: str, content: pa.Buffer) -> Iterator[bytes]:
    raw = pa.BufferReader(content)
    blank_line = BLANK_LINE.encode()
    is_gzipped = content[: len(_GZIP_MAGIC)].to_pybytes() == _GZIP_MAGIC
    stream = (
        gzip.GzipFile(fileobj=raw, mode="rb") if is_gzipped else io.BufferedReader(raw)
    )
    while warc_header := stream.readline():
        if not warc_header.strip():
            continue
        if not warc_header.startswith(b"WARC/"):
            raise ValueError(f"{path} has something else than a WARC record")
        while not warc_header.endswith(blank_line) and (line := stream.readline()):
            warc_header += line
        if not (length_match := _CONTENT_LENGTH.search(warc_header)):
            raise ValueError(f"{path} has a record without a length")
        body = stream.read(expected_bytes := int(length_match[1]) + len(blank_line))
        if len(body) < expected_bytes or not body.endswith(blank_line):
            raise ValueError(
                f"{path} has a record that doesn't end where its length says"
            )
        yield warc_header + body
