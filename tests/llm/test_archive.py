import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverbook.llm import warc
from coverbook.llm.archive import Archive
from coverbook.llm.jobs import archived_pages, read_table
from tests.llm.corpus import ROWS, sort_rows
from tests.support.compare import collect_column, values


def make_warc_record(warc_type, content_type, block):
    headers = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nContent-Type: {content_type}\r\nX-Note: é"
    return (
        f"{headers}\r\ncontent-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


THIRD_PARTY_RECORDS = [
    make_warc_record(
        "warcinfo", "application/warc-fields", b"software: made up\r\n\r\nmore\r\n"
    ),
    make_warc_record("request", "application/http", b"GET / HTTP/1.1\r\n\r\n"),
    make_warc_record(
        "response",
        "application/http",
        b"HTTP/1.1 200 OK\r\nA: 1\r\n\r\n\xff\x00\r\n\r\n",
    ),
    make_warc_record(
        "response",
        "application/http",
        b"HTTP/1.1 200 OK\r\nA: 2\r\n\r\n\xff\x00\r\n\r\n",
    ),
    make_warc_record("response", "application/http", b"HTTP/1.1 200 cut short"),
    make_warc_record("metadata", "application/http", b""),
]


def test_deduplication_keeps_highest_page_id_as_response(spark, odd_corpus, any_size):
    expected = []
    for page_id, _, html in ROWS["pages"]:
        payload = (html or "").encode()
        max_id = max(
            other_id or 0
            for other_id, _, other_html in ROWS["pages"]
            if (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = ("response", None) if page_id == max_id else ("revisit", max_id)
        expected.append((page_id, len(payload), digest, *dedup_fields))
    assert values(archived_pages(spark, odd_corpus)) == sort_rows(expected)


def test_small_duplicates_remain_responses_and_round_trip(
    spark, odd_corpus, out, as_if_large
):
    archive = Archive(spark, out)
    archive.write_pages(read_table(spark, odd_corpus, "pages"), min_revisit_bytes=100)
    assert archive.payloads().count() == 3
    warc.write_files(archive.records(), f"{out}/exported")
    exported_df = warc.read_files(spark, f"{out}/exported")
    assert collect_column(exported_df, "record") == collect_column(
        archive.records(), "record"
    )
    metadata = values(warc.describe_records(exported_df), "record_type", "uri")
    assert [record_type for record_type, _ in metadata] == ["response"] * len(
        ROWS["pages"]
    )
    assert ("response", "http://example.com/é%20b%0D%0AWARC-Type:%20forged") in metadata


def test_third_party_records_round_trip_and_corruption_is_detected(
    spark, tmp_path, out, as_if_large
):
    warc_path = tmp_path / "crawl.warc.gz"
    warc_path.write_bytes(b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)))
    archive = Archive(spark, out)
    archive.write_records(warc.read_files(spark, str(warc_path)))
    assert collect_column(archive.records(), "record") == sorted(THIRD_PARTY_RECORDS)
    assert archive.payloads().count() == 2

    # Deliberately corrupt the stored payloads.
    for path in Path(out, "payloads").glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table.set_column(1, "payload", pa.array([b"other"] * len(table))), path
        )
        path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="has lost the payload"):
        archive.records().collect()


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "torn.warc").write_bytes(
        THIRD_PARTY_RECORDS[0] + THIRD_PARTY_RECORDS[2][:-9]
    )
    with pytest.raises(Exception, match="torn.warc has a record that doesn't end"):
        warc.read_files(spark, str(tmp_path)).collect()
