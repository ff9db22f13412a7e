from __future__ import annotations

import gzip
import io
import shutil
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import to_multiset
from tests.support import assert_same_rows, query_duckdb, write_table
from wattshape.llm import jobs, jobs_sql, warc
from wattshape.llm.archive import archive_pages, archive_records, restore_records

PAGES_SCHEMA = (
    "page_id bigint, url string, html string, address string, original string"
)
LARGE_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\nPage-ID: 7\r\n" * 40
# Synthetic pages. One URL attempts a WARC header injection.
ROWS = [
    (page_id, url, html, "extra", "extra")
    for page_id, url, html in [
        (1, "http://a.example/1", LARGE_HTML),
        (9, "http://a.example/ü\r\nWARC-Type: revisit", LARGE_HTML),
        (9, "http://a.example/9", LARGE_HTML),
        (None, None, LARGE_HTML),
        (None, None, "n" * 2000),
        (2, "http://a.example/2", "é" * 500),
        (3, "http://a.example/3", "é" * 500),
        (4, "http://a.example/4", "x" * 999),
        (5, "http://a.example/5", "x" * 999),
        (6, "", None),
        (7, "http://a.example/7", ""),
    ]
]


def record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def test_report_matches_reference_sql(spark, small, tmp_path):
    write_table(tmp_path / "odd/pages.parquet", PAGES_SCHEMA, ROWS)
    write_table(tmp_path / "empty/pages.parquet", PAGES_SCHEMA, [])
    for data_dir in (small, str(tmp_path / "odd"), str(tmp_path / "empty")):
        assert_same_rows(
            jobs.archive_crawl(spark, data_dir),
            query_duckdb(data_dir, jobs_sql.ARCHIVED_PAGES),
        )


def test_external_warc_files_round_trip_with_deduplicated_payloads(spark, tmp_path):
    response_headers = b"WARC-Type: response\r\nCONTENT-TYPE:application/http"
    body = bytes(range(256))
    records = [
        record(
            b"WARC-Type: warcinfo\r\nX-Odd: \xff\r\n folded", b"software: none\r\n\r\n"
        ),
        record(response_headers, b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n" + body),
        record(response_headers, b"HTTP/1.0 404 Gone\r\n\r\n" + body),
        record(b"WARC-Type: resource", body),
        record(b"WARC-Type: metadata", b""),
        record(b"WARC-Type: resource", b"long " * 3_400_000),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "in/packed.warc.gz").write_bytes(
        b"".join(gzip.compress(raw_record, 1) for raw_record in records[2:])
    )
    archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3

    restored = restore_records(spark, f"{tmp_path}/archive").repartition(1)
    warc.write_warc_files(
        restored.sortWithinPartitions(F.desc("path"), "position"), f"{tmp_path}/out"
    )
    (output_file,) = (tmp_path / "out").glob("part-*")
    assert gzip.decompress(output_file.read_bytes()) == b"".join(
        records[:3] + records[2:]
    )


def test_revisit_record_references_original_response(spark, frame, out):
    archive_pages(frame(PAGES_SCHEMA, ROWS[5:7]), out, datetime(2024, 5, 6, tzinfo=UTC))
    field_names = (
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Date",
        "WARC-Refers-To-Target-URI",
    )
    records = restore_records(spark, out).orderBy(warc.field("Page-ID"))
    revisit, response = records.select(
        *map(warc.field, field_names), F.length("payload")
    ).collect()
    assert revisit[1:] == (response[0], "2024-05-06T00:00:00Z", "http://a.example/3", 0)
    assert response[1:] == (None, "2024-05-06T00:00:00Z", None, 1000)


def test_restore_raises_on_corrupted_payload(spark, frame, tmp_path):
    archive_records(
        frame("header binary, payload binary", [(b"h", b"true"), (b"h", None)]),
        f"{tmp_path}/good",
    )
    assert to_multiset(
        restore_records(spark, f"{tmp_path}/good"), "payload"
    ) == to_multiset([(b"true",), (b"",)])
    shutil.copytree(
        tmp_path / "good", tmp_path / "bad", ignore=shutil.ignore_patterns("*.crc")
    )
    (part_file,) = (tmp_path / "bad/payloads").rglob("*.parquet")
    payloads = pq.ParquetFile(part_file).read()
    pq.write_table(
        payloads.drop_columns("payload").append_column("payload", [[b"else"]]),
        part_file,
    )
    with pytest.raises(Exception, match="has lost the payload"):
        restore_records(spark, f"{tmp_path}/bad").collect()


# Intentionally malformed records.
@pytest.mark.parametrize(
    "content",
    [b"<html>\r\n\r\n", record(b"A: b", b"text")[:-5], b"WARC/1.1\r\nA: b\r\n\r\n"],
)
def test_split_records_raises_on_malformed_file(content):
    with pytest.raises(ValueError, match="damaged WARC record"):
        list(warc.split_records(io.BytesIO(content), "file"))
