"""Read and write WARC 1.1 (ISO 28500) files as DataFrames with one row per record.

Each record has two binary columns. ``header`` holds everything before the payload: the WARC fields and, if the block is
an HTTP message, its headers. ``payload`` holds the rest of the block. Concatenating both with two trailing CRLFs
reproduces the record byte for byte.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.llm.binary_files import list_files, open_file
from wattshape.llm.frames import Columns, ddl_to_arrow_schema, map_arrow_batches
from wattshape.session import with_shuffle_cleanup

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 1 << 22
_RECORDS_SCHEMA = "path string, position bigint, header binary, payload binary"


def serialize_record() -> Column:
    return F.concat("header", "payload", F.lit(_BLANK_LINE))


def field(name: str, http: bool = False) -> Column:
    """Extract a WARC field from ``header``, or an HTTP header if ``http`` is set. Return null if it is absent."""
    section = F.split_part(
        F.col("header").cast("string"),
        F.lit(_BLANK_LINE.decode()),
        F.lit(2 if http else 1),
    )
    return F.nullif(
        F.regexp_extract(section, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def write_warc_files(
    records_df: DataFrame, output_dir: str, compression_level: int = 1
) -> None:
    """Write one WARC file per partition to a new directory, compressing each record as a separate gzip member."""

    # Spark's text writer accepts arbitrary bytes and commits each task's file only once, but it appends a separator to
    # every row. Use NUL as the separator so it supplies the trailing zero byte of a gzip member under 16 MB. Larger
    # members do not end in zero, so they are followed by an empty member.
    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record, compression_level, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    def compress_batch(batch: pa.RecordBatch) -> Columns:
        return {"member": list(map(compress_record, batch["record"].to_pylist()))}

    members_df = map_arrow_batches(
        records_df.select(serialize_record().alias("record")).dropna(),
        compress_batch,
        "member binary",
    )
    with_shuffle_cleanup(members_df.select(F.col("member").cast("string"))).write.text(
        output_dir, "none", lineSep="\0"
    )


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read records from plain or gzipped WARC files under a directory, with ``path`` and zero-based ``position``.

    Each file is streamed by one task, which buffers a few megabytes or one record at a time. Corrupt files raise an
    error.
    """
    arrow_schema = ddl_to_arrow_schema(_RECORDS_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(open_file(path), 1 << 20) as file:
                is_gzipped = file.peek(2).startswith(_GZIP_MAGIC)
                stream = (
                    io.BufferedReader(pa.CompressedInputStream(file, "gzip"), 1 << 20)
                    if is_gzipped
                    else file
                )
                rows, buffered_bytes = [], 0
                for position, (header, payload) in enumerate(
                    split_records(stream, path)
                ):
                    rows.append(
                        {
                            "path": path,
                            "position": position,
                            "header": header,
                            "payload": payload,
                        }
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(header) + len(payload)
                    ) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return list_files(spark, input_dir).mapInArrow(read_partition, _RECORDS_SCHEMA)


def split_records(stream: BinaryIO, name: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(header, payload)`` for each record in an uncompressed stream."""
    while version := stream.readline():
        lines = [version]
        while version.startswith(b"WARC/") and lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d+)", warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"{name} has a damaged WARC record that starts with {warc_header[:200]!r}"
            )
        is_http = re.search(rb"(?i)\ncontent-type:[ \t]*application/http", warc_header)
        http_headers, separator, payload = (
            block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
        )
        yield warc_header + http_headers + separator, payload
