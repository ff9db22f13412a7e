"""Content-addressed web archive that deduplicates payloads by SHA-256 and preserves each record's exact header.

An archive is a folder with two Parquet tables, ``payloads`` and ``headers``, with ``address`` as the join key.
Both are partitioned into volumes by the leading bits of the address, and each volume can be restored independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshape.llm.frames import settled
from wattshape.session import with_shuffle_cleanup
from wattshape.sources.workspace import read_json_document, write_json_document

NUM_VOLUMES = 4
_VOLUME_COLUMN = "address_volume"

# The profile that the WARC standard defines for a revisit with an unchanged payload.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"


def archive_records(records: DataFrame, folder: str) -> None:
    """Write records (``header``, ``payload``) to a new archive.

    Extra columns are stored in the headers table, except ``address`` and ``address_volume``. Null payloads are treated
    as empty. Duplicate rows are preserved, but only their headers take extra space.
    """
    payload = F.coalesce("payload", F.lit(b""))
    _store(
        records.withColumn("address", _content_address(payload)).drop("payload"),
        records.select(payload),
        folder,
    )


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime, revisit_bytes: int = 1000
) -> None:
    """Write a new archive with one record per input row (``page_id``, ``url``, ``html``).

    The payload is the UTF-8 encoded HTML. Among records that share a payload of at least ``revisit_bytes``, the one
    with the largest page id is the response and the rest are revisit records. The ids are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` header fields.

    Null HTML is treated as empty and a null URL as ``about:blank``. Whitespace and control characters in a URL become
    ``%20``. A page with a null id is never the target of a revisit. Rows tied for the largest id are all responses.
    Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    uri = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    metadata = settled(
        pages.select(
            "page_id",
            uri.alias("uri"),
            _content_address(payload).alias("address"),
            F.sha1(payload).alias("sha1"),
            F.length(payload).alias("size"),
            F.expr("uuid() AS uuid"),
        )
    )
    candidates = metadata.where(f"size >= {revisit_bytes} AND page_id IS NOT NULL")
    originals = candidates.groupBy("address").agg(
        F.max(F.struct("page_id", "uri", "uuid")).alias("original")
    )
    revisit_target = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    headers = metadata.join(settled(originals), "address", "left").withColumn(
        "original", revisit_target
    )
    address = F.when(F.isnull("original"), F.col("address")).otherwise(
        _content_address(F.lit(b""))
    )
    _store(
        headers.select(
            _build_warc_header(captured_at).alias("header"), address.alias("address")
        ),
        pages.select(payload),
        folder,
    )


def restore_records(
    spark: SparkSession, folder: str, volumes: Sequence[int] = range(NUM_VOLUMES)
) -> DataFrame:
    """Read the original records back from an archive. The query fails if a payload is missing or corrupt."""
    headers, payloads = (
        _read_volumes(spark, f"{folder}/{name}", volumes)
        for name in ("headers", "payloads")
    )
    valid_payloads = payloads.where(
        _content_address(F.col("payload")) == F.col("address")
    )
    missing_error = F.raise_error(
        F.concat(F.lit(f"{folder} has lost the payload "), F.hex("address"))
    )
    is_empty = F.col("address") == _content_address(F.lit(b""))
    joined = (
        headers.where(~is_empty)
        .join(valid_payloads, "address", "left")
        .withColumn("payload", F.coalesce("payload", missing_error))
    )
    return joined.unionByName(
        headers.where(is_empty).withColumn("payload", F.lit(b""))
    ).drop("address")


def _store(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write both archive tables, payloads first so that a committed header never references a missing payload."""
    keyed_payloads = (
        payloads.toDF("payload")
        .where("length(payload) > 0")
        .withColumn("address", _content_address(F.col("payload")))
    )
    # Partial aggregation deduplicates payloads before the shuffle. A second hash verifies that the copies are equal.
    hashes_match = F.min(F.xxhash64("payload")) == F.max(F.xxhash64("payload"))
    verified_payload = F.when(hashes_match, F.first("payload")).otherwise(
        F.raise_error(F.lit("different payloads have one SHA-256"))
    )
    distinct_payloads = keyed_payloads.groupBy("address").agg(
        verified_payload.alias("payload")
    )
    for name, table in (("payloads", distinct_payloads), ("headers", headers)):
        volume = F.expr(
            f"int(conv(hex(substring(address, 1, 1)), 16, 10)) * {NUM_VOLUMES} DIV 256"
        )
        writer = with_shuffle_cleanup(
            table.withColumn(_VOLUME_COLUMN, volume)
        ).write.partitionBy(_VOLUME_COLUMN)
        writer.parquet(f"{folder}/{name}", compression="zstd")
        write_json_document(
            table.sparkSession,
            f"{folder}/{name}/_schema.json",
            table.schema.jsonValue(),
        )


def _read_volumes(spark: SparkSession, path: str, volumes: Sequence[int]) -> DataFrame:
    schema = StructType.fromJson(read_json_document(spark, f"{path}/_schema.json")).add(
        _VOLUME_COLUMN, "integer"
    )
    return (
        spark.read.schema(schema)
        .parquet(path)
        .where(F.col(_VOLUME_COLUMN).isin(*volumes))
        .drop(_VOLUME_COLUMN)
    )


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _build_warc_header(captured_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull()
    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_headers = F.format_string(_HTTP_HEADERS, "size")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.expr("'<urn:uuid:' || uuid || '>'"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.expr("'sha1:' || sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE_URI),
        "WARC-Refers-To": F.expr("'<urn:uuid:' || original.uuid || '>'"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("original.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_headers)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_headers).cast(
        "binary"
    )
