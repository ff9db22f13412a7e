"""Access to files too large for one row: Spark lists them, and tasks read byte ranges through Arrow filesystems."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` (URI) and ``length`` (bytes) of each file, skipping hidden and empty files."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.selectExpr("_metadata.file_path AS path", "length")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on a shared mount, HDFS, S3, Google Cloud Storage or Azure for random-access reads."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop uses the s3a:// scheme, but Arrow expects s3://.
    return pyarrow.fs.FileSystem.from_uri(
        "s3" + uri.removeprefix("s3a") if uri.startswith("s3a:") else uri
    )
