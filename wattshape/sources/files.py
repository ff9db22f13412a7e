"""List directories and read or write small metadata files on any file system that Spark supports.

PySpark has no public file system API, so this module calls Hadoop's through the JVM. No other module does.
"""

from __future__ import annotations

from contextlib import closing
from functools import lru_cache
from types import SimpleNamespace

from pyspark import SparkContext
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if there is no such directory."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string, which is much faster for large listings than a Py4J call per path.
    jvm = _jvm_handles(spark.sparkContext)
    paths = (
        jvm.as_sequence(jvm.paths_of(fs.listStatus(hadoop_path)))
        .mkString("\0")
        .split("\0")
    )
    names = (path.rpartition("/")[2] for path in paths)
    return sorted(name for name in names if name and not name.startswith((".", "_")))


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a new file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def _resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm = _jvm_handles(spark.sparkContext)
    hadoop_path = jvm.path(path)
    return hadoop_path.getFileSystem(jvm.configuration), hadoop_path


@lru_cache(maxsize=1)
def _jvm_handles(context: SparkContext) -> SimpleNamespace:
    return SimpleNamespace(
        configuration=context._jsc.hadoopConfiguration(),
        path=context._jvm.org.apache.hadoop.fs.Path,
        paths_of=context._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths,
        as_sequence=context._jvm.scala.Predef.genericWrapArray,
    )
