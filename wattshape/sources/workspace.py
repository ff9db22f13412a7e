"""Versioned storage for job outputs.

An output is a directory of timestamped versions. A version becomes visible once its empty commit marker exists,
and the marker is written last::

    day_profiles/stored_version=00000001_20180801T020000_replace_5be1f0c2/part-*.parquet
    day_profiles/_commits/00000001_20180801T020000_replace_5be1f0c2

Commits are therefore atomic: readers never see a partial write, and an interrupted run can safely be retried.
Nothing is overwritten or deleted, so earlier versions remain as backups. Each output supports only one writer
at a time.
"""

from __future__ import annotations

import json
import re
import urllib.parse
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshape.functions.columns import quote
from wattshape.functions.times import timestamp_literal
from wattshape.session import shared_folder
from wattshape.sources import files

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"

_VERSION_COLUMN = "stored_version"
_NUMBER_DIGITS = 8

# Upserts since the last replace are merged on read, so compact the table after this many consecutive upserts.
MAX_UPSERTS = 8


@dataclass(frozen=True)
class Version:
    """A committed write, numbered from 1. ``label`` identifies its input and serves as an idempotency key."""

    number: int
    folder: str
    kind: str
    label: str


class Output:
    """A versioned output in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        versions = []
        for name in files.list_names(self.spark, f"{self.path}/_commits"):
            number, _, kind, _, *label = name.split("_", 4)
            versions.append(
                Version(int(number), self._folder(name), kind, "".join(label))
            )
        return versions

    def exists(self) -> bool:
        return bool(self.versions())

    def current(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        return versions[-1]

    def numbered(self, number: int) -> Version:
        for version in self.versions():
            if version.number == number:
                return version
        raise LookupError(f"there is no version {number} of {self.path}")

    def labelled(self, label: str) -> Version | None:
        return next(
            (
                version
                for version in self.versions()
                if label and version.label == label
            ),
            None,
        )

    @contextmanager
    def new_version(self, kind: str = REPLACE, label: str = "") -> Iterator[str]:
        """Yield a directory for a new version and commit it if the block exits without an error."""
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(
                f"a label may only hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        number = len(self.versions()) + 1
        name = f"{number:0{_NUMBER_DIGITS}d}_{datetime.now():%Y%m%dT%H%M%S}_{kind}_{uuid.uuid4().hex[:8]}"
        name += f"_{label}" if label else ""
        yield self._folder(name)
        if len(self.versions()) >= number:
            raise RuntimeError(
                f"another run changed {self.path} in the meantime; run this one again"
            )
        files.create(self.spark, f"{self.path}/_commits/{name}")

    def _folder(self, name: str) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={name}"


class Document(Output):
    """A small JSON document, such as settings, a report or model weights."""

    def save(self, content: Any, label: str = "") -> None:
        with self.new_version(label=label) as version_dir:
            write_json_document(self.spark, f"{version_dir}/document.json", content)

    def load(self, label: str = "") -> Any:
        """Load the latest version, or the latest with ``label`` if one is given."""
        matches = [
            version for version in self.versions() if label in ("", version.label)
        ]
        if not matches:
            raise FileNotFoundError(
                f"nothing is stored at {self.path}" + (f" as {label}" if label else "")
            )
        return read_json_document(self.spark, f"{matches[-1].folder}/document.json")


class Table(Output):
    """A Parquet table. Appends and upserts write only the changed rows; ``key`` is the primary key for upserts."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        super().__init__(spark, path)
        self.key = list(key)

    def replace(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table contents with ``df`` and return the rows read back from storage."""
        return self._write(df, REPLACE, label, partition_by)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` unless ``label`` is already committed, and return the rows stored for that write."""
        return self._write(df, APPEND, label)

    def upsert(self, df: DataFrame, label: str = "") -> DataFrame:
        """Like ``append``, but new rows replace existing rows with the same key. Keys must not be null."""
        if not self.key:
            raise ValueError(f"{self.path} needs a key for upserts")
        written_df = self._write(df, UPSERT, label)
        if [version.kind for version in self.versions()[-MAX_UPSERTS:]] == [
            UPSERT
        ] * MAX_UPSERTS:
            self.compact()
        return written_df

    def read(
        self, as_of: Version | None = None, *, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current or ``as_of`` snapshot: the last replace with all later changes applied.

        ``among`` holds a subset of the key columns. If given, rows are filtered by a semi join on it before merging.
        """
        target_version, versions = as_of or self.current(), self.versions()
        versions = versions[: versions.index(target_version) + 1]
        base_index = max(
            (i for i, version in enumerate(versions) if version.kind == REPLACE),
            default=0,
        )
        base, *deltas = versions[base_index:]
        layout = self._layout(target_version)
        if "dates" in layout:
            return self._scan_dates(layout, layout["dates"])

        def scan_versions(selected_versions: Sequence[Version]) -> DataFrame:
            df = self._scan([version.folder for version in selected_versions], layout)
            return (
                df
                if among is None
                else df.join(among, among.columns, "left_semi").to(df.schema)
            )

        if all(version.kind != UPSERT for version in deltas):
            return scan_versions([base, *deltas]).drop(_VERSION_COLUMN)
        changed_df = scan_versions(deltas)
        key = layout["key"]
        unchanged_df = (
            scan_versions([base])
            .join(changed_df.select(key), key, "left_anti")
            .drop(_VERSION_COLUMN)
        )
        latest_df = (
            _latest_per_key(changed_df, key)
            if len(deltas) > 1
            else changed_df.drop(_VERSION_COLUMN)
        )
        return latest_df.unionByName(unchanged_df)

    def read_version(self, version: Version) -> DataFrame:
        """Read only the rows written in ``version``."""
        return self._scan([version.folder], self._layout(version)).drop(_VERSION_COLUMN)

    def read_numbered(self, number: int) -> DataFrame:
        return self.read_version(self.numbered(number))

    def compact(self) -> DataFrame:
        """Compact all changes into a single version so that reads need no merge."""
        return (
            self.read()
            if self.current().kind == REPLACE
            else self.replace(self.read().hint("rebalance"))
        )

    def _write(
        self, df: DataFrame, kind: str, label: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        existing_version = self.labelled(label)
        if existing_version:
            return self.read_version(existing_version)
        layout = {"schema": df.schema.jsonValue(), "key": self.key}
        with self.new_version(kind, label) as version_dir:
            df.write.partitionBy(*partition_by).parquet(version_dir)
            write_json_document(self.spark, f"{version_dir}/_layout.json", layout)
        return self._scan([version_dir], layout).drop(_VERSION_COLUMN)

    def _layout(self, version: Version) -> dict:
        return read_json_document(self.spark, f"{version.folder}/_layout.json")

    def _scan(self, version_dirs: Sequence[str], layout: dict) -> DataFrame:
        schema = (
            StructType.fromJson(layout["schema"])
            .add(_VERSION_COLUMN, "string")
            .toNullable()
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*version_dirs).to(schema)

    def _scan_dates(self, layout: dict, dates: Iterable[str]) -> DataFrame:
        """Read the given date partitions of a version written by ``DatePartitionedTable``."""
        partition_paths = [
            f"{self.path}/{layout['dates'][day]}" for day in sorted(dates)
        ]
        return self.spark.read.schema(StructType.fromJson(layout["schema"])).parquet(
            *partition_paths
        )


def _latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    columns = [name for name in df.columns if name != _VERSION_COLUMN]
    latest_values = [
        F.expr(f"max_by({quote(name)}, _number)").alias(name)
        for name in columns
        if name not in key
    ]
    versioned_df = df.withColumn(
        "_number", F.expr(f"int(left({_VERSION_COLUMN}, {_NUMBER_DIGITS}))")
    )
    return (
        versioned_df.groupBy(*key)
        .agg(F.max("_number"), *latest_values)
        .selectExpr(*map(quote, columns))
    )


class Workspace:
    """A job's output directory. ``root`` defaults to a new directory under the session's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_run_folder(shared_folder(spark))
        self.run_time = datetime.now()

    def table(self, name: str, key: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.root}/{name}", key)

    def document(self, name: str) -> Document:
        return Document(self.spark, f"{self.root}/documents/{name}")

    def export(self, name: str) -> Output:
        return Output(self.spark, f"{self.root}/exports/{name}")

    def experiment(self, name: str) -> Workspace:
        """Return the nested workspace for a model name. The name is URL-encoded, so any string is safe."""
        return Workspace(
            self.spark,
            f"{self.root}/experiments/named-{urllib.parse.quote(name, safe='')}",
        )

    def stamped(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``reporttime`` set to this run's timestamp."""
        return df.withColumn("reporttime", timestamp_literal(self.run_time))


def new_run_folder(parent_dir: str) -> str:
    """Return a unique run path under ``parent_dir``. Run paths sort by creation time."""
    return f"{parent_dir}/run-{datetime.now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_json_document(spark: SparkSession, path: str, content: Any) -> None:
    files.create(
        spark,
        path,
        json.dumps(content, ensure_ascii=False, default=_to_serializable).encode(),
    )


def read_json_document(spark: SparkSession, path: str) -> Any:
    return json.loads(files.read_bytes(spark, path))


def _to_serializable(value: Any) -> Any:
    """Convert NumPy values to lists or numbers, and dates to ISO strings."""
    return value.tolist() if hasattr(value, "tolist") else value.isoformat()
