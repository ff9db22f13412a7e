"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshape.sources import schemas

NAN = float("nan")


def get_test_data_dir(name: str) -> str:
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(root_dir) / name)


def write_table(path: Path, schema: str, rows: Iterable[Sequence | dict]) -> None:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(struct)), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write rows as Parquet input tables. Columns missing from a dict row are null."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", schemas.TABLES[name], rows)
    return str(data_dir)


def make_daily_readings(
    user_id: int,
    day: date,
    watts: float | Sequence[float],
    missing_slots: Iterable[int] = (),
    received_on: date | None = None,
) -> list[tuple]:
    """Return one reading per 15-minute slot, skipping the 1-based slots in ``missing_slots``."""
    profile = [watts] * 96 if isinstance(watts, float) else watts
    start = datetime.combine(day, datetime.min.time())
    return [
        (
            user_id,
            0,
            str(start + timedelta(minutes=15 * i)),
            float(value),
            received_on or day,
        )
        for i, value in enumerate(profile)
        if i + 1 not in missing_slots
    ]


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, in a deterministic order that tolerates small floating-point differences."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )
    is_inexact = [
        pa.types.is_floating(field.type) or pa.types.is_list(field.type)
        for field in arrow_table.schema
    ]
    column_order = sorted(range(len(is_inexact)), key=is_inexact.__getitem__)
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def macro_f1(pairs: Sequence[tuple[int, int]]) -> float:
    """Compute a reference macro F1 score from (label, prediction) pairs."""
    labels = {label for pair in pairs for label in pair}
    return sum(label_f1(pairs, label) for label in labels) / len(labels)


def label_f1(pairs: Sequence[tuple[int, int]], label: int) -> float:
    occurrences = sum(pair.count(label) for pair in pairs)
    return 2 * pairs.count((label, label)) / occurrences if occurrences else 0.0


def accuracy(pairs: Sequence[tuple[int, int]]) -> float:
    return sum(label == prediction for label, prediction in pairs) / len(pairs)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_exported_text(export_dir: str, encoding: str = "utf-8") -> list[str]:
    """Return the contents of each part file in an export."""
    return [
        part.read_bytes().decode(encoding)
        for part in sorted(Path(export_dir).glob("part-*"))
    ]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{format_type(data_type.value_type)}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(value: object) -> tuple:
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
