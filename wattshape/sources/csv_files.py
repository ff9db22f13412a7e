"""Read and write CSV files with name-based column matching, legacy encodings and BOMs, preserving text exactly."""

from __future__ import annotations

import csv
import urllib.parse
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from wattshape.functions.columns import collection_literal, named
from wattshape.session import configured, materialize
from wattshape.sources import files
from wattshape.sources.workspace import Output

BYTE_ORDER_MARK = "\ufeff"

# Quotes are escaped by doubling (RFC 4180), so backslashes are literal. Whitespace is not trimmed.
DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_HEADER_BYTES = 1 << 16
_HEADER_READERS = 8

# Matches a line that ends inside a quoted value, assuming it starts outside one.
_UNCLOSED_QUOTE_PATTERN = (
    r"""^(?:(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?,)*+"(?:[^"]++|"")*+\z"""
)
# Limits for reassembling multiline rows. Beyond these, fall back to reading each file in a single task.
MAX_JOINED_LINES = 10_000
_MAX_LISTED_FILES = 1_000


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    *,
    required: Sequence[str] = (),
    aliases: Mapping[str, str] | None = None,
    encoding: str = "UTF-8",
    split: bool = False,
    keep_others: bool = False,
    path_column: str | None = None,
) -> DataFrame:
    """Read CSV files into one declared schema, allowing headers to differ in spelling, case and column order.

    Each path is a file or a directory of files that share a header. One header is sampled per path, paths with the
    same header are read in a single scan, and every file is validated against that header. A missing ``required``
    column raises an error. Other missing columns and values of the wrong type become null. Undeclared columns are
    dropped, or kept as strings if ``keep_others`` is set.

    Each file is read by one task unless ``split`` is set, which needs UTF-8 and an extra pass to find multiline values.
    """
    target_schema = StructType.fromDDL(schema)
    fields_by_name = {field.name.lower(): field for field in target_schema}
    fields_by_name.update(
        {alias.lower(): target_schema[name] for alias, name in (aliases or {}).items()}
    )

    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        for path, header in zip(
            paths,
            pool.map(lambda path: _read_header_line(spark, path, encoding), paths),
            strict=True,
        ):
            if header:
                paths_by_header[header].append(path)

    if paths and required and not paths_by_header:
        raise ValueError(
            f"{paths[0]} has no header, and so lacks {', '.join(required)}"
        )

    def scan_group(header: str, group_paths: list[str]) -> DataFrame:
        fields = [
            fields_by_name.get(name.strip().lower(), StructField(name, StringType()))
            for name in _parse_header(header)
        ]
        if missing := [name for name in required if target_schema[name] not in fields]:
            raise ValueError(
                f"the header of {group_paths[0]} lacks {', '.join(missing)}"
            )
        scan_fn = _scan_in_splits if split else partial(_scan, encoding=encoding)
        df = scan_fn(spark, group_paths, header, [field.dataType for field in fields])
        source_columns = {field.name: F.col(f"_{i}") for i, field in enumerate(fields)}
        columns = [
            source_columns.pop(f.name, F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target_schema
        ]
        columns += [
            column.alias(name)
            for name, column in source_columns.items()
            if keep_others and name
        ]
        return df.select(
            *columns, *([F.col("path").alias(path_column)] if path_column else [])
        )

    if not paths_by_header:
        return spark.createDataFrame(
            [], schema + (f", {path_column} string" if path_column else "")
        )
    group_dfs = (
        scan_group(header, group_paths)
        for header, group_paths in paths_by_header.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), group_dfs)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 CSV with schema inference, which costs an extra pass over the data."""
    return spark.read.options(**DIALECT, multiLine=True, inferSchema=True).csv(path)


def export_csv(
    df: DataFrame,
    output: Output,
    *,
    byte_order_mark: bool = False,
    encoding: str = "UTF-8",
) -> str:
    """Write ``df`` as a new export version and return its directory. Every part file includes the header.

    Spreadsheets need the byte order mark to recognise UTF-8.
    """
    export_df = with_byte_order_mark(df) if byte_order_mark else df
    time_casts = {
        name: named(name).cast("string")
        for name, dtype in export_df.dtypes
        if dtype in ("date", "timestamp_ntz")
    }
    with output.new_version() as version_dir:
        export_df.withColumns(time_casts).write.options(
            **DIALECT, encoding=encoding
        ).csv(version_dir)
    return version_dir


def with_byte_order_mark(df: DataFrame) -> DataFrame:
    """Prefix the first column name with a byte order mark so that every output file starts with one."""
    first_column, *other_columns = df.columns
    if set(first_column) & set(',"\r\n'):
        raise ValueError(
            f"the first column name, {first_column!r}, needs quotes and so cannot follow a byte order mark"
        )
    return df.toDF(BYTE_ORDER_MARK + first_column, *other_columns)


def legacy_encodings(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow actions inside the block to read and write encodings such as Big5, which Spark rejects by default."""
    return configured(spark, "spark.sql.legacy.javaCharsets", "true")


def _scan(
    spark: SparkSession,
    paths: list[str],
    header: str,
    types: Sequence[DataType],
    encoding: str,
    whole: bool = True,
) -> DataFrame:
    """Read files that share a header into a ``path`` column and positional columns ``_0``, ``_1``, etc."""
    fields = [
        StructField(name, dtype)
        for name, dtype in zip(_parse_header(header), types, strict=True)
    ]
    columns = [named(field.name) for field in fields]
    # Set lineSep explicitly, because auto-detection would also normalise CRLF inside quoted values.
    reader = spark.read.options(
        **DIALECT, encoding=encoding, multiLine=whole, enforceSchema=False, lineSep="\n"
    )
    if header.endswith("\r\n"):
        # Splitting on LF leaves a carriage return on blank lines and at the end of an unquoted last value.
        reader = reader.option("comment", "\r")
        fields[-1] = StructField(
            fields[-1].name + ("" if header.endswith('"\r\n') else "\r"), StringType()
        )
        columns[-1] = F.nullif(
            F.regexp_replace(named(fields[-1].name), r"\r\z", ""), F.lit("")
        ).try_cast(types[-1])
    positional_columns = (column.alias(f"_{i}") for i, column in enumerate(columns))
    return reader.csv(paths, StructType(fields)).select(
        F.col("_metadata.file_path").alias("path"), *positional_columns
    )


def _scan_in_splits(
    spark: SparkSession, paths: list[str], header: str, types: Sequence[DataType]
) -> DataFrame:
    """Like ``_scan``, but split large files across tasks. A multiline row always has a line with an odd quote count."""
    odd_quote_files = (
        _read_lines(spark, paths)
        .where("odd_quotes")
        .select("path")
        .distinct()
        .take(_MAX_LISTED_FILES)
    )
    if len(odd_quote_files) in (0, _MAX_LISTED_FILES):
        return _scan(spark, paths, header, types, "UTF-8", whole=bool(odd_quote_files))
    uris = [row.path for row in odd_quote_files]
    single_line_df = _scan(spark, paths, header, types, "UTF-8", whole=False).where(
        ~F.col("path").isin(uris)
    )
    raw_lines_df = _read_lines(spark, paths).where(F.col("path").isin(uris))
    # Materialize to keep line numbers stable: they depend on the splits, which vary with the available executors.
    lines_df = materialize(
        raw_lines_df.withColumn("line_no", F.monotonically_increasing_id())
    )
    row_starts = _find_multiline_rows(lines_df)
    if row_starts is None or any(
        _read_header_line(spark, urllib.parse.unquote(uri), "UTF-8") != header
        for uri in uris
    ):
        return single_line_df.union(
            _scan(spark, paths, header, types, "UTF-8").where(F.col("path").isin(uris))
        )

    in_multiline_row = F.expr(f"line_no IN ({', '.join(map(str, [-1, *row_starts]))})")
    reassembled_df = (
        lines_df.where(in_multiline_row)
        .groupBy(
            "path",
            collection_literal(row_starts, "map<string, bigint>")[
                F.col("line_no").cast("string")
            ],
        )
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list((line_no, value))).value, '\n') AS value"
            )
        )
    )
    text = F.regexp_replace("value", r"\r\z", "")
    rows_df = (
        lines_df.where(~in_multiline_row)
        .select("path", "value")
        .union(reassembled_df.select("path", "value"))
    )
    ddl = StructType(
        [StructField(f"_{i}", dtype) for i, dtype in enumerate(types)]
    ).toDDL()
    data_df = rows_df.where((F.trim(text) != "") & (text != header.rstrip("\r\n")))
    return single_line_df.union(
        data_df.select("path", F.from_csv(text, ddl, DIALECT).alias("row")).select(
            "path", "row.*"
        )
    )


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    odd_quotes_expr = """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS odd_quotes"""
    metadata_exprs = (
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
    )
    return spark.read.text(paths, lineSep="\n").selectExpr(
        *metadata_exprs, "value", odd_quotes_expr
    )


def _find_multiline_rows(lines_df: DataFrame) -> dict[int, int] | None:
    """Map each line of a multiline row to its start line. Return None if there are too many or a row spans splits."""
    odd_quotes_df = lines_df.where("odd_quotes").select(
        "path", "split", "line_no", F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    odd_quote_lines = sorted(odd_quotes_df.take(MAX_JOINED_LINES))
    row_starts = {}
    open_row = None
    for *split_key, line_no, opens_quote in odd_quote_lines:
        if open_row is None:
            open_row = (split_key, line_no) if opens_quote else None
        elif (
            open_row[0] == split_key
            and len(row_starts) + line_no - open_row[1] < MAX_JOINED_LINES
        ):
            row_starts |= dict.fromkeys(range(open_row[1], line_no + 1), open_row[1])
            open_row = None
        else:
            break
    return None if open_row or len(odd_quote_lines) == MAX_JOINED_LINES else row_starts


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header]))


def _read_header_line(spark: SparkSession, path: str, encoding: str) -> str:
    """Return the first line, including its line ending, of a file or of the first non-empty file in a directory."""
    if files.is_folder(spark, path):
        headers = (
            _read_header_line(spark, f"{path}/{name}", encoding)
            for name in files.list_names(spark, path)
        )
        return next(filter(None, headers), "")
    line, line_ending, _ = files.read_bytes(spark, path, _HEADER_BYTES).partition(b"\n")
    if len(line) == _HEADER_BYTES:
        raise ValueError(f"{path} does not start with a header line")
    return (line + line_ending).decode(encoding).removeprefix(BYTE_ORDER_MARK)
