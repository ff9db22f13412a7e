"""JSON exports. All layouts are UTF-8 JSON Lines with explicit nulls and unescaped Chinese text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshape.functions.columns import named, nan_to_null
from wattshape.sources.workspace import Output

ROWS_PER_PAGE = 2_000


def export_json(
    df: DataFrame, output: Output, layout: str = "records", key: str | None = None
) -> str:
    """Write ``df`` as a new export version and return its directory. See ``json_lines`` for the layouts."""
    lines_df = json_lines(df, layout, key)
    with output.new_version() as version_dir:
        lines_df.write.text(version_dir)
    return version_dir


def json_lines(
    df: DataFrame, layout: str = "records", key: str | None = None
) -> DataFrame:
    """Serialize ``df`` to JSON strings in a single ``value`` column.

    * ``records``: ``{column: value}`` for each row.
    * ``index``: ``{key: {column: value}}`` for each row.
    * ``columns``: ``{column: {key: value}}`` for each page of about ``ROWS_PER_PAGE`` rows.

    The keyed layouts require a unique, non-null ``key`` column. Their lines can be merged into one object for the
    whole table, so no single task has to hold that object in memory.
    """
    if layout not in ("records", "index", "columns"):
        raise ValueError(
            f"unknown JSON layout {layout!r}; use records, index or columns"
        )
    df = nan_to_null(df)
    if layout == "records":
        return df.select(_to_json_column(F.struct("*")))
    if key not in df.columns:
        raise ValueError(f"the {layout} layout needs a key column")
    key_col = named(key).cast("string")
    value_cols = [name for name in df.columns if name != key]
    if layout == "index":
        return df.select(
            _to_json_column(F.create_map(key_col, F.struct(*map(named, value_cols))))
        )
    page_id = F.pmod(
        F.xxhash64(key_col), F.lit(max(1, math.ceil(df.count() / ROWS_PER_PAGE)))
    )
    maps = [
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct(key_col, named(c))))
        ).alias(c)
        for c in value_cols
    ]
    return df.groupBy(page_id).agg(_to_json_column(F.struct(*maps))).select("value")


def _to_json_column(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"}).alias("value")
