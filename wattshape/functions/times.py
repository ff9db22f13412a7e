"""Timestamp helpers. All values are local wall-clock times (TIMESTAMP_NTZ), independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshape.functions.columns import quote

STANDARD_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_strict_timestamp(column: str) -> Column:
    """Parse a string column strictly as ``yyyy-MM-dd HH:mm:ss``, returning null for malformed or invalid timestamps.

    A cast alone also accepts padding, signs, short fields, fractions and zones. Each of those moves a separator or
    changes the first or last character, which is much cheaper to check per reading than matching a regular expression.
    """
    quoted_column = quote(column)

    def byte_at(position: int) -> str:
        return f"substr(binary({quoted_column}), {position}, 1)"

    separator_check = f"{byte_at(5)} = binary('-') AND {byte_at(11)} = binary(' ') AND {byte_at(17)} = binary(':')"
    boundary_check = f"octet_length({quoted_column}) = 19 AND {quoted_column} >= '0001' AND {byte_at(19)} BETWEEN binary('0') AND binary('9')"
    return F.expr(
        f"IF({separator_check} AND {boundary_check}, try_cast({quoted_column} AS TIMESTAMP_NTZ), NULL)"
    )


def parse_timestamp_with_format(column: str, time_format: str) -> Column:
    """Parse a string column with a Spark datetime pattern, returning null unless the entire value is a valid match."""
    if time_format == STANDARD_FORMAT:
        return parse_strict_timestamp(column)
    # Parse as UTC to avoid daylight-saving gaps in the session time zone.
    instant = F.try_to_timestamp(
        F.concat(F.col(quote(column)), F.lit(" Z")), F.lit(f"{time_format} X")
    )
    timestamp = timestamp_literal("1970-01-01") + F.unix_seconds(instant) * F.expr(
        "INTERVAL 1 SECOND"
    )
    return F.when(F.year(timestamp).between(1, 9999), timestamp)


def timestamp_literal(value: date | str) -> Column:
    """Convert a date, datetime or ISO string to a TIMESTAMP_NTZ literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def week_id(column: str) -> Column:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    return F.weekday(column) + 1


def format_to_minute(column: str) -> Column:
    """Format a TIMESTAMP_NTZ as ``yyyy-MM-dd HH:mm``. ``date_format`` would shift times in a daylight-saving gap."""
    return F.substring_index(F.col(column).cast("string"), ":", 2)
