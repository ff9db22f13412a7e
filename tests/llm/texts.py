"""Small test corpora. All texts are synthetic, generated from random syllables."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "dé", "zu", "pe", "gü")

# Column names the operators use internally, plus some that require escaping.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "_key",
    "_FOUND",
    "_fields",
    "found",
    "row",
    "sender",
    "node",
    "label",
    "start",
    "a.b",
    "a`b",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 6))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 900) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and blank texts, rare characters, a very long word, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\x00    語😀 İ",
        "x" * 5000,
        generate_text(901, 40),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(902, 40)),
        (None, generate_text(903, 40)),
        (None, None),
        (-(2**63), "a"),
    ]


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    local_rows = (
        rows.select(*columns).collect() if isinstance(rows, DataFrame) else rows
    )
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in local_rows
    )


def assert_preserves_extra_columns(
    operator: Callable[[DataFrame], DataFrame], docs_df: DataFrame, output_column: str
) -> None:
    """Assert that extra columns pass through unchanged and an existing ``output_column`` is overwritten."""
    result_df = operator(
        docs_df.withColumns(
            {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, output_column)}
        )
    )
    rows = result_df.collect()
    assert len(rows) == docs_df.count()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert all(row[output_column] != output_column for row in rows)
