from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import to_multiset
from wattshape.llm import token_counts
from wattshape.llm.binary_files import list_files
from wattshape.llm.token_counts import count_tokens

SEPARATOR = 2
FILES = {
    "random 100%.bin": np.random.default_rng(0).integers(0, 9, 1000).tolist(),
    "one-long.bin": [5] * 700 + [SEPARATOR],
    "only-separators.bin": [SEPARATOR] * 32,
    "unterminated.bin": [7] * 16,
    # The separator's byte pattern also appears across the boundary between two token ids.
    "misleading.bin": [512, 256, 512, 0, SEPARATOR],
    "empty.bin": [],
}


def brute_force_token_counts(path: Path, token_ids):
    start, doc_index = 0, 0
    for end in [i for i, token_id in enumerate(token_ids) if token_id == SEPARATOR] + [
        len(token_ids)
    ]:
        if start < len(token_ids):
            yield path.as_uri().rpartition("/")[
                2
            ], doc_index, start, end - start, end < len(token_ids)
        start, doc_index = end + 1, doc_index + 1


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 16), (">u4", 7), ("<u2", 1 << 20)]
)
def test_token_counts_match_sequential_scan(
    spark, tmp_path, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr(token_counts, "BLOCKS_PER_GROUP", 4)
    for name, token_ids in FILES.items():
        (tmp_path / name).write_bytes(
            np.array(token_ids, dtype).tobytes() + b"\x02" * (len(token_ids) == 16)
        )
    counts_df = count_tokens(
        list_files(spark, str(tmp_path)), SEPARATOR, dtype, block_tokens
    )
    expected = (
        row
        for name, token_ids in FILES.items()
        for row in brute_force_token_counts(tmp_path / name, token_ids)
    )
    assert to_multiset(
        counts_df.withColumn("path", F.substring_index("path", "/", -1)), "*"
    ) == to_multiset(expected)


def test_handles_duplicate_null_and_empty_file_listings(frame, tmp_path):
    (path := tmp_path / "a.bin").write_bytes(
        np.array([4, 4, SEPARATOR], "<u2").tobytes()
    )
    schema = "path string, length bigint, block string, n_tokens string"
    row = (path.as_uri(), 6, "x", "y")
    counts_df = count_tokens(
        frame(schema, [row, row, (None, 4, "", ""), ("gone", None, "", "")]), SEPARATOR
    )
    assert to_multiset(counts_df, "*") == to_multiset([(path.as_uri(), 0, 0, 2, True)])
    assert count_tokens(frame(schema, []), SEPARATOR).collect() == []
