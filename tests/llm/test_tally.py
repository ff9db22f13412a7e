from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import to_multiset, generate_text
from wattshape.llm import tally
from wattshape.llm.tally import (
    WindowAggregator,
    WindowBatch,
    aggregate_corpus_windows,
    deduplicate_within_batches,
)
from wattshape.llm.words import TextBuffer


@pytest.mark.parametrize("blocks", [1, 40, 20_000, 25_000_000])
def test_word_counts_are_correct_for_any_block_count(frame, blocks):
    texts = [generate_text(i, 30) + " everywhere" for i in range(60)] + [
        " " * i for i in range(40)
    ]

    def extract_windows(block):
        words = TextBuffer.of(block["text"]).words()
        return WindowBatch(
            words.hashes(), words.hashes(), np.ones((len(words), 1), np.int64), (words,)
        )

    def build_output(block, windows, totals):
        return {"word": windows.context[0].strings(), "times": totals[:, 0]}

    deduplicated_df = deduplicate_within_batches(
        frame("text string", [(text,) for text in texts + texts[:1] * 50]).repartition(
            3
        )
    )
    text_bytes = blocks * tally.BLOCK_BYTES
    counts_df = aggregate_corpus_windows(
        WindowAggregator(np.add, 5),
        deduplicated_df,
        text_bytes,
        extract_windows,
        build_output,
        "word string, times bigint",
    )
    expected = Counter(" ".join(texts).split())
    assert to_multiset(counts_df, "word", "times") == {
        (word, count): count for word, count in expected.items()
    }


def test_shuffle_count_does_not_grow_with_corpus_size(frame, capsys):
    texts_df = frame("text string", [("word",)])

    def count_shuffles(text_bytes):
        aggregate_corpus_windows(
            WindowAggregator(np.add, 5), texts_df, text_bytes, None, None, "word string"
        ).explain()
        return capsys.readouterr().out.count("Exchange")

    assert count_shuffles(1 << 40) == count_shuffles(1 << 30) > 0
