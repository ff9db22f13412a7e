from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import words_of
from wattshape.llm.ngrams import HashedNgrams
from wattshape.llm.words import TextBuffer, window_hashes

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\t\x00é語", max_size=40), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = TextBuffer.of(pa.array(["left out", *texts], pa.string())[1:]).words()
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts().tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(words.hashes()))
        == len(set(zip(expected, words.hashes(), strict=True)))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.randoms())
def test_removes_only_masked_words(texts, rng):
    words = TextBuffer.of(pa.array(texts, pa.string())).words()
    removal_mask = np.array([rng.random() < 0.5 for _ in range(len(words))], bool)
    mask_iter = iter(removal_mask)
    expected = [
        [word for word in words_of(text) if not next(mask_iter)] for text in texts
    ]
    assert list(map(words_of, words.without(removal_mask).to_pylist())) == expected
    assert words.joined(~removal_mask).to_pylist() == list(map(" ".join, expected))
    assert words.without(removal_mask & False).to_pylist() == [
        text or "" for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 14))
def test_window_hashes_are_equal_iff_windows_are_equal(letters, length):
    hashes = window_hashes(
        TextBuffer.of(pa.array([" ".join(letters)])).words().hashes(), length
    )
    windows = [tuple(letters[i : i + length]) for i in range(len(letters) - length + 1)]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_vectors_have_unit_norm_and_are_independent_of_batch(texts):
    vectorizer = HashedNgrams(10, (1, 2, 3), (1, 2))
    batch_vectors = vectorizer.vectors(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        unbatched = vectorizer.vectors(pa.array([text], pa.string()))
        batched = batch_vectors.where(np.arange(len(texts)) == i)
        assert (
            unbatched.indices.tolist() == batched.indices.tolist()
            and unbatched.values.tolist() == batched.values.tolist()
        )
        assert np.isclose(unbatched.values @ unbatched.values, 1)
