"""Sparse feature vectors of hashed word and character n-grams, with linear scoring."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wattshape.llm import ragged
from wattshape.llm.words import TextBuffer, window_hashes

# The 32-bit Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LOWERCASE_LETTERS_TABLE = re.sub(rb"[^a-z\x80-\xFF]", b" ", bytes(range(256)).lower())


class SparseRows(NamedTuple):
    """Sparse vectors in compressed sparse row (CSR) format, with ``indices`` sorted within each row."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(
            weights.take(self.indices) * self.values, self.bounds
        )

    def where(self, row_mask: np.ndarray) -> SparseRows:
        lengths = np.diff(self.bounds)
        value_mask = np.repeat(row_mask, lengths)
        return SparseRows(
            self.indices[value_mask],
            self.values[value_mask],
            ragged.lengths_to_offsets(lengths[row_mask]),
        )


@dataclass(frozen=True)
class HashedNgrams:
    """Hashing vectorizer that counts the n-grams of each full text in ``2 ** bits`` buckets.

    Each value is the square root of the bucket's relative frequency, so vectors have unit L2 norm and frequent n-grams
    do not dominate. ``letters_only`` lowercases A-Z and replaces all non-letter ASCII characters with spaces.
    """

    bits: int
    char_orders: tuple[int, ...]
    word_orders: tuple[int, ...] = ()
    letters_only: bool = False

    @property
    def size(self) -> int:
        return 1 << self.bits

    def vectors(self, column: pa.Array) -> SparseRows:
        texts = TextBuffer.of(column)
        if self.letters_only:
            texts = TextBuffer(
                texts.data.translate(_LOWERCASE_LETTERS_TABLE), texts.bounds
            )
        key_type = np.uint32 if (len(column) + 1) * self.size < 1 << 32 else np.uint64
        text_keys = np.arange(len(column) + 1, dtype=key_type) << key_type(self.bits)
        keys = np.concatenate(
            [*self._char_keys(texts, text_keys), *self._word_keys(texts, text_keys)]
        )
        keys.sort()
        run_offsets = ragged.find_run_offsets(
            keys[: np.searchsorted(keys, text_keys[-1])]
        )
        unique_keys = keys[run_offsets[:-1]]
        row_offsets = np.searchsorted(unique_keys, text_keys)
        totals = np.repeat(
            np.diff(run_offsets[row_offsets]).astype(np.float32), np.diff(row_offsets)
        )
        values = np.sqrt(np.diff(run_offsets).astype(np.float32) / totals)
        return SparseRows(
            (unique_keys & key_type(self.size - 1)).astype(np.intp), values, row_offsets
        )

    def _char_keys(self, texts: TextBuffer, text_keys: np.ndarray) -> list[np.ndarray]:
        """Pack each character n-gram's text index and hash bucket into one integer key.

        N-grams that cross a text boundary get a sentinel key that sorts last.
        """
        decoded_texts = [
            texts.data[start:end].decode(errors="replace")
            for start, end in pairwise(texts.bounds.tolist())
        ]
        chars = np.frombuffer("".join(decoded_texts).encode("utf-32-le"), np.uint32)
        char_text_keys = np.repeat(text_keys[:-1], list(map(len, decoded_texts)))
        keys = []
        rolling_hashes = np.zeros(len(chars) + 1, np.uint32)
        for order in range(1, max(self.char_orders) + 1):
            rolling_hashes = (
                rolling_hashes[:-1] ^ chars[order - 1 :]
            ) * _HASH_MULTIPLIER
            if order in self.char_orders:
                start_text_keys = char_text_keys[: len(rolling_hashes)]
                keys.append(
                    start_text_keys | rolling_hashes >> np.uint32(32 - self.bits)
                )
                keys[-1][start_text_keys != char_text_keys[order - 1 :]] = text_keys[-1]
        return keys

    def _word_keys(self, texts: TextBuffer, text_keys: np.ndarray) -> list[np.ndarray]:
        if not self.word_orders:
            return []
        words, keys = texts.words(), []
        hashes = words.hashes()
        for order in self.word_orders:
            starts, text_indices = words.windows(order)
            buckets = window_hashes(hashes, order)[starts] >> np.uint64(64 - self.bits)
            keys.append(text_keys[text_indices] | buckets.astype(text_keys.dtype))
        return keys
