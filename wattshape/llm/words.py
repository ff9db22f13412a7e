"""Vectorized extraction of words, lines and sliding windows as UTF-8 byte offsets and 64-bit hashes."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattshape.llm import ragged


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

# The increment and the two multipliers of SplitMix64.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to 64-bit values in place."""
    for multiplier in (_FIRST, _SECOND):
        values ^= values >> np.uint64(31)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered ``(left, right)`` pair."""
    return mix_bits(left * _GOLDEN + np.asarray(right).astype(np.uint64, copy=False))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` values by recursively combining the hashes of its two halves."""
    if window_size == 1 or len(hashes) < window_size:
        return hashes[: max(0, len(hashes) - window_size + 1)]
    half_hashes = window_hashes(hashes, (window_size + 1) // 2)
    return combine_hashes(
        half_hashes[: -(window_size // 2)], half_hashes[window_size // 2 :]
    )


def pack_leading_bytes(
    data: bytes, starts: np.ndarray | slice, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a uint64. ``data`` must end with seven padding bytes."""
    return (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span."""
    lengths = ends - starts
    hashes = combine_hashes(
        lengths.view(np.uint64), pack_leading_bytes(data, starts, lengths)
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_block_counts)
    offsets = 8 * ragged.concat_ranges(1, tail_block_counts)
    tail_hashes = combine_hashes(
        (-offsets).view(np.uint64),
        pack_leading_bytes(
            data, starts[span_idx] + offsets, lengths[span_idx] - offsets
        ),
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, ragged.lengths_to_offsets(tail_block_counts)[:-1]
    )
    return hashes


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated texts, each prefixed with a newline so that no word spans two texts. Nulls are treated as empty."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> TextBuffer:
        """Build a buffer from Arrow strings. ``lower`` lowercases ASCII letters only, preserving byte offsets."""
        prefixed = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b"\n"
        )
        values, offsets = ragged.from_arrow(prefixed, np.uint8)
        data = b"".join([values.data, b"\n" * 8])
        return cls(data.lower() if lower else data, offsets)

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(table), bool, self.bounds[-1])

    def words(self, table: bytes = NOT_SPACE) -> WordSpans:
        """Split the texts into words, defined as maximal runs of bytes in a ``byte_class``."""
        in_word = np.frombuffer(self.data.translate(table), bool)
        transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = transitions[0::2] + 1
        return WordSpans(
            self, starts, transitions[1::2] + 1, np.searchsorted(starts, self.bounds)
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        data = np.frombuffer(self.data, np.uint8)
        offsets = np.column_stack([starts, ends]).ravel()
        if len(offsets) and np.all(offsets[1:] >= offsets[:-1]):
            return ragged.to_strings(data, offsets).take(np.arange(0, len(offsets), 2))
        return ragged.to_strings(
            data[ragged.concat_ranges(starts, ends - starts)],
            ragged.lengths_to_offsets(ends - starts),
        )


@dataclass(frozen=True)
class WordSpans:
    """Start and end offsets of each word in ``texts.data``. Text ``i`` has words ``bounds[i] : bounds[i + 1]``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.texts.data, self.starts, self.ends)

    def strings(self) -> pa.StringArray:
        return self.texts.excerpts(self.starts, self.ends)

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every window of ``window_size`` words within a single text."""
        counts = np.maximum(self.counts() - window_size + 1, 0)
        return ragged.concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, last word index and text index of each run of selected words within a text."""
        positions = np.flatnonzero(mask)
        text_idx = np.searchsorted(self.bounds, positions, "right") - 1
        run_offsets = ragged.find_run_offsets(
            positions - np.arange(len(positions)) + text_idx
        )
        return (
            positions[run_offsets[:-1]],
            positions[run_offsets[1:] - 1],
            text_idx[run_offsets[:-1]],
        )

    def without(self, drop_mask: np.ndarray) -> pa.StringArray:
        """Remove each run of masked words up to the next word or the end of the text, leaving the rest unchanged."""
        first_word, last_word, text_idx = self.runs(drop_mask)
        text_ends = self.texts.bounds[1:]
        drop_ends = np.minimum(
            np.append(self.starts, len(self.texts.data))[last_word + 1],
            text_ends[text_idx],
        )
        starts = np.sort(np.concatenate([self.texts.bounds[:-1] + 1, drop_ends]))
        ends = np.sort(np.concatenate([self.starts[first_word], text_ends]))
        offsets = ragged.lengths_to_offsets(
            np.bincount(text_idx, minlength=len(text_ends)) + 1
        )
        return pc.binary_join(
            ragged.to_lists(self.texts.excerpts(starts, ends), offsets), ""
        )

    def joined(self, mask: np.ndarray) -> pa.StringArray:
        """Join the selected words of each text with single spaces."""
        strings = self.texts.excerpts(self.starts[mask], self.ends[mask])
        return pc.binary_join(
            ragged.to_lists(
                strings,
                ragged.lengths_to_offsets(ragged.segment_sums(mask, self.bounds)),
            ),
            " ",
        )
