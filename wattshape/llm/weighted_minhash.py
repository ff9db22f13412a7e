"""Improved consistent weighted sampling (Ioffe, 2010) and the exact weighted Jaccard similarity that it estimates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wattshape.llm import ragged
from wattshape.llm.words import combine_hashes

_ELEMENT_BATCH_SIZE = 128
# Two each for Ioffe's gamma-distributed ``r`` and ``c``, and one for ``beta``.
_UNIFORMS_PER_SAMPLE = 5


@dataclass(frozen=True)
class WeightedMinHashSampler:
    """Draws samples whose collision probability equals the weighted Jaccard similarity of two weighted sets.

    The algorithm needs three random variates per element and sample, which are derived from the element's full hash.
    Tail values determine the minimum over a large set, so a fixed pool of variates would bias the samples toward
    high-weight elements.
    """

    samples: int
    salts: np.ndarray

    @classmethod
    def of(cls, num_samples: int, seed: int = 0) -> WeightedMinHashSampler:
        shape = (_UNIFORMS_PER_SAMPLE, (num_samples + 1) // 2)
        return cls(
            num_samples,
            np.random.default_rng(seed).integers(0, 1 << 64, shape, np.uint64),
        )

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: for each sample, a hash of the selected element and its quantized weight."""
        sample_idx = np.arange(self.samples)
        min_log_a = np.full(len(sample_idx), np.inf, np.float32)
        signature = np.zeros(len(sample_idx), np.uint64)
        log_weights = np.log(weights, dtype=np.float32)[:, None]
        for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            batch = slice(start, start + _ELEMENT_BATCH_SIZE)
            r, log_c, beta = self._random_numbers(elements[batch])
            t = np.floor(log_weights[batch] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=0)
            is_new_min = log_a[min_idx, sample_idx] < min_log_a
            min_log_a[is_new_min] = log_a[min_idx, sample_idx][is_new_min]
            signature[is_new_min] = combine_hashes(
                elements[start + min_idx], t[min_idx, sample_idx].astype(np.int64)
            )[is_new_min]
        return signature

    def _random_numbers(
        self, elements: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return Ioffe's ``r``, ``log(c)`` and ``beta``, each with one row per element and one column per sample."""
        u1, u2, u3, u4, beta = (self._uniforms(elements, salts) for salts in self.salts)
        return -np.log(u1 * u2), np.log(-np.log(u3 * u4)), beta

    def _uniforms(self, elements: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Generate two uniforms per salt as odd multiples of ``2 ** -24``: exact in float32 and never 0 or 1."""
        hashes32 = combine_hashes(elements[:, None], salts).view(np.uint32)[
            :, : self.samples
        ]
        return (hashes32 >> 8 | 1).view(np.int32).astype(np.float32) * 2.0**-24


class WeightedSets(NamedTuple):
    """Ragged arrays of each set's distinct elements and weights. ``totals`` also includes elements unique to a set."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    totals: np.ndarray

    def spanning_links(
        self, num_probes: int, labels: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield label pairs that form a spanning forest of the similarity graph.

        Each of the first ``num_probes`` sets is compared with the remaining, non-probe sets. Sets with the same label
        are already connected and are not compared.
        """
        vocabulary, element_ids = np.unique(self.elements, return_inverse=True)
        labels, sizes, probe_weights = (
            labels.copy(),
            np.diff(self.bounds),
            np.zeros(len(vocabulary), self.weights.dtype),
        )
        max_overlap = ragged.segment_sums(self.weights, self.bounds)
        for probe in range(num_probes):
            required_overlap = (
                threshold
                / (1 + threshold)
                * (self.totals + self.totals[probe])
                * (1 - 1e-12)
            )
            is_candidate = (labels != labels[probe]) & (
                np.minimum(max_overlap, max_overlap[probe]) >= required_overlap
            )
            candidates = num_probes + np.flatnonzero(is_candidate[num_probes:])
            if not len(candidates):
                continue
            probe_slice = slice(*self.bounds[probe : probe + 2])
            candidate_positions = ragged.concat_ranges(
                self.bounds[candidates], sizes[candidates]
            )
            probe_weights[element_ids[probe_slice]] = self.weights[probe_slice]
            overlap = np.minimum(
                probe_weights[element_ids[candidate_positions]],
                self.weights[candidate_positions],
            )
            probe_weights[element_ids[probe_slice]] = 0
            matches = candidates[
                ragged.segment_sums(
                    overlap, ragged.lengths_to_offsets(sizes[candidates])
                )
                >= required_overlap[candidates]
            ]
            matched_labels = np.unique(labels[matches])
            yield from (
                (int(labels[probe]), label) for label in matched_labels.tolist()
            )
            labels[np.isin(labels, matched_labels)] = labels[probe]
