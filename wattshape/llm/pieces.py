"""SentencePiece tokenization as a best-path (Viterbi) search over a piece lattice in the max-plus semiring.

In a unigram model, a piece's weight is its score. In a BPE model, its weight is 0 if running BPE on the previous piece
concatenated with this one yields the same two pieces, and negative infinity otherwise. The BPE encoding of a text is
the only sequence in which every adjacent pair passes this check. For both model types, the best path therefore matches
the ids from SentencePiece, and the only state needed at a boundary is the path's last piece.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wattshape.llm import ragged
from wattshape.llm.words import mix_bits

_SPACE_MARK = "▁"
# SentencePiece scores an unknown character this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_VERDICT_BITS = 21
# Number of bytes or tokens processed per batch.
_BATCH_SIZE = 1 << 17


class LatticeEdges(NamedTuple):
    """Pieces that match the character ranges ``starts`` to ``ends`` in a batch of concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def take(self, indices: np.ndarray | slice) -> LatticeEdges:
        return LatticeEdges(*(values[indices] for values in self))


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a unigram or BPE model. Encoding uses SentencePiece only to load it and normalise text."""

    processor: SentencePieceProcessor
    scores: np.ndarray
    # A trie node's id is the position of ``parent << 21 | character`` in the index. The root is -1.
    trie: pd.Index
    piece_of_node: np.ndarray
    # Flags the byte pairs that occur inside a piece or a character. Text can be split safely between any other pair.
    joinable: np.ndarray
    byte_ids: np.ndarray | None
    surfaces: pa.BinaryArray
    longest: int
    # BPE only: the mergeable pairs, their scores, and each piece's merge history (the score and the first and last
    # symbols at each step).
    merges: pd.Index | None
    merge_scores: np.ndarray | None
    history: np.ndarray | None
    # Per-process cache, populated lazily so that its contents are not sent to the executors.
    memory: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    @classmethod
    def from_bytes(cls, content: bytes) -> PieceModel:
        """Load a serialized model. User-defined symbols are treated as ordinary pieces."""
        processor = SentencePieceProcessor(model_proto=content)
        ids = range(processor.vocab_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_to_id = {
            processor.id_to_piece(i): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        scores = np.array([processor.get_score(i) for i in ids])
        scores[processor.unk_id()] = (
            scores[list(piece_to_id.values())].min() - _UNKNOWN_PENALTY
        )
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        merge_tables = (None, None, None)
        if _is_bpe(processor):
            scores, *merge_tables = _build_merge_tables(piece_to_id, scores.tolist())
        return cls(
            processor,
            scores,
            *_build_trie(piece_to_id),
            _build_joinable_byte_table(piece_to_id),
            np.array(byte_ids, np.int32) if processor.is_byte(byte_ids[0]) else None,
            pa.array([_get_surface_bytes(processor, i) for i in ids], pa.binary()),
            max(map(len, piece_to_id)),
            *merge_tables,
        )

    def normalize(self, texts: pa.Array) -> pa.StringArray:
        raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(self.processor.normalize(raw_texts), pa.binary()).view(
            pa.string()
        )

    def encode(self, normalized: pa.StringArray) -> pa.ListArray:
        """Encode normalised texts as token ids.

        Texts are split at boundaries that no piece can span, and each distinct segment is encoded only once.
        """
        data, offsets = ragged.from_arrow(normalized, np.uint8)
        splits = np.ones(len(data) + 1, bool)
        splits[1:-1] = ~self.joinable.take(
            np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
        )
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        segments = ragged.to_strings(data, splits).dictionary_encode()
        ids, id_offsets = ragged.from_arrow(
            self._solved(segments.dictionary).take(segments.indices)
        )
        return ragged.to_lists(ids, id_offsets[np.searchsorted(splits, offsets)])

    def with_unknown_runs_merged(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown tokens into one, unless the model has byte fallback."""
        if self.byte_ids is not None:
            return token_ids
        ids, offsets = ragged.from_arrow(token_ids)
        is_unknown = ids == self.processor.unk_id()
        keep_mask = ~(
            is_unknown
            & np.roll(is_unknown, 1)
            & (ragged.concat_ranges(0, np.diff(offsets)) > 0)
        )
        return ragged.to_lists(
            ids[keep_mask],
            ragged.lengths_to_offsets(ragged.segment_sums(keep_mask, offsets)),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode lists of token ids to text. Null and out-of-range ids are treated as unknown."""
        batch_slices = ragged.iter_batch_slices(
            token_ids.value_lengths().fill_null(0).to_numpy(), _BATCH_SIZE
        )
        return pa.array(
            [
                text
                for batch_slice in batch_slices
                for text in self._texts(token_ids[batch_slice])
            ],
            pa.string(),
        )

    def lattice(self, chars: np.ndarray, offsets: np.ndarray) -> LatticeEdges:
        """Return an edge for every piece match in the texts, plus an unknown edge per out-of-vocabulary character."""
        starts = np.arange(len(chars))
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes, edges = np.full(len(chars), -1), []
        for length in range(1, self.longest + 1):
            nodes = self.trie.get_indexer(nodes << 21 | chars[starts + (length - 1)])
            pieces = self.piece_of_node[nodes]
            if length == 1:
                pieces[pieces < 0] = self.processor.unk_id()
            matched = np.flatnonzero(pieces >= 0)
            edges.append(
                LatticeEdges(starts[matched], starts[matched] + length, pieces[matched])
            )
            active = np.flatnonzero((nodes >= 0) & (starts + length < text_ends))
            starts = starts[active]
            text_ends = text_ends[active]
            nodes = nodes[active]
        return LatticeEdges(*map(np.concatenate, zip(*edges, strict=True)))

    def forward(
        self, edges: LatticeEdges, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass over all texts together, one character per step.

        Returns the best path score from the start of the text through each edge, and the best incoming edge at each end
        position. Ties go to the path with the longer last piece.
        """
        positions = ragged.concat_ranges(0, np.diff(offsets))
        # Edges that start a text are processed last in their step. Like all longer edges, they have higher indices.
        steps = 2 * positions[edges.ends - 1] + (positions[edges.starts] == 0)
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        path_scores = np.empty(len(order))
        best_scores = np.full(offsets[-1] + 1, -np.inf)
        backpointers = np.zeros(offsets[-1] + 1, np.intp)
        for low, high in pairwise(ragged.find_run_offsets(steps[order]).tolist()):
            edge_indices = order[low:high]
            starts, ends, pieces = edges.take(edge_indices)
            weights = self.scores.take(pieces)
            if steps[edge_indices[0]] % 2 == 0:
                weights += best_scores[starts] + self._after(
                    edges.pieces[backpointers[starts]], pieces
                )
            path_scores[edge_indices] = weights
            np.maximum.at(best_scores, ends, weights)
            np.maximum.at(
                backpointers, ends, edge_indices * (weights == best_scores[ends])
            )
        return path_scores, backpointers

    def _texts(self, token_ids: pa.ListArray) -> Iterator[str]:
        ids, id_offsets = ragged.from_arrow(token_ids)
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.processor.unk_id()
        ).astype(np.int32)
        data, byte_offsets = ragged.from_arrow(self.surfaces.take(ids), np.uint8)
        for start, end in pairwise(id_offsets.tolist()):
            # SentencePiece handles leading spaces and invalid UTF-8 specially, so use it for the first few pieces of a
            # text. Fall back to it for the whole text if those pieces are blank or any bytes are invalid.
            prefix_end = min(end, start + self.longest)
            try:
                prefix, suffix = (
                    bytes(data[byte_offsets[a] : byte_offsets[b]])
                    for a, b in ((start, prefix_end), (prefix_end, end))
                )
                suffix_text = prefix.decode().strip() and suffix.decode()
            except UnicodeDecodeError:
                suffix_text = ""
            prefix_ids = ids[start : prefix_end if suffix_text else end].tolist()
            yield self.processor.decode(prefix_ids) + suffix_text if prefix_ids else ""

    def _solved(self, texts: pa.StringArray) -> pa.ListArray:
        batch_slices = ragged.iter_batch_slices(
            pc.binary_length(texts).to_numpy(), _BATCH_SIZE
        )
        encoded_batches = [
            self._best_paths(texts[batch_slice]) for batch_slice in batch_slices
        ]
        return pa.chunked_array(encoded_batches, pa.list_(pa.int32())).combine_chunks()

    def _best_paths(self, texts: pa.StringArray) -> pa.ListArray:
        chars, offsets = to_code_points(texts)
        edges = self.lattice(chars, offsets)
        _, backpointers = self.forward(edges, offsets)
        on_path = np.zeros(len(chars) + 1, bool)
        ends = offsets[1:]
        text_starts = offsets[:-1]
        while (active := ends > text_starts).any():
            ends = ends[active]
            text_starts = text_starts[active]
            on_path[ends] = True
            ends = edges.starts[backpointers[ends]]
        path = edges.take(backpointers[on_path])
        ids = path.pieces
        id_offsets = np.searchsorted(path.starts, offsets)
        if self.byte_ids is not None:
            is_unknown = ids == self.processor.unk_id()
            unknown_chars = chars[path.starts[is_unknown]]
            token_counts = np.ones(len(ids), np.intp)
            token_counts[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_chars, "right"
            )
            ids = np.repeat(ids, token_counts)
            id_offsets = ragged.lengths_to_offsets(token_counts)[id_offsets]
            utf8_bytes = np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[np.repeat(is_unknown, token_counts)] = self.byte_ids[utf8_bytes]
        return ragged.to_lists(ids, id_offsets)

    def _after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray | float:
        """Return the transition weight from each left piece to the corresponding right piece."""
        if self.merges is None:
            return 0.0
        if not self.memory:
            self.memory["verdicts"] = np.full(1 << _VERDICT_BITS, -1)
        # Direct-mapped cache: each slot holds its last checked pair as ``2 * pair``, plus 1 if the pair stays unmerged.
        cache = self.memory["verdicts"]
        pairs = _pack_pair(left, right)
        slots = mix_bits(pairs.astype(np.uint64)).view(np.int64) & len(cache) - 1
        entries = cache[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            codes, new_pairs = pd.factorize(pairs[misses])
            new_entries = 2 * new_pairs + self._stay_apart(
                *np.divmod(new_pairs, 1 << 32)
            )
            entries[misses] = cache[slots[misses]] = new_entries[codes]
        return np.array([-np.inf, 0.0])[entries & 1]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order and return true where no merge crosses their boundary."""
        is_unmerged = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self.longest
        right = right * self.longest
        while len(pending):
            left_step = self.history[left]
            right_step = self.history[right]
            boundary_scores = self.merge_scores[
                self.merges.get_indexer(
                    _pack_pair(left_step["last"], right_step["first"])
                )
            ]
            merges_across = (boundary_scores > left_step["score"]) & (
                boundary_scores >= right_step["score"]
            )
            is_unmerged[pending[merges_across]] = False
            active = ~merges_across & (
                np.maximum(left_step["score"], right_step["score"]) > -np.inf
            )
            left_first = left_step["score"] >= right_step["score"]
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_unmerged


def to_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    data, _ = ragged.from_arrow(texts, np.uint8)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return chars, ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def find_best_state_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each boundary on the best path through the transfer matrices, from state 0 to state 0.

    Adjacent matrices are combined by max-plus multiplication in a tree reduction. Backtracking then recovers the
    intermediate state of each product.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[0::2], matrices[1::2], strict=False))
    products = [(left[:, :, None] + right[None]).max(axis=1) for left, right in pairs]
    outer_states = find_best_state_path([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), (start_state, end_state) in zip(
        pairs, pairwise(outer_states), strict=False
    ):
        states += [start_state, int(np.argmax(left[start_state] + right[:, end_state]))]
    return states + outer_states[len(pairs) :]


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    # The bindings do not expose the model type, but only unigram models support n-best encoding.
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False


def _build_trie(piece_to_id: dict[str, int]) -> tuple[pd.Index, np.ndarray]:
    prefixes = sorted(
        {piece[:end] for piece in piece_to_id for end in range(1, len(piece) + 1)}
    )
    prefix_to_node = {prefix: i for i, prefix in enumerate(["", *prefixes], -1)}
    keys = pd.Index(
        [prefix_to_node[prefix[:-1]] << 21 | ord(prefix[-1]) for prefix in prefixes]
    )
    return keys, np.array(
        [*(piece_to_id.get(prefix, -1) for prefix in prefixes), -1], np.int32
    )


def _build_joinable_byte_table(piece_to_id: dict[str, int]) -> np.ndarray:
    joinable = np.zeros((256, 256), bool)
    joinable[0x80:0xC0] = True
    for first, second in {
        pair for piece in piece_to_id for pair in pairwise(piece.encode())
    }:
        joinable[second, first] = True
    return joinable.ravel()


def _get_surface_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    is_special = processor.is_control(piece_id) or processor.is_unknown(piece_id)
    return (
        processor.decode([piece_id]) if is_special else piece.replace(_SPACE_MARK, " ")
    ).encode()


def _build_merge_tables(
    piece_to_id: dict[str, int], scores: list[float]
) -> tuple[np.ndarray, pd.Index, np.ndarray, np.ndarray]:
    """Return the BPE piece weights and merge tables. Pieces that merging never produces get a weight of ``-inf``."""
    max_length = max(map(len, piece_to_id))
    piece_to_score = {piece: scores[i] for piece, i in piece_to_id.items()}
    merges = {
        piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]]: score
        for piece, score in piece_to_score.items()
        for split in range(1, len(piece))
        if piece[:split] in piece_to_id and piece[split:] in piece_to_id
    }
    weights = np.zeros(len(scores))
    history = [(-np.inf, -1, -1)] * (len(scores) * max_length)
    for piece, piece_id in piece_to_id.items():
        symbols = list(piece)
        for step in range(len(piece)):
            pair_scores = [
                piece_to_score.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(pair_scores, default=-np.inf)
            history[piece_id * max_length + step] = (
                best_score,
                piece_to_id.get(symbols[0], -1),
                piece_to_id.get(symbols[-1], -1),
            )
            if best_score == -np.inf:
                break
            merge_index = pair_scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        weights[piece_id] = 0 if symbols == [piece] else -np.inf
    history_dtype = [("score", np.float32), ("first", np.int32), ("last", np.int32)]
    return (
        weights,
        pd.Index(list(merges)),
        np.array([*merges.values(), -np.inf], np.float32),
        np.array(history, history_dtype),
    )
