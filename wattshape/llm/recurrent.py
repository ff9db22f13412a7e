"""A GRU language model over symbols, with a two-level hierarchical softmax: over classes, then within the class.

Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``. Symbol 0 is both the end-of-sequence marker and
the start-of-sequence input. Arrays hold one column per sequence or token, so that operations run along contiguous rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wattshape.llm import ragged

END = 0
_TOKENS_AT_ONCE = 4096


class NetworkWeights(NamedTuple):
    """Views into a flat parameter vector. The last column of each matrix except the embedding is its bias."""

    embedding: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    classes: np.ndarray
    members: np.ndarray


@dataclass(frozen=True)
class RecurrentNetwork:
    embedding: int = 12
    hidden: int = 16
    classes: int = 32
    class_size: int = 32

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    def views(self, params: np.ndarray) -> NetworkWeights:
        shapes = self._shapes()
        parts = np.split(params, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        return NetworkWeights(
            *(part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
        )

    def initial(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution of ``frequencies``, regardless of context."""
        n_params = sum(map(math.prod, self._shapes()))
        params = (
            np.random.default_rng(seed)
            .normal(0, (self.embedding + self.hidden) ** -0.5, n_params)
            .astype(np.float32)
        )
        weights = self.views(params)
        by_class = frequencies.reshape(self.classes, self.class_size)
        weights.classes[:], weights.members[:] = 0, 0
        weights.classes[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        weights.members[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        # Initialize the update gate biases for memory timescales from about 1 to about 20 tokens.
        weights.gates[: self.hidden, -1] = np.linspace(1, -3, self.hidden)
        return params

    def log_likelihoods(
        self, params: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each full sequence, carrying the hidden state across windows."""
        weights = self.views(params)
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        state = np.zeros((self.hidden, len(order)), np.float32)
        totals = np.zeros(len(order))
        n_processed = 0
        while n_active := np.count_nonzero(lengths > n_processed):
            steps = (
                n_processed
                + np.arange(
                    min(_TOKENS_AT_ONCE // n_active + 1, lengths[0] - n_processed)
                )[:, None]
            )
            positions = starts[:n_active] + steps
            mask = steps < lengths[:n_active]
            inputs = np.where(steps > 0, symbols.take(positions - 1, mode="clip"), END)
            states = self._unroll(weights, inputs, state[:, :n_active]).states
            log_probs = self._predict(
                weights, states, symbols.take(positions, mode="clip")
            )
            totals[order[:n_active]] += (log_probs * mask).sum(axis=0, dtype=np.float64)
            state = states[-1, :-1]
            n_processed = n_processed + len(steps)
        return totals

    def trained(
        self,
        params: np.ndarray,
        symbols: np.ndarray,
        updates: int,
        bptt_steps: int,
        learning_rate: float,
    ) -> np.ndarray:
        """Train for one epoch over the concatenated texts, in at most ``updates`` Adam steps; return new parameters.

        The stream is split into a batch of parallel sequences. Each step runs truncated backpropagation through time
        over ``bptt_steps`` tokens of every sequence and passes the hidden state to the next step.
        """
        batch_size = math.ceil(len(symbols) / (updates * bptt_steps))
        seq_len = math.ceil(len(symbols) / batch_size)
        stream = np.pad(
            symbols, (1, batch_size * seq_len - len(symbols)), constant_values=END
        )
        mask = np.arange(batch_size * seq_len) < len(symbols)
        inputs, targets, mask = (
            array.reshape(batch_size, -1).T.copy()
            for array in (stream[:-1], stream[1:], mask)
        )
        params = params.copy()
        state = np.zeros((self.hidden, batch_size), np.float32)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step, start in enumerate(range(0, seq_len, bptt_steps), 1):
            chunk = slice(start, start + bptt_steps)
            gradient, state = self.gradient(
                params, inputs[chunk], targets[chunk], mask[chunk], state
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = learning_rate * (1 - start / seq_len) / (1 - 0.9**step)
            # The gradient is summed over tokens, so the large epsilon damps updates driven by only one or two tokens.
            params -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 0.3)
            )
        return params

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradient for targets selected by ``mask``, and the final hidden state."""
        flat_grads = np.zeros_like(params)
        weights = self.views(params)
        grads = self.views(flat_grads)
        hidden = self.hidden
        cache = self._unroll(weights, inputs, state)
        d_outputs = self._predict(weights, cache.states, targets, mask, grads)
        d_inputs = np.empty((self.embedding, *inputs.shape), params.dtype)
        d_prev_state = np.zeros_like(state)
        for t in reversed(range(len(inputs))):
            prev_state = cache.gate_inputs[t, :hidden]
            gates = cache.gates[t]
            candidate = cache.candidates[t]
            d_state = d_prev_state + d_outputs[:, t]
            d_candidate = d_state * gates[:hidden]
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_candidate_input = weights.candidate.T @ d_candidate_preact
            d_gates = np.concatenate(
                [
                    d_state * (candidate - prev_state),
                    d_candidate_input[:hidden] * prev_state,
                ]
            )
            d_gates *= gates * (1 - gates)
            d_gate_input = weights.gates.T @ d_gates
            grads.candidate[:] += d_candidate_preact @ cache.candidate_inputs[t].T
            grads.gates[:] += d_gates @ cache.gate_inputs[t].T
            d_inputs[:, t] = d_candidate_input[hidden:-1] + d_gate_input[hidden:-1]
            d_prev_state = (
                d_state
                - d_candidate
                + d_candidate_input[:hidden] * gates[hidden:]
                + d_gate_input[:hidden]
            )
            d_prev_state *= cache.continues[t]
        input_ids = inputs.ravel().astype(np.intp)
        grads.embedding[:] = [
            np.bincount(input_ids, row.ravel(), self.symbols) for row in d_inputs
        ]
        return flat_grads, cache.states[-1, :-1]

    def _unroll(
        self, weights: NetworkWeights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        (n_steps, batch_size), hidden, dtype = (
            inputs.shape,
            self.hidden,
            weights.gates.dtype,
        )
        row_counts = (weights.gates.shape[1],) * 2 + (2 * hidden, hidden, hidden + 1)
        cache = _ForwardCache(
            *(np.empty((n_steps, size, batch_size), dtype) for size in row_counts),
            (inputs != END).astype(dtype),
        )
        cache.gate_inputs[:, hidden:-1] = weights.embedding.take(
            inputs, axis=1
        ).transpose(1, 0, 2)
        cache.gate_inputs[:, -1] = cache.states[:, -1] = 1
        cache.candidate_inputs[:, hidden:] = cache.gate_inputs[:, hidden:]
        # Compute the sigmoid as 0.5 * tanh(x / 2) + 0.5 to avoid overflow.
        half_gate_weights = weights.gates / 2
        half = dtype.type(0.5)
        for (
            gate_input,
            candidate_input,
            gates,
            candidate,
            next_state,
            state_mask,
        ) in zip(*cache, strict=True):
            prev_state = np.multiply(state, state_mask, out=gate_input[:hidden])
            np.tanh(np.dot(half_gate_weights, gate_input, out=gates), out=gates)
            gates *= half
            gates += half
            np.multiply(prev_state, gates[hidden:], out=candidate_input[:hidden])
            np.tanh(
                np.dot(weights.candidate, candidate_input, out=candidate), out=candidate
            )
            state = np.add(
                prev_state,
                gates[:hidden] * (candidate - prev_state),
                out=next_state[:-1],
            )
        return cache

    def _predict(
        self,
        weights: NetworkWeights,
        states: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray | None = None,
        grads: NetworkWeights | None = None,
    ) -> np.ndarray:
        """Return target log probabilities. Given ``grads``, fill its output layers and return state gradients instead."""
        classes, members = np.divmod(targets.ravel(), self.class_size)
        order = np.argsort(classes, kind="stable")
        classes, members, columns = (
            classes[order],
            members[order],
            np.arange(len(order)),
        )
        features = (
            states.transpose(1, 0, 2).reshape(self.hidden + 1, -1).take(order, axis=1)
        )
        class_spans = [
            (classes[start], slice(start, end))
            for start, end in pairwise(ragged.find_run_offsets(classes).tolist())
        ]
        class_logits = weights.classes @ features
        member_logits = np.empty((self.class_size, len(order)), features.dtype)
        for class_id, span in class_spans:
            np.matmul(
                weights.members[class_id], features[:, span], out=member_logits[:, span]
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = columns
        if grads is None:
            return (
                _log_softmax(class_logits, classes)
                + _log_softmax(member_logits, members)
            )[inverse_order].reshape(targets.shape)

        sorted_mask = mask.ravel()[order]
        for logits, labels in ((class_logits, classes), (member_logits, members)):
            logits *= sorted_mask / _exponentiate_in_place(logits)[1]
            logits[labels, columns] -= sorted_mask
        grads.classes[:] = class_logits @ features.T
        d_states = weights.classes.T @ class_logits
        for class_id, span in class_spans:
            grads.members[class_id] = member_logits[:, span] @ features[:, span].T
            d_states[:, span] += weights.members[class_id].T @ member_logits[:, span]
        return (
            d_states[:-1]
            .take(inverse_order, axis=1)
            .reshape(self.hidden, *targets.shape)
        )

    def _shapes(self) -> list[tuple[int, ...]]:
        n_inputs = self.hidden + self.embedding + 1
        n_features = self.hidden + 1
        recurrent_shapes = [
            (self.embedding, self.symbols),
            (2 * self.hidden, n_inputs),
            (self.hidden, n_inputs),
        ]
        return [
            *recurrent_shapes,
            (self.classes, n_features),
            (self.classes, self.class_size, n_features),
        ]


class _ForwardCache(NamedTuple):
    """Activations for each time step of a window. The last row of ``states`` is all ones, for the output biases."""

    gate_inputs: np.ndarray
    candidate_inputs: np.ndarray
    gates: np.ndarray
    candidates: np.ndarray
    states: np.ndarray
    continues: np.ndarray


def _exponentiate_in_place(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each column with ``exp(column - max)`` in place; return the original maxima and the new column sums."""
    max_logits = logits.max(axis=0)
    logits -= max_logits
    return max_logits, np.exp(logits, out=logits).sum(axis=0)


def _log_softmax(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    label_logits = logits[labels, np.arange(len(labels))]
    max_logits, sum_exp = _exponentiate_in_place(logits)
    return label_logits - max_logits - np.log(sum_exp)
