"""Scaled forward-backward algorithm for a hidden Markov model (Rabiner, 1989).

Sequences are batched so that each time step takes a few vectorised matrix operations. Long
sequences are split into chunks that are batched the same way. Chunking is exact: each chunk is
first reduced to a transfer matrix, and those matrices give every chunk's boundary conditions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wardcast.llm.arrays import (
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    segment_sums,
)

_MAX_BATCH_SYMBOLS = 1 << 18
_LONGEST_UNCUT = 2048
_PIECE_SYMBOLS = 256


@dataclass(frozen=True)
class _PackedSequences:
    """Sequences packed in time-major order, longest first, so active sequences form a prefix.

    ``places`` maps each symbol to its packed index; ``bounds`` holds the sequence offsets into it.
    """

    rows: np.ndarray
    symbols: np.ndarray
    steps: list[slice]
    places: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class _SequenceChunks:
    """Sequences split at ``bounds``; sequence ``i`` spans chunks ``owned[i]:owned[i + 1]``.

    ``entries`` holds each chunk's initial state distribution given all earlier symbols. ``futures``
    is proportional to the likelihood of all later symbols given the state after the chunk.
    """

    bounds: np.ndarray
    owned: np.ndarray
    entries: np.ndarray
    futures: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A discrete HMM defined by its initial, transition and emission probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def near(cls, frequencies: np.ndarray, states: int, seed: int) -> HiddenMarkovModel:
        """Initialise with sticky transitions and randomly perturbed frequencies as emissions."""
        noise = np.random.default_rng(seed).exponential(size=(states, len(frequencies)))
        transitions = 0.9 * np.eye(states) + 0.1 / states
        return cls(
            np.full(states, 1 / states), transitions, _normalised(frequencies * noise)
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each non-empty sequence's log10 likelihood, marginalised over state paths."""
        chunks = self._cut(symbols, offsets)
        result = np.empty(len(chunks.entries))
        for batch in _pack_sequences(symbols, chunks.bounds):
            _, scales = self._forward(batch, chunks.entries[batch.rows].T)
            result[batch.rows] = segment_sums(
                np.log10(scales)[batch.places], batch.bounds
            )
        return segment_sums(result, chunks.owned)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts, with one row per state."""
        starts, trans, emits = map(
            np.zeros_like, (self.start, self.transitions, self.emissions)
        )
        chunks = self._cut(symbols, offsets)
        for batch in _pack_sequences(symbols, chunks.bounds):
            state_probs, scales = self._forward(batch, chunks.entries[batch.rows].T)
            last_alpha = state_probs[:, batch.places[batch.bounds[1:] - 1]]
            weighted_beta = chunks.futures[batch.rows].T
            weighted_beta /= (last_alpha * (self.transitions @ weighted_beta)).sum(
                axis=0
            )
            trans += (
                last_alpha * ~np.isin(batch.rows + 1, chunks.owned)
            ) @ weighted_beta.T
            trans += self._backward(
                batch, state_probs, scales, self.transitions @ weighted_beta
            )
            starts += state_probs[:, batch.steps[0]] @ np.isin(batch.rows, chunks.owned)
            emits += [
                np.bincount(batch.symbols, probs, emits.shape[1])
                for probs in state_probs
            ]
        return np.column_stack([starts, trans * self.transitions, emits])

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_prior: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate a model from ``expected_counts``, smoothing to avoid zero probabilities."""
        starts, trans, emits = np.split(counts, [1, 1 + len(counts)], axis=1)
        return cls(
            *map(_normalised, (starts[:, 0] + 1, trans + 1, emits + symbol_prior))
        )

    def _forward(
        self, batch: _PackedSequences, predicted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state probabilities and each symbol's conditional probability."""
        state_probs = self.emissions.take(batch.symbols, axis=1)
        scales = np.empty(len(batch.symbols))
        transitions_t = self.transitions.T.copy()
        for step in batch.steps:
            current = state_probs[:, step]
            current *= predicted[:, : current.shape[1]]
            current /= np.add.reduce(current, out=scales[step])
            predicted = transitions_t @ current
        return state_probs, scales

    def _backward(
        self,
        batch: _PackedSequences,
        state_probs: np.ndarray,
        scales: np.ndarray,
        beta: np.ndarray,
    ) -> np.ndarray:
        """Update ``state_probs`` in place from filtered to smoothed state probabilities.

        ``beta`` holds the scaled backward variables at each chunk's last symbol. Returns the
        expected within-chunk transition counts, which must still be multiplied by ``transitions``.
        """
        trans = np.zeros_like(self.transitions)
        weighted_beta = beta[:, :0]
        for step in reversed(batch.steps):
            current = state_probs[:, step]
            n_continuing = weighted_beta.shape[1]
            trans += current[:, :n_continuing] @ weighted_beta.T
            beta[:, :n_continuing] = self.transitions @ weighted_beta
            step_beta = beta[:, : current.shape[1]]
            current *= step_beta
            weighted_beta = self.emissions.take(batch.symbols[step], axis=1)
            weighted_beta *= step_beta / scales[step]
        return trans

    def _cut(self, symbols: np.ndarray, offsets: np.ndarray) -> _SequenceChunks:
        lengths = np.diff(offsets)
        n_chunks = np.where(lengths > _LONGEST_UNCUT, -(-lengths // _PIECE_SYMBOLS), 1)
        splits = np.append(
            concat_ranges(offsets[:-1], n_chunks, _PIECE_SYMBOLS), offsets[-1]
        )
        first_chunks = sizes_to_offsets(n_chunks)
        start_probs = np.tile(self.start, (first_chunks[-1], 1))
        weighted_betas = np.ones_like(start_probs)
        chunk_ids = np.flatnonzero(np.repeat(n_chunks > 1, n_chunks))
        transfers = dict(
            zip(
                chunk_ids,
                self._transfers(symbols, splits[chunk_ids], splits[chunk_ids + 1]),
            )
        )
        continuation_chunks = np.setdiff1d(chunk_ids, first_chunks)
        for chunk in continuation_chunks:
            start_probs[chunk] = _normalised(
                start_probs[chunk - 1] @ transfers[chunk - 1]
            )
        for chunk in continuation_chunks[::-1]:
            weighted_betas[chunk - 1] = _normalised(
                transfers[chunk] @ weighted_betas[chunk]
            )
        return _SequenceChunks(splits, first_chunks, start_probs, weighted_betas)

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each chunk's transfer matrix (first state to following state), up to scale."""
        n_states = len(self.start)
        products = np.repeat(np.eye(n_states)[:, :, None], len(starts), axis=2)
        for offset in range((ends - starts).max(initial=0)):
            # Steps past the end of a sequence are unobserved, so they do not affect its likelihood.
            probs = self.emissions.take(
                symbols.take(starts + offset, mode="clip"), axis=1
            )
            products *= np.where(starts + offset < ends, probs, 1) / products.sum(
                axis=(0, 1)
            )
            products = self.transitions.T @ products
        return products.transpose(2, 0, 1)


def _pack_sequences(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[_PackedSequences]:
    """Pack sequences of similar length into batches with a bounded number of symbols."""
    all_lengths = np.diff(offsets)
    longest_first = np.argsort(-all_lengths, kind="stable")
    for batch_slice in chunk_by_size(all_lengths[longest_first], _MAX_BATCH_SYMBOLS):
        rows = longest_first[batch_slice]
        lengths = all_lengths[rows]
        step_offsets = sizes_to_offsets(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        )
        time_steps = concat_ranges(np.zeros_like(lengths), lengths)
        packed_indices = step_offsets[time_steps] + np.repeat(
            np.arange(len(rows)), lengths
        )
        interleaved = np.empty(len(packed_indices), np.int64)
        interleaved[packed_indices] = symbols[concat_ranges(offsets[rows], lengths)]
        steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
        yield _PackedSequences(
            rows, interleaved, steps, packed_indices, sizes_to_offsets(lengths)
        )


def _normalised(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
