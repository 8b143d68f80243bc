"""Forward-backward algorithm for hidden Markov models, vectorized across sequences within a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Symbols whose state probabilities are held in memory at once. A longer sequence can exceed this.
_SYMBOLS_PER_SWEEP = 500_000


class HmmParams(NamedTuple):
    """HMM probabilities or expected counts.

    Holds initial states `start[i]`, transitions `moves[i, j]` and emissions `emits[symbol, i]`.
    """

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


class _SequenceBatch(NamedTuple):
    """Sequences in time-major order, longest first. Time step `t` is `steps[t]:steps[t + 1]`."""

    sequences: np.ndarray
    symbols: np.ndarray
    steps: list[int]


class Workspace:
    """Reusable buffer for one batch's probabilities, to avoid repeated memory allocation."""

    def __init__(self) -> None:
        self._cells = np.empty(0)

    def take(self, table: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return a copy of `table[rows]`, valid until the next call. Indices must be in bounds."""
        size = len(rows) * table.shape[1]
        if size > len(self._cells):
            # Over-allocate, since batch sizes vary and spare capacity uses no memory until written.
            self._cells = np.empty(size + _SYMBOLS_PER_SWEEP * table.shape[1])
        # In the default mode, NumPy allocates a temporary array even when `out` is given.
        return table.take(
            rows, axis=0, out=self._cells[:size].reshape(len(rows), -1), mode="clip"
        )


def log10_likelihoods(
    model: HmmParams,
    symbols: np.ndarray,
    bounds: np.ndarray,
    workspace: Workspace | None = None,
) -> np.ndarray:
    """Return the log10 likelihood of each `symbols[bounds[i]:bounds[i + 1]]` over all state paths."""
    totals = np.zeros(len(bounds) - 1)
    workspace = workspace or Workspace()
    for batch in _batch_sequences(symbols, bounds):
        _, scales = _forward(model, batch, workspace)
        totals += np.bincount(batch.sequences, np.log10(scales), len(totals))
    return totals


def add_expected_counts(
    counts: HmmParams,
    model: HmmParams,
    symbols: np.ndarray,
    bounds: np.ndarray,
    workspace: Workspace | None = None,
) -> None:
    """Add the expected start, transition and emission counts under `model` to `counts` in place."""
    workspace = workspace or Workspace()
    for batch in _batch_sequences(symbols, bounds):
        _accumulate_batch_counts(counts, model, batch, workspace)


def _accumulate_batch_counts(
    counts: HmmParams, model: HmmParams, batch: _SequenceBatch, workspace: Workspace
) -> None:
    state_probs, _ = _forward(model, batch, workspace)
    transition_weights = np.zeros_like(model.moves)
    # The backward pass turns filtered probabilities into posteriors given the full sequence.
    for next_end, next_start, start in zip(
        batch.steps[::-1], batch.steps[-2::-1], batch.steps[-3::-1]
    ):
        step_probs = state_probs[start : start + next_end - next_start]
        correction = state_probs[next_start:next_end] / step_probs.dot(model.moves)
        transition_weights += step_probs.T.dot(correction)
        step_probs *= correction.dot(model.moves.T)
    counts.start[:] += state_probs[: batch.steps[1]].sum(axis=0)
    counts.moves[:] += transition_weights * model.moves
    for state, weights in enumerate(state_probs.T):
        counts.emits[:, state] += np.bincount(batch.symbols, weights, len(counts.emits))


def _forward(
    model: HmmParams, batch: _SequenceBatch, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass and return each symbol's filtered state probabilities and scaling factor.

    The scaling factor is the symbol's probability given the preceding symbols. Dividing by it at
    every step prevents underflow on long sequences.
    """
    state_probs = workspace.take(model.emits, batch.symbols)
    scales = np.empty((len(state_probs), 1))
    ones = np.ones((len(model.start), 1))
    predicted_probs = model.start[np.newaxis]
    for start, end in pairwise(batch.steps):
        step_probs = state_probs[start:end]
        step_probs *= predicted_probs[: end - start]
        step_probs /= step_probs.dot(ones, out=scales[start:end])
        predicted_probs = step_probs.dot(model.moves)
    return state_probs, scales.ravel()


def _batch_sequences(
    symbols: np.ndarray, bounds: np.ndarray
) -> Iterator[_SequenceBatch]:
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    batch_ids = np.cumsum(lengths[order]) // _SYMBOLS_PER_SWEEP
    for batch_id in np.unique(batch_ids):
        batch_indices = order[batch_ids == batch_id]
        n_active = (
            len(batch_indices) - np.cumsum(np.bincount(lengths[batch_indices]))[:-1]
        )
        step_offsets = np.concatenate([[0], np.cumsum(n_active)])
        time_steps = np.repeat(np.arange(len(n_active)), n_active)
        sequence_ids = batch_indices[
            np.arange(step_offsets[-1]) - step_offsets[time_steps]
        ]
        yield _SequenceBatch(
            sequence_ids,
            symbols[bounds[sequence_ids] + time_steps].astype(int),
            step_offsets.tolist(),
        )
