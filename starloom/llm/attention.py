"""A one-layer causal self-attention network in numpy: the part of language-model scoring that runs inside a task.

A softmax over a whole subword vocabulary would cost a hundred times more than the rest. So subwords are
placed in the cells of a square table, and the network predicts a cell's row and then its column (Li et al.,
"LightRNN", 2016). Frequent subwords have a cell of their own, and rare ones share a cell by their counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from starloom.llm.words import sizes_to_offsets, positions_within

# Logits are clipped to this, which keeps exp() finite without a search for each row's maximum.
_LOGIT_LIMIT = 25.0


@dataclass(frozen=True)
class ModelShape:
    """A window has ``context`` inputs and predicts after its last ``stride``; the others overlap the window before.

    Vectors have ``width`` numbers, and the table of subwords has ``side`` rows and columns.
    """

    context: int = 24
    stride: int = 16
    width: int = 16
    side: int = 32

    def layers(self) -> dict[str, tuple[int, int]]:
        """The weight matrices, in the order in which they lie in one vector."""
        square = (self.width, self.width)
        head = (self.width, self.side)
        lookups = {
            "cells": (self.side**2 + 1, self.width),
            "places": (self.context, self.width),
        }
        return {
            **lookups,
            "query": square,
            "value": square,
            "row": head,
            "gate": head[::-1],
            "column": head,
        }

    def split(self, weights: np.ndarray) -> SimpleNamespace:
        """Views of each matrix in a vector of all weights."""
        layers = self.layers()
        parts = np.split(
            weights,
            sizes_to_offsets([rows * columns for rows, columns in layers.values()])[
                1:-1
            ],
        )
        return SimpleNamespace(
            **{
                name: part.reshape(size)
                for (name, size), part in zip(layers.items(), parts)
            }
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Random weights under empty heads, with which the network predicts the subwords' plain frequencies."""
        size = sum(rows * columns for rows, columns in self.layers().values())
        weights = np.random.default_rng(seed).standard_normal(
            size, np.float32
        ) / np.float32(self.width**0.5)
        layers = self.split(weights)
        layers.gate[:] *= self.width**0.5
        layers.row[:] = layers.column[:] = 0
        return weights


class Table(NamedTuple):
    """Each subword's cell and its log share of it, and the log frequencies of rows and of columns in each row."""

    cell_of: np.ndarray
    log_share: np.ndarray
    row_prior: np.ndarray
    column_prior: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, side: int) -> "Table":
        cells, shared = side**2, max(side**2 // 4, 1)
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        cell_of = np.where(rank < cells, rank, cells - 1 - rank % shared)
        mass = np.bincount(cell_of, counts + 0.5, cells)
        grid = mass.reshape(side, side) + 1e-9
        priors = np.log(grid.sum(axis=1) / grid.sum()), np.log(
            grid / grid.sum(axis=1, keepdims=True)
        )
        return cls(
            cell_of,
            np.log((counts + 0.5) / mass[cell_of]),
            *(prior.astype(np.float32) for prior in priors)
        )


class Batch(NamedTuple):
    """Windows of input cells, each from one text. ``real`` is false for the targets past a text's end."""

    texts: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray


class AttentionNetwork:
    """The network with some weights, which ``Adam`` changes in place."""

    def __init__(self, shape: ModelShape, table: Table, weights: np.ndarray):
        self.shape = shape
        self.table = table
        self.weights = weights
        self._gradient = np.zeros_like(weights)
        self._layers, self._slopes = shape.split(weights), shape.split(self._gradient)
        self._row_prior = np.tile(table.row_prior, (shape.stride, 1))
        self._overlap = shape.context - shape.stride
        self._causal = np.tri(shape.stride, shape.context, self._overlap, np.float32)

    def batches(
        self,
        ids: np.ndarray,
        bounds: np.ndarray,
        size: int,
        shuffle: np.random.Generator | None = None,
    ) -> Iterator[Batch]:
        """Overlapping windows in which every id of every text is a real target exactly once."""
        context = self.shape.context
        stride = self.shape.stride
        lengths = np.diff(bounds)
        counts = -(-lengths // stride)
        # Each text is preceded, and filled up to whole windows, by a cell that no subword has.
        lead = self._overlap + 1
        filler = self.shape.side**2
        begins = sizes_to_offsets(lead + counts * stride)
        cells = np.full(begins[-1], filler)
        cells[
            np.repeat(begins[:-1] + lead - bounds[:-1], lengths) + np.arange(len(ids))
        ] = self.table.cell_of[ids]
        texts = np.repeat(np.arange(len(lengths)), counts)
        starts = begins[texts] + positions_within(counts) * stride
        order = shuffle.permutation(len(texts)) if shuffle else np.arange(len(texts))
        every_window = np.lib.stride_tricks.sliding_window_view(cells, context + 1)
        for first in range(0, len(order), size):
            chosen = order[first : first + size]
            windows = every_window[starts[chosen]]
            targets = windows[:, lead:].ravel()
            real = targets != filler
            yield Batch(texts[chosen], windows[:, :-1], targets * real, real)

    def log_probabilities(self, batch: Batch) -> np.ndarray:
        """The natural log probability of each target's cell, a row per window; 0 where the target isn't real."""
        state = self._forward(batch)
        return (
            np.log(state.row.of_truth() * state.column.of_truth()) * batch.real
        ).reshape(-1, self.shape.stride)

    def gradient(self, batch: Batch) -> np.ndarray:
        """The gradient of minus the sum of ``log_probabilities``. The next call overwrites it."""
        layers = self._layers
        d = self._slopes
        state = self._forward(batch)
        self._gradient.fill(0)

        d_column = state.column.into_errors(batch.real)
        d_hidden = _linear_backward(layers.column, d.column, state.gated, d_column)
        _scatter_add(
            d.gate, state.rows, np.multiply(d_hidden, state.hidden, out=state.gated)
        )
        d_hidden *= state.gates
        d_hidden += _linear_backward(
            layers.row, d.row, state.hidden, state.row.into_errors(batch.real)
        )

        d_attended = _linear_backward(layers.value, d.value, state.attended, d_hidden)
        d_scores = d_attended @ state.keys
        d_scores -= _row_sums(
            np.multiply(d_attended, state.attended, out=state.attended)
        )
        d_scores *= state.attention
        d_hidden += _linear_backward(
            layers.query, d.query, state.own, d_scores @ state.inputs
        )

        d_inputs = state.attention.mT @ d_attended
        d_inputs += np.matmul(d_scores.mT, state.queries, out=state.inputs)
        d_inputs[:, self._overlap :] += d_hidden
        d_inputs.sum(axis=0, out=d.places)
        _scatter_add(d.cells, batch.inputs, d_inputs)
        return self._gradient

    def _forward(self, batch: Batch) -> SimpleNamespace:
        """Every step's values, by window and place."""
        layers = self._layers
        state = SimpleNamespace(inputs=layers.cells.take(batch.inputs, axis=0))
        state.inputs += layers.places
        state.own = state.inputs[:, self._overlap :].copy()
        # With one head, the key matrix folds into the query's and the output matrix into the value's.
        state.queries, state.keys = (
            _linear_forward(layers.query, state.own),
            state.inputs.mT.copy(),
        )
        state.attention = _odds(state.queries @ state.keys)
        state.attention *= self._causal
        state.attention *= 1 / _row_sums(state.attention)
        state.attended = state.attention @ state.inputs
        state.hidden = _linear_forward(layers.value, state.attended)
        state.hidden += state.own

        state.rows = batch.targets // self.shape.side
        state.row = _Softmax(
            _linear_forward(layers.row, state.hidden), self._row_prior, state.rows
        )
        state.gates = layers.gate.take(state.rows, axis=0).reshape(state.hidden.shape)
        state.gated = state.hidden * state.gates
        columns = batch.targets - state.rows * self.shape.side
        prior = self.table.column_prior.take(state.rows, axis=0).reshape(
            -1, *self._row_prior.shape
        )
        state.column = _Softmax(
            _linear_forward(layers.column, state.gated), prior, columns
        )
        return state


class Adam:
    """The optimiser of Kingma and Ba (2015), with their constants."""

    def __init__(self, weights: np.ndarray, rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        # The tiny term keeps the moments of unused cells from decaying into slow subnormal numbers.
        gradient += 1e-12
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        rate = self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= rate * self._mean / (np.sqrt(self._square) + 1e-8)


class _Softmax:
    """The softmax of each row of logits plus a prior, left undivided until more than one entry is needed."""

    def __init__(self, logits: np.ndarray, prior: np.ndarray, truth: np.ndarray):
        logits += prior
        self._odds = _odds(logits).reshape(len(truth), -1)
        self._sums = _row_sums(self._odds)
        self._truth = np.arange(0, logits.size, logits.shape[-1]) + truth

    def of_truth(self) -> np.ndarray:
        return self._odds.take(self._truth).astype(float) / self._sums[:, 0]

    def into_errors(self, real: np.ndarray) -> np.ndarray:
        """The probabilities less the truth, in place of the odds."""
        self._odds *= real[:, None] / self._sums
        self._odds.ravel()[self._truth] -= real
        return self._odds


def _split_row_blocks(values: np.ndarray, count: int) -> np.ndarray:
    """Rows in ``count`` equal slabs. BLAS multiplies small matrices without repacking them, up to twice as fast."""
    return values.reshape(count, -1, values.shape[-1])


def _linear_forward(matrix: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """``inputs @ matrix`` for inputs by window and place."""
    return (_split_row_blocks(inputs, inputs.shape[1]) @ matrix).reshape(
        *inputs.shape[:2], -1
    )


def _linear_backward(
    matrix: np.ndarray, d_matrix: np.ndarray, inputs: np.ndarray, d_outputs: np.ndarray
) -> np.ndarray:
    """The gradient of ``_through`` by its inputs. That by the matrix is written to ``d_matrix``."""
    slabs, d_slabs = (
        _split_row_blocks(values, inputs.shape[1]) for values in (inputs, d_outputs)
    )
    (slabs.mT @ d_slabs).sum(axis=0, out=d_matrix)
    return (d_slabs @ matrix.T.copy()).reshape(inputs.shape)


def _odds(logits: np.ndarray) -> np.ndarray:
    """exp(), in place."""
    return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sums along the last axis. A product with ones is several times faster than ``sum`` on short rows."""
    size = values.shape[-1]
    return (values.reshape(-1, size) @ np.ones(size, values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``matrix[rows] += values``, with repeated rows adding up."""
    if matrix.shape[1] % 2 == 0:
        # ``add.at`` pays per element, and a complex number adds two entries at once.
        matrix, values = (
            array.view(np.result_type(array, np.complex64))
            for array in (matrix, values)
        )
    places = np.arange(matrix.size).reshape(matrix.shape).take(rows, axis=0)
    np.add.at(matrix.ravel(), places.ravel(), values.ravel())
