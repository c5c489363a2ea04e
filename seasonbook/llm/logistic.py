"""L2-regularised logistic regression on a bounded sample of sparse rows."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_STEPS = 200
_BLOCK_CELLS = 1 << 16


class _SparseBlock(NamedTuple):
    """A slice of sparse `rows`: entry `columns` and `values`, and per-row entry `counts` (all > 0)."""

    rows: slice
    counts: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float


class SparseBlockMatrix(NamedTuple):
    """A sparse matrix stored in row blocks. Products process one block at a time to bound memory."""

    blocks: list[_SparseBlock]
    shape: tuple[int, int]

    @classmethod
    def of_features(
        cls, features: pa.Array | pa.ChunkedArray, num_features: int
    ) -> Self:
        """Build a binary matrix from per-row lists of feature indices, without copying the lists."""

        def iter_blocks() -> Iterator[_SparseBlock]:
            row_offset = 0
            for chunk in (
                features.chunks if isinstance(features, pa.ChunkedArray) else [features]
            ):
                counts = pc.list_value_length(chunk).to_numpy()
                starts = np.unique(
                    np.cumsum(counts) // _BLOCK_CELLS, return_index=True
                )[1]
                for start, end in pairwise([*starts, len(chunk)]):
                    columns = chunk[start:end].flatten().to_numpy()
                    yield _SparseBlock(
                        slice(row_offset + start, row_offset + end),
                        counts[start:end],
                        columns,
                        1.0,
                    )
                row_offset += len(chunk)

        return cls(list(iter_blocks()), (len(features), num_features))

    @classmethod
    def of_columns(cls, *columns: np.ndarray) -> Self:
        """Build a matrix from dense columns, prepending an intercept column."""
        dense = np.column_stack([np.ones(len(columns[0])), *columns])
        num_rows, num_cols = dense.shape
        entries = (
            np.full(num_rows, num_cols),
            np.tile(range(num_cols), num_rows),
            dense.ravel(),
        )
        return cls([_SparseBlock(slice(num_rows), *entries)], dense.shape)

    def times(self, weights: np.ndarray) -> np.ndarray:
        product = np.empty(self.shape[0])
        for rows, counts, columns, values in self.blocks:
            entries = weights.take(columns)
            entries *= values
            product[rows] = np.add.reduceat(entries, np.cumsum(counts) - counts)
        return product

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(self.shape[1])
        for rows, counts, columns, values in self.blocks:
            entries = np.repeat(vector[rows], counts)
            entries *= values
            np.add.at(product, columns, entries)
        return product


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    matrix: SparseBlockMatrix,
    targets: np.ndarray,
    penalty: float,
    initial_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights minimising penalised log loss by Newton's method. Empty input gives zero weights."""

    def loss(weights: np.ndarray) -> float:
        logits = matrix.times(weights)
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * weights @ weights
        )

    def newton_step(weights: np.ndarray) -> tuple[np.ndarray, float]:
        probabilities = sigmoid(matrix.times(weights))
        curvature = probabilities * (1 - probabilities)
        gradient = matrix.transposed_times(probabilities - targets) + penalty * weights
        step = _conjugate_gradients(
            lambda v: matrix.transposed_times(curvature * matrix.times(v))
            + penalty * v,
            -gradient,
        )
        return step, -gradient @ step

    weights = np.zeros(matrix.shape[1]) if initial_weights is None else initial_weights
    for _ in range(_MAX_STEPS):
        current_loss = loss(weights)
        step, expected_decrease = newton_step(weights)
        if expected_decrease <= 1e-4 * (1 + current_loss):
            return weights
        while loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
    raise ArithmeticError("the logistic regression did not converge")


def _conjugate_gradients(matvec: Callable, rhs: np.ndarray) -> np.ndarray:
    """Solve `matvec(x) = rhs` to a relative residual of 0.1, for a positive definite operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
