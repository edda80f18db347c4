"""Sparse-dense matrix multiplication."""

from typing import NamedTuple

import numpy as np

from unspent.llm.arrays import find_run_starts

# Sized so that the dense rows gathered for one batch of entries fit in the CPU cache.
CELLS_PER_BATCH = 1024


class SparseRows(NamedTuple):
    """A sparse matrix of the given `shape`, with its non-zero entries stored in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def times_matrix(
        self, dense: np.ndarray, add_to: np.ndarray | None = None
    ) -> np.ndarray:
        """Multiply by a dense matrix. Rows with similar non-zero counts are padded and multiplied in batches."""
        product = (
            np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
            if add_to is None
            else add_to
        )
        order = np.argsort(self.rows, kind="stable")
        rows = self.rows[order]
        columns = self.columns[order]
        values = self.values[order]
        starts = find_run_starts(rows)
        counts = np.diff(starts, append=len(rows))
        widths = 1 << np.ceil(np.log2(counts)).astype(int)
        width_order = np.argsort(widths)
        batch_starts = find_run_starts(
            widths[width_order], np.cumsum(widths[width_order]) // CELLS_PER_BATCH
        )
        for batch in np.split(width_order, batch_starts)[1:]:
            width = widths[batch[0]]
            indices = starts[batch, None] + np.arange(width)
            padded = values.take(indices, mode="clip") * (
                np.arange(width) < counts[batch, None]
            )
            product[rows[starts[batch]]] += (
                padded[:, None] @ dense.take(columns.take(indices, mode="clip"), 0)
            )[:, 0]
        return product
