"""Integer matrices in compressed sparse row (CSR) format, with sparse matrix multiplication."""

from dataclasses import dataclass

import numpy as np

from turnout.llm.text import chunk_slices

ENTRIES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Csr:
    """A CSR matrix. Row i is stored in the slice ``starts[i]:starts[i + 1]`` of ``columns`` and ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> "Csr":
        """Build a matrix whose row i has ones in the next ``lengths[i]`` columns, e.g. to map tokens to their bytes."""
        starts = np.append(0, np.cumsum(lengths))
        return cls(
            starts, np.arange(starts[-1]), np.ones(starts[-1], np.int8), int(starts[-1])
        )

    @classmethod
    def of_members(cls, groups: np.ndarray, width: int) -> "Csr":
        """Build a one-hot membership matrix whose row i has a one in column ``groups[i]``."""
        return cls(
            np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int8), width
        )

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(self.height), np.diff(self.starts))

    def transposed(self) -> "Csr":
        order = np.argsort(self.columns, kind="stable")
        starts = np.append(
            0, np.cumsum(np.bincount(self.columns, minlength=self.width))
        )
        return Csr(
            starts, self.rows().take(order), self.values.take(order), self.height
        )

    def __matmul__(self, other: "Csr") -> "Csr":
        """Multiply using Gustavson's algorithm (1978): each output row is a linear combination of rows of ``other``."""
        blocks = [
            self._row_products(rows, other)
            for rows in chunk_slices(np.diff(self.starts), ENTRIES_PER_BATCH)
        ]
        row_nnz, columns, values = map(
            np.concatenate, zip(*blocks, [np.zeros(0, np.int64)] * 3, strict=True)
        )
        return Csr(np.append(0, np.cumsum(row_nnz)), columns, values, other.width)

    def _row_products(
        self, rows: slice, other: "Csr"
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute a slice of the product's rows in one vectorised pass. Return entry counts, columns and values."""
        starts = self.starts[rows.start : rows.stop + 1]
        other_rows = self.columns[starts[0] : starts[-1]]
        weights = self.values[starts[0] : starts[-1]]
        other_starts = other.starts.take(other_rows)
        lengths = other.starts.take(other_rows + 1) - other_starts
        left_indices = np.repeat(np.arange(len(other_rows)), lengths)
        right_indices = np.arange(len(left_indices)) + (
            other_starts + lengths - np.cumsum(lengths)
        ).take(left_indices)

        row_offsets = np.repeat(
            np.arange(len(starts) - 1) * other.width, np.diff(starts)
        )
        flat_indices = row_offsets.take(left_indices) + other.columns.take(
            right_indices
        )
        products = np.multiply(
            weights.take(left_indices), other.values.take(right_indices), dtype=np.int64
        )
        if (flat_indices[1:] < flat_indices[:-1]).any():
            order = np.argsort(flat_indices, kind="stable")
            flat_indices = flat_indices[order]
            products = products[order]
        group_starts = np.flatnonzero(np.diff(flat_indices, prepend=-1) != 0)
        row_indices, columns = np.divmod(
            flat_indices.take(group_starts), max(1, other.width)
        )
        return (
            np.bincount(row_indices, minlength=len(starts) - 1),
            columns,
            np.add.reduceat(products, group_starts),
        )
