"""Compressed sparse row (CSR) integer matrices, multiplied with Gustavson's algorithm (1978)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stockroom.llm.batches import lengths_to_offsets, ranges

# Products are computed in blocks of whole rows with about this many terms, to bound intermediate array sizes.
BLOCK_TERMS = 1 << 16


class SparseEntries(NamedTuple):
    """Matrix entries in coordinate (COO) format, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class Csr(NamedTuple):
    """A CSR matrix. Row ``i`` is stored in ``columns`` and ``values`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_spans(cls, offsets: np.ndarray) -> "Csr":
        """Build the span-by-position incidence matrix for consecutive spans starting at 0."""
        return cls(offsets, np.arange(offsets[-1], dtype=np.int32), _ones(offsets[-1]))

    @classmethod
    def of_owners(cls, offsets: np.ndarray) -> "Csr":
        """Build the transpose of ``of_spans``, which maps each position to the span containing it."""
        return cls(
            np.arange(offsets[-1] + 1, dtype=np.int32),
            owners(offsets),
            _ones(offsets[-1]),
        )

    @classmethod
    def of_counts(
        cls, keys: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, "Csr"]:
        """Return the sorted distinct keys and a matrix of (key, column) counts with one row per key."""
        column_bits = int(columns.max(initial=0)).bit_length()
        # The stable merge sort is much faster when the keys are already sorted.
        sort_kind = "quicksort" if (keys[1:] < keys[:-1]).any() else "stable"
        packed_coords = np.sort(
            keys.astype(np.int64) << column_bits | columns, kind=sort_kind
        )
        run_offsets = _run_bounds(packed_coords)
        packed_coords = packed_coords.take(run_offsets[:-1])
        row_offsets = _run_bounds(packed_coords >> column_bits)
        return packed_coords.take(row_offsets[:-1]) >> column_bits, cls(
            row_offsets, packed_coords & (1 << column_bits) - 1, np.diff(run_offsets)
        )

    def row_products(self, other: "Csr") -> Iterator[SparseEntries]:
        """Yield the matrix product with ``other``, one block of rows at a time.

        Each output row is a weighted sum of rows of ``other``, selected by this row's column indices and
        scaled by its values. A block's terms are gathered in one step and then summed by row and column.
        """
        lengths = np.diff(other.bounds).take(self.columns)
        term_offsets = lengths_to_offsets(lengths).take(self.bounds)
        start_row = 0
        while start_row < len(self.bounds) - 1:
            end_row = max(
                np.searchsorted(
                    term_offsets, term_offsets[start_row] + BLOCK_TERMS, "right"
                )
                - 1,
                start_row + 1,
            )
            block = slice(self.bounds[start_row], self.bounds[end_row])
            other_indices = ranges(
                other.bounds.take(self.columns[block]), lengths[block]
            )
            packed_coords = np.repeat(
                np.arange(start_row, end_row) << 32,
                np.diff(term_offsets[start_row : end_row + 1]),
            )
            packed_coords |= other.columns.take(other_indices)
            terms = (
                np.repeat(self.values[block], lengths[block])
                * other.values[other_indices]
            )
            if (packed_coords[1:] < packed_coords[:-1]).any():
                order = np.argsort(packed_coords, kind="stable")
                packed_coords = packed_coords.take(order)
                terms = terms.take(order)
            run_offsets = _run_bounds(packed_coords)
            packed_coords = packed_coords.take(run_offsets[:-1])
            yield SparseEntries(
                packed_coords >> 32,
                packed_coords & 0xFFFFFFFF,
                np.diff(lengths_to_offsets(terms).take(run_offsets)),
            )
            start_row = end_row

    def times(self, other: "Csr") -> SparseEntries:
        """Return the full matrix product with ``other``."""
        empty = SparseEntries(*np.zeros((3, 0), np.int64))
        return SparseEntries(
            *map(np.concatenate, zip(empty, *self.row_products(other)))
        )


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the span containing each position."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def _ones(count: int) -> np.ndarray:
    return np.ones(count, np.int8)


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)
