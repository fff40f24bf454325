"""Coarse cells of vectors, by spherical k-means on a bounded sample. They only decide where a search looks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockroom.llm.batches import lengths_to_offsets, list_array, ranges

KMEANS_ITERATIONS = 12
# So many vectors are held against all centres at a time.
_BLOCK_SIZE = 2048


class Cells(NamedTuple):
    """The centres of the cells for each length of vector, as the rows of a matrix."""

    centres: dict[int, np.ndarray]

    @classmethod
    def fit(cls, sample: pa.ListArray, count: int) -> "Cells":
        """About so many cells in all, shared among the lengths as the sample's rows are."""
        centres = {}
        lengths = pc.list_value_length(sample).to_numpy()
        for length in np.unique(lengths).tolist():
            points = np.unique(
                normalize_vectors(to_matrix(sample.filter(lengths == length))), axis=0
            )
            wanted = min(max(round(count * np.mean(lengths == length)), 1), len(points))
            found = points[
                np.random.default_rng(0).choice(len(points), wanted, replace=False)
            ]
            for _ in range(KMEANS_ITERATIONS):
                sums = np.zeros_like(found)
                np.add.at(sums, _nearest_centroids(points, found, 1)[:, 0], points)
                moved = sums.any(axis=1)
                found[moved] = normalize_vectors(sums[moved])
            centres[length] = found
        return cls(centres)

    def nearest(self, vectors: pa.ListArray, count: int) -> pa.ListArray:
        """Up to so many cells for each vector, nearest first. A length without centres has the one cell 0."""
        lengths = pc.list_value_length(vectors).to_numpy()
        found, sizes = [], np.ones(len(vectors), np.int64)
        for length in self.centres.keys() & set(lengths.tolist()):
            rows = np.flatnonzero(lengths == length)
            found.append(
                (
                    rows,
                    _nearest_centroids(
                        normalize_vectors(to_matrix(vectors.take(rows))),
                        self.centres[length],
                        count,
                    ),
                )
            )
            sizes[rows] = min(count, len(self.centres[length]))
        bounds = lengths_to_offsets(sizes)
        cells = np.zeros(bounds[-1], np.int32)
        for rows, near in found:
            cells[ranges(bounds[rows], sizes[rows])] = near.ravel()
        return list_array(cells, bounds)


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two that keeps its squares in range, which changes no cosine."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """The vectors at unit length, in single precision."""
    in_range = rescale_vectors(vectors)
    return (in_range / np.linalg.norm(in_range, axis=1, keepdims=True)).astype(
        np.float32
    )


def _nearest_centroids(
    points: np.ndarray, centres: np.ndarray, count: int
) -> np.ndarray:
    def best(cosines: np.ndarray) -> np.ndarray:
        return (
            cosines.argmax(axis=1)[:, None]
            if count == 1
            else np.argsort(-cosines, kind="stable")[:, :count]
        )

    return np.vstack(
        [
            best(points[start : start + _BLOCK_SIZE] @ centres.T)
            for start in range(0, len(points), _BLOCK_SIZE)
        ]
    )
