"""Split very long texts into slices so that intermediate arrays don't grow with the text length."""

from collections.abc import Callable, Iterator

import numpy as np

# Twice the typical batch size, so a typical batch fits in a single slice.
SLICE_BYTES = 1 << 20
_PROBE_BYTES = 256
# Whether a split point is safe may depend on the entire preceding character.
_MAX_CHARACTER_BYTES = 4


def iter_slice_bounds(
    data: np.ndarray, safe_split_mask: Callable[[np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) offsets of consecutive slices covering ``data``. Always yields at least one slice.

    A slice ends at a safe split point shortly after ``SLICE_BYTES``, and keeps growing until one is found.
    ``safe_split_mask`` takes any byte range and marks the safe offsets, from 0 to its length inclusive.
    """
    start, probe_offset = 0, SLICE_BYTES
    while probe_offset < len(data):
        split_points = np.flatnonzero(
            safe_split_mask(data[probe_offset : probe_offset + _PROBE_BYTES])[
                _MAX_CHARACTER_BYTES:-1
            ]
        )
        if len(split_points):
            end = probe_offset + _MAX_CHARACTER_BYTES + int(split_points[0])
            yield start, end
            start, probe_offset = end, end + SLICE_BYTES
        else:
            probe_offset += _PROBE_BYTES - _MAX_CHARACTER_BYTES
    yield start, len(data)
