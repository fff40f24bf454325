"""Vectorized splitting of text batches at pre-token boundaries, and a compact hash table for the pieces.

A byte-level BPE tokenizer first splits a text into pre-tokens, roughly words with their leading
space, and encodes each independently. Two kinds of boundary can be detected from the adjacent bytes
alone: whitespace after a visible character, and punctuation after a letter or digit. Splitting there
yields single pre-tokens or, where a boundary is harder to detect, a short run of them. The tokenizer
splits such runs itself, so encoding the pieces always gives the same ids as encoding the whole text.
"""

import string
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from stockroom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    ranges,
)

SPLIT_PUNCTUATION = ".,;:!?"
#: Maximum piece length that fits in a key. A key is three 64-bit words, with the length in the last byte.
MAX_KEY_BYTES = 23

_VISIBLE, _ALPHANUMERIC, _MAY_OPEN_SPACE = 1, 2, 4
_LEFT_BYTE_FLAGS = bytes(
    (_VISIBLE if byte > 0x20 else 0)
    | (_ALPHANUMERIC if chr(byte) in string.ascii_letters + string.digits else 0)
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    | (_MAY_OPEN_SPACE if byte in b"\xc2\xe1\xe2\xe3" else 0)
    for byte in range(256)
)
_REQUIRED_LEFT_FLAGS = bytes(
    (
        _VISIBLE
        if chr(byte) in " \t\n\r"
        else _ALPHANUMERIC if chr(byte) in SPLIT_PUNCTUATION else 0
    )
    for byte in range(256)
)
_KEY_MASKS = np.array(
    [[0xFF * (pos < n) for pos in range(24)] for n in range(MAX_KEY_BYTES + 2)],
    np.uint8,
).view("<u8")
_KEY_MASKS[MAX_KEY_BYTES + 1] = 0
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def cut(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts at pre-token boundaries. Return the pieces in order and each text's offsets into them."""
    data, text_offsets = flatten_bytes(texts)
    raw = data.tobytes()
    flags, required = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (_LEFT_BYTE_FLAGS, _REQUIRED_LEFT_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[1 : max(len(data), 1)] = flags[:-1] & required[1:]
    lead_positions = np.flatnonzero(flags >= _MAY_OPEN_SPACE)
    is_boundary[lead_positions + np.where(data[lead_positions] == 0xC2, 2, 3)] = False
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


def pack_keys(pieces: pa.Array) -> np.ndarray:
    """Pack each piece's bytes and length into three 64-bit words.

    Oversized pieces all map to one sentinel key, which is never stored.
    """
    data, offsets = flatten_bytes(pieces)
    padded = np.concatenate([data, np.zeros(24, np.uint8)])
    windows = np.ndarray(len(data) + 1, "V24", padded, strides=(1,))
    lengths = np.minimum(np.diff(offsets), MAX_KEY_BYTES + 1)
    keys = windows[offsets[:-1]].view("<u8").reshape(-1, 3)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, MAX_KEY_BYTES] = lengths
    return keys


class PieceTable:
    """An open-addressing hash table from pieces to non-negative integers, with batched linear probing.

    Keys contain the piece's bytes, so lookups have no false positives. Each slot uses 24 bytes plus its value.
    """

    def __init__(self, slot_bits: int, value_dtype: type[np.signedinteger]):
        self._shift = np.uint64(64 - slot_bits)
        self._keys = np.zeros((1 << slot_bits, 3), np.uint64)
        self._values = np.full(1 << slot_bits, -1, value_dtype)
        #: Remaining capacity. The load factor is capped at 2/3 to keep probe sequences short.
        self.room = (2 << slot_bits) // 3

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if it is missing."""
        slots = self._home(keys)
        result = self._values.take(slots)
        pending = np.flatnonzero((result >= 0) & self._differs(slots, keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) % len(self._values)
            result[pending] = values = self._values.take(slots)
            is_collision = (values >= 0) & self._differs(
                slots, keys.take(pending, axis=0)
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return result

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert keys in order until the table is at capacity. Keys must be distinct and not already present."""
        pending = np.flatnonzero(
            keys.view(np.uint8)[:, MAX_KEY_BYTES] <= MAX_KEY_BYTES
        )[: self.room]
        self.room -= len(pending)
        slots = self._home(keys[pending])
        while len(pending):
            free = np.flatnonzero(self._values[slots] < 0)
            inserted = free[np.unique(slots[free], return_index=True)[1]]
            self._keys[slots[inserted]] = keys[pending[inserted]]
            self._values[slots[inserted]] = values[pending[inserted]]
            pending = np.delete(pending, inserted)
            slots = (np.delete(slots, inserted) + 1) % len(self._values)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = (
            keys[:, 0] * _HASH_MULTIPLIERS[0]
            + keys[:, 1] * _HASH_MULTIPLIERS[1]
            + keys[:, 2] * _HASH_MULTIPLIERS[2]
        )
        hashes ^= hashes >> np.uint64(32)
        return (hashes * _HASH_MULTIPLIERS[0] >> self._shift).view(np.int64)

    def _differs(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        difference = self._keys.take(slots, axis=0) ^ keys
        return (difference[:, 0] | difference[:, 1] | difference[:, 2]) != 0


class PieceCache:
    """A bounded cache of token ids per piece. It calls the encode function on a miss and is cleared when full."""

    def __init__(
        self,
        encode_fn: Callable[[bytes], list[int]],
        vocab_size: int,
        slot_bits: int,
        max_ids: int,
    ):
        self._encode = encode_fn
        self._slot_bits = slot_bits
        self._max_ids = max_ids
        self._id_type = np.min_scalar_type(vocab_size - 1)
        self._forget()

    def ids(
        self, pieces: pa.Array, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and each text's offsets into them."""
        starts, counts = self._locate(pieces, pack_keys(pieces))
        return (
            self._ids.take(ranges(starts, counts)).astype(np.int32),
            lengths_to_offsets(counts)[text_offsets],
        )

    def counts(self, pieces: pa.Array, keys: np.ndarray) -> np.ndarray:
        """Return the token count of each piece."""
        return self._locate(pieces, keys)[1]

    def _locate(
        self, pieces: pa.Array, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's start offset in the id buffer and its token count, encoding any cache misses."""
        if not self._places.room or self._used > self._max_ids:
            self._forget()
        locations = self._places.find(keys)
        misses = np.flatnonzero(locations < 0)
        if len(misses):
            distinct = pieces.take(misses).dictionary_encode()
            locations[misses] = self._learn(distinct.dictionary)[
                distinct.indices.to_numpy()
            ]
        return locations >> 32, locations & 0xFFFFFFFF

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        encoded = list(map(self._encode, pieces.to_numpy(zero_copy_only=False)))
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        offsets = self._used + lengths_to_offsets(counts)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1] * 3 // 2)
        self._ids[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.int32
        )
        self._used = offsets[-1]
        locations = offsets[:-1] << 32 | counts
        self._places.add(pack_keys(pieces), locations)
        return locations

    def _forget(self) -> None:
        self._places = PieceTable(self._slot_bits, np.int64)
        self._ids = np.zeros(1, self._id_type)
        self._used = 0
