"""SentencePiece BPE encoding and decoding over Arrow batches. Neither requires a shuffle.

A batch is split between any two bytes that are never adjacent within a token. Each distinct piece is
encoded by the ``PrefixTable`` roughly once per worker. Very long texts are processed in slices at the
same split points, which doesn't affect the ids. The sentencepiece library isn't required.
"""

import codecs
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm import vocabulary
from stockroom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_tokens,
    list_array,
    configure_session,
    text_or_empty,
    with_struct_fields,
)
from stockroom.llm.prefix_table import PrefixTable
from stockroom.llm.pretokens import PieceCache
from stockroom.llm.slices import iter_slice_bounds

#: Represents a space in the vocabulary. It is also treated as a space in input text.
SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"
# Number of ids decoded per chunk.
DECODED_IDS = 1 << 20

# Protobuf field numbers and enum values from sentencepiece_model.proto.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BEGIN_ID, _END_ID, _UNKNOWN_SURFACE = 3, 24, 41, 42, 44
_RULES, _ADDS_SPACE, _TRIMS_SPACES, _ESCAPES_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2

# Emit one U+FFFD per invalid byte. Python's built-in handler emits only one for a whole truncated sequence.
_DECODE_ERROR_HANDLER = "stockroom.replace_each_byte"
codecs.register_error(
    _DECODE_ERROR_HANDLER, lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


class _VocabEntry(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model."""

    definition: bytes

    @classmethod
    def load(cls, name: str, model_dir: str | None = None) -> "PieceModel":
        """Load a ``.model`` file from ``model_dir`` (default ``$TOKENIZER_DIR``). Only the driver needs the file.

        The model must be BPE with byte fallback and must not modify its input: models that normalize text or
        trim spaces are rejected. User-defined symbols, such as chat template markers, are supported.
        """
        model = cls(vocabulary.resolve_vocabulary_path(name, model_dir).read_bytes())
        entries = model.entries()
        trainer = model.settings(_TRAINER)
        normalizer = model.settings(_NORMALIZER)
        tokens = {entry.text for entry in entries if entry.kind == _NORMAL}
        if not (
            trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE
            and {entry.kind for entry in entries} - {_USER_DEFINED}
            == {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
            and not any(" " in entry.text for entry in entries)
            and tokens >= set("".join(tokens))
            and not (trainer.get(_SPACE_AS_SUFFIX) or normalizer.get(_TRIMS_SPACES, 1))
            and not (
                normalizer.get(_RULES) or model.settings(_DENORMALIZER).get(_RULES)
            )
            and normalizer.get(_ESCAPES_SPACES, 1)
        ):
            raise ValueError(
                f"{name} isn't a BPE model with byte fallback that leaves texts as they are"
            )
        return model

    def entries(self) -> list[_VocabEntry]:
        """Return the vocabulary entries, indexed by token id."""
        pieces = (
            dict(_fields(value))
            for field_number, value in _fields(self.definition)
            if field_number == _PIECE
        )
        return [
            _VocabEntry(
                piece[_TEXT].decode(),
                *struct.unpack("<f", piece.get(_SCORE, bytes(4))),
                piece.get(_KIND, _NORMAL),
            )
            for piece in pieces
        ]

    def settings(self, section: int) -> dict[int, int | bytes]:
        """Return the fields of one section of the model file, keyed by field number."""
        return dict(_fields(dict(_fields(self.definition)).get(section, b"")))


def encode_pieces(
    docs_df: DataFrame,
    model: PieceModel,
    with_ends: bool = False,
    round_trip: bool = False,
    as_bytes: bool = False,
    offsets: bool = False,
) -> DataFrame:
    """Encode each full ``text`` into an ``ids`` column, matching the sentencepiece library without sampling.

    ``with_ends`` adds the model's BOS and EOS ids. ``round_trip`` adds the decoded text as ``decoded``,
    which avoids a second Python UDF call. ``as_bytes`` returns the ids as a single binary value of
    little-endian unsigned 32-bit integers instead of an array.

    ``offsets`` adds ``starts`` and ``ends``, each token's span in code points. When a character is encoded as
    byte tokens, the last one gets its span. The others have empty spans, as do BOS, EOS and the prefix space.

    Null text is treated as empty and yields no ids other than BOS and EOS. Invalid UTF-8 is read as U+FFFD.
    Every row is encoded independently, including duplicates, and empty input gives empty output. Other
    columns pass through unless an output column of the same name replaces them.
    """
    broadcast_model = configure_session(docs_df.sparkSession).sparkContext.broadcast(
        model
    )
    fields = {"ids": "binary" if as_bytes else "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )
    if offsets:
        fields |= {"starts": "array<int>", "ends": "array<int>"}

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def encode_udf(texts: pa.Array) -> pa.Array:
        encoder = worker_piece_encoder(broadcast_model.value)
        ids, id_offsets = (
            encoder.with_ends(*encoder.encode(texts))
            if with_ends
            else encoder.encode(texts)
        )
        if as_bytes:
            columns = [
                binary_array(ids.astype("<u4").view(np.uint8), id_offsets * 4).cast(
                    pa.binary()
                )
            ]
        else:
            columns = [list_array(ids, id_offsets)]
        if round_trip:
            columns.append(encoder.decode(ids, id_offsets))
        if offsets:
            columns += [
                list_array(positions, id_offsets)
                for positions in encoder.spans(ids, id_offsets)
            ]
        return pa.StructArray.from_arrays(columns, list(fields))

    return with_struct_fields(
        docs_df, encode_udf(F.make_valid_utf8(text_or_empty())), *fields
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` array into a ``decoded`` column, matching the sentencepiece library.

    Control ids and the prefix space added by encoding are dropped, and each byte token outside a valid UTF-8
    sequence becomes U+FFFD. Null arrays are treated as empty, null ids are skipped, and out-of-vocabulary
    ids raise an error. Other columns pass through, but an existing ``decoded`` column is replaced.
    """
    broadcast_model = configure_session(df.sparkSession).sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        id_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return worker_piece_encoder(broadcast_model.value).decode(
            ids.flatten().to_numpy(), id_offsets
        )

    return df.withColumn("decoded", decode_udf(F.array_compact("ids")))


class PieceEncoder:
    """A batch encoder and decoder backed by the model's prefix table and a bounded cache."""

    def __init__(self, model: PieceModel):
        entries = model.entries()
        trainer = model.settings(_TRAINER)
        self._space = b" " if model.settings(_NORMALIZER).get(_ADDS_SPACE, 1) else b""
        # A missing BOS or EOS id is stored as -1, which parses as an unsigned value outside the vocabulary.
        self._ends = [trainer.get(_BEGIN_ID, 1), trainer.get(_END_ID, 2)]
        text_kinds = (_NORMAL, _USER_DEFINED)
        token_to_id = {
            e.text.replace(SPACE_SYMBOL, " "): token_id
            for token_id, e in enumerate(entries)
            if e.kind in text_kinds
        }
        byte_to_id = {
            int(e.text[1:-1], 16): token_id
            for token_id, e in enumerate(entries)
            if e.kind == _BYTE
        }

        unknown_surface = trainer.get(
            _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
        )
        id_to_bytes = [
            unknown_surface if entry.kind == _UNKNOWN else b"" for entry in entries
        ]
        for token, token_id in token_to_id.items():
            id_to_bytes[token_id] = token.encode()
        for byte, token_id in byte_to_id.items():
            id_to_bytes[token_id] = bytes([byte])
        #: The bytes each id decodes to; empty for control ids.
        self.token_bytes = pa.array(id_to_bytes, pa.large_binary())
        self._is_control = np.array([entry.kind == _CONTROL for entry in entries])
        self._continues = np.isin(
            np.arange(len(entries)), [byte_to_id[byte] for byte in range(0x80, 0xC0)]
        )
        self._stray_id = byte_to_id[0xFF]
        self._opens_word = np.array(
            [
                entry.kind in text_kinds and entry.text[0] == SPACE_SYMBOL
                for entry in entries
            ]
        )
        self._characters = np.array(
            [
                len(e.text) if e.kind in text_kinds else int(e.kind == _BYTE)
                for e in entries
            ]
        )

        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for token_bytes in map(str.encode, token_to_id):
            self._may_cut[list(token_bytes[:-1]), list(token_bytes[1:])] = False
        scores = {
            token: entries[token_id].score
            for token, token_id in token_to_id.items()
            if entries[token_id].kind == _NORMAL
        }
        table = PrefixTable(
            token_to_id, scores, [byte_to_id[byte] for byte in range(256)]
        )
        self._cache = PieceCache(
            lambda piece: table.encode(piece.decode()),
            len(entries),
            vocabulary.CACHE_SLOT_BITS,
            vocabulary.MAX_CACHED_IDS,
        )

    def with_space(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Prepend a space to each non-empty text if the model uses a prefix space."""
        data, offsets = flatten_bytes(texts)
        needs_space = (np.diff(offsets) > 0) & bool(self._space)
        return binary_array(
            np.insert(data, offsets[:-1][needs_space], ord(" ")),
            offsets + lengths_to_offsets(needs_space),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Texts must be valid UTF-8."""
        return self.encode_spaced(self.with_space(texts))

    def encode_spaced(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, for texts that already have the prefix space, or slices of them at safe split points."""
        data, text_offsets = flatten_bytes(
            pc.replace_substring(texts, SPACE_SYMBOL, " ")
        )
        id_chunks, id_offsets = [], 0
        for start, end in iter_slice_bounds(data, self.safe_cuts):
            slice_data = data[start:end]
            slice_offsets = text_offsets.clip(start, end) - start
            is_boundary = self.safe_cuts(slice_data)
            is_boundary[slice_offsets] = True
            piece_offsets = np.flatnonzero(is_boundary)
            ids, slice_id_offsets = self._cache.ids(
                binary_array(slice_data, piece_offsets),
                np.searchsorted(piece_offsets, slice_offsets),
            )
            id_chunks.append(ids)
            id_offsets += slice_id_offsets
        return np.concatenate(id_chunks), id_offsets

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over positions 0 to ``len(data)`` that is true between two bytes that never merge."""
        is_safe = np.zeros(len(data) + 1, bool)
        is_safe[1:-1] = self._may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return is_safe

    def with_ends(
        self, ids: np.ndarray, id_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Wrap each sequence in BOS and EOS ids, and return the new ids and offsets."""
        if max(self._ends) >= len(self.token_bytes):
            raise ValueError("The model has no begin id or no end id")
        ids = np.insert(
            ids,
            np.repeat(id_offsets, 2)[1:-1],
            np.tile(self._ends, len(id_offsets) - 1),
        )
        return ids, id_offsets + 2 * np.arange(len(id_offsets))

    def spans(
        self, ids: np.ndarray, id_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end in its text, in code points. Sequences must be complete encodings."""
        lengths = self._characters.take(ids)
        lengths[:-1] *= ~self._continues.take(ids[1:])
        char_offsets = lengths_to_offsets(lengths)
        ends = (
            char_offsets[1:]
            - np.repeat(char_offsets[id_offsets[:-1]], np.diff(id_offsets))
            - len(self._space)
        )
        return (ends - lengths).clip(0), ends.clip(0)

    def decode(self, ids: np.ndarray, id_offsets: np.ndarray) -> pa.StringArray:
        """Decode each sequence of ids to text."""
        control_positions = np.flatnonzero(self._is_control[ids])
        ids = self._parted_at(control_positions, ids)
        chunks = [
            concat_tokens(
                self.token_bytes,
                ids[start : start + DECODED_IDS],
                (id_offsets - start).clip(0, DECODED_IDS),
            ).to_pylist()
            for start in range(0, len(ids) + 1, DECODED_IDS)
        ]
        flagged_texts = zip(
            map(b"".join, zip(*chunks)),
            self._open_with_a_word(ids, id_offsets[:-1], control_positions),
        )
        texts = (
            text.removeprefix(self._space) if has_prefix_space else text
            for text, has_prefix_space in flagged_texts
        )
        return pa.array(
            [text.decode(errors=_DECODE_ERROR_HANDLER) for text in texts], pa.string()
        )

    def _parted_at(self, control_positions: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Invalidate any UTF-8 continuation byte right after a control id, since a character can't span one."""
        next_positions = control_positions[control_positions + 1 < len(ids)] + 1
        if len(
            invalid_positions := next_positions[self._continues[ids[next_positions]]]
        ):
            ids = ids.copy()
            ids[invalid_positions] = self._stray_id
        return ids

    def _open_with_a_word(
        self, ids: np.ndarray, starts: np.ndarray, control_positions: np.ndarray
    ) -> np.ndarray:
        """Return whether the first non-control token at or after each start begins with a space."""
        n_visible_before = starts - np.searchsorted(control_positions, starts)
        first_visible = n_visible_before + np.searchsorted(
            control_positions - np.arange(len(control_positions)),
            n_visible_before,
            "right",
        )
        has_prefix_space = first_visible < len(ids)
        has_prefix_space[has_prefix_space] = self._opens_word[
            ids[first_visible[has_prefix_space]]
        ]
        return has_prefix_space


@lru_cache(maxsize=1)
def worker_piece_encoder(model: PieceModel) -> PieceEncoder:
    """Return the per-process encoder. Spark reuses Python workers, so its cache persists across tasks."""
    return PieceEncoder(model)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` for each field of a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]
