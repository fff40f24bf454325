"""Byte-level BPE vocabularies and the encoder cached in each Python worker."""

import base64
import codecs
import json
import os
import re
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from stockroom.llm import pretokens
from stockroom.llm.batches import concat_tokens

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Each worker's cache holds 1.4 million pieces in 64 MB, and up to MAX_CACHED_IDS of their token ids.
CACHE_SLOT_BITS = 21
MAX_CACHED_IDS = 1 << 23

# Words of Latin, Greek or Cyrillic letters, which form a single pre-token in every Unicode version.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏα-ωЀ-ҁ]+")
_UNSPLIT_TOKEN_PATTERN = re.compile(rf"<[^\s{pretokens.SPLIT_PUNCTUATION}]*>")


def _build_byte_to_char() -> str:
    """Build the byte-to-character table. Printable bytes map to themselves, the rest to U+0100 and up."""
    fallback_codes = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(fallback_codes))
        for byte in range(256)
    )


BYTE_TO_CHAR = _build_byte_to_char()
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(BYTE_TO_CHAR)}


def to_characters(token: bytes) -> str:
    """Convert a token's bytes to its string representation in the vocabulary."""
    return codecs.charmap_decode(token, "strict", BYTE_TO_CHAR)[0]


def to_bytes(token: str) -> bytes:
    """Convert a vocabulary string back to bytes. The inverse of ``to_characters``."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return ``name`` if it is absolute, otherwise resolve it against ``directory`` (default ``$TOKENIZER_DIR``)."""
    return (
        Path(name)
        if os.path.isabs(name)
        else Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition serialized by the tokenizers library, and its vocabulary size."""

    definition: str
    size: int

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a ``.json`` tokenizer or a ``.tiktoken`` rank file from ``directory`` (default ``$TOKENIZER_DIR``).

        Only the driver needs the file. Special tokens in a ``.json`` file are recognised in the input
        text, matching the library's default; rank files have none. Raises ``ValueError`` for anything
        but byte-level BPE with the standard split pattern. Truncation and padding are disabled.
        """
        path = resolve_vocabulary_path(name, directory)
        tokenizer = (
            _load_tokenizer_from_ranks(path)
            if path.suffix == ".tiktoken"
            else Tokenizer.from_file(str(path))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        if not _supports_splitting(json.loads(definition)):
            raise ValueError(
                f"{name} isn't byte-level BPE with the standard split pattern"
            )
        return cls(definition, max(tokenizer.get_vocab().values()) + 1)

    def without_special_tokens(self) -> "Vocabulary":
        """Return a copy of the vocabulary that encodes special token strings as plain text."""
        return Vocabulary(
            json.dumps(json.loads(self.definition) | {"added_tokens": []}), self.size
        )


def _load_tokenizer_from_ranks(path: Path) -> Tokenizer:
    """Build a tokenizer from a rank file. Any two tokens that concatenate to a third merge, lowest rank first."""
    pairs = (line.split() for line in path.read_bytes().splitlines() if line)
    ranks = {to_characters(base64.b64decode(token)): int(rank) for token, rank in pairs}
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _supports_splitting(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        not definition["normalizer"]
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and (model["type"], model.get("dropout")) == ("BPE", None)
        and all(
            _UNSPLIT_TOKEN_PATTERN.fullmatch(token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition["added_tokens"]
        )
    )


class Encoder:
    """Wraps a tokenizer with a bounded cache, so that each distinct piece is tokenized roughly once."""

    def __init__(self, vocabulary: Vocabulary):
        self._size = vocabulary.size
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenize = self._tokenizer.model.tokenize
        self._cache = pretokens.PieceCache(
            self._encode_piece, vocabulary.size, CACHE_SLOT_BITS, MAX_CACHED_IDS
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offsets into it."""
        return self._cache.ids(*pretokens.cut(texts))

    def count(self, pieces: pa.Array, keys: np.ndarray) -> np.ndarray:
        """Return the token count of each piece."""
        return self._cache.counts(pieces, keys)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids to bytes. Concatenating bytes restores characters split across tokens."""
        return concat_tokens(self.token_bytes, ids, offsets).cast(pa.binary())

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by id. Unused ids map to empty bytes."""
        tokens = [b""] * self._size
        for token, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            tokens[token_id] = to_bytes(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            tokens[token_id] = token.content.encode()
        return pa.array(tokens, pa.large_binary())

    def _encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode(errors="replace")
        if _PLAIN_WORD_PATTERN.fullmatch(text):
            return [token.id for token in self._tokenize(to_characters(piece))]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return this process's encoder. Spark reuses Python workers, so its cache persists across tasks."""
    return Encoder(vocabulary)
