"""Split batches of text into words, in any script.

Most words are delimited by ASCII separators and are found directly in the raw bytes. Only distinct runs that
contain characters other than Latin, Greek or Cyrillic letters, or exceed the maximum word length, take the
slower character-level path.
"""

import string
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from stockroom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    ranges,
)

MAX_WORD_LENGTH = 32
# (size, step) of the overlapping character n-grams used in place of words: for scripts written
# without spaces, and for runs longer than MAX_WORD_LENGTH in any other script.
UNSPACED_PIECES = 3, 1
LONG_RUN_PIECES = 10, 3

# Symbols that replace letters in obfuscated words are treated as letters.
_WORD_SYMBOLS = "@$*"
_WORD_BYTE_MASK = bytes(
    b > 0x7F or chr(b) in string.ascii_letters + string.digits + _WORD_SYMBOLS
    for b in range(256)
)
_PLAIN_WORD_PATTERN = f"^[0-9A-Za-z{_WORD_SYMBOLS}À-ÖØ-öø-ıΆΈ-ώЀ-ҁ]+$"
_WORD_CHAR_CLASS = rf"[\p{{L}}\p{{M}}\p{{N}}{_WORD_SYMBOLS}]"
_UNSPACED_SCRIPTS = "".join(
    rf"\p{{scx={name}}}"
    for name in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
)
_WORD_RUN_PATTERN = regex.compile(
    f"([{_WORD_CHAR_CLASS}&&[{_UNSPACED_SCRIPTS}]]+)|[{_WORD_CHAR_CLASS}--[{_UNSPACED_SCRIPTS}]]+",
    regex.VERSION1,
)
_FORMAT_CHAR_PATTERN = regex.compile(r"\p{Cf}")


def split_words(text: str) -> Iterator[str]:
    """Yield the words of a text after removing invisible format characters and applying NFKC normalization."""
    for match in _WORD_RUN_PATTERN.finditer(
        unicodedata.normalize("NFKC", _FORMAT_CHAR_PATTERN.sub("", text))
    ):
        word = match[0]
        if match[1] or len(word) > MAX_WORD_LENGTH:
            size, step = UNSPACED_PIECES if match[1] else LONG_RUN_PIECES
            yield from (
                word[start : start + size]
                for start in range(0, max(len(word) - size, 0) + step, step)
            )
        else:
            yield word


def split_words_batch(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Vectorized ``split_words``. Return all words as a flat UTF-8 array, and each text's offsets into it."""
    data, text_offsets = flatten_bytes(texts)
    in_run = np.frombuffer(data.tobytes().translate(_WORD_BYTE_MASK), bool)
    continues_run = np.concatenate([[False], in_run[1:] & in_run[:-1], [False]])[
        : len(data) + 1
    ]
    continues_run[text_offsets] = False
    starts = np.flatnonzero(in_run & ~continues_run[:-1])
    ends = np.flatnonzero(in_run & ~continues_run[1:]) + 1
    runs = binary_array(
        data[in_run], lengths_to_offsets(ends - starts)
    ).dictionary_encode()

    distinct_runs = runs.dictionary.view(pa.large_string())
    is_plain = pc.match_substring_regex(distinct_runs, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    is_plain &= pc.utf8_length(distinct_runs).to_numpy() <= MAX_WORD_LENGTH
    split_runs = [
        list(split_words(run.decode(errors="replace")))
        for run in runs.dictionary.filter(~is_plain).to_pylist()
    ]
    slow_path_words = pa.array(chain.from_iterable(split_runs), pa.large_string()).cast(
        pa.large_binary()
    )
    words = pa.concat_arrays(
        [runs.dictionary.filter(is_plain), slow_path_words]
    ).dictionary_encode()

    word_counts = np.ones(len(distinct_runs), np.int64)
    word_starts = np.cumsum(is_plain) - 1
    word_counts[~is_plain] = list(map(len, split_runs))
    word_starts[~is_plain] = (
        is_plain.sum() + lengths_to_offsets(word_counts[~is_plain])[:-1]
    )
    run_indices = runs.indices.to_numpy()
    word_counts = word_counts.take(run_indices)
    return (
        words.take(ranges(word_starts.take(run_indices), word_counts)),
        lengths_to_offsets(word_counts)[np.searchsorted(starts, text_offsets)],
    )
