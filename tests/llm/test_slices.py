"""Tests that tokenizing in slices produces the same tokens with bounded memory. All texts are synthetic."""

import os
import random
import tracemalloc
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from stockroom.llm import alignment, queries, sentence_pieces, slices
from stockroom.llm.alignment import TokenizerPair
from stockroom.llm.sentence_pieces import worker_piece_encoder
from tests.llm.support import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def tokenizers() -> TokenizerPair:
    return TokenizerPair.load(queries.TOKENIZER_FILE, queries.PIECES_FILE)


def jumbled(seed: int) -> str:
    """Concatenate short, randomly sampled substrings of the edge-case texts."""
    rng = random.Random(seed)
    source = "".join(EDGE_CASE_TEXTS[1:-1])
    return "".join(
        source[start : start + rng.randint(1, 6)]
        for start in rng.choices(range(len(source)), k=300)
    )


def test_slices_cover_all_bytes_and_extend_to_next_safe_boundary(monkeypatch):
    monkeypatch.setattr(slices, "SLICE_BYTES", 10)
    data = np.zeros(2000, np.uint8)
    data[[3, 20, 25, 1500]] = 1
    bounds = slices.iter_slice_bounds(
        data, lambda window: np.append(window == 1, False)
    )
    assert list(bounds) == [(0, 20), (20, 1500), (1500, 2000)]
    assert list(slices.iter_slice_bounds(data[:0], None)) == [(0, 0)]


@pytest.mark.parametrize("size", [1, 7, 300])
def test_sliced_encoding_and_decoding_match_sentencepiece(
    tokenizers, monkeypatch, size
):
    monkeypatch.setattr(slices, "SLICE_BYTES", size)
    monkeypatch.setattr(sentence_pieces, "DECODED_IDS", size)
    reference = sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], queries.PIECES_FILE))
    )
    texts = [*EDGE_CASE_TEXTS[1:], "", "▁ ▁▁a▁" * 20, *map(jumbled, range(5)), ""]
    encoder = worker_piece_encoder(tokenizers.b)
    ids, bounds = encoder.with_ends(*encoder.encode(pa.array(texts)))
    expected = reference.encode(texts, add_bos=True, add_eos=True)
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected
    assert encoder.decode(ids, bounds).to_pylist() == reference.decode(expected)


@pytest.mark.parametrize("seed", range(6))
def test_alignment_groups_do_not_span_slices(tokenizers, monkeypatch, seed):
    text = pa.array([jumbled(seed)])
    expected = alignment._Alignment.of_texts(tokenizers, text).listings()[0].as_py()
    monkeypatch.setattr(slices, "SLICE_BYTES", seed + 1)
    parts = [
        aligned.listings()[0].as_py()
        for aligned in alignment._Alignment.of_slices(tokenizers, text)
    ]
    assert len(parts) > 20 and ";".join(parts) == expected


def test_peak_memory_for_long_text_is_a_small_multiple_of_input_size(
    tokenizers, monkeypatch
):
    monkeypatch.setattr(slices, "SLICE_BYTES", 1 << 14)
    passage = generate_text(1, 2000)
    list(
        alignment._iter_distinct_pairs_per_text(
            tokenizers, pa.record_batch({"text": [passage]})
        )
    )
    batch = pa.record_batch({"text": [passage * 200]})
    tracemalloc.start()
    try:
        list(alignment._iter_distinct_pairs_per_text(tokenizers, batch))
        worker_piece_encoder(tokenizers.b).encode(batch["text"])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * batch.nbytes
