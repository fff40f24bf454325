"""Test the prefix table against naive BPE merging, and the full encoder against the sentencepiece library."""

import hashlib
import os
import random
import struct
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockroom.llm import queries, slices, vocabulary
from stockroom.llm.alignment import TokenizerPair, align_tokens
from stockroom.llm.prefix_table import PrefixTable
from stockroom.llm.sentence_pieces import (
    PieceEncoder,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, stored
from tests.support import physical_plan, rows_of, make_df

TEXTS = [
    *EDGE_CASE_TEXTS,
    "▁a▁▁b ▁",
    "<s>a</s> <unk> <0x41>",
    " " * 1001 + "x",
    generate_text(1, 150_000),
    EDGE_CASE_TEXTS[4],
]
FRAGMENTS = [*" \t\n\r.,;=-*'sae7é語🙂▁\x00� ", "    ", "<s>", "the", " the", "ing"]
# Synthetic user-defined symbols that overlap each other, contain spaces or start inside common tokens.
SYMBOLS = ["[INST]", "[/INST]", "[INST]]", "]▁[", "▁<t>", "\n\n", "\n\n\n", "he*", "🧿"]


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], queries.PIECES_FILE))
    )


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(queries.PIECES_FILE)


@pytest.fixture(scope="module")
def encoder(model) -> PieceEncoder:
    return PieceEncoder(model)


@pytest.fixture(scope="module")
def with_symbols(model, tmp_path_factory) -> PieceModel:
    """Return the model extended with a user-defined piece for each entry in ``SYMBOLS``."""
    entries = (
        b"\x0a%c\x0a%c%b\x18\x04" % (len(text) + 4, len(text), text)
        for text in map(str.encode, SYMBOLS)
    )
    model_dir = tmp_path_factory.mktemp("models")
    (model_dir / "symbols.model").write_bytes(model.definition + b"".join(entries))
    return PieceModel.load("symbols.model", str(model_dir))


def reference_spans(
    library: sentencepiece.SentencePieceProcessor, text: str
) -> list[tuple[int, int]]:
    return list(
        map(tuple, library.encode(text, return_type="offset_mapping")["offsets"])
    )


def encode(encoder: PieceEncoder, texts: list[str]) -> list[list[int]]:
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(bounds)]


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """Merge the highest-scoring adjacent pair (leftmost on ties) until no pair is in the vocabulary."""
    symbols = list(text)
    while candidates := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        i = min(candidates)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(30))
def test_prefix_table_matches_naive_bpe_with_tied_scores_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multi_char_tokens = [
        "".join(letters)
        for size in range(2, 6)
        for letters in product("ab", repeat=size)
    ]
    scores = {
        token: rng.randrange(4)
        for token in ["a", "b", *rng.sample(multi_char_tokens, 35)]
    }
    ids = {token: 256 + index for index, token in enumerate(scores)}
    table = PrefixTable(ids, scores, range(256))
    for left, right in product(scores, repeat=2):
        assert table.are_compatible(left, right) == (
            merged(left + right, scores) == [left, right]
        )
    for _ in range(100):
        text = "".join(rng.choices("abx", (10, 10, 1), k=rng.randrange(40)))
        assert table.encode(text) == [
            ids.get(symbol, ord("x")) for symbol in merged(text, scores)
        ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(encoder, library, texts):
    assert encode(encoder, texts) == [library.encode(text) for text in texts]


def test_encode_matches_sentencepiece_for_repeated_characters_and_concatenated_tokens(
    encoder, library
):
    rng = random.Random(0)
    texts = [
        character * size + suffix
        for character in " =a.\r-"
        for size in range(70)
        for suffix in ("", "a")
    ]
    texts += [
        "".join(library.id_to_piece(rng.choices(range(259, 32000), k=4)))
        for _ in range(20_000)
    ]
    assert encode(encoder, texts) == library.encode(texts)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.sampled_from([1, 2, 35, 28705, 229, 153, 132])
        ),
        max_size=4,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(encoder, library, sequences):
    ids = np.array(sum(sequences, []), np.int32)
    bounds = np.cumsum([0, *map(len, sequences)])
    assert encoder.decode(ids, bounds).to_pylist() == [
        library.decode(sequence) if sequence else "" for sequence in sequences
    ]


def test_full_cache_does_not_affect_encoding(model, library, monkeypatch):
    monkeypatch.setattr(vocabulary, "CACHE_SLOT_BITS", 4)
    encoder = PieceEncoder(model)
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert encode(encoder, [text]) == [library.encode(text)]


def test_encodes_and_decodes_edge_case_rows_without_shuffle(spark, model, library):
    docs = documents(spark, TEXTS).withColumns(
        {"ids": F.lit("theirs"), "_fields": F.lit(1), "decoded": F.lit(2)}
    )
    result = decode_pieces(encode_pieces(docs, model), model)
    expected = [library.encode(text or "") for text in TEXTS]
    assert rows_of(result.select("doc_id", "ids", "decoded", "_fields")) == [
        (doc_id, ids, library.decode([1, *ids]), 1)
        for doc_id, ids in enumerate(expected)
    ]
    assert (
        "Exchange" not in physical_plan(result)
        and encode_pieces(docs.limit(0), model).isEmpty()
    )


def test_handles_null_ids_and_invalid_utf8(spark, model, library):
    ids_df = make_df(
        spark,
        "n int, ids array<int>",
        [(0, None), (1, [None, 272, None]), (2, [3 + 0xE8, 3 + 0xAA])],
    )
    assert rows_of(decode_pieces(ids_df, model).drop("ids")) == [
        (0, ""),
        (1, "the"),
        (2, "��"),
    ]
    # The text is deliberately invalid UTF-8.
    encoded_df = encode_pieces(
        spark.sql("SELECT string(X'61FF62') AS text"), model, with_ends=True
    )
    assert encoded_df.select("ids").first().ids == [1, *library.encode("a�b"), 2]


def test_rejects_non_bpe_model(model, tmp_path):
    # Match the serialized model type and vocabulary size fields, and change the type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        model.definition.replace(b"\x18\x02\x20\x80\xfa", b"\x18\x01\x20\x80\xfa")
    )
    with pytest.raises(ValueError, match="isn't a BPE model"):
        PieceModel.load("unigram.model", str(tmp_path))


def test_job_matches_sentencepiece(spark, shop, library):
    def build_expected_row(doc: dict) -> tuple:
        ids = library.encode(doc["text"] or "", add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert rows_of(queries.piece_encoded_documents(spark, shop)) == sorted(
        map(build_expected_row, stored(shop, "documents"))
    )


def test_decode_matches_sentencepiece_for_all_short_sequences_of_control_and_byte_tokens(
    encoder, library
):
    pieces = ["<unk>", "<s>", "▁a", "<0x20>", "<0xC2>", "<0xE2>", "<0x80>"]
    sequences = [
        list(sequence)
        for size in range(6)
        for sequence in product(library.piece_to_id(pieces), repeat=size)
    ]
    ids = np.array([token_id for sequence in sequences for token_id in sequence])
    bounds = np.cumsum([0, *map(len, sequences)])
    assert encoder.decode(ids, bounds).to_pylist() == [
        library.decode(sequence) for sequence in sequences
    ]


@pytest.mark.parametrize("slice_bytes", [50, slices.SLICE_BYTES])
def test_user_defined_symbols_match_sentencepiece_ids_spans_and_text(
    with_symbols, monkeypatch, slice_bytes
):
    monkeypatch.setattr(slices, "SLICE_BYTES", slice_bytes)
    library = sentencepiece.SentencePieceProcessor(model_proto=with_symbols.definition)
    encoder = PieceEncoder(with_symbols)
    rng = random.Random(0)
    fragments = [*FRAGMENTS, *SYMBOLS, "[", "]", "INST", "<t>", "𐍈"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3000)]
    ids, bounds = encoder.encode(pa.array(texts))
    expected = library.encode(texts)
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected
    assert set(library.piece_to_id(SYMBOLS)) <= set(ids.tolist())
    assert encoder.decode(ids, bounds).to_pylist() == [
        library.decode([1, *sequence]) for sequence in expected
    ]
    assert list(zip(*encoder.spans(ids, bounds))) == [
        span for text in texts for span in reference_spans(library, text)
    ]


def test_edge_case_offsets_match_sentencepiece_with_empty_bos_and_eos_spans(
    spark, model, library
):
    docs = documents(spark, TEXTS).withColumn("starts", F.lit("theirs"))
    result = encode_pieces(docs, model, with_ends=True, round_trip=True, offsets=True)
    assert [
        list(zip(starts, ends))
        for _, starts, ends in rows_of(result.select("doc_id", "starts", "ends"))
    ] == [
        [(0, 0), *reference_spans(library, text), (len(text), len(text))]
        for text in (text or "" for text in TEXTS)
    ]


def test_user_defined_symbol_aligns_with_all_corresponding_byte_level_tokens(
    spark, with_symbols
):
    byte_level = TokenizerPair.load(queries.TOKENIZER_FILE, queries.PIECES_FILE).a
    aligned = align_tokens(
        documents(spark, ["a[INST] b"]), TokenizerPair(byte_level, with_symbols)
    ).first()
    assert (aligned.ids_b[1], aligned.groups_a, aligned.groups_b) == (
        32000,
        [0, 1, 1, 1, 2],
        [0, 1, 2],
    )
