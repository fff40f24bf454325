"""Test token alignment against a brute-force reference built on the tokenizers and sentencepiece libraries."""

import hashlib
import os
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockroom.llm import queries, slices, sparse
from stockroom.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_linked_pairs,
    score_links,
)
from stockroom.llm.sparse import Csr
from stockroom.llm.vocabulary import to_bytes
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
)
from tests.support import physical_plan, rows_of, make_df

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a space sign ▁ can't be spelled",
    "<s>a</s> <0x41>",
    EDGE_CASE_TEXTS[4],
    generate_text(1, 300),
]


@pytest.fixture(scope="module")
def tokenizers() -> TokenizerPair:
    return TokenizerPair.load(queries.TOKENIZER_FILE, queries.PIECES_FILE)


@pytest.fixture(scope="module")
def tokens_of():
    """Return a function that maps a text to each tokenizer's tokens as (id, start byte, end byte, group)."""
    tokenizer_a = Tokenizer.from_file(str(TOKENIZER_DIR / queries.TOKENIZER_FILE))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=str(TOKENIZER_DIR / queries.PIECES_FILE)
    )
    pieces = tokenizer_b.id_to_piece(list(range(len(tokenizer_b))))
    vocab_bytes = (
        [
            to_bytes(tokenizer_a.id_to_token(token_id))
            for token_id in range(tokenizer_a.get_vocab_size())
        ],
        [
            (
                bytes([int(p[1:-1], 16)])
                if tokenizer_b.is_byte(n)
                else p.replace("▁", " ").encode()
            )
            for n, p in enumerate(pieces)
        ],
    )

    def tokenize(text: str | None) -> list[list[tuple]]:
        ids_by_side = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        token_bytes = [
            [vocab[token_id] for token_id in ids]
            for ids, vocab in zip(ids_by_side, vocab_bytes)
        ]
        if not text or any(
            b"".join(parts) != f" {text}".encode() for parts in token_bytes
        ):
            return [[], []]
        ends = [list(accumulate(map(len, parts))) for parts in token_bytes]
        shared_boundaries = set(ends[0]) & set(ends[1])
        return [
            list(
                zip(
                    ids,
                    [0, *side_ends],
                    side_ends,
                    accumulate(
                        (end in shared_boundaries for end in side_ends), initial=0
                    ),
                )
            )
            for ids, side_ends in zip(ids_by_side, ends)
        ]

    return tokenize


def brute_force_link_scores(tokens_of, rows: list[tuple]) -> list[tuple]:
    """Return the expected ``score_links`` output for (doc_id, text) rows, excluding ``n_overlaps``."""

    def group_tokens(text):
        groups = {}
        for side, tokens in enumerate(tokens_of(text)):
            for token_id, *_, group in tokens:
                groups.setdefault(group, ([], []))[side].append(token_id)
        return list(groups.values())

    def count_links(groups):
        links = Counter()
        for (a, count_a), (b, count_b) in (
            pair for g in groups for pair in product(*(Counter(s).items() for s in g))
        ):
            links[a, b] += count_a * count_b
        return links

    groups_by_doc = [group_tokens(text) for _, text in rows]
    links_by_doc = list(map(count_links, groups_by_doc))
    doc_counts = Counter(pair for links in links_by_doc for pair in links)
    max_doc_counts = Counter()
    for (a, _), count in doc_counts.items():
        max_doc_counts[a] = max(max_doc_counts[a], count)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                n_links
                for pair, n_links in links.items()
                if doc_counts[pair] == max_doc_counts[pair[0]]
            ),
            sum(n_links * doc_counts[pair] for pair, n_links in links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(rows, groups_by_doc, links_by_doc)
    ]


@pytest.mark.parametrize("block_terms", [1, 7, 1000])
def test_sparse_product_matches_dense_product(monkeypatch, block_terms):
    monkeypatch.setattr(sparse, "BLOCK_TERMS", block_terms)
    rng = np.random.default_rng(block_terms)
    left, right = (
        rng.integers(1, 9, shape) * (rng.random(shape) < 0.15)
        for shape in ((30, 12), (12, 9))
    )

    def to_csr(dense: np.ndarray) -> Csr:
        return Csr(
            np.cumsum([0, *(dense > 0).sum(axis=1)]),
            np.nonzero(dense)[1],
            dense[dense > 0],
        )

    actual = to_csr(left).times(to_csr(right))
    expected = left @ right
    assert np.array_equal(actual, [*expected.nonzero(), expected[expected > 0]])


def test_overlaps_groups_and_links_for_edge_case_texts(spark, tokenizers, tokens_of):
    def build_expected_row(doc_id, text):
        a, b = tokens_of(text)
        pairs = list(product(enumerate(a), enumerate(b)))
        overlap_sizes = (
            (i, j, min(x[2], y[2]) - max(x[1], y[1])) for (i, x), (j, y) in pairs
        )
        overlaps = [
            {"a": i, "b": j, "shared": size} for i, j, size in overlap_sizes if size > 0
        ]
        links = [
            {"a": i, "b": j, "shared": 1} for (i, x), (j, y) in pairs if x[3] == y[3]
        ]
        return (
            doc_id,
            *([token[field] for token in side] for field in (0, 3) for side in (a, b)),
            overlaps,
            links,
        )

    docs = documents(spark, TEXTS).withColumns(
        {"links": F.lit("theirs"), "_fields": F.lit(1)}
    )
    aligned = align_tokens(docs, tokenizers, with_links=True)
    actual = rows_of(
        aligned.select(
            "doc_id", "ids_a", "ids_b", "groups_a", "groups_b", "overlaps", "links"
        )
    )
    assert actual == [build_expected_row(*row) for row in enumerate(TEXTS)]
    assert "_fields" in aligned.columns and "Exchange" not in physical_plan(aligned)


@pytest.mark.parametrize("broadcast_pairs", [0, 150, 10**6])
def test_scores_are_independent_of_broadcast_limit(
    sliced_spark, tokenizers, tokens_of, broadcast_pairs
):
    rows = [
        (None, generate_text(2, 30)),
        (None, generate_text(2, 30)),
        *enumerate(TEXTS),
        (99, generate_text(3, 40)),
        (99, generate_text(3, 40)),
    ]
    docs = (
        make_df(sliced_spark, DOCUMENTS_SCHEMA, rows)
        .withColumns({"row": F.lit(0), "groups": F.lit(1)})
        .repartition(3)
    )
    scored = score_links(
        docs,
        tokenizers,
        count_linked_pairs(docs, tokenizers),
        broadcast_pairs=broadcast_pairs,
    )
    assert rows_of(scored.drop("n_overlaps")) == brute_force_link_scores(
        tokens_of, rows
    )
    assert ("Join" in physical_plan(scored)) == (broadcast_pairs < 10**6)


def test_counts_billions_of_links_in_one_group_without_materializing_them(
    spark, tokenizers, tokens_of
):
    rows = [(0, "er" * 100_000), (1, generate_text(4, 60_000))]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    scored = rows_of(
        score_links(docs, tokenizers, count_linked_pairs(docs, tokenizers)).drop(
            "n_overlaps"
        )
    )
    assert scored == brute_force_link_scores(tokens_of, rows) and scored[0][4] > 2**32


@pytest.mark.parametrize("broadcast_pairs", [0, 10**6])
def test_multi_slice_texts_are_scored_as_whole_documents(
    spark, tokenizers, tokens_of, broadcast_pairs
):
    long_text = generate_text(5, slices.SLICE_BYTES // 5)
    rows = [
        (0, "short"),
        (1, long_text + " and another ending"),
        (2, long_text + " a late space sign ▁"),
        (3, generate_text(6, 50)),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(1)
    scored = score_links(
        docs,
        tokenizers,
        count_linked_pairs(docs, tokenizers),
        broadcast_pairs=broadcast_pairs,
    )
    assert len(long_text.encode()) > slices.SLICE_BYTES + 1000
    assert rows_of(scored.drop("n_overlaps")) == brute_force_link_scores(
        tokens_of, rows
    )


def test_handles_empty_input_and_empty_texts(spark, tokenizers):
    for texts in ([], [None, ""]):
        docs = documents(spark, texts)
        scored = score_links(docs, tokenizers, count_linked_pairs(docs, tokenizers))
        assert rows_of(scored) == [
            (doc_id, *[0] * 7, "") for doc_id in range(len(texts))
        ]
        assert align_tokens(docs, tokenizers).filter(
            "size(overlaps) = 0"
        ).count() == len(texts)


def test_job_matches_brute_force(spark, shop, tokens_of):
    rows = sorted((doc["doc_id"], doc["text"]) for doc in stored(shop, "documents"))
    expected = [
        (
            *numeric_fields,
            serialized_groups
            and hashlib.sha256(serialized_groups.encode()).hexdigest(),
        )
        for *numeric_fields, serialized_groups in brute_force_link_scores(
            tokens_of, rows
        )
    ]
    assert rows_of(queries.aligned_documents(spark, shop)) == expected
