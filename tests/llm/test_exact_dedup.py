"""Test trie-based exact deduplication against a dict-based reference, with and without spilling."""

import hashlib
from collections import Counter, defaultdict
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockroom.llm import queries
from stockroom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from stockroom.llm.trie import RadixTrie
from stockroom.sql import get_job_sql
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    query_table,
)
from tests.support import assert_tables_equal, rows_of, make_df

KEYS = st.lists(st.text("abc", max_size=6).map(str.encode), max_size=60)


@given(KEYS, st.integers(1, 9))
def test_every_key_is_either_in_memory_or_spilled(keys, spill_every):
    trie, spilled = RadixTrie(), []
    for owner, key in enumerate(keys):
        if not trie.insert(key, -owner, 1):
            spilled.append((key, -owner, 1))
        if owner % spill_every == 0:
            spilled += trie.spill()
    in_memory = list(trie.entries())
    assert bool(in_memory) == bool(keys) and not {key for key, *_ in in_memory} & {
        key for key, *_ in spilled
    }
    counts, owners = Counter(), defaultdict(int)
    for key, owner, count in in_memory + spilled:
        counts[key] += count
        owners[key] = min(owners[key], owner)
    assert counts == Counter(keys) and owners == {
        key: -owner for owner, key in enumerate(keys)
    }


@pytest.mark.parametrize(
    "keep, choose, trie_bytes", [("largest", max, 1 << 26), ("smallest", min, 6000)]
)
def test_deduplicates_edge_case_rows_with_and_without_spilling(
    sliced_spark, keep, choose, trie_bytes
):
    long_text = generate_text(0, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + ".",
        long_text,
        "A",
        "a",
        "a ",
        *(generate_text(n % 40, 30) for n in range(90)),
        *["hot"] * 50,
    ]
    rows = [(index - 20, text, None) for index, text in enumerate(texts)]
    rows += [
        rows[4],
        (None, "hot", None),
        (None, "alone", None),
        (2**63 - 1, "a", None),
        (-(2**63), "a", None),
    ]
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    canonical_ids = {
        text: choose((i for i in ids if i is not None), default=None)
        for text, ids in groups.items()
    }
    expected = Counter(
        (
            doc_id,
            canonical_ids[text],
            len(ids),
            doc_id == canonical_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )
    docs = make_df(sliced_spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    assert Counter(rows_of(find_exact_duplicates(docs, keep, trie_bytes))) == expected
    deduplicated_rows = rows_of(drop_exact_duplicates(docs, keep, trie_bytes))
    assert sorted(
        ((text or ""), doc_id) for doc_id, text, _ in deduplicated_rows
    ) == sorted(canonical_ids.items())


def test_retained_row_preserves_all_columns_regardless_of_name(spark):
    schema = "row string, doc_id bigint, `a.b` array<int>, text string, count date"
    rows = [
        ("x", 1, [1], "", None),
        ("y", 2, [None], None, date(2026, 1, 5)),
        *[(None, 3, None, "é", None)] * 2,
    ]
    deduplicated_df = drop_exact_duplicates(make_df(spark, schema, rows), "largest")
    assert deduplicated_df.columns == [
        "row",
        "doc_id",
        "a.b",
        "text",
        "count",
    ] and rows_of(deduplicated_df) == [rows[2], rows[1]]


def test_empty_input_has_no_duplicates(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )


def test_job_matches_reference_sql(spark, shop):
    reference_sql = get_job_sql(queries.exact_duplicates)
    assert_tables_equal(
        queries.exact_duplicates(spark, shop),
        query_table(shop, "documents", reference_sql),
    )
