"""Test the prefix trie against a brute-force dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockroom.llm.prefix_trie import build_prefix_trie, build_conversation_paths
from stockroom.llm.queries import compute_trie_digests
from stockroom.llm.zfast_trie import ZFastTrie, two_fattest
from tests.llm.support import generate_text, stored
from tests.support import rows_of, make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def key_of(word: str) -> SimpleNamespace:
    return SimpleNamespace(prefixes=[word[: i + 1] for i in range(len(word))])


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_chars = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_chars[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )

    def build_row(prefix, ids):
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_chars[prefix],
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        return (
            ids[0],
            len(prefix),
            parent,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_row(*item) for item in ids_by_prefix.items())


def make_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    return make_df(spark, TURNS_SCHEMA, rows[::-1]).repartition(3)


def test_two_fattest_returns_number_with_most_trailing_zeros():
    for low in range(40):
        for high in range(low + 1, 70):
            assert two_fattest(low, high) == max(
                range(low + 1, high + 1), key=lambda n: n & -n
            )


@given(
    st.lists(st.lists(st.text("ab", max_size=20), max_size=12), max_size=4),
    st.text("ab", max_size=24),
)
def test_search_finds_longest_stored_prefix_and_trie_stays_compact(batches, word):
    trie = ZFastTrie()
    for batch in batches:
        trie.insert(list(map(key_of, batch)))
    words, edges = sum(batches, []), trie.edges()
    prefixes = {
        prefix for stored_word in words for prefix in key_of(stored_word).prefixes
    }
    edge, depth = trie.exit_of(key_of(word).prefixes)
    assert depth == len(prefixes & set(key_of(word).prefixes)) and (
        edge.top < depth <= edge.bottom or depth == 0
    )
    assert sorted(
        p for edge in edges for p in edge.witness.prefixes[edge.top : edge.bottom]
    ) == sorted(prefixes)
    assert all(edge.ends or len(edge.children) > 1 for edge in edges) and len(
        trie.handles
    ) == len(edges)
    assert sum(len(edge.ends) for edge in (trie.root, *edges)) == len(words)


def test_search_in_deep_trie_uses_logarithmic_probes():
    class ProbeCountingDict(dict):
        probes = 0

        def get(self, handle):
            self.probes += 1
            return super().get(handle)

    trie = ZFastTrie()
    for size in range(1000):
        trie.insert([key_of("a" * size + "b")])
    trie.handles = ProbeCountingDict(trie.handles)
    assert (
        trie.exit_of(key_of("a" * 990 + "c").prefixes)[1] == 990
        and trie.handles.probes <= 10
    )


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "héllo")
    conversations = {7: [hello, ("assistant", "hi")], 3: [hello, ("assistant", "yes")]}
    conversations |= {5: [hello], 9: [("tool", "héllo")]}
    trie = build_prefix_trie(
        build_conversation_paths(make_turns_df(spark, conversations))
    )
    assert rows_of(trie.nodes.drop("node", "parent")) == [
        (3, 0, None, 0, 4, 2, 3, 10),
        (3, 1, 3, 5, 3, 2, 2, 10),
        (3, 2, 3, 3, 1, 0, 1, 0),
        (7, 2, 3, 2, 1, 0, 1, 0),
        (9, 1, 3, 5, 1, 0, 1, 0),
    ]
    nodes = {node.node: node for node in trie.nodes.collect()}
    assert all(
        nodes[node.parent].depth == node.depth - 1
        for node in nodes.values()
        if node.depth
    )
    assert {conv_id: nodes[node].depth for conv_id, node in rows_of(trie.ends)} == {
        3: 2,
        5: 1,
        7: 2,
        9: 1,
    }


@pytest.mark.parametrize(
    "band_turns, crowd, shard_turns",
    [(128, 1024, 50_000), (3, 4, 20), (1, 1, 50), (5, 64, 100)],
)
def test_nodes_are_independent_of_partitioning(
    sliced_spark, band_turns, crowd, shard_turns
):
    rng = random.Random(band_turns)
    messages = [("user", "a"), ("user", "bc🙂"), ("assistant", "a"), ("", "")]
    conversations = {
        n * 97 - 5000: rng.choices(messages, (6, 2, 1, 1), k=rng.randint(1, 11))
        for n in range(200)
    }
    conversations |= {n * 1009 + 10**5: messages[:3] for n in range(120)}
    long_conversation = rng.choices(messages, k=300)
    conversations |= {
        1: long_conversation,
        2: long_conversation[:256],
        3: [*long_conversation[:200], ("user", "other")],
    }
    trie = build_prefix_trie(
        build_conversation_paths(make_turns_df(sliced_spark, conversations)),
        band_turns,
        crowd,
        shard_turns,
    )
    assert rows_of(compute_trie_digests(trie)) == brute_force_trie(conversations)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 300_000)
    rows = [
        (1, None, None, None),
        (1, -4, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, 2, "tool", "z"),
    ]
    rows += [
        (2, 9, "", ""),
        (None, 0, "user", "nobody's"),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
    ]
    rows += [
        (5, 0, "user", long_text),
        (6, 0, "user", long_text),
        (7, 0, "user", f"{long_text}."),
    ]
    conflicting_columns = dict.fromkeys(
        ["depth", "size", "node", "_slice"], F.lit("theirs")
    )
    turns = make_df(spark, TURNS_SCHEMA, rows).withColumns(conflicting_columns)
    conversations = {
        conv_id: [(role, text)] for conv_id, _, role, text in rows if conv_id
    }
    conversations[1] = [
        ("", ""),
        ("user", "b"),
        ("tool", "z"),
        ("user", "a"),
        ("user", "a"),
    ]
    assert rows_of(
        compute_trie_digests(build_prefix_trie(build_conversation_paths(turns)))
    ) == brute_force_trie(conversations)


def test_handles_custom_sizes_empty_conversations_and_empty_input(spark):
    paths = build_conversation_paths(
        make_turns_df(spark, {1: [("user", "a")], 2: [("user", "a")]}), size=F.lit(40)
    )
    assert rows_of(build_prefix_trie(paths).nodes.select("depth", "saved")) == [
        (0, 40),
        (1, 40),
    ]
    assert rows_of(
        compute_trie_digests(build_prefix_trie(paths.filter("depth = 0"), crowd=1))
    ) == brute_force_trie({1: [], 2: []})
    assert compute_trie_digests(
        build_prefix_trie(build_conversation_paths(make_turns_df(spark, {})))
    ).isEmpty()


def test_trie_of_stored_conversations_matches_brute_force(spark, shop):
    conversations = defaultdict(list)
    for row in sorted(stored(shop, "conversations"), key=lambda row: row["turn"]):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    trie = build_prefix_trie(
        build_conversation_paths(spark.read.parquet(f"{shop}/conversations.parquet"))
    )
    assert rows_of(compute_trie_digests(trie)) == brute_force_trie(conversations)
