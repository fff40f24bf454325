"""Tests that multi-index hashing finds the same near-duplicate groups as a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stockroom.llm import queries
from stockroom.llm.simhash import (
    choose_num_segments,
    connect,
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    link_fingerprints,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
)
from tests.support import rows_of, make_df


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(num_nodes: int, links) -> list[int]:
    labels, links = list(range(num_nodes)), list(links)
    while unmerged_links := [(a, b) for a, b in links if labels[a] != labels[b]]:
        for a, b in unmerged_links:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_links(fingerprints: list[int], max_distance: int):
    values = np.array(fingerprints, np.uint64)
    return zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance))


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "One", "ÉA b C", "a b c d", "a b c d e", "a b a b a b a b"],
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 4) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "distance, segments, tile_rows",
    [(4, 2, 64), (4, 3, 16), (4, 5, 2048), (1, None, 8)],
)
def test_linked_components_match_brute_force_for_any_index_layout(
    spark, distance, segments, tile_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(60)]
    boundary_cases = {
        flip_random_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    }
    dense_cluster = {flip_random_bits(2**64 - 1, rng.randint(0, 4)) for _ in range(200)}
    fingerprints = sorted({*centres, *boundary_cases, *dense_cluster, 0})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = make_df(spark, "fingerprint bigint", [(value,) for value in signed])
    links = rows_of(
        link_fingerprints(nodes_df, len(fingerprints), distance, segments, tile_rows)
    )
    actual = reference_connected_components(
        len(fingerprints), ((signed.index(a), signed.index(b)) for a, b in links)
    )
    assert actual == reference_connected_components(
        len(fingerprints), brute_force_links(fingerprints, distance)
    )


def test_uses_fewer_segments_only_when_collision_cost_exceeds_probe_cost():
    assert [
        choose_num_segments(count, 4)
        for count in (0, 50_000, 200_000, 2_200_000, 10**8)
    ] == [4, 4, 3, 3, 2]
    assert choose_num_segments(10, 1) == 2


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    nodes_df = spark.range(1024).select(F.col("id").alias("fingerprint"))
    assert link_fingerprints(nodes_df, 1024, 4).count() < 10 * 1024


@pytest.mark.parametrize("chunk_links", [7, 1000])
def test_chains_are_connected_across_chunks(spark, chunk_links):
    links = [(n, n + 1) for n in range(-30, 60) if n % 30]
    random.Random(0).shuffle(links)
    components_df = connect(make_df(spark, "a bigint, b bigint", links), chunk_links)
    stats_df = components_df.groupBy("component").agg(
        F.min("fingerprint"), F.max("fingerprint"), F.count("*")
    )
    assert rows_of(stats_df.drop("component")) == [
        (-29, 0, 30),
        (1, 30, 30),
        (31, 60, 30),
    ]


def test_groups_and_deduplicates_edge_case_rows(sliced_spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text, "a"),
        (7, text.upper().replace("É", "é") + " end", "b"),
        (None, text, None),
        (8, None, "a"),
        (9, " \n", "a"),
        (9, " \n", "a"),
        (10, generate_text(2, 600_000), "a"),
        (None, generate_text(3, 50), "a"),
    ]
    docs_df = make_df(sliced_spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"row_key": F.lit(1), "fingerprint": F.lit(2)}
    )
    groups = rows_of(find_near_duplicates(docs_df).select("doc_id", "component_id"))
    assert groups == [
        (None, None),
        (None, 5),
        (5, 5),
        (7, 5),
        (8, 8),
        (9, 8),
        (9, 8),
        (10, 10),
    ]
    assert rows_of(drop_near_duplicates(docs_df)) == [
        (*rows[i], 1, 2) for i in (7, 0, 3, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicates_job_matches_brute_force(spark, shop):
    docs = sorted(stored(shop, "documents"), key=lambda row: row["doc_id"])
    fingerprints = [reference_fingerprint(row["text"]) for row in docs]
    labels = reference_connected_components(
        len(fingerprints), brute_force_links(fingerprints, 4)
    )
    assert len(set(labels)) < len(set(fingerprints))
    assert rows_of(
        queries.near_duplicates(spark, shop).select(
            "doc_id", "fingerprint", "component_id"
        )
    ) == [
        (row["doc_id"], f"{value:016x}", docs[label]["doc_id"])
        for row, value, label in zip(docs, fingerprints, labels)
    ]
