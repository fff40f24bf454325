"""Test that source targets respect the weights and upsampling cap, and that samples approximate the targets."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockroom.llm import queries
from stockroom.llm.mixing import mix_sources, resample_documents
from tests.llm.support import DOCUMENTS_SCHEMA, documents, stored
from tests.support import physical_plan, rows_of, make_df


def reference_capped_shares(sizes: dict, weights: dict, max_copies: float = 3) -> dict:
    """Compute per-source targets, capping and redistributing the excess until no target exceeds its cap."""
    capped = {}
    while True:
        remaining, uncapped_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: capped.get(source, remaining * weights[source] / uncapped_weight)
            for source in sizes
        }
        newly_capped = {
            source: max_copies * size
            for source, size in sizes.items()
            if targets[source] > max_copies * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_targets_match_hand_computed_example(sliced_spark):
    # Sources Z, a, é and null have weights 1, 2, 3 and 1. Of 120 words, é is capped at 3 and a at 27;
    # Z and null split the rest equally.
    rows = [(n, "w " * 10, "Z") for n in range(9)]
    rows += [
        (10, "w\tw\nw\x0bw\x0cw\rw w\u00a0w w w", "a"),
        (11, "w", "é"),
        (12, None, "é"),
        (None, " ", None),
    ]
    rows += [(13, "w " * 5, None)] * 4
    docs = make_df(sliced_spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"copies": F.lit("theirs"), "row": F.lit(1)}
    )
    mixed = mix_sources(docs, (1, 2, 3))
    totals = mixed.groupBy("source", "source_size", "target").agg(
        F.sum(F.col("size") * F.col("copies"))
    )
    assert rows_of(totals) == [
        (None, 20, 45, 45),
        ("Z", 90, 45, 50),
        ("a", 9, 27, 27),
        ("é", 1, 3, 3),
    ]
    assert mixed.columns == [
        "doc_id",
        "text",
        "source",
        "row",
        "size",
        "source_size",
        "target",
        "copies",
    ]
    assert "Python" not in physical_plan(mixed)
    post_shuffle_plan = physical_plan(mixed.select("doc_id", "copies")).split(
        "Exchange"
    )[0]
    assert "own_0" in post_shuffle_plan and "own_1" not in post_shuffle_plan

    resampled = resample_documents(docs, (1, 2, 3))
    assert resampled.columns == docs.columns and rows_of(
        resampled.select("copies").distinct()
    ) == [("theirs",)]
    expected = Counter()
    for doc_id, copies in rows_of(mixed.select("doc_id", "copies")):
        expected[doc_id] += copies
    assert (
        Counter(doc_id for (doc_id,) in rows_of(resampled.select("doc_id"))) == expected
    )


def test_large_stratum_yields_single_pareto_sample_of_exact_quota(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'web' AS source"
    )
    sampling_weight = (
        F.when(F.col("doc_id") % 3 == 0, 3)
        .when(F.col("doc_id") % 3 == 1, 1)
        .otherwise(0)
    )

    def get_upsampled_ids(df, seed=0) -> set[int]:
        copies = dict(
            rows_of(
                mix_sources(df, {"web": 1}, 1.2, 3, sampling_weight, seed).select(
                    "doc_id", "copies"
                )
            )
        )
        assert len(copies) == 60_000 and set(copies.values()) == {1, 2}
        return {doc_id for doc_id, count in copies.items() if count == 2}

    def pareto_rank(doc_id: int, draw: int) -> float:
        uniform = ((draw % 2**64 >> 12) + 0.5) / 2**52
        inclusion_prob = 12_000 * (3, 1)[doc_id % 3] / 80_000
        return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))

    draws = rows_of(
        docs.filter(sampling_weight > 0).select(
            "doc_id", F.xxhash64(F.xxhash64(F.lit(0), "doc_id", "text"))
        )
    )
    expected = {
        doc_id
        for doc_id, _ in sorted(draws, key=lambda row: pareto_rank(*row))[:12_000]
    }
    assert get_upsampled_ids(docs) == get_upsampled_ids(docs.repartition(5)) == expected
    assert sum(doc_id % 3 == 0 for doc_id in expected) == pytest.approx(9000, abs=200)
    reseeded_ids = get_upsampled_ids(docs, seed=1)
    assert len(reseeded_ids) == 12_000 and reseeded_ids != expected


def test_sample_size_is_exact_when_cutoff_falls_among_duplicate_rows(sliced_spark):
    docs = make_df(
        sliced_spark,
        DOCUMENTS_SCHEMA,
        [(7, "a b", "web")] * 90 + [(n, "c d", "web") for n in range(10)],
    )
    assert resample_documents(docs.repartition(3), [1], share=0.37).count() == 37


def test_long_document_is_never_split_or_shuffled(spark):
    docs = documents(spark, ["word " * 1_000_000])
    mixes = [mix_sources(docs, [1], share) for share in (0.4, 0.6)]
    assert [rows_of(mixed.select("size", "copies")) for mixed in mixes] == [
        [(10**6, 0)],
        [(10**6, 1)],
    ]
    assert "Exchange hashpartitioning" not in physical_plan(mixes[1])


def test_sources_without_weight_or_words_are_not_sampled(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "a b", "kept"), (2, "c d", "unnamed"), (3, "", None)],
    )
    mixed = mix_sources(docs, {"kept": 0.1, None: 5})
    assert rows_of(mixed.select("doc_id", "target", "copies")) == [
        (1, 4, 2),
        (2, 0, 0),
        (3, 0, 0),
    ]
    assert resample_documents(documents(spark, []), [1]).isEmpty()


def test_job_meets_targets_within_tolerance(spark, shop):
    docs = {row["doc_id"]: row for row in stored(shop, "documents")}
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
        for doc_id, row in docs.items()
    }
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, row in docs.items():
        sizes[row["source"]] += word_counts[doc_id]
    targets = reference_capped_shares(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted(sizes))}
    )
    result = rows_of(queries.source_mix(spark, shop))
    assert [row[0] for row in result] == sorted(docs)
    for doc_id, size, source_size, target, sampled_words, copies in result:
        source = docs[doc_id]["source"]
        assert (size, source_size, target) == (
            word_counts[doc_id],
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert sampled_words == copies * size and 0 <= copies <= 3
        sampled_sizes[source] += sampled_words
    assert sampled_sizes == pytest.approx(targets, rel=0.03)
