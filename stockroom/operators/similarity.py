"""Exact Jaccard similarity join on sets of words.

Identical sets are deduplicated first. Each distinct set is assigned signatures such that any two
similar sets share at least one, and only sets that share a signature are compared.

* Short sets use their subsets as signatures, sized to the minimum overlap required for a match.
  Every candidate pair is therefore a match, no matter how frequent the words are.
* Long sets have too many subsets to enumerate. They use their rarest words, at least one of which a
  similar set must contain (the prefix filter of Xiao, Wang, Lin and Yu, 2008).
"""

import json
from fractions import Fraction
from itertools import combinations
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.numbers import ceil_div
from stockroom.operators.joins import lookup_join, tiled_join

# Subset signatures are used when the smaller set of a pair has at most this many words.
MAX_SHORT_SET_SIZE = 10

_SUBSET_SPECS_TYPE = "array<array<struct<sizes: array<int>, picks: array<int>, smaller: boolean, larger: boolean>>>"


def find_similar_pairs(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (a, b, similarity) for all id pairs with ``a`` < ``b`` and similarity of at least ``threshold``.

    ``df`` has columns (id, words), where ``words`` is a sorted array of distinct values. Rows with
    an empty array are ignored.
    """
    df = df.filter(F.size("words") > 0)
    sets_df = df.groupBy("words").agg(
        F.min("id").alias("set"), F.count("*").alias("copies")
    )
    sets_df = storage.materialize(sets_df, "sets")
    signatures_df = _subset_signatures(sets_df, threshold).unionByName(
        _prefix_filter_signatures(sets_df, threshold)
    )

    candidates_df = _find_candidate_pairs(signatures_df)
    for side in ("a", "b"):
        suffixed_df = sets_df.select(
            *(F.col(name).alias(f"{name}_{side}") for name in sets_df.columns)
        )
        candidates_df = lookup_join(candidates_df, suffixed_df, [f"set_{side}"])
    intersection_size = F.size(F.array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    similar_df = candidates_df.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    ).select(
        "set_a",
        "set_b",
        "copies_a",
        "copies_b",
        (intersection_size / union_size).alias("similarity"),
    )
    identical_df = sets_df.filter(F.col("copies") > 1).select(
        "set", "set", "copies", "copies", F.lit(1.0)
    )
    matches_df = storage.materialize(similar_df.union(identical_df), "matches")

    # Expand each matched pair of sets to the cross product of their ids, which the output itself requires.
    members_df = lookup_join(df, sets_df, ["words"]).select("set", "id")
    left_df, right_df = (
        lookup_join(
            members_df.toDF(f"set_{side}", f"id_{side}"), matches_df, [f"set_{side}"]
        )
        for side in ("a", "b")
    )
    pairs_df = tiled_join(
        left_df,
        right_df.drop("similarity"),
        ["set_a", "set_b"],
        ("copies_a", "copies_b"),
    )
    return pairs_df.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("id_a") < F.col("id_b"))
    ).select(
        F.least("id_a", "id_b").alias("a"),
        F.greatest("id_a", "id_b").alias("b"),
        "similarity",
    )


def _find_candidate_pairs(signatures_df: DataFrame) -> DataFrame:
    """Return distinct (set_a, set_b) pairs that share a signature, as the smaller and larger set respectively."""
    signature_counts_df = (
        signatures_df.groupBy("signature")
        .agg(
            F.count_if("smaller").alias("left"),
            F.count_if("larger").alias("right"),
            F.count("*").alias("all"),
        )
        .filter((F.col("left") > 0) & (F.col("right") > 0) & (F.col("all") > 1))
    )
    shared_signatures_df = storage.materialize(
        lookup_join(signatures_df, signature_counts_df, ["signature"]), "signatures"
    )
    left_df, right_df = (
        shared_signatures_df.filter(role).select(
            "signature", "left", "right", F.struct("size", "set").alias(side)
        )
        for role, side in (("smaller", "a"), ("larger", "b"))
    )
    pairs_df = tiled_join(left_df, right_df, ["signature"], ("left", "right")).filter(
        F.col("a") < F.col("b")
    )
    return pairs_df.select(
        F.col("a.set").alias("set_a"), F.col("b.set").alias("set_b")
    ).distinct()


def _subset_signatures(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    subset_specs = F.from_json(
        F.lit(json.dumps(_build_subset_specs(threshold))), _SUBSET_SPECS_TYPE
    )
    subset = F.transform("picks", lambda index: F.col("words")[index])
    return sets_df.select(
        "set", "words", F.inline(F.get(subset_specs, F.size("words")))
    ).select(
        "set",
        F.size("words").alias("size"),
        F.xxhash64("sizes", subset).alias("signature"),
        "smaller",
        "larger",
    )


def _build_subset_specs(threshold: Fraction) -> list[list[dict]]:
    """List the subsets to hash for each set size, with one group per possible size of a matching set."""
    subset_specs = [[] for _ in range(floor(MAX_SHORT_SET_SIZE / threshold) + 1)]
    for small_size in range(1, MAX_SHORT_SET_SIZE + 1):
        for large_size in range(small_size, floor(small_size / threshold) + 1):
            min_overlap = ceil(threshold / (1 + threshold) * (small_size + large_size))
            if min_overlap == large_size:
                # Only identical sets could match, and those are already deduplicated.
                continue
            for size in {small_size, large_size}:
                roles = {
                    "sizes": [small_size, large_size],
                    "smaller": size == small_size,
                    "larger": size == large_size,
                }
                subset_specs[size] += [
                    {"picks": indices, **roles}
                    for indices in combinations(range(size), min_overlap)
                ]
    return subset_specs


def _prefix_filter_signatures(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    size = F.col("size")
    words_df = sets_df.select("set", F.size("words").alias("size"), "words").filter(
        size > MAX_SHORT_SET_SIZE
    )
    words_df = words_df.select("set", "size", F.explode("words").alias("word"))
    rank = F.row_number().over(Window.partitionBy("set").orderBy("count", "word"))

    def prefix_length(overlap_ratio: Fraction) -> Column:
        return (
            size
            - ceil_div(size * overlap_ratio.numerator, overlap_ratio.denominator)
            + 1
        )

    # The smaller set of a pair needs a higher overlap ratio, so a shorter prefix suffices for that role.
    return (
        lookup_join(words_df, words_df.groupBy("word").count(), ["word"])
        .withColumn("rank", rank)
        .filter(F.col("rank") <= prefix_length(threshold))
        .select(
            "set",
            "size",
            F.xxhash64("word").alias("signature"),
            (F.col("rank") <= prefix_length(2 * threshold / (1 + threshold))).alias(
                "smaller"
            ),
            F.lit(True).alias("larger"),
        )
    )
