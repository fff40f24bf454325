"""Tests for co-occurrence and similarity searches against brute-force all-pairs implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stockroom.operators import joins
from stockroom.operators.cooccurrence import Baskets
from stockroom.plans.catalog.hygiene import find_similar_names
from tests.support import rows_of, make_df


@pytest.fixture(scope="module")
def contents() -> dict[int, set[str]]:
    rng = random.Random(3)
    items = [f"i{n:02}" for n in range(30)]
    sizes = [1, 2, 3, 3, 4] * 12 + [7, 9, 12, 12, 14, 20, 30]
    random_baskets = {
        basket: set(rng.sample(items, size)) for basket, size in enumerate(sizes)
    }
    return random_baskets | {100 + i: {"i00", "i01", "i02", "x", "y"} for i in range(4)}


def make_baskets(
    spark, items_by_basket: dict[int, set[str]], small_basket_limit: int
) -> Baskets:
    rows = [
        (basket, item) for basket, items in items_by_basket.items() for item in items
    ]
    return Baskets(
        make_df(spark, "basket bigint, item string", rows), small_basket_limit
    )


@pytest.mark.parametrize(
    "small_basket, min_support", [(128, 3), (4, 1), (4, 3), (1, 4)]
)
def test_pair_counts_are_exact_with_and_without_large_baskets(
    spark, monkeypatch, contents, small_basket, min_support
):
    monkeypatch.setattr(joins, "TILE_ROWS", 3)
    pair_counts = Counter(
        pair for items in contents.values() for pair in combinations(sorted(items), 2)
    )
    support = Counter(item for items in contents.values() for item in items)
    expected = [
        (a, b, support[a], support[b], n)
        for (a, b), n in pair_counts.items()
        if n >= min_support
    ]
    pairs_df = make_baskets(spark, contents, small_basket).frequent_pairs(min_support)
    assert rows_of(
        pairs_df.select("a", "b", "support_a", "support_b", "shared")
    ) == sorted(expected)


def test_full_catalog_basket_is_counted_without_pair_explosion(spark):
    # Enumerating all pairs of the basket's 200,000 items would produce twenty billion rows.
    large_basket_df = spark.range(200_000).select(
        F.lit(0).cast("bigint").alias("basket"), F.col("id").alias("item")
    )
    small_baskets_df = spark.range(200_000).select(
        F.explode(
            F.array(
                F.col("id") - F.col("id") % 2 + 1, F.col("id") - F.col("id") % 2 + 2
            )
        ).alias("basket"),
        F.col("id").alias("item"),
    )
    pairs_df = Baskets(large_basket_df.union(small_baskets_df)).frequent_pairs(3)
    assert rows_of(pairs_df.groupBy("shared", F.col("b") - F.col("a")).count()) == [
        (3, 1, 100_000)
    ]


def test_finds_frequent_itemsets_of_every_size(spark, contents):
    expected, itemsets = {}, {(item,) for items in contents.values() for item in items}
    singletons = sorted(itemsets)
    while itemsets:
        candidates = [
            items + singleton
            for items in itemsets
            for singleton in singletons
            if singleton[0] > items[-1]
        ]
        counts = {
            items: sum(set(items) <= basket for basket in contents.values())
            for items in candidates
        }
        itemsets = {items for items, count in counts.items() if count >= 4}
        expected |= {items: counts[items] for items in itemsets}
    actual = rows_of(make_baskets(spark, contents, 8).frequent_sets(4))
    assert max(map(len, expected)) >= 5
    assert (
        len(actual) == len(expected)
        and {tuple(items): count for items, count in actual} == expected
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_similar_names_match_brute_force_jaccard_for_any_length(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(joins, "TILE_ROWS", 3)
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(70)]
    names = [[], ["w1"], ["w1"]]
    for length in (3, 4, 5, 8, 9, 10, 11, 12, 13, 16, 25, 50):
        base = rng.sample(vocabulary, length)
        names += [
            base[rng.randrange(3) :] + rng.sample(vocabulary, rng.randrange(4))
            for _ in range(9)
        ]
    names += [names[20][::-1]] * 8
    tokens = {f"P{n:03}": set(name) for n, name in enumerate(names)}
    expected = [
        (a, b, len(tokens[a] & tokens[b]) / len(tokens[a] | tokens[b]))
        for a, b in combinations(tokens, 2)
        if tokens[a]
        and len(tokens[a] & tokens[b]) >= threshold * len(tokens[a] | tokens[b])
    ]
    products = [*zip(tokens, map(" ".join, names)), ("nameless", None)]
    assert (
        rows_of(
            find_similar_names(
                make_df(spark, "_id string, name string", products), threshold
            )
        )
        == expected
    )
