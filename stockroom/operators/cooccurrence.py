"""Exact item co-occurrence counts for baskets of any size."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.joins import lookup_join, tiled_join
from stockroom.operators.ranking import top_n_per_key

# Only baskets up to this size are collected into a single row, which bounds the pairs per item.
MAX_SMALL_BASKET_SIZE = 128


class Baskets:
    """Distinct (basket, item) rows, materialized once with each basket's size and each item's support."""

    def __init__(
        self, items: DataFrame, max_small_basket_size: int = MAX_SMALL_BASKET_SIZE
    ):
        sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
        supports = items.groupBy("item").agg(F.count("*").alias("support"))
        members = lookup_join(lookup_join(items, sizes, ["basket"]), supports, ["item"])
        self.members = storage.materialize(members, "baskets")
        self.small_basket = max_small_basket_size
        #: The number of baskets and the maximum basket size.
        self.count, self.largest = self.members.agg(
            F.count_distinct("basket"), F.coalesce(F.max("size"), F.lit(0))
        ).first()

    @property
    def supports(self) -> DataFrame:
        """Each ``item`` with its ``support``, the number of baskets that contain it."""
        return self.members.select("item", "support").distinct()

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the item pairs ``a`` < ``b`` that co-occur in at least ``min_support`` baskets.

        The result includes ``shared`` (the co-occurrence count), ``support_a`` and ``support_b``.
        """
        eligible = self.members.filter(
            (F.col("support") >= min_support) & (F.col("size") > 1)
        )
        is_small = F.col("size") <= self.small_basket
        small_pairs = _generate_small_basket_pairs(eligible.filter(is_small))
        if self.largest <= self.small_basket:
            counts = _count_pairs(small_pairs)
        else:
            counts = _count_pairs_with_large_baskets(
                small_pairs, eligible.filter(~is_small), min_support
            )
        return counts.filter(F.col("shared") >= min_support)

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return all itemsets of size two or more with at least ``min_support``, as sorted ``items`` arrays.

        Each itemset is extended from its least frequent item, one item per iteration. Baskets are
        projected onto the items that form a frequent pair with that item, and identical suffixes are
        aggregated, so the most frequent items cause the least work.
        """
        a_is_rarer = F.col("support_a") <= F.col("support_b")
        partners = self.frequent_pairs(min_support).select(
            F.when(a_is_rarer, F.col("a")).otherwise(F.col("b")).alias("item"),
            F.when(a_is_rarer, F.col("b")).otherwise(F.col("a")).alias("partner"),
        )
        members = self.members.filter(F.col("support") >= min_support).select(
            "basket", "item"
        )
        basket_partners = members.withColumnRenamed("item", "partner")
        projected = (
            lookup_join(members, partners, ["item"])
            .join(basket_partners, ["basket", "partner"], "left_semi")
            .groupBy("basket", "item")
            .agg(F.sort_array(F.collect_list("partner")).alias("rest"))
            .select(F.array("item").alias("items"), "rest", F.lit(1).alias("shared"))
        )

        itemsets = []
        while True:
            # Count support from the added item alone first, so suffixes are copied only for frequent itemsets.
            projected = storage.materialize(projected, "remainders")
            extended = projected.select(
                "*", F.posexplode("rest").alias("index", "added")
            )
            extended = extended.withColumn(
                "items", F.array_append("items", F.col("added"))
            )
            totals = extended.groupBy("items").agg(F.sum("shared").alias("shared"))
            frequent, count = storage.materialize_with_count(
                totals.filter(F.col("shared") >= min_support), "sets"
            )
            itemsets.append(frequent)
            if count < 2:
                return reduce(DataFrame.union, itemsets).withColumn(
                    "items", F.sort_array("items")
                )
            extendable = extended.filter(F.col("index") + 1 < F.size("rest"))
            projected = (
                lookup_join(
                    extendable, frequent.select("items"), ["items"], "left_semi"
                )
                .groupBy(
                    "items",
                    F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
                )
                .agg(F.sum("shared").alias("shared"))
            )


def _generate_small_basket_pairs(members: DataFrame) -> DataFrame:
    """Return one (a, b, support_a, support_b) row per co-occurrence of two items in a small basket."""
    baskets = members.groupBy("basket").agg(
        F.sort_array(F.collect_list(F.struct("item", "support"))).alias("items")
    )
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return (
        baskets.select("items", F.posexplode("items").alias("index", "first"))
        .select("first", F.explode(later_items).alias("second"))
        .select(
            F.col("first.item").alias("a"),
            F.col("second.item").alias("b"),
            F.col("first.support").alias("support_a"),
            F.col("second.support").alias("support_b"),
        )
    )


def _count_pairs_with_large_baskets(
    small_pairs: DataFrame, large_baskets: DataFrame, min_support: int
) -> DataFrame:
    """Count pairs across small and large baskets without enumerating every pair in the large ones.

    Each item is excluded from its ``min_support - 1`` largest baskets. This omits fewer than
    ``min_support`` co-occurrences of any pair, so every frequent pair still appears as a candidate,
    and the omitted co-occurrences are then looked up for the candidates only. An outlier such as a
    kiosk cart containing the whole catalog therefore costs one lookup per candidate. Items that
    appear in further large baskets are paired with a tiled join.
    """
    largest_first = [F.desc("size"), F.asc("basket")]
    excluded = top_n_per_key(
        large_baskets, ["item"], largest_first, min_support - 1
    ).select("item", "basket")
    excluded = storage.materialize(excluded, "withheld")

    included = large_baskets.join(excluded, ["item", "basket"], "left_anti")
    included = lookup_join(
        included,
        included.groupBy("basket").agg(F.count("*").alias("shown")),
        ["basket"],
    )
    left, right = (
        included.select(
            "basket",
            F.col("item").alias(side),
            F.col("support").alias(f"support_{side}"),
            "shown",
        )
        for side in ("a", "b")
    )
    large_pairs = tiled_join(left, right, ["basket"], ("shown", "shown")).filter(
        F.col("a") < F.col("b")
    )
    partial_counts = storage.materialize(
        _count_pairs(small_pairs.unionByName(large_pairs.drop("basket"))), "pairs"
    )

    excluded_by_item = excluded.groupBy("item").agg(
        F.collect_list("basket").alias("baskets")
    )
    candidates = partial_counts
    for side in ("a", "b"):
        candidates = lookup_join(
            candidates, excluded_by_item.toDF(side, f"hiding_{side}"), [side]
        )
    excluded_baskets = F.array_union("hiding_a", "hiding_b")
    omitted = candidates.filter(
        F.col("shared") + F.size(excluded_baskets) >= min_support
    ).select(*small_pairs.columns, F.explode(excluded_baskets).alias("basket"))
    for side in ("a", "b"):
        omitted = lookup_join(
            omitted,
            large_baskets.select("basket", F.col("item").alias(side)),
            ["basket", side],
            "left_semi",
        )
    combined = partial_counts.union(omitted.select(*small_pairs.columns, F.lit(1)))
    return combined.groupBy(*small_pairs.columns).agg(F.sum("shared").alias("shared"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*pairs.columns).agg(F.count("*").alias("shared"))
