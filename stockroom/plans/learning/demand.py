"""Demand forecasts and product recommendations from add-to-cart history."""

from datetime import datetime, timedelta
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.numbers import ceil_div
from stockroom.functions.planning import num_partitions_for_rows
from stockroom.operators.carts import distinct_adds, get_product_transitions
from stockroom.operators.joins import lookup_join, tiled_join
from stockroom.operators.ordering import Ordering, RowNumber
from stockroom.operators.ranking import top_n_per_key
from stockroom.period import FORECAST_HORIZON, TRAINING_CUT_OFF
from stockroom.sources.tables import read_table, read_tables

WEEK = timedelta(weeks=1)
HORIZON_WEEKS = FORECAST_HORIZON // WEEK
# Candidate half-lives, in weeks, for the exponential weights applied to all past weeks.
HALF_LIVES = (4, 8, inf, 2)

# Scores are scaled to integers so that ties compare exactly.
_SCORE_SCALE = 10**9
_RANKS_PER_TASK = 1000
# A cart's candidates are salted into one bucket per this many requested ranks, to limit skew when scoring.
_RANKS_PER_PART = 128


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cut_off: datetime = TRAINING_CUT_OFF
) -> DataFrame:
    """Forecast how often each product will be added to carts in the two weeks after the cut-off."""
    return forecast_demand(read_table(spark, data_dir, "cart_adds"), cut_off)


def forecast_demand(cart_adds: DataFrame, cut_off: datetime) -> DataFrame:
    """Forecast by exponential smoothing of weekly adds, choosing the half-life by a backtest on the last two weeks.

    Weeks are numbered relative to the cut-off, so -1 is the last week before it. Weeks with no adds
    for any product are treated as missing data rather than zero demand.
    """
    offset_micros = F.unix_micros("added_at") - F.unix_micros(F.lit(cut_off))
    weekly_adds = (
        distinct_adds(
            cart_adds.filter(F.col("product_id").isNotNull()), "product_id", "added_at"
        )
        .groupBy(
            "product_id",
            F.floor(offset_micros / (WEEK // timedelta(microseconds=1))).alias("week"),
        )
        .agg(F.count("*").alias("adds"))
    )
    weekly_adds = storage.materialize(weekly_adds, "weekly")
    week = F.col("week")
    # Safe to collect: one row per week, regardless of the number of adds.
    observed_weeks = sorted(
        row.week
        for row in weekly_adds.filter(week < 0).select(week).distinct().collect()
    )

    def sum_horizon_adds(start_week: int) -> Column:
        return F.sum(
            F.when(
                week.between(start_week, start_week + HORIZON_WEEKS - 1), F.col("adds")
            ).otherwise(0)
        )

    def forecast_from(origin: int, half_life: float) -> Column:
        past_weeks = [week_no for week_no in observed_weeks if week_no < origin] or [
            origin
        ]
        scale = HORIZON_WEEKS / sum(
            0.5 ** ((past_weeks[-1] - week_no) / half_life) for week_no in past_weeks
        )
        weighted_adds = F.when(
            week < origin,
            F.col("adds") * scale * F.pow(0.5, (past_weeks[-1] - week) / half_life),
        )
        # Sum as decimals so the result doesn't depend on row order.
        return F.sum(F.coalesce(weighted_adds, F.lit(0)).cast("decimal(28,12)"))

    backtest_origin = -HORIZON_WEEKS
    by_product = weekly_adds.groupBy("product_id")
    abs_errors = by_product.agg(
        *(
            F.abs(forecast_from(backtest_origin, h) - sum_horizon_adds(backtest_origin))
            for h in HALF_LIVES
        )
    )
    abs_errors = abs_errors.toDF(
        "product_id", *(f"miss_{i}" for i in range(len(HALF_LIVES)))
    )
    total_errors = abs_errors.agg(*map(F.sum, abs_errors.columns[1:])).first()
    best_half_life = min(
        HALF_LIVES, key=lambda h: total_errors[HALF_LIVES.index(h)] or 0
    )
    forecasts = by_product.agg(
        sum_horizon_adds(backtest_origin).alias("previous_adds"),
        forecast_from(0, best_half_life).cast("double").alias("forecast"),
        sum_horizon_adds(0).alias("actual_adds"),
        F.min(week).alias("first_week"),
    )
    return forecasts.filter(F.col("first_week") < 0).drop("first_week")


def cart_recommendations(
    spark: SparkSession, data_dir: str, cut_off: datetime = TRAINING_CUT_OFF
) -> DataFrame:
    """Recommend five additional catalog products for each cart, based on adds before the cut-off."""
    return recommend_products(
        *read_tables(spark, data_dir, "cart_adds", "products"), cut_off
    )


def recommend_products(
    cart_adds: DataFrame, products: DataFrame, cut_off: datetime, top_n: int = 5
) -> DataFrame:
    """Return item-to-item recommendations, scoring each product by its highest similarity to any item in the cart.

    Similarity is the fraction of a product's carts in which the other product was added directly before or
    after it, with no minimum threshold. The result is the exact ``top_n`` without evaluating every neighbour:
    a cart of n products can already contain at most n of them, so anything ranked after a product's first
    n + ``top_n`` neighbours is outranked by ``top_n`` products not in the cart. Popular products fill any gaps.

    Candidates far outnumber the input rows, so they are counted up front, and that count sets the
    number of partitions used to generate and score them.
    """
    catalog_ids = products.select(F.col("_id").alias("product_id"))
    history = lookup_join(
        cart_adds.filter(F.col("added_at") < cut_off),
        catalog_ids,
        ["product_id"],
        "left_semi",
    )
    history = storage.materialize(history, "history")
    cart_items, num_cart_items = storage.materialize_with_count(
        history.select("cart_id", "product_id").distinct(), "owned"
    )
    popularity = _rank_by_popularity(cart_items)
    rank_limits = cart_items.groupBy("cart_id").agg(
        (F.count("*") + top_n).alias("last")
    )
    rank_limits, num_carts = storage.materialize_with_count(rank_limits, "sizes")
    cart_items = storage.materialize(
        lookup_join(cart_items, rank_limits, ["cart_id"]), "sized"
    )

    # Join on rank bands that double in size, so a cart isn't joined to a popular product's entire neighbour list.
    banded_items = cart_items.withColumn(
        "band", F.explode(F.sequence(F.lit(0), _rank_band("last")))
    )
    neighbours = storage.materialize(
        _rank_neighbours(history, popularity).drop("descending"), "neighbours"
    )
    neighbours, join_keys = neighbours.withColumn("band", _rank_band("rank")), [
        "product_id",
        "band",
    ]
    item_counts, neighbour_counts = (
        side.groupBy(join_keys).count() for side in (banded_items, neighbours)
    )
    key_counts = storage.materialize(
        item_counts.join(neighbour_counts, join_keys).toDF(
            *join_keys, "askers", "offers"
        ),
        "bands",
    )
    num_join_rows = (
        key_counts.agg(F.sum(F.col("askers") * F.col("offers"))).first()[0] or 0
    )
    # A cart of n items also contributes those n rows, plus n + ``top_n`` popular candidates.
    num_partitions = num_partitions_for_rows(
        cart_adds.sparkSession, num_join_rows + 2 * num_cart_items + top_n * num_carts
    )

    similar_items = tiled_join(
        lookup_join(banded_items, key_counts, join_keys),
        lookup_join(neighbours, key_counts, join_keys),
        join_keys,
        ("askers", "offers"),
        num_partitions,
    )
    similar_items = similar_items.filter(F.col("rank") <= F.col("last"))
    similar_items = similar_items.select(
        "cart_id", "last", F.col("neighbour").alias("product_id"), "points"
    )
    candidates = similar_items.union(
        _popular_candidates(rank_limits, popularity)
    ).unionByName(
        cart_items.withColumn("is_owned", F.lit(True)), allowMissingColumns=True
    )
    salt = F.pmod(F.xxhash64("product_id"), ceil_div(F.col("last"), _RANKS_PER_PART))
    scored = (
        candidates.withColumn("part", salt)
        .drop("last")
        .repartition(num_partitions, "cart_id", "part")
        .groupBy("cart_id", "part", "product_id")
        .agg(F.max("points").alias("points"), F.count("is_owned").alias("owned"))
        .filter(F.col("owned") == 0)
    )
    recommendations = top_n_per_key(
        scored, ["cart_id"], [F.desc("points"), F.asc("product_id")], top_n
    )
    return recommendations.select(
        "cart_id",
        "position",
        "product_id",
        (F.col("points") / _SCORE_SCALE).alias("score"),
    )


def _rank_by_popularity(cart_items: DataFrame) -> DataFrame:
    """Return each product's number of ``carts`` and its ``rank`` by that count, descending."""
    counts = storage.materialize(
        cart_items.groupBy("product_id").agg(F.count("*").alias("carts")), "popularity"
    )
    counts = counts.withColumn("descending", -F.col("carts"))
    ordering = Ordering.sample(counts, None, ["descending", "product_id"])
    return ordering.with_columns(counts, rank=RowNumber()).drop("descending")


def _rank_neighbours(history: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return every neighbour of each product, with its similarity score (``points``) and ``rank`` by that score."""
    forward = F.struct(
        F.col("previous").alias("product_id"), F.col("product_id").alias("neighbour")
    )
    backward = F.struct("product_id", F.col("previous").alias("neighbour"))
    cooccurrences = (
        get_product_transitions(history)
        .select("cart_id", F.inline(F.array(forward, backward)))
        .groupBy("product_id", "neighbour")
        .agg(F.count_distinct("cart_id").alias("together"))
    )
    # Smooth with a pseudo-count of two carts to shrink the scores of rarely added products.
    similarity = F.col("together") / (F.col("carts") + 2)
    score = F.floor(similarity * _SCORE_SCALE)
    scored_pairs = lookup_join(cooccurrences, popularity, ["product_id"]).select(
        "product_id", "neighbour", score.alias("points")
    )
    scored_pairs = storage.materialize(scored_pairs, "ties").withColumn(
        "descending", -F.col("points")
    )
    return Ordering.sample(
        scored_pairs, "product_id", ["descending", "neighbour"]
    ).with_columns(scored_pairs, rank=RowNumber())


def _rank_band(rank_col: str) -> Column:
    """Map a rank to an exponentially sized band: 0 for ranks 1-15, 1 for 16-31, 2 for 32-63, and so on."""
    return F.length(F.bin(F.col(rank_col).bitwiseOR(15))) - 4


def _popular_candidates(rank_limits: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the most popular products up to each cart's ``last`` rank, so that enough are not already in the cart.

    Their scores are low, so they only serve as a fallback. A very large cart's ranks are generated across many tasks.
    """
    start_rank = F.col("first")
    ranks = (
        rank_limits.withColumn(
            "first", F.explode(F.sequence(F.lit(1), "last", F.lit(_RANKS_PER_TASK)))
        )
        .repartition("cart_id", "first")
        .withColumn(
            "rank",
            F.explode(
                F.sequence(
                    start_rank, F.least(start_rank + (_RANKS_PER_TASK - 1), "last")
                )
            ),
        )
    )
    score = F.floor(_SCORE_SCALE / 1000 / F.col("rank"))
    return lookup_join(ranks, popularity, ["rank"]).select(
        "cart_id", "last", "product_id", score.alias("points")
    )
