"""Tests that the models beat their baselines on held-out data without data leakage."""

import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.functions.planning import TASK_ROWS_SETTING
from stockroom.period import TRAINING_CUT_OFF
from stockroom.plans.learning import demand, prices, segments, stock
from stockroom.session import configure
from stockroom.sources.tables import read_table, read_tables
from tests import quality
from tests.support import make_feed_df, rows_of, make_df, max_stage_task_count

ADDS_SCHEMA = "add_id bigint, cart_id bigint, product_id string, added_at timestamp"
BEFORE_CUT_OFF = TRAINING_CUT_OFF - timedelta(days=1)
OUTCOMES_SQL = """WITH {{versions}},
falls AS (
    SELECT *, updated_at < TIMESTAMP '2026-03-16' AS is_past,
           lag(available_stock) OVER (PARTITION BY inventory_id ORDER BY updated_at) AS earlier,
           greatest(earlier - available_stock, 0) AS fall
    FROM versions WHERE updated_at < TIMESTAMP '2026-03-30'
)
SELECT inventory_id, arg_max(available_stock, updated_at) FILTER (is_past) AS last_available,
       arg_max(reorder_level, updated_at) FILTER (is_past) AS current_level,
       bool_or(NOT is_past AND available_stock = 0) AS ran_out,
       sum(CASE WHEN is_past THEN 0 ELSE fall END)::BIGINT AS outflow
FROM falls GROUP BY inventory_id HAVING bool_or(is_past)"""


@pytest.fixture(params=["shop", "awkward_shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_matches_sql(result, folder: str, query: str) -> None:
    """Assert that the result matches the SQL query on their shared columns, ignoring row order."""
    expected = quality.query_pandas(folder, query)
    columns = [name for name in result.columns if name in expected.columns]
    assert sorted(result[columns].values.tolist()) == sorted(
        expected[columns].values.tolist()
    )


def test_stockout_risk(spark, folder, shop):
    result = stock.stockout_risk(spark, folder).toPandas()
    assert_matches_sql(result, folder, OUTCOMES_SQL)
    assert result.risk.between(0, 1).all()
    if folder == shop:
        assert quality.area_under_curve(result.ran_out, result.risk) >= 0.7


def test_reorder_level_tuning(spark, folder, shop):
    result = stock.reorder_level_tuning(spark, folder).toPandas()
    assert_matches_sql(result, folder, OUTCOMES_SQL)
    assert (result.suggested_level >= 0).all()
    if folder == shop:
        assert 0.87 <= (result.suggested_level >= result.outflow).mean() <= 0.93
        cost, baseline_cost = (
            quality.stocking_cost(result[c], result.outflow)
            for c in ("suggested_level", "current_level")
        )
        assert cost <= 0.6 * baseline_cost


@pytest.mark.parametrize(
    "model, prediction",
    [(stock.predict_stockouts, "risk"), (stock.suggest_levels, "suggested_level")],
)
def test_stock_models_do_not_leak_future_reports(spark, shop, model, prediction):
    feed_df = read_table(spark, shop, "inventory_feed")
    train_df = feed_df.where(
        F.try_to_timestamp("last_updated") < TRAINING_CUT_OFF
    ).repartition(3)
    with_future, without_future = (
        model(df, TRAINING_CUT_OFF).select("inventory_id", prediction)
        for df in (feed_df, train_df)
    )
    assert rows_of(with_future) == rows_of(without_future)


def test_stock_models_fall_back_to_defaults_without_training_data(spark):
    feed_df = make_feed_df(spark, {"last_updated": "2026-03-10"})
    assert rows_of(stock.predict_stockouts(feed_df, TRAINING_CUT_OFF)) == [
        ("R1", 10, 0.5, False)
    ]
    assert rows_of(stock.suggest_levels(feed_df, TRAINING_CUT_OFF)) == [("R1", 5, 5, 0)]


def test_stock_behaviour_segments(spark, folder, shop):
    result = segments.stock_behaviour_segments(spark, folder).toPandas()
    query = """WITH {{versions}}
        SELECT inventory_id, count(*) AS versions, sum(available_stock) / count(*) AS mean_available,
               count(*) FILTER (available_stock <= reorder_level) / count(*) AS low_share
        FROM versions GROUP BY inventory_id"""
    assert_matches_sql(result, folder, query)
    assert set(result.segment) == set(range(6))
    nearest_centroid_rate, unexplained_variance = quality.clustering_quality(result)
    assert nearest_centroid_rate >= 0.95 and unexplained_variance <= 0.4


def test_records_with_identical_features_share_a_segment(spark):
    reports_df = make_df(
        spark,
        "inventory_id string, product_id string, warehouse_id string, available_stock int, reserved_stock int, "
        "damaged_stock int, reorder_level int, updated_at timestamp",
        [
            (inventory_id, "P", "W", 3, 0, 0, 5, TRAINING_CUT_OFF)
            for inventory_id in "abc"
        ],
    )
    assert rows_of(segments.segment_records(reports_df).select("segment")) == [(0,)] * 3


def test_product_demand_forecast(spark, folder, shop):
    result = demand.product_demand_forecast(spark, folder).toPandas()
    query = """WITH {{distinct_adds}}
        SELECT product_id,
               count(*) FILTER (added_at >= '2026-03-02' AND added_at < '2026-03-16') AS previous_adds,
               count(*) FILTER (added_at >= '2026-03-16' AND added_at < '2026-03-30') AS actual_adds
        FROM adds WHERE product_id IS NOT NULL GROUP BY product_id HAVING min(added_at) < '2026-03-16'"""
    assert_matches_sql(result, folder, query)
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    if folder == shop:
        error, naive_error = (
            (result[c] - result.actual_adds).abs().sum()
            for c in ("forecast", "previous_adds")
        )
        assert error <= 0.9 * naive_error


def test_cart_recommendations(spark, folder, shop):
    result = (
        demand.cart_recommendations(spark, folder).toPandas().sort_values("position")
    )
    history, _ = quality.load_cart_contents(folder)
    known_products = set().union(*history.values())
    recommendations = dict(iter(result.groupby("cart_id")))
    assert recommendations.keys() == {
        cart_id for cart_id, items in history.items() if known_products - items
    }
    for cart_id, rows in recommendations.items():
        eligible = known_products - history[cart_id]
        assert list(rows.position) == list(range(1, min(5, len(eligible)) + 1))
        assert rows.product_id.is_unique and set(rows.product_id) <= eligible
        assert rows.score.is_monotonic_decreasing
    if folder == shop:
        hits, best_seller_hits = quality.count_recommendation_hits(result, folder)
        assert hits >= 1.4 * best_seller_hits


def test_candidate_scoring_scales_task_count_without_changing_results(spark):
    rng = random.Random(0)
    carts = [rng.sample(range(400), size) for size in [300] + [6] * 100]
    cart_items = [
        (cart_id, f"P{product}")
        for cart_id, products in enumerate(carts)
        for product in products
    ]

    def collect_recommendations(session):
        adds_df = make_df(
            session,
            ADDS_SCHEMA,
            ((i, *add, BEFORE_CUT_OFF) for i, add in enumerate(cart_items)),
        )
        products_df = make_df(session, "_id string", ((f"P{i}",) for i in range(400)))
        return rows_of(
            demand.recommend_products(adds_df, products_df, TRAINING_CUT_OFF)
        )

    small_task_spark = configure(spark.newSession())
    actual = []
    small_task_spark.conf.set(TASK_ROWS_SETTING, "100")
    assert (
        max_stage_task_count(
            small_task_spark,
            lambda: actual.extend(collect_recommendations(small_task_spark)),
        )
        > 60
    )
    assert len(actual) == 5 * len(carts) and actual == collect_recommendations(spark)


def test_demand_models_do_not_leak_future_adds(spark, shop):
    adds_df, products_df = read_tables(spark, shop, "cart_adds", "products")
    train_df = adds_df.where(F.col("added_at") < TRAINING_CUT_OFF).repartition(3)
    forecasts = [
        demand.forecast_demand(df, TRAINING_CUT_OFF).drop("actual_adds")
        for df in (adds_df, train_df)
    ]
    assert rows_of(forecasts[0]) == rows_of(forecasts[1])
    recommendations = [
        demand.recommend_products(df, products_df, TRAINING_CUT_OFF)
        for df in (adds_df, train_df)
    ]
    assert rows_of(recommendations[0]) == rows_of(recommendations[1])


def test_price_suggestions(spark, folder, shop):
    result = prices.price_suggestions(spark, folder).toPandas()
    query = """SELECT _id AS product_id,
        CASE WHEN coalesce(price, 0) <= 0 THEN 'unpriced'
             WHEN _id[-1] IN ('0', '5') THEN 'test' ELSE 'train' END AS role
        FROM products"""
    assert_matches_sql(result, folder, query)
    assert (
        np.isfinite(result.suggested_price).all() and (result.suggested_price > 0).all()
    )
    if folder == shop:
        assert quality.price_error_ratio(result) <= 0.3


def test_suggested_prices_ignore_held_out_prices_case_and_whitespace(spark, shop):
    products_df = read_table(spark, shop, "products")
    is_held_out = F.col("_id").rlike("[05]$")
    modified_df = products_df.withColumns(
        {
            "price": F.when(is_held_out, 1).otherwise(F.col("price")),
            "name": F.concat(F.upper("name"), F.lit("  ")),
        }
    )
    before, after = (
        prices.suggest_prices(df).select("product_id", "suggested_price")
        for df in (products_df, modified_df)
    )
    assert rows_of(before) == rows_of(after)


def test_suggested_price_is_null_without_training_data(spark):
    products_df = make_df(
        spark, "_id string, name string, price decimal(18,2)", [("P1", "Tee", None)]
    )
    assert prices.suggest_prices(products_df).first().suggested_price is None


def test_token_outside_top_1000_affects_suggested_price(spark):
    common = [
        (f"C{n}-{copy}x", f"tee brand{n}", Decimal(100))
        for n in range(1100)
        for copy in range(3)
    ]
    rare = [
        ("R1x", "tee heirloom", Decimal(900)),
        ("R2x", "tee heirloom", Decimal(900)),
        ("Hx", "tee heirloom", None),
    ]
    result_df = prices.suggest_prices(
        make_df(spark, "_id string, name string, price decimal(18,2)", common + rare)
    )
    assert result_df.where("product_id = 'Hx'").first().suggested_price > 400


def test_17_week_old_add_contributes_to_forecast(spark):
    adds = [
        (0, 1, "old", TRAINING_CUT_OFF - timedelta(weeks=17)),
        (1, 1, "new", TRAINING_CUT_OFF - timedelta(days=1)),
    ]
    old, new = reversed(
        rows_of(
            demand.forecast_demand(make_df(spark, ADDS_SCHEMA, adds), TRAINING_CUT_OFF)
        )
    )
    assert 0 < old[2] < new[2] and old[2] + new[2] == pytest.approx(2)


def test_low_support_neighbours_of_best_seller_are_recommended(spark):
    # Each neighbour co-occurs with "hit" in only one of its 51 carts; "solo" is far more popular.
    carts = [["hit", f"n{n:02d}"] for n in range(50)] + [["solo"]] * 40 + [["hit"]]
    adds = [
        (cart * 2 + n, cart, product, BEFORE_CUT_OFF)
        for cart, items in enumerate(carts)
        for n, product in enumerate(items)
    ]
    products_df = make_df(spark, "_id string", {(add[2],) for add in adds})
    result_df = demand.recommend_products(
        make_df(spark, ADDS_SCHEMA, adds), products_df, TRAINING_CUT_OFF
    ).where("cart_id = 90")
    assert [row[2] for row in rows_of(result_df)] == ["n00", "n01", "n02", "n03", "n04"]


def test_pruned_recommendations_match_brute_force_top_k(sliced_spark):
    rng = random.Random(0)
    carts = [rng.sample(range(60), rng.choice([2, 3, 8, 40])) for _ in range(40)]
    adds = [
        (cart * 99 + n, cart, f"P{p:02d}", BEFORE_CUT_OFF)
        for cart, items in enumerate(carts)
        for n, p in enumerate(items)
    ]
    support = Counter(product for items in carts for product in items)
    pair_counts = Counter(
        pair
        for items in carts
        for a, b in zip(items, items[1:])
        for pair in ((a, b), (b, a))
    )
    products_df = make_df(sliced_spark, "_id string", {(add[2],) for add in adds})
    actual = rows_of(
        demand.recommend_products(
            make_df(sliced_spark, ADDS_SCHEMA, adds), products_df, TRAINING_CUT_OFF
        )
    )
    for cart, items in enumerate(carts):
        scores = {
            candidate: max(
                pair_counts[item, candidate] / (support[item] + 2) for item in items
            )
            for candidate in support.keys() - items
        }
        top_k = sorted(scores, key=lambda candidate: (-scores[candidate], candidate))[
            :5
        ]
        assert [row[2] for row in actual if row[0] == cart] == [
            f"P{product:02d}" for product in top_k
        ]
