"""Tests that the approximate aggregation and sampling jobs stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.plans.baskets.popularity import approx_product_reach
from stockroom.plans.quality import sketches
from stockroom.plans.stock.audits import draw_stratified_sample, stock_audit_sample
from tests.quality import query_pandas
from tests.support import data_dir, rows_of


@pytest.fixture(params=["large", "awkward"])
def folder(request, awkward_shop) -> str:
    return data_dir("sf0.1") if request.param == "large" else awkward_shop


def join_estimated_and_exact(estimated, exact, join_keys):
    assert len(estimated) == len(exact)
    joined = estimated.merge(
        exact, on=join_keys, suffixes=("", "_exact"), validate="1:1"
    )
    assert len(joined) == len(exact)
    return joined


def assert_counts_are_close(estimate, exact):
    error = (estimate - exact).abs()
    assert (error <= np.maximum(0.05 * exact, 2)).mean() >= 0.95
    assert (error <= np.maximum(0.2 * exact, 5)).all() and (estimate >= 1).all()


def test_product_reach(spark, folder):
    exact = query_pandas(
        folder,
        """WITH {{distinct_adds}}
        SELECT product_id, coalesce(week, 'all') AS period, count(DISTINCT cart_id) AS carts,
               max(added_at) AS last_added_at
        FROM (SELECT *, strftime(date_trunc('week', added_at), '%Y-%m-%d') AS week FROM adds)
        WHERE product_id IS NOT NULL GROUP BY product_id, ROLLUP (week)""",
    )
    joined = join_estimated_and_exact(
        approx_product_reach(spark, folder).toPandas(), exact, ["product_id", "period"]
    )
    assert_counts_are_close(joined.carts, joined.carts_exact)
    assert (joined.last_added_at == joined.last_added_at_exact).all()


def test_warehouse_coverage(spark, folder):
    exact = query_pandas(
        folder,
        """WITH {{feed_reports}}
        SELECT warehouse_id, load_no, count(*) AS valid_rows, count(DISTINCT inventory_id) AS records,
               (SELECT count(DISTINCT inventory_id) FROM reports AS earlier
                WHERE earlier.warehouse_id = reports.warehouse_id AND earlier.load_no <= reports.load_no)
                   AS records_so_far
        FROM reports GROUP BY warehouse_id, load_no""",
    )
    estimated = sketches.approx_warehouse_coverage(spark, folder).toPandas()
    joined = join_estimated_and_exact(estimated, exact, ["warehouse_id", "load_no"])
    assert (joined.valid_rows == joined.valid_rows_exact).all()
    assert_counts_are_close(joined.records, joined.records_exact)
    assert_counts_are_close(joined.records_so_far, joined.records_so_far_exact)


def test_stock_quantiles(spark, folder):
    reports = query_pandas(
        folder, "WITH {{feed_reports}} SELECT {{report_columns}} FROM reports"
    ).groupby("warehouse_id")
    estimates = rows_of(sketches.approx_stock_quantiles(spark, folder))
    assert len(estimates) == 4 * reports.ngroups
    for warehouse, column, count, min_value, max_value, *quantiles in estimates:
        values = reports.get_group(warehouse)[column]
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (values == value).any()
            assert (values < value).mean() <= probability + 0.005 and (
                values <= value
            ).mean() >= probability - 0.005


def test_hot_feed_keys(spark, folder):
    feed = query_pandas(
        folder,
        "SELECT inventory_id, product_id, warehouse_id, batch_number FROM inventory_feed",
    )
    trimmed = feed.apply(lambda column: column.str.strip(" ")).melt()
    exact = trimmed[trimmed.value != ""].value_counts().to_dict()
    rows = rows_of(sketches.approx_hot_feed_keys(spark, folder))
    estimates = {(column, value): estimate for column, value, estimate, _ in rows}
    assert len(estimates) == len(rows) and {row[3] for row in rows} == {len(feed)}
    assert {
        key for key, count in exact.items() if count >= 0.01 * len(feed)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact[key] >= 0.005 * len(feed) and abs(
            estimate - exact[key]
        ) <= 0.0025 * len(feed)


def test_audit_sample_draws_five_percent_per_warehouse(spark, folder):
    store = query_pandas(
        folder,
        "SELECT _id, coalesce(warehouse_id, 'none') AS warehouse FROM inventory_store",
    )
    stratum_sizes = store.warehouse.value_counts()
    sample = (
        stock_audit_sample(spark, folder)
        .toPandas()
        .merge(store, on="_id", validate="1:1")
    )
    sample_sizes = sample.warehouse.value_counts()
    assert sample_sizes.to_dict() == {
        warehouse: -(-size // 20) for warehouse, size in stratum_sizes.items()
    }
    assert (sample.population == sample.warehouse.map(stratum_sizes)).all()
    assert (sample.weight == sample.warehouse.map(stratum_sizes / sample_sizes)).all()


def test_audit_sample_is_unbiased_and_deterministic_for_a_seed(spark, sliced_spark):
    path = f"{data_dir('sf0.1')}/inventory_store.parquet"
    store = spark.read.parquet(path)
    sample = rows_of(draw_stratified_sample(store))
    assert (
        rows_of(
            draw_stratified_sample(sliced_spark.read.parquet(path).orderBy(F.rand(1)))
        )
        == sample
    )
    assert rows_of(draw_stratified_sample(store, seed=1)) != sample
    ranks = store.select("_id", "warehouse_id").toPandas().set_index("_id", drop=False)
    ranks = ranks.groupby("warehouse_id", dropna=False)["_id"].rank(pct=True)
    assert 0.44 < (ranks[[row[0] for row in sample]] <= 0.5).mean() < 0.56
