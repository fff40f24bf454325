"""Evaluation metrics for estimates and predictions, implemented independently of the library."""

from collections import defaultdict

import numpy as np
import pandas as pd

from stockroom.sql import expand_sql_template
from tests.support import query


def query_pandas(data_path: str, sql: str) -> pd.DataFrame:
    return query(data_path, expand_sql_template(sql)).to_pandas()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive row outscores a negative one, with ties counted as half."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def stocking_cost(stock_level: pd.Series, outflow: pd.Series) -> float:
    """Return the total cost, weighting shortage 9:1 against surplus. Outflows over 1000 are excluded as miscounts."""
    costs = 9 * (outflow - stock_level).clip(lower=0) + (stock_level - outflow).clip(
        lower=0
    )
    return costs[outflow <= 1000].sum()


def clustering_quality(records: pd.DataFrame) -> tuple[float, float]:
    """Return the fraction of points nearest their own centroid, and the within-cluster fraction of total variance."""
    points = np.column_stack(
        [np.log1p(records.mean_available), records.low_share, np.log(records.versions)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = records.segment.to_numpy()
    centroids = np.array(
        [
            points[segments == segment].mean(axis=0)
            for segment in range(segments.max() + 1)
        ]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    return (distances.argmin(axis=1) == segments).mean(), assigned_distances.sum() / (
        points**2
    ).sum()


def price_error_ratio(products: pd.DataFrame) -> float:
    """Return the mean absolute log error on the test set, relative to a median-price baseline."""
    prices = products.price.astype(float)
    is_test = products.role == "test"
    median = prices[products.role == "train"].median()
    error = np.log(products.suggested_price[is_test] / prices[is_test]).abs().mean()
    return error / np.log(median / prices[is_test]).abs().mean()


def load_cart_contents(data_path: str) -> tuple[dict[int, set], dict[int, set]]:
    """Return each cart's catalogue products, split into those added before the cutoff and those on or after it."""
    cart_adds = query_pandas(
        data_path,
        """WITH {{distinct_adds}}
        SELECT cart_id, product_id, added_at < TIMESTAMP '2026-03-16' FROM adds JOIN products ON _id = product_id""",
    )
    before, after = defaultdict(set), defaultdict(set)
    for cart, product, is_before in cart_adds.itertuples(index=False):
        (before if is_before else after)[cart].add(product)
    return dict(before), dict(after)


def count_recommendation_hits(
    recommendations: pd.DataFrame, data_path: str
) -> tuple[int, int]:
    """Count the carts that later added a recommended product, and the same for a top-five best-seller baseline."""
    before, after = load_cart_contents(data_path)
    cart_counts = pd.Series(
        [product for contents in before.values() for product in contents]
    ).value_counts()
    best_sellers = sorted(
        cart_counts.index, key=lambda product: (-cart_counts[product], product)
    )
    recommended_by_cart = recommendations.groupby("cart_id").product_id.agg(set)
    hits = baseline_hits = 0
    for cart in before.keys() & after.keys():
        candidates = best_sellers[: len(before[cart]) + 5]
        popular = [product for product in candidates if product not in before[cart]][:5]
        hits += bool(after[cart] & recommended_by_cart.get(cart, set()))
        baseline_hits += bool(after[cart] & set(popular))
    return hits, baseline_hits
