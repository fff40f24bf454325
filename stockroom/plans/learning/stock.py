"""Predict each record's stockout risk and reorder level for the next two weeks from its stock history.

The models use a time-based split: training features are computed as of two weeks before the
cut-off, and the labels come from the two weeks leading up to it. The fitted model is then applied
to features computed as of the cut-off.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.history import outflow, stock_changes
from stockroom.period import FORECAST_HORIZON, TRAINING_CUT_OFF
from stockroom.schema import KEY_COLUMN
from stockroom.sources.tables import read_table

# The window over which a record's historical features are aggregated.
LOOKBACK_WINDOW = timedelta(weeks=8)

# Model features, as SQL expressions over the columns that ``build_record_features`` aggregates. Quantities
# are log-transformed so that a single data entry error doesn't dominate the fit, and proportions are
# smoothed toward a prior for records with few versions.
FEATURES = {
    "stock": "log1p(last_available)",
    "is_out": "int(last_available = 0)",
    "is_low": "int(last_available <= current_level)",
    "level": "log1p(current_level)",
    "usual_level": "coalesce(log_level, log1p(current_level))",
    "usual_stock": "coalesce(log_stock, log1p(last_available))",
    "usual_fall": "coalesce(log_fall, 0)",
    "silence": "log1p(silent_days)",
    "report_rate": "ln((versions + 0.5) / greatest(observed_days, 14))",
    "out_share": "(out_versions + 0.2) / (versions + 4)",
    "low_share": "(low_versions + 0.5) / (versions + 3)",
}
# A small L2 penalty keeps the models solvable when features are collinear.
_L2_REG_PARAM = 1e-3


def stockout_risk(
    spark: SparkSession, data_dir: str, cut_off: datetime = TRAINING_CUT_OFF
) -> DataFrame:
    """Predict each record's probability of reporting zero available stock in the next two weeks."""
    return predict_stockouts(read_table(spark, data_dir, "inventory_feed"), cut_off)


def predict_stockouts(feed: DataFrame, cut_off: datetime) -> DataFrame:
    """Predict stockouts by logistic regression, or use the smoothed base rate if training data has only one class."""
    train, current = build_record_features(feed, cut_off)
    num_records, num_stockouts = train.agg(F.count("*"), F.count_if("ran_out")).first()
    if 0 < num_stockouts < num_records:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_L2_REG_PARAM
        )
        model = estimator.fit(_build_training_examples(train, F.col("ran_out")))
        risk = 1 / (1 + F.exp(-_linear_predictor(model, FEATURES)))
    else:
        risk = F.lit((num_stockouts + 1) / (num_records + 2))
    # Round away floating-point noise that depends on the order in which partitions are summed.
    return current.select(
        KEY_COLUMN, "last_available", F.round(risk, 6).alias("risk"), "ran_out"
    )


def reorder_level_tuning(
    spark: SparkSession, data_dir: str, cut_off: datetime = TRAINING_CUT_OFF
) -> DataFrame:
    """Suggest a reorder level for each record that covers two weeks of outflow at a 90% service level."""
    return suggest_levels(read_table(spark, data_dir, "inventory_feed"), cut_off)


def suggest_levels(
    feed: DataFrame, cut_off: datetime, service_level: float = 0.9
) -> DataFrame:
    """Predict each record's outflow by regression and scale it by a global safety factor.

    The factor is the smallest that would have covered ``service_level`` of the training records.
    If the training period has no outflow, no model is fitted and the current levels are returned.
    """
    train, current = build_record_features(feed, cut_off)
    log_outflow = F.log("outflow")
    active_records = train.filter(F.col("outflow") > 0)
    feature_ranges = active_records.selectExpr(
        *(f"array(min({name}), max({name}))" for name in FEATURES)
    ).first()
    if feature_ranges[0][0] is None:
        level = F.col("current_level")
    else:
        model = LinearRegression(solver="normal", regParam=_L2_REG_PARAM).fit(
            _build_training_examples(active_records, log_outflow)
        )
        # Clamp features to the training range: inactive records lie far outside it, where a linear model extrapolates badly.
        clamped_features = (
            f"least(greatest({name}, {low!r}D), {high!r}D)"
            for name, (low, high) in zip(FEATURES, feature_ranges)
        )
        log_prediction = _linear_predictor(model, clamped_features)
        log_safety_factor = _upper_quantile(
            train, log_outflow - log_prediction, service_level
        )
        level = (
            F.lit(0)
            if log_safety_factor is None
            else F.ceil(F.round(F.exp(log_prediction + log_safety_factor), 6))
        )
    return current.select(
        KEY_COLUMN,
        "current_level",
        level.cast("bigint").alias("suggested_level"),
        "outflow",
    )


def build_record_features(
    feed: DataFrame, cut_off: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return feature snapshots for training (two weeks before the cut-off) and scoring (at the cut-off), in one pass.

    Each has the ``FEATURES`` computed from data before the snapshot time, and the labels ``ran_out``
    and ``outflow`` from the two weeks after it.
    """
    updated_at = F.col("updated_at")
    changes = stock_changes(feed, "reorder_level", before=cut_off + FORECAST_HORIZON)
    day = timedelta(days=1)
    changes_by_origin = (
        changes.withColumn(
            "origin", F.explode(F.lit([cut_off - FORECAST_HORIZON, cut_off]))
        )
        .filter(updated_at < F.col("origin") + FORECAST_HORIZON)
        .withColumns(
            {
                "fall": outflow(F.col("change")),
                "is_past": updated_at < F.col("origin"),
                "is_recent": (updated_at < F.col("origin"))
                & (updated_at >= F.col("origin") - LOOKBACK_WINDOW),
                "age": (F.unix_seconds("origin") - F.unix_seconds(updated_at))
                / day.total_seconds(),
            }
        )
    )
    aggregates = {
        "last_available": "max_by(available_stock, updated_at) FILTER (WHERE is_past)",
        "current_level": "max_by(reorder_level, updated_at) FILTER (WHERE is_past)",
        "silent_days": "min(age) FILTER (WHERE is_past)",
        "observed_days": "max(age) FILTER (WHERE is_recent)",
        "versions": "count_if(is_recent)",
        "out_versions": "count_if(is_recent AND available_stock = 0)",
        "low_versions": "count_if(is_recent AND available_stock <= reorder_level)",
        "log_level": "avg(log1p(reorder_level)) FILTER (WHERE is_recent)",
        "log_stock": "avg(ln(available_stock)) FILTER (WHERE is_recent AND available_stock > 0)",
        "log_fall": "avg(ln(fall)) FILTER (WHERE is_recent AND fall > 0)",
        "ran_out": "bool_or(NOT is_past AND available_stock = 0)",
        "outflow": "sum(if(is_past, 0, fall))",
    }
    records = (
        changes_by_origin.groupBy(KEY_COLUMN, "origin")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()))
        .filter(F.col("last_available").isNotNull())
    )
    feature_exprs = (f"double({expr}) AS {name}" for name, expr in FEATURES.items())
    snapshots = records.selectExpr(
        KEY_COLUMN,
        "origin",
        "last_available",
        "current_level",
        "ran_out",
        "outflow",
        *feature_exprs,
    )
    snapshots = storage.materialize(snapshots, "records")
    is_current = F.col("origin") == cut_off
    return snapshots.filter(~is_current), snapshots.filter(is_current)


def _build_training_examples(records: DataFrame, label: Column) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(records)
    return assembled.select("features", label.cast("double").alias("label"))


def _linear_predictor(
    model: GeneralizedLinearRegressionModel | LinearRegressionModel,
    feature_exprs: Iterable[str],
) -> Column:
    """Return a fitted model's linear predictor as a Spark SQL expression."""
    terms = (
        f"{float(weight)!r}D * {expr}"
        for weight, expr in zip(model.coefficients, feature_exprs)
    )
    return F.expr(" + ".join([f"{model.intercept!r}D", *terms]))


def _upper_quantile(df: DataFrame, log_ratio: Column, quantile: float) -> float | None:
    """Return the given quantile of ``log_ratio``, rounded up to a multiple of 0.01. Nulls sort first.

    Unlike a quantile sketch, a histogram gives the same result for any row order. It is safe to collect
    because logarithms of counts span at most a few thousand bins.
    """
    histogram = df.groupBy(F.ceil(log_ratio * 100).alias("bin")).count().collect()
    remaining = quantile * sum(count for _, count in histogram)
    for bin_index, count in sorted(
        histogram, key=lambda row: (row.bin is not None, row.bin)
    ):
        remaining -= count
        if remaining <= 0:
            return None if bin_index is None else bin_index / 100
    return None
