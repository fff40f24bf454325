"""Exact medians computed without collecting all of a key's values in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.numbers import floor_div
from stockroom.operators.ordering import Ordering, RunningSum, Total


def with_median(
    counts: DataFrame,
    key: str,
    value_column: str,
    weight_column: str,
    tie_breaker: str | None = None,
) -> DataFrame:
    """Add each key's weighted ``median`` and ``total`` weight to a table of value frequencies.

    For an even total, the median is the mean of the two middle values. If a value appears in several
    rows within a key, a ``tie_breaker`` column is required to order them uniquely.
    """
    counts = storage.materialize(counts, "counts")
    ordering = Ordering.sample(
        counts, key, [value_column, tie_breaker] if tie_breaker else [value_column]
    )
    weight = F.col(weight_column)
    ranked = ordering.with_columns(
        counts, _last=RunningSum(weight), total=Total(weight)
    )

    def value_at_rank(rank):
        contains_rank = rank.between(F.col("_last") - weight + 1, F.col("_last"))
        return F.when(contains_rank, F.col(value_column).cast("double")).otherwise(0.0)

    lower_rank = floor_div(F.col("total") + 1, 2)
    upper_rank = floor_div(F.col("total"), 2) + 1
    median_contribution = (value_at_rank(lower_rank) + value_at_rank(upper_rank)) / 2
    return ordering.with_columns(ranked, median=Total(median_contribution)).drop(
        "_last"
    )
