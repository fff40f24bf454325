"""Tests for sliced window functions against a pure Python reference, with half of the rows on one hot key."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stockroom.operators.medians import with_median
from stockroom.operators.ordering import (
    Ordering,
    RowNumber,
    Lag,
    RunningMax,
    RunningSum,
    Total,
)
from tests.support import physical_plan, rows_of, make_df

SCHEMA = "key string, at int, tie string, value bigint"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    choice = random.Random(1).choice
    keys = ["hot"] * 12 + [None] * 4 + ['q"é', *"abcdefg"]
    return [
        (choice(keys), choice(range(6)), f"{n:03}", choice([None, 1, 1, 1, 1, 5]))
        for n in range(400)
    ]


@pytest.fixture(params=["plain", "sliced", "cut anywhere"])
def ordered(request, spark, sliced_spark, rows):
    """Return the rows as a DataFrame, and a factory that builds their Ordering for a partition key."""
    df = make_df(
        spark if request.param == "plain" else sliced_spark, SCHEMA, rows
    ).repartition(3)

    def make_ordering(key: str | None) -> Ordering:
        if request.param == "cut anywhere":
            boundaries = [
                '{"key":"hot","at":4}',
                '{"key":"a","at":2,"tie":""}',
                '{"key":"hot","at":1}',
                '{"at":9}',
            ]
            return Ordering(key, ("at", "tie"), tuple(boundaries))
        ordering = Ordering.sample(df, key, ["at", "tie"])
        assert bool(ordering.cuts) == (request.param == "sliced")
        return ordering

    return df, make_ordering


def groups(rows: list[tuple], keyed: bool = True) -> list[list[tuple]]:
    keys = {row[0] for row in rows} if keyed else [None]
    return [
        sorted((r for r in rows if not keyed or r[0] == key), key=lambda r: r[1:3])
        for key in keys
    ]


@pytest.mark.parametrize("key", ["key", None])
def test_window_functions_are_exact_for_any_slice_boundaries(ordered, rows, key):
    df, make_ordering = ordered
    value = F.col("value")
    result_df = make_ordering(key).with_columns(
        df,
        position=RowNumber(),
        sum=RunningSum(value),
        total=Total(value),
        max=RunningMax(value),
        before=Lag(value),
    )
    expected = {}
    for group in groups(rows, keyed=key is not None):
        values = [row[3] for row in group]
        for i, row in enumerate(group):
            prefix = [v for v in values[: i + 1] if v is not None]
            previous = values[i - 1] if i else None
            expected[row[2]] = (
                i + 1,
                sum(prefix),
                sum(filter(None, values)),
                max(prefix, default=None),
                previous,
            )
    assert {row[2]: row[4:] for row in rows_of(result_df)} == expected


def test_runs_continue_across_slices(ordered, rows):
    df, make_ordering = ordered
    runs_df = make_ordering("key").runs(df, F.col("value"), "tie")
    expected = {}
    for group in groups(rows):
        runs = [
            list(run_rows) for _, run_rows in groupby(group, key=lambda row: row[3])
        ]
        for run, next_run in zip(runs, [*runs[1:], None]):
            expected[run[0][2]] = (len(run), next_run and next_run[0][2])
    assert {
        row[0]: row[1:] for row in rows_of(runs_df.select("tie", "length", "next.tie"))
    } == expected


@pytest.mark.parametrize("copies", [0, 100])
def test_tie_breaking_is_consistent_with_and_without_skewed_ties(
    sliced_spark, rows, copies
):
    tied_rows = [(key, int(tie) // 2, tie, value) for key, _, tie, value in rows] + [
        ("hot", 7, "copy", 9)
    ] * copies
    df = make_df(sliced_spark, SCHEMA, tied_rows)
    ordering = Ordering.sample(df, "key", ["at"])
    assert ordering.cuts and ordering.has_crowded_ties == bool(copies)
    numbered_df = ordering.with_columns(
        ordering.break_ties(df, ["value", "tie"]), position=RowNumber()
    )
    expected = []
    for group in groups(tied_rows):
        tie_groups = (
            list(peers) for _, peers in groupby(group, key=lambda row: row[1])
        )
        deduplicated = [
            max(peers, key=lambda row: (row[3] or 0, row[2])) for peers in tie_groups
        ]
        expected += [
            (*row, position) for position, row in enumerate(deduplicated, start=1)
        ]
    assert Counter(rows_of(numbered_df)) == Counter(expected)


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark):
    session = spark.newSession()
    session.conf.set("spark.stockroom.sliceRows", "2000")
    df = session.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "7 AS at", "id"
    )
    slice_sizes_df = (
        Ordering.sample(df, "key", ["at", "id"])
        .sliced(df)
        .groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2 * 2000
    assert slice_sizes_df.filter("key >= 0 AND _slice > 0").isEmpty()


def test_single_shuffle_and_sort_without_hot_keys(spark, rows):
    df = make_df(spark, SCHEMA, rows)
    ordering = Ordering.sample(df, "key", ["at"])
    deduped_df = ordering.break_ties(df, ["tie"])
    for result_df in (
        ordering.with_columns(deduped_df, n=RowNumber()),
        ordering.runs(deduped_df, F.col("value"), "at"),
    ):
        plan = physical_plan(result_df)
        assert plan.count("Exchange") == plan.count("Sort ") == 1 and "Join" not in plan


@pytest.mark.parametrize("session", ["spark", "sliced_spark"])
def test_medians_are_exact(request, session):
    randrange = random.Random(2).randrange
    values = {
        "hot": [randrange(90) for _ in range(300)],
        "odd": [1, 9, 4],
        "even": [1, 2, 2, 8, 9, 9],
        "one": [2**31 - 1],
    }
    counts = [
        (key, value, n)
        for key, key_values in values.items()
        for value, n in Counter(key_values).items()
    ]
    df = make_df(
        request.getfixturevalue(session), "key string, value int, n bigint", counts
    )
    medians_df = (
        with_median(df, "key", "value", "n").select("key", "median", "total").distinct()
    )
    assert rows_of(medians_df) == sorted(
        (key, statistics.median(v), len(v)) for key, v in values.items()
    )
