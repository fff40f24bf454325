"""Upsert and merge by key. Keys must be unique and non-null on both sides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Insert incoming rows, fully replacing stored rows with the same key. No keys are deleted."""
    return stored.join(incoming.select(key), key, "left_anti").unionByName(incoming)


def join_stored_and_incoming(
    stored: DataFrame, incoming: DataFrame, key: str, how: str = "full"
) -> DataFrame:
    """Return one row per key with its ``stored`` and ``incoming`` rows as structs, null if absent."""
    stored_structs = stored.select(key, F.struct(*stored.columns).alias("stored"))
    incoming_structs = incoming.select(
        key, F.struct(*incoming.columns).alias("incoming")
    )
    return stored_structs.join(incoming_structs, key, how)


def merge(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    on_match: Column,
    *extra_columns: Column
):
    """Conditionally upsert rows and record the ``action`` taken for each key.

    ``action`` is "inserted" for incoming-only keys and "kept" for stored-only keys. For matched keys it is
    the value of ``on_match``, an expression over the structs from ``join_stored_and_incoming``; "skipped"
    retains the stored row. ``extra_columns`` adds further expressions over those structs to the result.
    """
    return resolve_merge_actions(
        join_stored_and_incoming(stored, incoming, key),
        stored.columns,
        on_match,
        *extra_columns,
    )


def resolve_merge_actions(
    joined: DataFrame, columns: Sequence[str], on_match: Column, *extra_columns: Column
) -> DataFrame:
    """Apply the ``merge`` logic to stored and incoming rows that are already joined."""
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("incoming").isNull(), "kept")
        .otherwise(on_match)
    )
    with_action = joined.withColumn("action", action)
    merged_row = F.when(
        F.col("action").isin("kept", "skipped"), F.col("stored")
    ).otherwise(F.col("incoming"))
    return with_action.select(
        *(merged_row[name].alias(name) for name in columns), "action", *extra_columns
    )


def count_upsert_changes(
    stored: DataFrame, incoming: DataFrame, key: str, *extra_aggregates: Column
) -> DataFrame:
    """Return a single row of counts for a dry-run upsert, as a document store would report them.

    ``written`` is inserted plus modified. ``extra_aggregates`` adds aggregates over the structs from
    ``join_stored_and_incoming``.
    """
    is_new = F.col("stored").isNull()
    is_unchanged = F.col("stored").eqNullSafe(F.col("incoming"))
    return join_stored_and_incoming(stored, incoming, key, "right").agg(
        F.count("*").alias("sent"),
        F.count_if(is_new).alias("inserted"),
        F.count_if(~is_new & ~is_unchanged).alias("modified"),
        F.count_if(is_unchanged).alias("unchanged"),
        F.count_if(~is_unchanged).alias("written"),
        *extra_aggregates,
    )
