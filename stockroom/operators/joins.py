"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.numbers import ceil_div
from stockroom.functions.planning import can_broadcast, sort_prefix_hash

# Approximate number of rows on each side of a tile.
TILE_ROWS = 256
# Number of salts used to spread a hot key across tasks in a streaming join.
NUM_SALTS = 16


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table with many rows per key to a dimension with few rows per key.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE)
    splits the skewed partitions of ``facts``, but only if both sides are shuffled specifically for
    this join, which is not the case for a dimension just aggregated by the same key. Adding the key's
    hash to the join keys forces that shuffle.
    """
    key_hash = sort_prefix_hash(keys)
    joined = facts.withColumn("_key_hash", key_hash).join(
        dimension.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def stream_lookup_join(
    events: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a ``lookup_join`` in a stateful stream, where Spark disables adaptive query execution.

    A dimension that is too large to broadcast is replicated once per salt instead. Each event's salt is
    derived from ``salt_column``, which should vary within a join key.
    """
    if can_broadcast(dimension):
        return events.join(F.broadcast(dimension), keys, how)
    salted_events = events.withColumn(
        "_salt", F.pmod(F.hash(salt_column), F.lit(NUM_SALTS))
    )
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted_events.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sizes: tuple[str, str],
    num_tasks: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join on keys that have many rows on both sides.

    Adaptive query execution detects skew by input size, so it misses a key with a small input and a
    huge output. This join splits each key's cross product into square tiles that are shuffled separately.
    Both sides must have the two ``sizes`` columns, the key's left and right row counts, which are dropped
    from the result. Tiles are spread over ``num_tasks`` tasks, by default ``spark.sql.shuffle.partitions``.
    """
    left_tiles, right_tiles = (ceil_div(F.col(name), TILE_ROWS) for name in sizes)

    def assign_tiles(
        df: DataFrame, salt_column: str, num_salts, replica_column: str, num_replicas
    ) -> DataFrame:
        salted = df.withColumn(salt_column, F.pmod(F.xxhash64(*df.columns), num_salts))
        replicated = salted.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )
        return replicated.drop(*sizes).repartition(num_partitions, *tile_keys)

    tile_keys = [*keys, "_tile_row", "_tile_column"]
    # Set the partition count explicitly, or AQE would coalesce the partitions because the input is small.
    num_partitions = num_tasks or int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiled_left = assign_tiles(
        left, "_tile_row", left_tiles, "_tile_column", right_tiles
    )
    tiled_right = assign_tiles(
        right, "_tile_column", right_tiles, "_tile_row", left_tiles
    )
    return tiled_left.join(tiled_right, tile_keys).drop("_tile_row", "_tile_column")
