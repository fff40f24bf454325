"""Build a prefix trie of conversation turns to find shared prefixes and the savings from deduplicating them.

Texts are hashed before any shuffle, and each node is identified by a 128-bit hash of its prefix. Spark partitions
subtrees into shards, and each shard builds a ``ZFastTrie`` and expands its edges into nodes. Two techniques keep
shards small on skewed data, and neither changes the result:

- A prefix shared by many conversations is *hot*. Conversations are partitioned by their first non-hot
  prefix, so each shard computes a partial aggregate for a hot node, and Spark sums the partials.
- Depths are split into bands, so a long conversation becomes many short segments. Adjacent bands overlap by
  one depth, and totals from deeper bands are propagated upward through the nodes' owners.

A node's *owner* is its member with the smallest ``conv_id``. Anything counted once per node is counted in
the owner's shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import inf
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockroom import storage
from stockroom.functions.numbers import floor_div
from stockroom.llm.batches import (
    rows_to_batches,
    configure_session,
    batches_to_rows,
    text_or_empty,
)
from stockroom.llm.zfast_trie import Edge, ZFastTrie
from stockroom.operators.joins import lookup_join
from stockroom.operators.ordering import Ordering, RowNumber, Total

BAND_TURNS = 128
HOT_NODE_THRESHOLD = 1024
SHARD_TURNS = 50_000
INSERT_BATCH = 1024
# Expected number of sampled conversations for a node at the hot threshold. Determines the sampling rate.
_HOT_NODE_SAMPLE_COUNT = 16
# Ties are broken by this many leading characters and then by digest, which keeps the sort keys small.
_TEXT_PREFIX_LENGTH = 32

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved")
_NODES_SCHEMA = pa.schema(
    {"node": pa.binary(), "parent": pa.binary()}
    | dict.fromkeys(
        ("conv_id", "depth", "parent_conv_id", "size", *_COUNT_COLUMNS), pa.int64()
    )
    | {"is_part": pa.bool_()}
)


class PrefixTrie(NamedTuple):
    """DataFrames over the trie's two materialized tables."""

    #: One row per distinct prefix of turns, including the empty prefix: ``node``, ``parent``,
    #: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, the ``size`` of its last turn,
    #: ``n_convs``, ``n_children``, and the subtree totals ``n_leaves`` and ``saved`` (size saved by deduplication).
    nodes: DataFrame
    #: The terminal ``node`` of each ``conv_id``.
    ends: DataFrame


def build_conversation_paths(turns: DataFrame, size: Column | None = None) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to a materialized table of (conv_id, depth, digest, size).

    Depth numbers a conversation's turns from 1, and a row at depth 0 marks its start. A turn's size defaults
    to its text length in code points; pass ``size`` to use another measure, such as a token count column.

    Null roles and texts are treated as empty, null sizes as 0, and null turns sort first. Rows with the same turn
    number are all kept, ordered by role, the first 32 characters and the digest. Rows with a null ``conv_id``
    are dropped, and other columns are ignored.
    """
    configure_session(turns.sparkSession)
    role = text_or_empty("role")
    text = text_or_empty()
    hashed_df = turns.where(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("bigint"),
        F.isnotnull("turn").alias("is_numbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        role.alias("role"),
        F.left(text, F.lit(_TEXT_PREFIX_LENGTH)).alias("opening"),
        F.unhex(
            F.left(
                F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), F.lit(32)
            )
        ).alias("digest"),
        F.coalesce(F.length(text) if size is None else size, F.lit(0))
        .cast("bigint")
        .alias("size"),
    )
    hashed_df = storage.materialize(hashed_df, "turns")
    ordering = Ordering.sample(
        hashed_df, "conv_id", ["is_numbered", "turn", "role", "opening", "digest"]
    )
    step = F.struct("depth", "digest", "size")
    root_step = F.expr("struct(0L AS depth, binary(NULL) AS digest, 0L AS size)")
    steps = F.when(F.col("depth") == 1, F.array(root_step, step)).otherwise(
        F.array(step)
    )
    paths = ordering.with_columns(hashed_df, depth=RowNumber()).select(
        "conv_id", F.inline(steps)
    )
    return storage.materialize(paths, "paths")


def build_prefix_trie(
    paths: DataFrame,
    band_turns: int = BAND_TURNS,
    crowd: int = HOT_NODE_THRESHOLD,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build the trie from ``build_conversation_paths`` output, or derived paths with contiguous depths from 0.

    A path with only depth 0 ends at the root. Identical conversations end at the same node. Empty input produces no
    nodes, not even a root. The other arguments only control partitioning: a shard gets about ``shard_turns`` turns,
    in subtrees of up to about ``crowd`` conversations (the hot node threshold) and ``band_turns`` levels.
    """
    spark = configure_session(paths.sparkSession)
    prefixes_df, prefix_count = storage.materialize_with_count(
        _hash_prefixes(paths), "prefixes"
    )
    steps_df = lookup_join(
        prefixes_df,
        storage.materialize(_find_hot_nodes(prefixes_df, crowd), "crowded"),
        ["node"],
        "left",
    )
    num_shards = max(
        prefix_count // shard_turns + 1, spark.sparkContext.defaultParallelism
    )

    zero_totals = {"leaves_below": F.lit(0), "saved_below": F.lit(0)}
    segments_df = _build_segments(steps_df, band_turns)
    if prefixes_df.where(F.col("depth") >= band_turns).isEmpty():
        segments_df = segments_df.withColumns(zero_totals)
    else:
        deep_segments_df = (
            _build_segments(steps_df.where(F.col("depth") >= band_turns), band_turns)
            .where("band > 0")
            .withColumns(zero_totals)
        )
        descendant_totals_df = _compute_descendant_totals(
            deep_segments_df,
            _build_nodes(deep_segments_df, band_turns, num_shards),
            band_turns,
        )
        segments_df = segments_df.join(
            descendant_totals_df, ["conv_id", "band"], "left"
        ).fillna(0, list(zero_totals))
    return PrefixTrie(
        _build_nodes(segments_df, band_turns, num_shards),
        prefixes_df.where("is_last").select("conv_id", "node"),
    )


@dataclass(frozen=True)
class _RunningXor:
    """An ``Ordering`` measure that computes the cumulative XOR up to and including the current row."""

    value: Column

    def summarize(self, order: Column) -> Column:
        return F.bit_xor(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.bit_xor(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def finish(self, carried: Column, row_window: WindowSpec) -> Column:
        local_xor = F.bit_xor(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return local_xor.bitwiseXOR(F.coalesce(carried, F.lit(0)))


def _hash_prefixes(paths: DataFrame) -> DataFrame:
    """Compute each step's ``node`` id as the cumulative XOR of the turn hashes, each salted with its depth."""
    hash_halves = {
        name: _RunningXor(F.xxhash64(F.lit(name), "depth", "digest"))
        for name in ("high", "low")
    }
    hashed_df = Ordering.sample(paths, "conv_id", ["depth"]).with_columns(
        paths, **hash_halves, steps=Total(F.lit(1))
    )
    node = F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in hash_halves)))
    return hashed_df.select(
        "conv_id",
        "depth",
        node.alias("node"),
        "size",
        F.expr("depth = steps - 1").alias("is_last"),
    )


def _find_hot_nodes(prefixes_df: DataFrame, crowd: int) -> DataFrame:
    """Detect hot nodes by sampling, and compute their exact ``owner`` and whether any member continues (``goes_on``).

    Whole conversations are sampled, so every ancestor of a hot node is also hot.
    """
    min_sample_count = min(_HOT_NODE_SAMPLE_COUNT, crowd)
    sample_df = prefixes_df.where(
        F.pmod(F.xxhash64("conv_id"), F.lit(crowd)) < min_sample_count
    )
    hot_nodes_df = (
        sample_df.groupBy("node").count().where(F.col("count") >= min_sample_count)
    )
    members_df = lookup_join(
        prefixes_df,
        storage.materialize(hot_nodes_df.select("node"), "sampled"),
        ["node"],
        "left_semi",
    )
    return members_df.groupBy("node").agg(
        F.min("conv_id").alias("owner"), F.bool_or(~F.col("is_last")).alias("goes_on")
    )


def _build_segments(steps_df: DataFrame, band_turns: int) -> DataFrame:
    """Group steps by conversation and band into segments of at most ``band_turns + 1`` steps."""
    band = floor_div(F.col("depth"), band_turns)
    is_band_boundary = (F.col("depth") % band_turns == 0) & (band > 0)
    banded_df = steps_df.withColumn(
        "band",
        F.explode(
            F.when(is_band_boundary, F.array(band - 1, band)).otherwise(F.array(band))
        ),
    )
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("depth", "node", "size", "owner", "goes_on"))
    )
    return banded_df.groupBy("conv_id", "band").agg(sorted_steps.alias("steps"))


def _build_nodes(segments_df: DataFrame, band_turns: int, num_shards: int) -> DataFrame:
    def expand_shard(shard: pa.Table) -> pa.Table:
        segments = map(
            _Segment._make,
            batches_to_rows(shard.drop_columns("shard").sort_by("band").to_batches()),
        )
        nodes = (
            node
            for _, group in groupby(segments, attrgetter("band"))
            for node in _expand_segments(list(group), band_turns)
        )
        return pa.Table.from_batches(
            rows_to_batches(nodes, _NODES_SCHEMA), _NODES_SCHEMA
        )

    subtree_root = F.get(F.filter("steps", lambda step: step["owner"].isNull()), 0)[
        "node"
    ]
    partition_hash = F.when(
        subtree_root.isNull(), F.xxhash64("conv_id", "band")
    ).otherwise(F.xxhash64(subtree_root))
    sharded_df = segments_df.select(
        "conv_id",
        "band",
        *(f"steps.{name}" for name in ("node", "size", "owner", "goes_on")),
        "leaves_below",
        "saved_below",
        F.pmod(partition_hash, F.lit(num_shards)).alias("shard"),
    )
    nodes_df = storage.materialize(
        sharded_df.groupBy("shard").applyInArrow(
            expand_shard, from_arrow_schema(_NODES_SCHEMA)
        ),
        "nodes",
    )
    agg_exprs = (
        (F.sum if name in _COUNT_COLUMNS else F.max)(name).alias(name)
        for name in _NODES_SCHEMA.names[1:-1]
    )
    return (
        nodes_df.where("NOT is_part")
        .drop("is_part")
        .union(nodes_df.where("is_part").groupBy("node").agg(*agg_exprs))
    )


def _compute_descendant_totals(
    segments_df: DataFrame, nodes_df: DataFrame, band_turns: int
) -> DataFrame:
    """For each segment's predecessor, sum the totals of the deeper nodes owned by its conversation.

    A deeper node is in a subtree if and only if its owner is a member of the subtree's root.
    """
    owner_totals_df = nodes_df.groupBy(
        "conv_id", floor_div(F.col("depth"), band_turns).alias("band")
    ).agg(
        F.count_if(F.col("n_children") == 0).alias("leaves"),
        F.sum((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    running_totals = (
        F.sum(name).over(bottom_up_window).alias(f"{name}_below")
        for name in ("leaves", "saved")
    )
    bands_df = segments_df.select("conv_id", "band").join(
        owner_totals_df, ["conv_id", "band"], "left"
    )
    return storage.materialize(
        bands_df.select("conv_id", (F.col("band") - 1).alias("band"), *running_totals),
        "below",
    )


class _Segment(NamedTuple):
    conv_id: int
    band: int
    prefixes: list[bytes]
    sizes: list[int]
    #: ``owners`` and ``goes_on`` are populated for hot nodes only.
    owners: list[int | None]
    goes_on: list[bool | None]
    leaves_below: int
    saved_below: int


@dataclass(slots=True)
class _Tally:
    """Per-shard aggregates for an edge. The last three fields are accumulated bottom-up along the edge."""

    members: int
    smallest: float
    leaves: int
    saved: int
    children: int = 0

    @classmethod
    def of(cls, segments: list[_Segment]) -> "_Tally":
        descendant_totals = sum(segment.leaves_below for segment in segments), sum(
            segment.saved_below for segment in segments
        )
        return cls(
            len(segments),
            min((segment.conv_id for segment in segments), default=inf),
            *descendant_totals,
        )


def _expand_segments(segments: list[_Segment], band_turns: int) -> Iterator[tuple]:
    """Yield node rows, bottom-up, for a shard's segments in a single band."""
    trie = ZFastTrie()
    for start in range(0, len(segments), INSERT_BATCH):
        trie.insert(segments[start : start + INSERT_BATCH])
    edges = trie.edges()[::-1]
    tallies = {edge: _Tally.of(edge.ends) for edge in (*edges, trie.root)}
    for edge in edges:
        tally = tallies[edge]
        parent_tally = tallies[edge.parent]
        parent_tally.members, parent_tally.smallest = (
            parent_tally.members + tally.members,
            min(parent_tally.smallest, tally.smallest),
        )

    def get_owner(edge: Edge, pos: int) -> int:
        hot_owner = edge.witness.owners[pos]
        return (
            tallies[edge if pos >= edge.top else edge.parent].smallest
            if hot_owner is None
            else hot_owner
        )

    for edge in edges:
        tally = tallies[edge]
        parent_tally = tallies[edge.parent]
        segment = edge.witness
        for pos in reversed(range(edge.top, edge.bottom)):
            owner = get_owner(edge, pos)
            is_hot = segment.owners[pos] is not None
            is_owner_shard = owner == tally.smallest
            # A node at the overlapping depth is counted by the deeper band. This band only supplies its parent.
            counts = 0, 0, 0, 0
            if pos < band_turns:
                has_children = (
                    segment.goes_on[pos] or pos < edge.bottom - 1 or edge.children
                )
                tally.leaves += is_owner_shard and not has_children
                tally.saved += (tally.members - is_owner_shard) * segment.sizes[pos]
                counts = tally.members, tally.children, tally.leaves, tally.saved
            parent, parent_owner = (
                (segment.prefixes[pos - 1], get_owner(edge, pos - 1))
                if pos
                else (None, None)
            )
            depth = segment.band * band_turns + pos
            is_partial = is_hot or pos % band_turns == 0
            yield segment.prefixes[
                pos
            ], parent, owner, depth, parent_owner, segment.sizes[
                pos
            ], *counts, is_partial
            tally.children = int(is_owner_shard)
        parent_tally.children += tally.children
        parent_tally.leaves += tally.leaves
        parent_tally.saved += tally.saved
