"""Approximate nearest neighbour search by cosine similarity, using a robust-pruned directed graph per shard.

Vectors are assigned to the cell of their nearest centroid, and each cell is hash-partitioned into shards of
bounded size, so dense clusters and duplicate vectors cannot skew a task. Every row is indexed. A query
probes the shards of its nearest cells. Each shard is loaded once, runs beam search on the queries streamed
through it and scores the candidates exactly; the result is the top k across all shards.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockroom import storage
from stockroom.llm.batches import (
    lengths_to_offsets,
    list_array,
    configure_session,
    ranges,
)
from stockroom.llm.cells import Cells, normalize_vectors, to_matrix, rescale_vectors
from stockroom.llm.proximity_graph import BATCH_SIZE, beam_search, build_edges
from stockroom.operators.joins import lookup_join

SHARD_ROWS = 8192
MAX_CELLS = 4096
# Sample size for fitting centroids: approximate rows per cell, and a cap on the total number of vector components.
SAMPLE_ROWS_PER_CELL = 256
SAMPLE_COMPONENTS = 1 << 24
# Number of indexed vectors searched against every cell to estimate how many cells a query must probe.
PILOT_QUERIES = 256
# The default beam width is the vector dimension, clamped to these bounds.
BEAM_WIDTHS = 128, 512

_INDEX_SCHEMA = "dimension int, shard int, node int, vec_ids array<bigint>, embedding array<double>, neighbours array<int>"
_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double, probe int"
# Index rows with this shard id describe cells: ``node`` is the cell id and ``neighbours`` lists its shards.
_CELLS_SHARD_ID = -1


def build_index(
    vectors: DataFrame,
    degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build an index of (vec_id, embedding) rows: one row per graph node, with its ``neighbours`` in its shard.

    The index also has one row per cell, and is a plain table that can be persisted and reused. ``degree`` is the
    number of edges kept after pruning, ``beam_width`` is the width of the searches for candidate edges, and ``alpha``
    is the pruning relaxation factor. Identical vectors in a shard share one node that lists all their ``vec_ids``.

    Rows with a null id are skipped, as are vectors that are null, empty, zero or contain a null or
    non-finite component. Each vector dimension gets separate graphs. Other columns are ignored, and empty input
    returns an empty index.
    """
    spark = configure_session(vectors.sparkSession)
    valid_df = _filter_valid_vectors(vectors)
    cells = _fit_cells(valid_df, shard_rows)
    assigned_df = storage.materialize(
        valid_df.withColumn("cell", _nearest_cells(spark, cells, 1)[0]), "vectors"
    )
    cell_rows, num_shards = [], 0
    for dimension, cell, row_count in sorted(
        assigned_df.groupBy("dimension", "cell").count().collect()
    ):
        centroid = (
            cells.centres[dimension][cell]
            if dimension in cells.centres
            else np.zeros(dimension)
        )
        shard_ids = range(
            num_shards, num_shards := num_shards + (row_count - 1) // shard_rows + 1
        )
        cell_rows.append(
            (dimension, _CELLS_SHARD_ID, cell, [], centroid.tolist(), list(shard_ids))
        )
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))
    cell_rows = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in cell_rows], schema
        )
    )

    def build_shard(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        embeddings = to_matrix(table["embedding"].combine_chunks())
        unique_vectors, inverse_indices = np.unique(
            embeddings, axis=0, return_inverse=True
        )
        # Permute the sorted vectors with a fixed seed so the graph doesn't depend on input row order.
        node_ids = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors, dimension = (
            unique_vectors[np.argsort(node_ids)],
            unique_vectors.shape[1],
        )
        members = np.unique(
            np.column_stack([node_ids[inverse_indices.ravel()], ids]), axis=0
        )
        edges = build_edges(
            normalize_vectors(unique_vectors), degree, beam_width, alpha
        )
        return pa.table(
            {
                "dimension": np.full(len(unique_vectors), dimension, np.int32),
                "shard": np.full(
                    len(unique_vectors), table["shard"][0].as_py(), np.int32
                ),
                "node": np.arange(len(unique_vectors), dtype=np.int32),
                "vec_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(members[:, 0])), members[:, 1]
                ),
                "embedding": pa.ListArray.from_arrays(
                    np.arange(len(unique_vectors) + 1) * dimension,
                    unique_vectors.ravel(),
                ),
                "neighbours": list_array(
                    edges[edges >= 0], lengths_to_offsets((edges >= 0).sum(axis=1))
                ),
            }
        )

    cell_shards_df = cell_rows.select(
        "dimension", F.col("node").alias("cell"), "neighbours"
    )
    shard = F.get(
        "neighbours", F.pmod(F.xxhash64("vec_id"), F.size("neighbours")).cast("int")
    )
    sharded_df = lookup_join(assigned_df, cell_shards_df, ["dimension", "cell"]).select(
        "vec_id", "embedding", shard.alias("shard")
    )
    graphs_df = (
        sharded_df.repartitionById(max(num_shards, 1), "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )
    return graphs_df.union(cell_rows)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.98,
    beam_width: int | None = None,
) -> DataFrame:
    """Find the approximate top ``k`` for each (vec_id, embedding) row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each query probes as many of its nearest cells as a pilot sample of indexed vectors needed to reach
    ``target_recall``, relative to probing all cells. The probe count is derived from the index, so a query's results
    do not depend on the other queries. With a ``target_recall`` of 1 every query probes every shard, which suits
    out-of-distribution queries. A larger ``beam_width`` improves recall within a shard. ``index`` is scanned
    several times, so it should be materialized.

    The score is the cosine similarity of the original vectors in double precision, with ties broken by smaller id.
    A query never matches its own id and is compared only with vectors of the same dimension. Queries that would be
    invalid for indexing return no rows, as does an empty index. If an id is duplicated on either side,
    its best score is used.
    """
    configure_session(index.sparkSession)
    routes = _Routes(index)
    num_probes = (
        _estimate_num_probes(index, routes, target_recall, k, beam_width)
        if target_recall < 1
        else routes.most_cells
    )
    return _search_top_k(
        index,
        routes,
        storage.materialize(_filter_valid_vectors(queries), "queries"),
        num_probes,
        k,
        beam_width,
    ).drop("probe")


def _estimate_num_probes(
    index: DataFrame,
    routes: "_Routes",
    target_recall: float,
    k: int,
    beam_width: int | None,
) -> int:
    """Estimate how many cells the pilot queries must probe to reach ``target_recall``, relative to probing all cells."""
    nodes_df = index.where(F.col("shard") != _CELLS_SHARD_ID).select(
        F.get("vec_ids", 0).alias("vec_id"), "embedding", "dimension"
    )
    pilot_df = storage.materialize(
        nodes_df.orderBy(F.xxhash64("vec_id", "embedding")).limit(PILOT_QUERIES),
        "pilots",
    )
    probe_percentile = (
        _search_top_k(index, routes, pilot_df, routes.most_cells, k, beam_width)
        .agg(F.percentile("probe", target_recall))
        .first()[0]
    )
    return (
        routes.most_cells
        if probe_percentile is None
        else int(np.ceil(probe_percentile)) + 1
    )


def _fit_cells(valid_df: DataFrame, shard_rows: int) -> Cells:
    """Fit cells averaging half a shard, so most fit in one. Input that fits in a single shard needs no centroids."""
    row_count, max_dimension = valid_df.agg(F.count("*"), F.max("dimension")).first()
    if row_count <= shard_rows:
        return Cells({})
    num_cells = min(2 * row_count // shard_rows, MAX_CELLS)
    sample_size = min(
        num_cells * SAMPLE_ROWS_PER_CELL, SAMPLE_COMPONENTS // max_dimension
    )
    sample_df = (
        valid_df.where(
            F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(row_count)) < sample_size
        )
        .select("embedding")
        .distinct()
    )
    return Cells.fit(sample_df.toArrow()[0].combine_chunks(), num_cells)


def _nearest_cells(spark: SparkSession, cells: Cells, num_cells: int) -> Column:
    # The broadcast size is bounded: there are no more centroids than sampled vectors.
    broadcast_cells = spark.sparkContext.broadcast(cells)

    @F.arrow_udf("array<int>")
    def nearest(embeddings: pa.Array) -> pa.Array:
        return broadcast_cells.value.nearest(embeddings, num_cells)

    return nearest("embedding")


class _Routes:
    """Routing table from an index's non-empty cells, renumbered per dimension, to their shards."""

    def __init__(self, index: DataFrame):
        cells_df = index.where(F.col("shard") == _CELLS_SHARD_ID)
        centroids, self.shards = defaultdict(list), 1
        for row in cells_df.toArrow().sort_by("node").to_pylist():
            centroids[row["dimension"]].append(row["embedding"])
            self.shards = max(self.shards, row["neighbours"][-1] + 1)
        self.most_cells = max(map(len, centroids.values()), default=1)
        self._cells = Cells(
            {
                dimension: np.array(vectors, np.float32)
                for dimension, vectors in centroids.items()
            }
        )
        cell = F.row_number().over(Window.partitionBy("dimension").orderBy("node")) - 1
        self._shards_of = cells_df.select("dimension", cell.alias("cell"), "neighbours")

    def visits(self, queries: DataFrame, num_probes: int) -> DataFrame:
        """Return one row per query and ``shard`` of its nearest cells. ``probe`` is the cell's zero-based rank."""
        probed_cells = F.posexplode(
            _nearest_cells(queries.sparkSession, self._cells, num_probes)
        ).alias("probe", "cell")
        routed_df = lookup_join(
            queries.select("*", probed_cells), self._shards_of, ["dimension", "cell"]
        )
        return routed_df.select(
            F.explode("neighbours").alias("shard"), "probe", "vec_id", "embedding"
        )


def _search_top_k(
    index: DataFrame,
    routes: _Routes,
    queries: DataFrame,
    num_probes: int,
    k: int,
    beam_width: int | None,
) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_shard = graph = None
        for (shard, is_query), group in groupby(
            _iter_shard_batches(batches), itemgetter(0)
        ):
            if not is_query:
                loaded_shard, graph = shard, _ShardGraph(
                    pa.concat_batches([node_batch for _, node_batch in group])
                )
            elif shard == loaded_shard:
                yield from (
                    graph.search(query_batch, k, beam_width) for _, query_batch in group
                )

    nodes_df = index.where(F.col("shard") != _CELLS_SHARD_ID).drop("dimension")
    combined_df = nodes_df.unionByName(
        routes.visits(queries, num_probes), allowMissingColumns=True
    )
    sorted_df = combined_df.repartitionById(
        routes.shards, "shard"
    ).sortWithinPartitions("shard", F.asc_nulls_last("node"))
    candidates_df = sorted_df.mapInArrow(search_shards, _CANDIDATES_SCHEMA).repartition(
        "query_id"
    )
    deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"), F.min("probe").alias("probe")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "probe"
    ).where(F.col("rank") <= k)


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Yield slices of at most ``BATCH_SIZE`` rows, keyed by shard and by whether they hold queries or nodes."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_query = batch["node"].is_null().to_numpy(zero_copy_only=False)
        boundaries = (
            np.flatnonzero(
                (shards[1:] != shards[:-1]) | (is_query[1:] != is_query[:-1])
            )
            + 1
        )
        for start, end in pairwise(
            sorted({*boundaries, *range(0, len(batch), BATCH_SIZE), len(batch)})
        ):
            yield (shards[start], is_query[start]), batch.slice(start, end - start)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return typed_df.where(is_valid).withColumn("dimension", F.size("embedding"))


class _ShardGraph:
    """In-memory search graph for a single shard."""

    def __init__(self, nodes: pa.RecordBatch):
        self._originals = rescale_vectors(to_matrix(nodes["embedding"]))
        self._directions, self._lengths = normalize_vectors(
            self._originals
        ), np.linalg.norm(self._originals, axis=1)
        degrees = nodes["neighbours"].value_lengths().to_numpy()
        self._edges = np.full((len(nodes), degrees.max()), -1, np.int32)
        self._edges[np.arange(degrees.max()) < degrees[:, None]] = (
            nodes["neighbours"].flatten().to_numpy()
        )
        self._member_ids = nodes["vec_ids"].flatten().to_numpy()
        self._member_bounds = lengths_to_offsets(
            nodes["vec_ids"].value_lengths().to_numpy()
        )

    def search(
        self, query_batch: pa.RecordBatch, k: int, beam_width: int | None
    ) -> pa.RecordBatch:
        queries = rescale_vectors(to_matrix(query_batch["embedding"]))
        beam_width = max(beam_width or np.clip(queries.shape[1], *BEAM_WIDTHS), k + 1)
        beams = beam_search(
            self._directions, self._edges, normalize_vectors(queries), beam_width
        )
        query_indices, node_ids = np.nonzero(beams >= 0)[0], beams[beams >= 0]
        dot_products = [
            (self._originals[beam[beam >= 0]] * query).sum(axis=1)
            for beam, query in zip(beams, queries)
        ]
        scores = np.concatenate(dot_products) / (
            self._lengths[node_ids] * np.linalg.norm(queries, axis=1)[query_indices]
        )
        # A node's ids all score the same, so keep only the smallest k + 1; one may be the query's own id.
        counts = np.minimum(np.diff(self._member_bounds)[node_ids], k + 1)
        ids, query_indices = self._member_ids[
            ranges(self._member_bounds[node_ids], counts)
        ], np.repeat(query_indices, counts)
        query_ids, probes = (
            query_batch[name].to_numpy()[query_indices] for name in ("vec_id", "probe")
        )
        candidates = {
            "query_id": query_ids,
            "vec_id": ids,
            "score": np.repeat(scores, counts),
            "probe": probes,
        }
        return pa.record_batch(candidates).take(
            _top_k_indices(query_ids, ids, candidates["score"], k)
        )


def _top_k_indices(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` distinct ids, excluding self-matches."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[query_ids[order] != ids[order]]
    order = order[
        np.sort(
            np.unique(
                np.column_stack([query_ids[order], ids[order]]),
                axis=0,
                return_index=True,
            )[1]
        )
    ]
    return order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
