"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into segments, with radii chosen so that any two fingerprints within the maximum
distance match within the radius of at least one segment. Each segment's hash table is partitioned into
cells by its leading bits. A fingerprint probes every cell that its Hamming ball intersects. Within a cell,
the rest of the ball is enumerated, and candidates are looked up and verified on the full Hamming distance.

Identical fingerprints are deduplicated into one node. Skewed cells are split into tiles of bounded size,
and each tile emits a spanning forest of its edges rather than all pairs. The numbers of segments, cells
and tiles scale with the corpus but only affect how the work is partitioned: no match is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockroom import storage
from stockroom.functions.numbers import ceil_div
from stockroom.llm.batches import (
    lengths_to_offsets,
    configure_session,
    ranges,
    batches_to_rows,
    get_shuffle_partitions,
    text_or_empty,
)
from stockroom.operators.graphs import connected_components
from stockroom.operators.joins import lookup_join

HASH_SEED = 42
# Target build rows per tile, with eight times as many probe rows. The average cell is a quarter of this size.
TILE_ROWS = 2048
PROBES_PER_ROW = 8
# Maximum number of shingle hashes, candidate pairs or edges that a task holds in memory at once.
CHUNK_SIZE = 1 << 19


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the unsigned SimHash of UTF-8 text, setting each bit that is set in over half of the shingle XXH64s.

    The text is ASCII-lowercased and split on ASCII whitespace. Shingles are space-joined and counted on every
    occurrence. A text shorter than ``shingle_words`` is a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, CHUNK_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(bit_counts * 2 > num_shingles, bitorder="little").tobytes(),
        "little",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (as a signed integer) and ``component_id`` for each document.

    Two documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. Null and blank texts have fingerprint 0
    and are matched like any other. Duplicate rows are preserved. A document with a null id still connects
    others, but ``component_id`` is null only if the component has no non-null id. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum id in each ``find_near_duplicates`` component, with all its columns.

    Rows that share a component's minimum id are treated as one document and are all kept.
    """
    assignments = _assign_components(docs, shingle_words, max_distance)
    duplicate_keys = (
        assignments.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select("row_key")
        .distinct()
    )
    # Materialize so that Spark knows the size and can broadcast the keys instead of shuffling the texts.
    duplicate_keys = storage.materialize(duplicate_keys, "dropped")
    return docs.join(
        duplicate_keys, _row_key(docs) == duplicate_keys["row_key"], "left_anti"
    )


def link_fingerprints(
    nodes: DataFrame,
    node_count: int,
    max_distance: int,
    num_segments: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (a, b) between distinct ``fingerprint`` values within ``max_distance`` bits of each other.

    The edges yield the same connected components as the full set of matching pairs. ``num_segments``
    defaults to ``choose_num_segments``. ``nodes`` is scanned twice, so it should be materialized.
    """
    spark = configure_session(nodes.sparkSession)
    num_segments = num_segments or choose_num_segments(node_count, max_distance)
    segments = _plan_segments(
        num_segments, max_distance, (4 * node_count // tile_rows).bit_length()
    )
    cell_rows = nodes.select(
        "fingerprint",
        F.inline(
            F.concat(*(segment.cells(index) for index, segment in enumerate(segments)))
        ),
    )

    split_counts = cell_rows.groupBy("segment", "cell").agg(
        F.greatest(ceil_div(F.count_if("is_table"), tile_rows), F.lit(1)).alias(
            "table_parts"
        ),
        F.greatest(
            ceil_div(F.count_if(~F.col("is_table")), tile_rows * PROBES_PER_ROW),
            F.lit(1),
        ).alias("visitor_parts"),
    )
    skewed_cells = storage.materialize(
        split_counts.filter("table_parts * visitor_parts > 1"), "crowded"
    )
    build_splits, probe_splits = (
        F.coalesce(name, F.lit(1)) for name in ("table_parts", "visitor_parts")
    )
    # Salt each row into one split of its own side and replicate it across all splits of the other side.
    salt = F.pmod(
        F.xxhash64("fingerprint"),
        F.when(F.col("is_table"), build_splits).otherwise(probe_splits),
    )
    tile_ids = F.when(
        F.col("is_table"),
        F.sequence(salt * probe_splits, (salt + 1) * probe_splits - 1),
    ).otherwise(
        F.sequence(salt, salt + (build_splits - 1) * probe_splits, probe_splits)
    )
    tile_keys = ["segment", "cell", "tile"]
    return (
        lookup_join(cell_rows, skewed_cells, ["segment", "cell"], "left")
        .select(
            "segment",
            "cell",
            F.explode(tile_ids).alias("tile"),
            "is_table",
            "fingerprint",
        )
        .repartition(get_shuffle_partitions(spark), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _link_tile(tile, segments, max_distance), "a bigint, b bigint"
        )
    )


def choose_num_segments(node_count: int, max_distance: int) -> int:
    """Return the segment count that minimizes lookups plus expected false positives for ``node_count`` fingerprints.

    Fewer segments mean larger Hamming balls to enumerate, while more segments are shorter and collide more often.
    """

    def estimate_cost(segment: _Segment) -> float:
        num_lookups = sum(
            comb(segment.width, distance) for distance in range(segment.radius + 1)
        )
        return num_lookups * (1 + node_count / 2**segment.width)

    return min(
        range(2, max(max_distance, 2) + 1),
        key=lambda n: sum(map(estimate_cost, _plan_segments(n, max_distance, 0))),
    )


def connect(edges: DataFrame, chunk_links: int = CHUNK_SIZE) -> DataFrame:
    """Label each ``fingerprint`` in the edges (a, b) with its connected ``component``.

    Each chunk of edges is first contracted to star graphs within a task. Only stars that share a node
    then need to be merged by the iterative algorithm, which saves most of its iterations.
    """
    edges, edge_count = storage.materialize_with_count(edges, "links")
    stars = edges.coalesce(edge_count // chunk_links + 1).mapInArrow(
        partial(_contract_links, chunk_links=chunk_links),
        "fingerprint bigint, root bigint",
    )
    stars = storage.materialize(stars, "stars")
    min_roots = stars.groupBy("fingerprint").agg(F.min("root").alias("node"))
    root_edges = (
        lookup_join(stars, min_roots, ["fingerprint"])
        .filter("root <> node")
        .select("root", "node")
        .distinct()
    )
    root_components = connected_components(
        storage.materialize(root_edges.toDF("a", "b"), "bridges")
    )
    labelled = lookup_join(min_roots, root_components, ["node"], "left")
    return labelled.select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 1 <= max_distance < 16:
        raise ValueError(
            "A shingle has at least one word, and the distance is 1 to 15 bits"
        )
    configure_session(docs.sparkSession)

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        hashes = map(
            partial(fingerprint, shingle_words=shingle_words),
            texts.to_numpy(zero_copy_only=False),
        )
        return pa.array(np.fromiter(hashes, np.uint64, len(texts)).view(np.int64))

    fingerprints = docs.select(
        "doc_id",
        _row_key(docs).alias("row_key"),
        fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint"),
    )
    fingerprints = storage.materialize(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes, node_count = storage.materialize_with_count(nodes, "nodes")
    components = connect(link_fingerprints(nodes, node_count, max_distance))
    linked_nodes = storage.materialize(
        lookup_join(components, nodes, ["fingerprint"]), "linked"
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("linked_id")
    )
    linked_labels = lookup_join(linked_nodes, component_ids, ["component"]).select(
        "fingerprint", "linked_id"
    )
    labels = nodes.join(linked_labels, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    return lookup_join(fingerprints, labels, ["fingerprint"])


def _row_key(docs: DataFrame) -> Column:
    """Return a composite key of id and text hash, which distinguishes rows with null or duplicate ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


@dataclass(frozen=True)
class _Segment:
    """A range of ``width`` fingerprint bits starting at ``shift``, whose top ``cell_bits`` are the cell id."""

    shift: int
    width: int
    cell_bits: int
    radius: int

    @property
    def low_bits(self) -> int:
        return self.width - self.cell_bits

    def cells(self, segment_index: int) -> Column:
        """Return an array with a probe entry for each cell the row searches and a build entry for its own cell."""
        own_cell = F.shiftrightunsigned(
            "fingerprint", self.shift + self.low_bits
        ).bitwiseAND((1 << self.cell_bits) - 1)

        def make_entry(cell: Column, is_build: bool) -> Column:
            return F.struct(
                F.lit(segment_index).alias("segment"),
                cell.alias("cell"),
                F.lit(is_build).alias("is_table"),
            )

        neighbors = F.transform(
            F.lit(_hamming_ball_masks(self.cell_bits, self.radius)),
            lambda mask: own_cell.bitwiseXOR(mask),
        )
        # Hamming distance is symmetric, so only the higher of two cells needs to probe the other.
        probes = F.transform(
            F.filter(neighbors, lambda cell: cell <= own_cell),
            lambda cell: make_entry(cell, False),
        )
        return F.array_append(probes, make_entry(own_cell, True))

    def values(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> self.shift & (1 << self.width) - 1).view(np.int64)


def _plan_segments(
    num_segments: int, max_distance: int, cell_bits: int
) -> list[_Segment]:
    """Split the 64 bits into segments such that the sum of ``radius + 1`` exceeds ``max_distance``."""
    if not 2 <= num_segments <= max_distance + 1:
        raise ValueError(
            f"A distance of {max_distance} takes 2 to {max_distance + 1} segments"
        )
    bounds = [64 * index // num_segments for index in range(num_segments + 1)]
    return [
        _Segment(
            start,
            end - start,
            min(cell_bits, end - start),
            (max_distance - index) // num_segments,
        )
        for index, (start, end) in enumerate(zip(bounds, bounds[1:]))
    ]


@cache
def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return all XOR masks of width ``bits`` with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in positions)
        for n in range(radius + 1)
        for positions in combinations(range(bits), n)
    ]


def _link_tile(tile: pa.Table, segments: list[_Segment], max_distance: int) -> pa.Table:
    segment = segments[tile["segment"][0].as_py()]
    cell = tile["cell"][0].as_py()
    fingerprints, node_ids = np.unique(
        tile["fingerprint"].to_numpy().view(np.uint64), return_inverse=True
    )
    is_build = tile["is_table"].to_numpy()
    roots = np.arange(len(fingerprints))
    for probes, candidates in _iter_candidate_pairs(
        segment,
        cell,
        segment.values(fingerprints),
        node_ids[is_build],
        node_ids[~is_build],
    ):
        is_match = (
            np.bitwise_count(fingerprints[probes] ^ fingerprints[candidates])
            <= max_distance
        )
        _union_roots(roots, probes[is_match], candidates[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table(
        {
            "a": fingerprints[non_roots].view(np.int64),
            "b": fingerprints[roots[non_roots]].view(np.int64),
        }
    )


def _iter_candidate_pairs(
    segment: _Segment,
    cell: int,
    segment_values: np.ndarray,
    build_nodes: np.ndarray,
    probe_nodes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (probe, build) node pairs whose segment values are within the segment's radius."""
    build_nodes = build_nodes[np.argsort(segment_values[build_nodes])]
    build_keys = segment_values[build_nodes]
    prefix_distances = np.bitwise_count(
        segment_values[probe_nodes] >> segment.low_bits ^ cell
    )
    probe_keys = (
        segment_values[probe_nodes] & (1 << segment.low_bits) - 1
        | cell << segment.low_bits
    )
    for mask in _hamming_ball_masks(segment.low_bits, segment.radius):
        eligible = np.flatnonzero(prefix_distances + mask.bit_count() <= segment.radius)
        starts = np.searchsorted(build_keys, probe_keys[eligible] ^ mask)
        counts = (
            np.searchsorted(build_keys, probe_keys[eligible] ^ mask, "right") - starts
        )
        chunk_starts = (
            np.flatnonzero(np.diff(lengths_to_offsets(counts)[:-1] // CHUNK_SIZE)) + 1
        )
        for chunk in np.split(np.arange(len(eligible)), chunk_starts):
            yield np.repeat(probe_nodes[eligible[chunk]], counts[chunk]), build_nodes[
                ranges(starts[chunk], counts[chunk])
            ]


def _contract_links(
    batches: Iterator[pa.RecordBatch], chunk_links: int
) -> Iterator[pa.RecordBatch]:
    edges = batches_to_rows(batches)
    while len(chunk := np.fromiter(islice(edges, chunk_links), (np.int64, 2))):
        fingerprints, endpoints = np.unique(chunk, return_inverse=True)
        roots = np.arange(len(fingerprints))
        _union_roots(roots, *endpoints.reshape(-1, 2).T)
        yield pa.record_batch(
            {"fingerprint": fingerprints, "root": fingerprints[roots]}
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find trees in place, compressing paths so that every node points to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
