"""Batched construction and search of one shard's directed Vamana graph (Subramanya et al., 2019).

Vectors are unit-normalized, so minimizing squared distance maximizes cosine similarity. Distances are
computed from vector differences to preserve precision for near-duplicates.
"""

import numpy as np

# Searches use the first nodes as entry points. Nodes arrive shuffled, so these are a random sample.
ENTRY_NODES = 16
# Number of searches per batch, and number of nodes each search expands per step.
BATCH_SIZE = 256
EXPANSIONS = 4


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found per query, nearest first and padded with -1 like ``edges``."""
    rows = np.arange(len(queries))[:, None]
    # The extra column absorbs writes for the -1 padding.
    visited = np.zeros((len(queries), len(vectors) + 1), np.int16)
    beam = np.full((len(queries), beam_width), -1)
    distances = np.full((len(queries), beam_width), np.inf, np.float32)
    is_frontier = np.zeros(beam.shape, bool)
    candidates = np.tile(np.arange(min(ENTRY_NODES, len(vectors))), (len(queries), 1))
    while True:
        # Deduplicate candidates: each writes a unique tag to its node, and only one per node reads its tag back.
        tags = np.arange(1, candidates.shape[1] + 1, dtype=np.int16)
        is_new = (candidates >= 0) & (visited[rows, candidates] == 0)
        visited[rows, candidates] = tags
        is_new &= visited[rows, candidates] == tags
        diffs = vectors.take(candidates[is_new], axis=0) - np.repeat(
            queries, is_new.sum(axis=1), axis=0
        )
        candidate_distances = np.full(candidates.shape, np.inf, np.float32)
        candidate_distances[is_new] = np.einsum("ij,ij->i", diffs, diffs)

        distances = np.hstack([distances, candidate_distances])
        top_k = np.argpartition(distances, beam_width - 1, axis=1)[:, :beam_width]
        distances = distances[rows, top_k]
        beam = np.hstack([beam, np.where(is_new, candidates, -1)])[rows, top_k]
        is_frontier = np.hstack([is_frontier, is_new])[rows, top_k]
        if not is_frontier.any():
            return beam[rows, np.argsort(distances, axis=1)]
        nearest = np.argsort(np.where(is_frontier, distances, np.inf), axis=1)[
            :, :EXPANSIONS
        ]
        candidates = np.where(
            is_frontier[rows, nearest, None], edges[beam[rows, nearest]], -1
        ).reshape(len(queries), -1)
        is_frontier[rows, nearest] = False


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours for each node from its candidates, which must be distinct.

    Candidates are visited nearest first, and skipped if they are closer to a selected neighbour than to the
    node. A second pass relaxes this rule by ``alpha`` to fill the remaining edges with the least redundant ones.
    """
    rows = np.arange(len(nodes))[:, None]
    diffs = vectors[candidates] - vectors[nodes, None]
    distances = np.where(
        candidates >= 0, np.einsum("ijk,ijk->ij", diffs, diffs), np.inf
    )
    order = np.argsort(distances, axis=1)
    candidates = candidates[rows, order]
    distances = distances[rows, order]
    diffs = diffs[rows, order]
    pairwise_distances = (
        distances[:, :, None]
        + distances[:, None, :]
        - 2 * diffs @ diffs.transpose(0, 2, 1)
    )

    is_selected = np.zeros(candidates.shape, bool)
    remaining = np.full(len(nodes), degree)
    dist_to_selected = np.full(distances.shape, np.inf, np.float32)
    for factor in (1, alpha):
        for i in range(candidates.shape[1]):
            accepted = np.flatnonzero(
                (factor * dist_to_selected[:, i] > distances[:, i])
                & ~is_selected[:, i]
                & (remaining > 0)
            )
            is_selected[accepted, i] = True
            remaining[accepted] -= 1
            dist_to_selected[accepted, i:] = np.minimum(
                dist_to_selected[accepted, i:], pairwise_distances[accepted, i, i:]
            )
    return _compact(np.where(is_selected, candidates, -1), degree)


def build_edges(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph and return each node's outgoing edges, padded with -1.

    Nodes are inserted in batches of increasing size: beam search finds candidates, pruning selects the
    neighbours, and reverse edges are added. A node may exceed ``degree`` by 50% before it is pruned
    again. Finally, each node is linked to the next so that every node is reachable.
    """
    edges = np.full((len(vectors), degree + degree // 2), -1, np.int32)
    n_inserted = 1
    while n_inserted < len(vectors):
        nodes = np.arange(
            n_inserted,
            min(n_inserted + min(n_inserted // 4 + 1, BATCH_SIZE), len(vectors)),
        )
        neighbours = robust_prune(
            vectors,
            nodes,
            beam_search(vectors[:n_inserted], edges, vectors[nodes], beam_width),
            degree,
            alpha,
        )
        edges[nodes, :degree] = neighbours
        _add_reverse_edges(vectors, edges, nodes, neighbours, degree, alpha)
        n_inserted += len(nodes)
    return np.column_stack(
        [edges, np.roll(np.arange(len(vectors), dtype=np.int32), -1)]
    )


def _add_reverse_edges(
    vectors: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    neighbours: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    sources = np.repeat(nodes, (neighbours >= 0).sum(axis=1))
    targets = neighbours[neighbours >= 0]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    rank_in_target = np.arange(len(targets)) - np.searchsorted(targets, targets)
    for first_rank in range(0, rank_in_target.max(initial=-1) + 1, degree):
        in_chunk = (rank_in_target >= first_rank) & (
            rank_in_target < first_rank + degree
        )
        unique_targets, target_indices = np.unique(
            targets[in_chunk], return_inverse=True
        )
        reverse_edges = np.full((len(unique_targets), degree), -1, np.int32)
        reverse_edges[target_indices, rank_in_target[in_chunk] - first_rank] = sources[
            in_chunk
        ]
        merged = np.hstack([edges[unique_targets], reverse_edges])
        edges[unique_targets] = _compact(merged, edges.shape[1])
        overflow_rows = np.flatnonzero((merged >= 0).sum(axis=1) > edges.shape[1])
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            batch = overflow_rows[start : start + BATCH_SIZE]
            pruned = robust_prune(
                vectors, unique_targets[batch], merged[batch], degree, alpha
            )
            edges[unique_targets[batch]] = _compact(pruned, edges.shape[1])


def _compact(adjacency: np.ndarray, width: int) -> np.ndarray:
    """Move the -1 padding to the end of each row, then truncate or pad the rows to ``width``."""
    padded = np.pad(
        adjacency, ((0, 0), (0, max(width - adjacency.shape[1], 0))), constant_values=-1
    )
    return np.take_along_axis(
        padded, np.argsort(padded < 0, axis=1, kind="stable")[:, :width], axis=1
    )
