"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is materialized to shared storage, so query plans stay short and losing an executor
recomputes at most one iteration. High-degree nodes are handled like any other skewed join key.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.numbers import ceil_div
from stockroom.operators.joins import lookup_join

# A node's outgoing links are salted across multiple tasks when its out-degree exceeds this threshold.
LINKS_PER_TASK = 100_000


def breadth_first_search(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search in which nodes are adjacent if they share a group.

    ``sources`` has a ``node`` column and ``memberships`` has (node, group). Returns every reachable
    node with its ``hops`` and nearest ``source``, breaking ties by the smallest source. The search
    traverses the bipartite node-group graph, so group members are never expanded into pairs. Each
    group is traversed once. Whenever half of the memberships belong to visited groups, those rows are
    pruned and the rest materialized. This rewrites at most the input size in total, and later hops
    scan progressively less data.
    """
    frontier, frontier_size = storage.materialize_with_count(
        sources.select("node", F.col("node").alias("source")), "level"
    )
    levels = [frontier]
    visited_groups = []
    membership_count = memberships.count()
    visited_count = 0
    while frontier_size:
        if 2 * visited_count > membership_count:
            remaining = lookup_join(
                memberships,
                _union_all(visited_groups).select("group"),
                ["group"],
                "left_anti",
            )
            memberships, membership_count = storage.materialize_with_count(
                remaining, "memberships"
            )
            visited_groups, visited_count = [], 0
        groups = (
            lookup_join(memberships, frontier, ["node"])
            .groupBy("group")
            .agg(F.min("source").alias("source"))
        )
        # Both small join sides are materialized, so Spark knows their sizes and can avoid shuffling the memberships.
        visited_groups.append(storage.materialize(groups, "groups"))
        neighbours = lookup_join(memberships, visited_groups[-1], ["group"]).select(
            "node", "source"
        )
        # The graph is undirected, so any previously visited neighbour is in the last two levels.
        visited_nodes = reduce(DataFrame.union, levels[-2:]).select(
            "node", F.lit(None).alias("source")
        )
        reached = (
            neighbours.union(visited_nodes)
            .groupBy("node")
            .agg(
                F.min("source").alias("source"),
                F.count("source").alias("rows"),
                F.count("*").alias("mentions"),
            )
        )
        new_nodes = reached.filter("rows = mentions")
        metrics = Observation()
        # Estimate the memberships visited in this hop from those used to leave the frontier and reach new nodes.
        new_nodes = new_nodes.observe(
            metrics, F.count("*").alias("nodes"), F.sum("rows").alias("rows")
        )
        frontier = storage.materialize(new_nodes.select("node", "source"), "level")
        frontier_size, visited_count = (
            metrics.get["nodes"],
            visited_count + (metrics.get["rows"] or 0) + frontier_size,
        )
        levels.append(frontier)
    return _union_all(
        [
            level.select("node", F.lit(hops).alias("hops"), "source")
            for hops, level in enumerate(levels)
        ]
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected links (a, b) with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the node with
    the lowest hash among itself and its neighbours. Reseeding the hash shrinks the graph by a constant
    fraction per iteration, so even a long chain converges in logarithmically many iterations.
    ``links`` is read twice, so it should be materialized.
    """
    mappings = []
    edges = _symmetrize_links(links)
    while True:
        node_key, neighbour_key = (
            F.struct(
                F.xxhash64(F.lit(len(mappings)), endpoint),
                F.col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        )
        representative = F.min(F.least(node_key, neighbour_key))["node"]
        mapping = edges.groupBy(F.col("a").alias("node")).agg(
            representative.alias("component")
        )
        mappings.append(storage.materialize(mapping, "merged"))
        for endpoint in "ab":
            relabeled = lookup_join(
                edges, mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = relabeled.drop(endpoint).withColumnRenamed("component", endpoint)
        edges, edge_count = storage.materialize_with_count(
            edges.filter("a <> b").distinct(), "edges"
        )
        if not edge_count:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        labels = lookup_join(mapping, final_labels, ["component"], "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every ``node`` over links (source, target, weight).

    A node distributes its score in proportion to its outgoing link weights; a dangling node distributes
    it uniformly over all nodes. Both inputs are read several times, so they should be materialized.
    """
    node_count = max(nodes.count(), 1)
    # Shuffle the links once and cache them. After that only the scores, one per node, are shuffled.
    normalized_links = _normalize_link_weights(links).persist()
    inflow = nodes.select(
        "node", F.lit(0.0).alias("inflow"), F.lit(1).alias("copies")
    ).limit(0)
    base_score = 1 / node_count
    try:
        for _ in range(iterations):
            salt = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
            salted_inflow = inflow.select(F.col("node").alias("source"), salt, "inflow")
            score = base_score + F.coalesce("inflow", F.lit(0.0))
            next_inflow = (
                normalized_links.join(salted_inflow, ["source", "copy"], "left")
                .groupBy(F.col("target").alias("node"))
                .agg(
                    (damping * F.sum(score * F.col("share"))).alias("inflow"),
                    F.max("target_copies").alias("copies"),
                )
            )
            metrics = Observation()
            inflow = storage.materialize(
                next_inflow.observe(metrics, F.sum("inflow").alias("sum")), "inflow"
            )
            # Scores sum to 1, so any score not propagated along links is redistributed uniformly.
            base_score = (1 - (metrics.get["sum"] or 0.0)) / node_count
    finally:
        normalized_links.unpersist()
    score = base_score + F.coalesce("inflow", F.lit(0.0))
    return nodes.join(inflow, "node", "left").select(
        *nodes.columns, score.alias("score")
    )


def _normalize_link_weights(links: DataFrame) -> DataFrame:
    """Compute each link's ``share`` of its source's total weight, partitioned by source and salt (``copy``)."""
    source_stats = links.groupBy("source").agg(
        F.sum("weight").alias("out_weight"),
        ceil_div(F.count("*"), LINKS_PER_TASK).alias("copies"),
    )
    hubs = source_stats.filter(F.col("copies") > 1).select(
        F.col("source").alias("target"), F.col("copies").alias("target_copies")
    )
    normalized_links = lookup_join(
        lookup_join(links, source_stats, ["source"]), hubs, ["target"], "left"
    ).select(
        "source",
        F.pmod(F.xxhash64("target"), "copies").alias("copy"),
        "target",
        F.coalesce("target_copies", F.lit(1)).alias("target_copies"),
        (F.col("weight") / F.col("out_weight")).alias("share"),
    )
    max_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max_partitions, links.count() // LINKS_PER_TASK + 1)
    return normalized_links.repartition(
        num_partitions, "source", "copy"
    ).sortWithinPartitions("source", "copy")


def _symmetrize_links(links: DataFrame) -> DataFrame:
    forward = F.struct("a", "b")
    backward = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return links.select(F.inline(F.array(forward, backward)))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union the DataFrames as a balanced tree, since a deep chain of unions is slow to plan."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return _union_all(dfs[:middle]).union(_union_all(dfs[middle:]))
