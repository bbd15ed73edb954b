"""Connected components, longest paths and reachability in build graphs.

Builds that repeatedly change the same target form long chains, so all three algorithms use
shortcut edges that span more hops with each iteration instead of traversing one edge at a time.
They run until convergence. Edges have the columns ``source`` and ``dest``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.operators.keyed import lookup, tiled_join
from planledger.operators.ordered import with_window_columns, next_row
from planledger.sources.scratch import IterationScope, materialize

# Pointer jumps per iteration over a forest. Three jumps quadruple the distance a pointer spans.
_JUMPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``, the minimum node id in its connected component.

    The minimum node itself and isolated nodes are omitted.

    This is the alternating star contraction of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). High-degree nodes are only aggregated, and the edge count never grows.
    """
    links = edges.where("source <> dest").select(
        F.greatest("source", "dest").alias("high"),
        F.least("source", "dest").alias("low"),
    )
    iterations = IterationScope()
    with iterations.next():
        links = materialize(links.distinct())
    while True:
        with iterations.next():
            links = materialize(_apply_small_star(_apply_large_star(links)))
        if links.where("moved").isEmpty():
            return links.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` of a DAG with the ``length`` of the longest path to it.

    Each iteration selects every node's predecessor with the longest known path, then computes all
    depths in the resulting forest. The lengths are maximal once no selection can be improved.
    """
    edges = materialize(edges.select(F.col("dest").alias("node"), "source").distinct())
    predecessors = edges.groupBy("node").agg(F.max("source").alias("ancestor"))
    predecessors = materialize(predecessors)
    iterations = IterationScope()
    while True:
        with iterations.next():
            lengths = _compute_depths(predecessors.select("node", "ancestor"))
            predecessors = materialize(_find_best_predecessors(edges, lengths))
        if predecessors.where("improves").isEmpty():
            return lengths


def find_reachable_nodes(queues: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from each ``origin``; ``directly`` flags one-hop pairs.

    The graph is given as distinct rows of ``queue`` and ``node``, where every node has an edge to
    all greater nodes in its queue. Those edges are never materialized: each origin finds its entry
    point in a queue and joins to all later nodes at once. ``origins`` is a single column of nodes.
    """
    successors = with_window_columns(
        queues, ["queue"], ["node"], after=next_row("node")
    )
    shortcuts = (
        successors.groupBy("node").agg(F.min("after.node").alias("dest")).dropna()
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        entries = lookup(frontier, queues, ["node"], "inner").groupBy("origin", "queue")
        pairs = tiled_join(queues, entries.agg(F.min("node").alias("entry")), ["queue"])
        return pairs.where("node > entry").select("origin", "node")

    start_nodes = origins.toDF("node").withColumn("origin", F.col("node"))
    frontier = materialize(expand_frontier(start_nodes).distinct())
    visited = frontier.withColumn("directly", F.lit(True))
    while not frontier.isEmpty():
        doubled = lookup(shortcuts, shortcuts.toDF("dest", "beyond"), ["dest"], "inner")
        shortcuts = materialize(doubled.selectExpr("node", "beyond AS dest"))
        shortcut_targets = lookup(visited, shortcuts, ["node"], "inner").select(
            "origin", "dest"
        )
        candidates = expand_frontier(frontier).union(shortcut_targets).distinct()
        frontier = materialize(
            candidates.join(visited, ["origin", "node"], "left_anti")
        )
        visited = visited.unionByName(frontier.withColumn("directly", F.lit(False)))
    return visited


def _find_best_predecessors(edges: DataFrame, lengths: DataFrame) -> DataFrame:
    candidates = lookup(edges, lengths.toDF("source", "behind"), ["source"]).fillna(
        0, ["behind"]
    )
    best = candidates.groupBy("node").agg(
        F.max(F.struct("behind", "source")).alias("offer")
    )
    return best.join(lengths, "node").select(
        "node",
        F.col("offer.source").alias("ancestor"),
        F.expr("offer.behind + 1 > length").alias("improves"),
    )


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _apply_large_star(links: DataFrame) -> DataFrame:
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("high", "low")
    return lookup(links, min_neighbours, ["low"]).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _apply_small_star(links: DataFrame) -> DataFrame:
    is_min_neighbour = F.col("low") == F.col("least")
    return (
        lookup(links, _find_min_neighbours(links), ["high"], "inner")
        .groupBy(
            F.when(is_min_neighbour, F.col("high"))
            .otherwise(F.col("low"))
            .alias("high"),
            F.col("least").alias("low"),
        )
        .agg(F.bool_or(F.col("moved") | ~is_min_neighbour).alias("moved"))
    )


def _compute_depths(forest: DataFrame) -> DataFrame:
    pointers = forest.withColumn("length", F.lit(1))
    iterations = IterationScope()
    while True:
        next_hops = pointers.select("node", "ancestor", "length").toDF(
            "ancestor", "beyond", "more"
        )
        for _ in range(_JUMPS_PER_PASS):
            pointers = lookup(pointers, next_hops, ["ancestor"]).selectExpr(
                "node",
                "coalesce(beyond, ancestor) AS ancestor",
                "length + coalesce(more, 0) AS length",
                "beyond IS NOT NULL AS moved",
            )
        with iterations.next():
            pointers = materialize(pointers)
        if pointers.where("moved").isEmpty():
            return pointers.select("node", "length")
