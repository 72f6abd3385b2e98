"""Graph operators: link resolution, transitive closure and connected components.

Each operator needs a number of iterations logarithmic in the longest path, and materializes every
iteration to shared storage, so losing an executor costs at most the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.storage.scratch import materialize_with_metric

# Factor by which the maximum traversal depth grows in each iteration.
GROWTH = 4


def resolve_links(links: DataFrame) -> DataFrame:
    """Resolve ``node -> target`` links, at most one per node, to their terminal nodes.

    Returns ``node``, the terminal ``target`` and the number of ``hops`` to it. The last two are
    null if the path leads into a cycle.
    """
    paths = links.select("node", "target", F.lit(1).cast("bigint").alias("hops"))
    max_hops = 1
    while True:
        next_paths = paths.toDF("target", "_next", "_more")
        unresolved = paths.filter(F.col("hops") == max_hops)
        for _ in range(GROWTH - 1):
            unresolved = unresolved.join(next_paths, "target", "left").selectExpr(
                "node",
                "coalesce(_next, target) AS target",
                "hops + coalesce(_more, 0) AS hops",
            )
        extended = paths.filter(F.col("hops") < max_hops).unionByName(unresolved)
        max_hops *= GROWTH
        # Any longer path that terminates passes through a node max_hops - 1 hops from its end. If
        # there is no such node, all unresolved paths lead into cycles.
        paths, n_near_limit = materialize_with_metric(
            extended, F.count_if(F.col("hops") == max_hops - 1)
        )
        if not n_near_limit:
            is_resolved = F.col("hops") < max_hops
            return paths.withColumns(
                {name: F.when(is_resolved, F.col(name)) for name in ("target", "hops")}
            )


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the reflexive transitive closure of ``parent`` as distinct ``(node, ancestor)`` pairs.

    Cycles are allowed. Parents that do not appear as a ``node`` are ignored.
    """
    valid_parents = nodes.select(F.col("node").alias("parent"))
    pairs = nodes.selectExpr("node", "node AS ancestor", "0L AS steps").unionByName(
        nodes.join(valid_parents, "parent").selectExpr(
            "node", "parent AS ancestor", "1L AS steps"
        )
    )
    max_hops = 1
    while True:
        frontier = pairs.filter(F.col("steps") == max_hops).selectExpr(
            "node AS _from", "ancestor AS node"
        )
        extended = pairs
        for _ in range(GROWTH - 1):
            transitive_pairs = frontier.join(extended, "node").selectExpr(
                "_from AS node", "ancestor", f"steps + {max_hops} AS steps"
            )
            extended = pairs.unionByName(transitive_pairs)
        max_hops *= GROWTH
        shortest = extended.groupBy("node", "ancestor").agg(
            F.min("steps").alias("steps")
        )
        pairs, frontier_size = materialize_with_metric(
            shortest, F.count_if(F.col("steps") == max_hops)
        )
        if not frontier_size:
            return pairs.drop("steps")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges ``(a, b)`` with its ``component``'s minimum node.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The number of edges never grows. Nodes that have
    only self-loops are excluded.
    """
    edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    changed = True
    while changed:
        edges, changed = materialize_with_metric(
            _small_star(_large_star(edges)), F.count_if("moved")
        )
    members = edges.selectExpr("high AS node", "low AS component")
    return members.unionByName(
        edges.selectExpr("low AS node", "low AS component").distinct()
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    # Take the node from the aggregate rather than the grouping key so that the next join shuffles
    # both sides. AQE only splits the skewed partition of a high-degree node in that plan shape.
    min_edges = edges.groupBy("high").agg(F.min(F.struct("low", "high")).alias("edge"))
    return min_edges.selectExpr(f"edge.high AS {node_col}", "edge.low AS least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any."""
    relinked = edges.join(_min_neighbours(edges, "low"), "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )
    return _distinct_edges(relinked)


def _small_star(edges: DataFrame) -> DataFrame:
    """Relink each node and its lower neighbours to the minimum of those neighbours."""
    relinked = edges.join(_min_neighbours(edges, "high"), "high").selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return _distinct_edges(relinked)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
