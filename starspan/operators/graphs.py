"""Iterative graph algorithms: hierarchy traversal, connected components and random walks.

Each iteration is a join and an aggregation, materialized to shared storage to keep query plans
short and make executor loss cheap. Self-join iterations are staged as Parquet because a checkpoint
would retain the optimizer's size estimate, which is squared by every self-join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspan.operators.skew import HotKeys, lookup
from starspan.sources.scratch import cut_lineage, staging_area

_STEPS_PER_CHECKPOINT = 8


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Return every ``node`` and ``ancestor`` pair with its shortest path length, ``depth``.

    ``parents`` has one row per ``node`` with its ``parent``, which is another node or null. A node
    is its own ancestor at depth 0. Cycles are allowed. Each iteration doubles the depth covered.
    """
    self_paths = parents.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("depth")
    )
    paths = parents.where(F.col("parent") != F.col("node")).select(
        "node", F.col("parent").alias("ancestor"), F.lit(1).alias("depth")
    )
    with staging_area(parents.sparkSession) as stage:
        max_depth = 1
        while not paths.where(F.col("depth") == max_depth).isEmpty():
            paths = stage(_double_paths(paths, max_depth))
            max_depth *= 2
        return self_paths.unionByName(cut_lineage(paths))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its component's minimum node, ``root``. Roots get no row.

    ``edges`` has two node columns and is undirected. Uses the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
    count never grows, and a long chain converges in a logarithmic number of iterations.
    """
    src, dst = edges.columns
    oriented_edges = edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    with staging_area(edges.sparkSession) as stage:
        edges = stage(oriented_edges.distinct())
        while not _is_star_forest(edges):
            edges = stage(_small_star(stage(_large_star(edges))))
        return cut_lineage(edges)


def absorption_probabilities(
    transitions: DataFrame,
    absorbing_states: DataFrame,
    outcomes: Sequence[str],
    max_steps: int,
) -> DataFrame:
    """Compute the probability that a random walk reaches each outcome within ``max_steps``.

    Args:
        transitions: ``state``, ``next_state`` and ``probability`` for the non-absorbing states.
        absorbing_states: Each terminal ``state``, with 1.0 or 0.0 in every outcome column.

    Returns:
        ``state`` and the outcome columns. States with no reachable absorbing state are omitted.
    """
    # Give absorbing states self-loops so that each step needs only one join and one shuffle.
    self_loops = absorbing_states.selectExpr(
        "state", "state AS next_state", "1D AS probability"
    )
    transitions = cut_lineage(transitions.unionByName(self_loops))
    weighted_sums = [
        F.sum(F.col("probability") * F.col(name)).alias(name) for name in outcomes
    ]
    probabilities = absorbing_states
    for step in range(1, max_steps + 1):
        next_states = probabilities.withColumnRenamed("state", "next_state").hint(
            "shuffle_hash"
        )
        probabilities = (
            transitions.join(next_states, "next_state")
            .groupBy("state")
            .agg(*weighted_sums)
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            probabilities = cut_lineage(probabilities)
    return probabilities.withColumns(
        {name: F.least(name, F.lit(1.0)) for name in outcomes}
    )


def _double_paths(paths: DataFrame, max_depth: int) -> DataFrame:
    """Return all shortest paths up to twice ``max_depth``, given those up to ``max_depth``."""
    frontier = paths.where(F.col("depth") == max_depth).select(
        "node", F.col("ancestor").alias("via")
    )
    extensions = paths.select(
        F.col("node").alias("via"),
        "ancestor",
        (F.col("depth") + max_depth).alias("depth"),
    )
    joined = lookup(
        frontier, extensions, ["via"], "inner", hot=HotKeys.of(frontier, "via")
    )
    new_paths = joined.where("node != ancestor").drop("via")
    return (
        paths.unionByName(new_paths)
        .groupBy("node", "ancestor")
        .agg(F.min("depth").alias("depth"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup(edges, root_neighbours, ["root"], hot=HotKeys.of(edges, "root"))
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("least")
    return (
        lookup(edges, _min_neighbours(edges), ["node"], hot=HotKeys.of(edges, "node"))
        .select(
            F.when(root == min_neighbour, node).otherwise(root).alias("node"),
            min_neighbour.alias("root"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single edge to a root or is a root with no outgoing edges."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.count_if(F.col("role") == "node").alias("roots")
    )
    return degrees.where("roots > 0 AND links > 1").isEmpty()
