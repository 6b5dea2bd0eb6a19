"""Graph algorithms whose iteration count is logarithmic in the length of the longest chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.distributed.joins import skew_join
from runledger.session import checkpoint, checkpoint_and_aggregate


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each (`node`, `target`) pointer, one per node, to the final target of its chain.

    Returns `node`, the final `target`, the number of `hops`, and `ended`, which is false for a
    path that enters a cycle. Uses pointer jumping, which doubles the distance covered per iteration.
    An unresolved acyclic chain always has a node that resolves in the next iteration, so once an
    iteration resolves no paths, only those that enter a cycle remain.
    """
    is_unresolved = ~F.col("ended")
    initial_paths = pointers.withColumns(
        {"hops": F.lit(1).cast("bigint"), "ended": F.lit(False)}
    )
    paths, unresolved_count = checkpoint_and_aggregate(initial_paths, F.count("*"))
    while unresolved_count:
        next_hops = paths.select("node", F.struct("target", "hops", "ended")).toDF(
            "target", "next"
        )
        extended_paths = skew_join(
            paths.where(is_unresolved), next_hops, ["target"], "left"
        ).select(
            "node",
            F.coalesce("next.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
            F.coalesce("next.ended", F.lit(True)).alias("ended"),
        )
        all_paths = (
            paths.where("ended").unionByName(extended_paths).hint("rebalance", "node")
        )
        paths, new_unresolved_count = checkpoint_and_aggregate(
            all_paths, F.count(F.when(is_unresolved, 1))
        )
        if new_unresolved_count == unresolved_count:
            break
        unresolved_count = new_unresolved_count
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the (`high`, `low`) edges with its `component`, identified by its minimum node.

    Each edge must have `high > low`. Alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge count,
    and a node's neighbours are only aggregated to their minimum, so high-degree nodes are not a bottleneck.
    """
    edges = checkpoint(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    endpoints = F.explode(F.array("high", "low"))
    return edges.select(
        endpoints.alias("node"), F.col("low").alias("component")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the `low` endpoint of each edge with that endpoint's minimum neighbour, if smaller."""
    joined_df = skew_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    other_endpoint = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_join(edges, _min_neighbours(edges), ["high"])
        .select(other_endpoint.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            (F.bool_or(F.col("end") == "high") & (F.count("*") > 1)).alias("unsettled")
        )
        .where("unsettled")
        .isEmpty()
    )
