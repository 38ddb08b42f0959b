"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Even very long chains
converge in a logarithmic number of iterations, the edge list never grows, and a node's neighbours
are only ever aggregated to their minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.operators.skew import lookup
from hearthledger.sources.workspace import materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another to its ``root``, the minimum node in its component.

    ``input_edges`` must have two non-null columns of the same orderable type.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialise(
        edges.filter(F.col("node") != F.col("root")).distinct(), "edges"
    )
    while not _has_converged(edges):
        edges = materialise(_small_star(_large_star(edges)), "edges")
    return edges.unionByName(
        edges.select(F.col("root").alias("node"), "root").distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(edges, _find_min_neighbours(edges), ["node"], "inner")
        .select(new_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    not_converged = (F.max("is_upper") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
