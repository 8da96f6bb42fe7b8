"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic, not linear, in the length of the longest path, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from shortlist.operators.joins import skew_join
from shortlist.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, label each ``node`` with the smallest node in its ``component``.

    Nodes that have only self-loops are omitted.
    """
    oriented_edges = edges.filter("a <> b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    oriented_edges = materialize(oriented_edges.distinct(), "edges")
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges), "edges")), "edges"
        )
    members = oriented_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )
    return members.unionByName(
        oriented_edges.select(
            col("low").alias("node"), col("low").alias("component")
        ).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either a single, smaller neighbour or only larger neighbours."""
    endpoints = edges.selectExpr(
        "stack(2, high, 1, low, 0) AS (node, is_high)"
    ).groupBy("node")
    return (
        endpoints.agg(F.sum("is_high").alias("up"), count("*").alias("all"))
        .filter("up > 0 AND all > 1")
        .isEmpty()
    )


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(
        edges, _find_min_neighbours(edges, "low"), ["low"], "left", spread_by=["high"]
    )
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(
        edges, _find_min_neighbours(edges, "high"), ["high"], "inner", spread_by=["low"]
    )
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
