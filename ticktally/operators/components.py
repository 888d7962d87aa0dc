"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from ticktally.operators.joins import lookup_join
from ticktally.sources.storage import Scratch


def with_connected_components(
    nodes: DataFrame, node_col: str, links: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` to ``nodes``, holding the minimum node id in each node's component.

    ``links`` is a two-column undirected edge list. Each iteration roughly halves path lengths and
    never adds edges. Neighbours are only aggregated to their minimum, so high-degree nodes are safe.
    """
    scratch = Scratch(nodes.sparkSession)
    src, dst = links.columns
    edges = links.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    edges = scratch.keep(edges.filter("high != low").distinct())
    while not _has_converged(edges):
        edges = scratch.replace(_large_star(_small_star(edges)).distinct())
    roots = edges.select(col("high").alias(node_col), col("low").alias(output_col))
    return lookup_join(nodes, roots, [node_col], "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return lookup_join(edges, _min_neighbours(edges), ["high"]).selectExpr(
        "if(low = least, high, low) as high", "least as low"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, parents, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) as low"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) and count(*) > 1 as tangled")
    )
    return degrees.filter("tangled").isEmpty()
