"""Graph operators on edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from racelake.operators.rows import skew_join
from racelake.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, label each connected ``node`` with the minimum node of its component as ``hub``.

    Hubs have no row of their own. This is the large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): a path of n nodes takes about log n
    iterations, the edge count never grows, and a node's neighbours are only aggregated to their
    minimum, so high-degree nodes are not a bottleneck.
    """
    # Orient every edge from its larger endpoint to its smaller one.
    directed = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("hub")
    )
    current_edges = materialize(directed.filter("node != hub").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its smaller neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("hub").alias("least")
    )
    joined = skew_join(
        edges.withColumnRenamed("hub", "via"), min_neighbours, "via", "left"
    )
    return joined.select("node", coalesce("least", "via").alias("hub"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("hub").alias("least"))
    source = when(col("hub") == col("least"), col("node")).otherwise(col("hub"))
    return (
        edges.join(min_neighbours, "node")
        .select(source.alias("node"), col("least").alias("hub"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "hub")).alias("end", "vertex"))
    degrees = endpoints.groupBy("vertex").agg(
        count("*").alias("degree"), F.min("end").alias("first_end")
    )
    return degrees.filter("first_end = 0 AND degree > 1").isEmpty()
