"""Distributed connected components for graphs of any size.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Neither step adds edges, and a chain needs a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from forecourt.operators.joins import adaptive_join
from forecourt.storage.scratch import materialize_and_clean_up, materialize


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    directed_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return materialize_and_clean_up(
        edges.sparkSession, "components", lambda: _contract_to_stars(directed_edges)
    ).frame


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    while True:
        edges = materialize(edges.distinct(), "links").frame
        nodes = materialize(
            _aggregate_neighbours(edges),
            "neighbourhoods",
            n_inner=count_if((col("lowest") < col("root")) & (col("degree") > 1)),
        )
        # A component has converged to a star once only its smallest node has multiple neighbours.
        if not nodes.figures["n_inner"]:
            return edges
        large_star = adaptive_join(edges, nodes, ["root"]).select(
            "node", col("lowest").alias("root")
        )
        edges = _small_star(large_star)


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node (as ``root``), its degree, and the minimum of itself and its neighbours."""
    endpoints = edges.select(explode(array("node", "root")).alias("end"), "root")
    return (
        endpoints.groupBy("end")
        .agg(F.min("root").alias("lowest"), count("*").alias("degree"))
        .withColumnRenamed("end", "root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    edges = edges.distinct()
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return adaptive_join(edges, min_neighbours, ["node"]).select(
        source_node.alias("node"), col("lowest").alias("root")
    )
