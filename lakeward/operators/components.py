"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges
in few iterations even for long chains, and it never collects a node's neighbours in a single task.
"""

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

from lakeward.operators.joins import lookup_join
from lakeward.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list. A component's ID is its smallest node.

    The output omits the smallest node of each component, as well as isolated nodes.
    """
    src, dst = edge_list.columns
    edges = edge_list.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_large_star(_small_star(edges)))
    return edges.toDF("node", "component")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _smallest_neighbours(edges), "high")
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = lookup_join(
        edges,
        _smallest_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.min("end").alias("end")
    )
    return nodes.where((col("end") == 0) & (col("edges") > 1)).isEmpty()
