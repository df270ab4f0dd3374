"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with path length, and the edge count never exceeds that of the input.
"""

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

from zonemetrics.operators.lookup import lookup_join
from zonemetrics.operators.passes import repeat_until


def find_component_roots(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the minimum node of its component."""
    edges = repeat_until(
        _canonicalize_edges(raw_edges, src_col, dst_col),
        lambda e: _small_star(_large_star(e)),
        _is_star_forest,
    )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _canonicalize_edges(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    oriented = raw_edges.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return oriented.filter(col("low") != col("high")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select(coalesce("least", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["high"])
    relinked_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(
        joined.withColumn("moved", relinked_node), "least", "moved"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    violates_star = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
