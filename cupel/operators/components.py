"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of length n converges in about log n iterations. Minima are aggregated and joined
back rather than computed over an adjacency list, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from cupel.operators.joins import lookup_join
from cupel.storage.scratch import materialize, create_scratch_folder


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the minimum node of its component."""
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    folder = create_scratch_folder(df.sparkSession)
    edges = materialize(edges.distinct(), folder)
    while not _is_star_forest(edges):
        previous_folder = folder
        folder = create_scratch_folder(df.sparkSession)
        edges = materialize(
            _small_star(materialize(_large_star(edges), previous_folder)), folder
        )
        previous_folder.delete()
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _find_min_neighbours(edges), "node")
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "id"))
    role_counts = endpoints.groupBy("id").agg(
        (count_if(col("is_root") == 0) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).isEmpty()
