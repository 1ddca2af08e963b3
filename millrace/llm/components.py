"""Connected components for graphs of any size, using alternating star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a min
aggregation, which is partially aggregated before the shuffle, and a join whose skewed partitions
Spark can split, so there is no limit on node degree.
"""

import numpy as np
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

from millrace.operators.joins import join_skew_adaptive
from millrace.sources.tables import materialize


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``num_nodes - 1`` to the smallest node in its connected component.

    This lets a task emit one edge per node, regardless of how many edges it found.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def with_roots(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root``, the smallest node in the connected component of each row's ``node``.

    ``edges`` has the columns ``node`` and ``other``. Edges are undirected and may be duplicated.
    """
    edges = edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_relink_to_parents(_skip_to_grandparents(edges)), "links")
    joined = join_skew_adaptive(
        df, edges.withColumnRenamed("other", "root"), ["node"], "left"
    )
    return joined.withColumn("root", coalesce("root", "node"))


def with_component_ids(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Apply `with_roots` and add ``component_id``, the smallest non-null id in each component."""
    rooted = materialize(with_roots(df, edges), "components")
    component_ids = rooted.groupBy("root").agg(F.min(id_column).alias("component_id"))
    return join_skew_adaptive(rooted, component_ids, ["root"])


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's smallest target as its parent. Edges point from larger to smaller."""
    return edges.groupBy("node").agg(F.min("other").alias("parent"))


def _skip_to_grandparents(edges: DataFrame) -> DataFrame:
    parents = _find_parents(edges).withColumnRenamed("node", "other")
    joined = join_skew_adaptive(edges, parents, ["other"], "left")
    return joined.select("node", coalesce("parent", "other").alias("other"))


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its parent and reattach its other targets to that parent."""
    joined = join_skew_adaptive(edges, _find_parents(edges), ["node"])
    child = when(col("other") == col("parent"), col("node")).otherwise(col("other"))
    return joined.select(child.alias("node"), col("parent").alias("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("is_source", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_source").alias("is_source"), count("*").alias("n")
    )
    return degrees.filter("is_source = 1 AND n > 1").isEmpty()
