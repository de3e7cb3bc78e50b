"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Minima are computed with partial aggregation and joined back, so no task has to collect all of a node's neighbours.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, when

from spectraloom.operators.keyed import skew_safe_join


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, parent, true, parent, node, false) AS (center, neighbour, is_upward)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("center")
        .agg(count("*").alias("degree"), F.max("is_upward").alias("is_child"))
    )
    return nodes.filter(col("is_child") & (col("degree") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    min_neighbours = symmetric_edges.groupBy("center").agg(
        F.min(least("center", "neighbour")).alias("parent")
    )
    larger_neighbours = symmetric_edges.filter(col("neighbour") > col("center"))
    return skew_safe_join(larger_neighbours, min_neighbours, ["center"]).select(
        col("neighbour").alias("node"), "parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = skew_safe_join(edges, min_parents, ["node"])
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def connected_components(
    edges: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``node, root`` rows, with one root per component, from an edge list of two integer columns.

    Root nodes are omitted. ``store`` checkpoints each iteration, so executor loss recomputes at most one iteration.
    """
    edges = store(edges.toDF("node", "parent").filter(col("node") != col("parent")))
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")


def with_root(df: DataFrame, components: DataFrame, column: str = "node") -> DataFrame:
    """Set ``root`` to the component root of the node in ``column``. An isolated node is its own root."""
    joined = skew_safe_join(df, components.toDF(column, "found_root"), [column], "left")
    return joined.withColumn("root", coalesce("found_root", column)).drop("found_root")
