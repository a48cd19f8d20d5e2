"""Connected components using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, isnull, least, when

from marketframe.llm.staging import SaveFn


def connected_components(pairs: DataFrame, save: SaveFn) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, ``root``.

    Each iteration sets every node's parent to its smallest neighbour, then moves both endpoints of
    every edge to their parents (Liu and Tarjan, 2019). Path lengths halve and the edge count never
    grows. A high-degree node costs only a partial aggregation and a two-table join, whose skewed
    partitions Spark splits.
    """
    edges = save(_canonicalize_edges(pairs, *pairs.columns))
    while True:
        endpoints = edges.unionByName(edges.select(col("lower").alias("node")), True)
        nodes = save(
            endpoints.groupBy("node").agg(
                coalesce(F.min("lower"), "node").alias("parent"),
                F.max("lower").alias("highest"),
                bool_or(isnull("lower")).alias("has_children"),
            )
        )
        parents = nodes.select("node", "parent")
        is_intermediate = col("has_children") & col("highest").isNotNull()
        if nodes.filter(is_intermediate | (col("parent") != col("highest"))).isEmpty():
            return parents.toDF("node", "root")
        joined = edges.join(parents, "node").join(
            parents.toDF("lower", "above"), "lower"
        )
        # Keep the child endpoint of a child-to-parent edge; moving it would disconnect the child.
        src = when(col("lower") == col("parent"), col("node")).otherwise(col("parent"))
        edges = save(_canonicalize_edges(joined, src, "above"))


def label_documents(
    members: DataFrame, node_col: str, roots: DataFrame, save: SaveFn
) -> DataFrame:
    """Label each ``document`` with the ``earliest`` document in its connected component."""
    earliest_per_node = members.groupBy(node_col).agg(F.min("document").alias("own"))
    joined = earliest_per_node.join(roots.toDF(node_col, "root"), node_col, "left")
    components = save(joined.withColumn("root", coalesce("root", node_col)))
    earliest = save(components.groupBy("root").agg(F.min("own").alias("earliest")))
    return members.join(
        components.join(earliest, "root").select(node_col, "earliest"), node_col
    )


def _canonicalize_edges(
    pairs: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    edges = pairs.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    )
    return edges.filter(col("node") != col("lower")).distinct()
