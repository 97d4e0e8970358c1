"""Connected components via alternating small-star/large-star steps, in about log n edge passes."""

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

from stallbook.functions.skew import look_up
from stallbook.llm.storage import Store


def find_connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Return (node, root) for each node in a two-column edge list that can reach a smaller node.

    Neighbours are only aggregated to their minimum, so there is no limit on node degree.
    """
    node, root = col("node"), col("root")
    oriented_df = edges_df.select(
        greatest(*edges_df.columns), least(*edges_df.columns)
    ).toDF("node", "root")
    while True:
        edges_df = store(oriented_df.where(node != root).distinct(), "links")
        if _is_star_forest(edges_df):
            return edges_df
        # Small-star step: connect each node's smaller neighbours to its minimum neighbour.
        small_star_df = look_up(
            edges_df, _find_min_neighbours(edges_df, store), "node", spread_by=["root"]
        ).select(
            when(root == col("lowest"), node).otherwise(root).alias("node"),
            col("lowest").alias("root"),
        )
        small_star_df = store(small_star_df, "moved-links")
        # Large-star step: connect each node's larger neighbours to its minimum neighbour.
        min_neighbours_df = _find_min_neighbours(
            small_star_df, store
        ).withColumnRenamed("node", "root")
        oriented_df = look_up(
            small_star_df, min_neighbours_df, "root", "left", spread_by=["node"]
        ).select(node, coalesce("lowest", root).alias("root"))


def _find_min_neighbours(edges_df: DataFrame, store: Store) -> DataFrame:
    """Return each node's minimum neighbour.

    The result is materialized because Spark cannot split a skewed key in a join that directly
    follows an aggregation.
    """
    return store(
        edges_df.groupBy("node").agg(F.min("root").alias("lowest")), "lowest-neighbours"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees_df.where("has_root = 1 AND n > 1").isEmpty()
