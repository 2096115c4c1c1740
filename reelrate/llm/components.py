"""Connected components of an edge table, computed using only joins.

Each iteration connects every node to its smallest neighbour, shortcuts the paths to the roots and moves all
other edges up to the parents (algorithm A of Liu and Tarjan, "Simple Concurrent Labeling Algorithms
for Connected Components"). The edge table never grows, and long chains converge in O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrate.storage.scratch import ScratchSpace

_EDGES_PER_TASK = 250_000


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges given as two id columns, labelling each component by its smallest node.

    Those root nodes have no output row, nor do isolated nodes. Duplicate edges and self-loops are ignored.
    """
    with ScratchSpace(input_edges_df.sparkSession) as scratch:
        oriented_df = input_edges_df.select(
            F.greatest(*input_edges_df.columns).alias("node"),
            F.least(*input_edges_df.columns).alias("component"),
        )
        edges_df = scratch.store(oriented_df.filter("node != component"))
        num_partitions = edges_df.count() // _EDGES_PER_TASK + 1
        while True:
            # Materialize the parents separately to get plain joins, which Spark can split when a root is a skewed key.
            parents_df = scratch.store(
                edges_df.groupBy("node")
                .agg(F.min("component").alias("parent"))
                .coalesce(num_partitions)
            )
            contracted_df = scratch.store(
                _contract_edges(edges_df, parents_df).coalesce(num_partitions)
            )
            scratch.release(edges_df, parents_df)
            edges_df = contracted_df
            if edges_df.filter("moved").isEmpty():
                return scratch.keep(edges_df).drop("moved")


def with_component(
    df: DataFrame,
    node_col: str,
    components_df: DataFrame,
    output_col: str = "component_id",
) -> DataFrame:
    """Add the component id of ``node_col``, defaulting to the node itself when ``components_df`` has no match."""
    joined_df = df.join(components_df.toDF(node_col, output_col), node_col, "left")
    return joined_df.select(
        *df.columns, F.coalesce(output_col, node_col).alias(output_col)
    )


def _contract_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    joined_df = with_component(
        edges_df.join(parents_df, "node"), "component", parents_df, "target"
    )
    source = F.when(F.col("component") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    has_moved = (source != F.col("node")) | (F.col("target") != F.col("component"))
    return (
        joined_df.filter(source != F.col("target"))
        .groupBy(
            F.greatest(source, "target").alias("node"),
            F.least(source, "target").alias("component"),
        )
        .agg(F.bool_or(has_moved).alias("moved"))
    )
