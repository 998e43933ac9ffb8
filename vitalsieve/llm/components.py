"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from vitalsieve.operators.groups import Lookup
from vitalsieve.workspace import pin, checkpoint_with_total


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each ``node`` to its smallest reachable ``root``.

    Roots themselves are omitted. In each iteration a node takes its smallest neighbour as parent,
    reassigns its other edges to that parent, and relinks to its grandparent (pointer jumping). The
    edge count never grows, paths halve in length, and no task collects a node's adjacency list.
    """
    edges = pin(_orient_edges(input_edges, col("node"), col("other"), lit(True)))
    while True:
        min_neighbours = edges.groupBy(col("node").alias("child")).agg(
            F.min("other").alias("parent")
        )
        parents = Lookup(min_neighbours, ["child"])
        with_node_parent = parents.join(edges.withColumn("child", col("node")))
        with_both_parents = parents.join(
            with_node_parent.select(
                "node", col("parent").alias("own_parent"), col("other").alias("child")
            )
        )
        is_reassigned = col("child") != col("own_parent")
        updated_edges = _orient_edges(
            with_both_parents,
            when(is_reassigned, col("own_parent")).otherwise(col("node")),
            coalesce("parent", "child"),
            is_reassigned | col("parent").isNotNull(),
        )
        edges, n_changed = checkpoint_with_total(
            updated_edges, col("changed").cast("long")
        )
        if not n_changed:
            return pin(edges.select("node", col("other").alias("root")).distinct())


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient each edge from the larger to the smaller node and drop self-loops."""
    return df.filter(src != dst).select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("other"),
        changed.alias("changed"),
    )
