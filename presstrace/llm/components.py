"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.llm.frames import LOAD, materialize, salted_join
from presstrace.sinks import parquet
from presstrace.workspace import new_scratch_path


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest reachable node. Component roots are omitted.

    ``input_edges`` has two non-null columns of the same orderable type. Edge direction, duplicates and self-loops are
    ignored. Each step uses a per-node minimum with map-side aggregation and a salted join, so nodes can have any
    degree. The number of steps is logarithmic in the length of the longest path.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("component"),
    )
    while True:
        # Write to Parquet because a checkpoint retains Spark's size estimate, which every join would square.
        distinct_edges = edges.filter(F.col("node") != F.col("component")).distinct()
        edges = parquet.write_and_read_back(
            distinct_edges, new_scratch_path(input_edges.sparkSession, "links")
        )
        node_stats = _min_neighbour_per_node(
            edges.withColumn("node", F.explode(F.array("node", "component")))
        )
        if _is_star_forest(node_stats):
            return edges
        edges = _small_star(_large_star(edges, node_stats))


def _min_neighbour_per_node(edges: DataFrame) -> DataFrame:
    """Return the smallest endpoint (``least``) and the edge count for each ``node``."""
    return materialize(
        edges.groupBy("node").agg(
            F.min("component").alias("least"), F.count("*").alias(LOAD)
        )
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each ``centre`` node to the smallest node in its neighbourhood."""
    centres = node_stats.withColumnRenamed("node", "centre")
    joined = salted_join(edges.toDF("node", "centre"), centres, "centre", spread="node")
    return joined.withColumnRenamed("least", "component")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _min_neighbour_per_node(edges), "node", spread="centre")
    source_node = F.when(F.col("component") == F.col("least"), F.col("node")).otherwise(
        F.col("component")
    )
    return joined.select(source_node.alias("node"), F.col("least").alias("component"))


def _is_star_forest(node_stats: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        node_stats.filter((F.col("least") != F.col("node")) & (F.col(LOAD) > 1)).count()
        == 0
    )
