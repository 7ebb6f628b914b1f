"""Connected-component labelling of grid cells."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from presstrace.functions.instants import floor_div
from presstrace.functions.kernels import label_connected_cells
from presstrace.operators.joins import attach
from presstrace.workspace import checkpoint

_CELL = ("cell_x", "cell_y")


def label_regions(
    cells: DataFrame, keys: Sequence[str], tile_size: int = 256
) -> DataFrame:
    """Add ``region_x`` and ``region_y``, the coordinates of the minimum cell in each cell's 8-connected component.

    Each square tile is labelled in one task, with a one-cell overlap. Border cells therefore get labels from
    several tiles, and only the much smaller graph of these labels has to be merged.
    """

    def tile_index(coordinate: Column) -> Column:
        # Workspaces lie around the origin, so centre a tile there to avoid splitting them across four tiles.
        return floor_div(coordinate + tile_size // 2, tile_size)

    def label_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf[["region_x", "region_y"]] = label_connected_cells(
            list(zip(pdf.cell_x, pdf.cell_y))
        )
        return pdf

    tiled = cells
    for name in _CELL:
        tiled = tiled.withColumn(
            f"tile_{name}",
            F.explode(
                F.sequence(tile_index(F.col(name) - 1), tile_index(F.col(name) + 1))
            ),
        )
    schema = StructType(
        [
            *tiled.schema,
            StructField("region_x", LongType()),
            StructField("region_y", LongType()),
        ]
    )
    labelled = checkpoint(
        tiled.groupBy(*keys, "tile_cell_x", "tile_cell_y")
        .applyInPandas(label_tile, schema)
        .withColumn("node", F.struct(*keys, "region_x", "region_y"))
    )
    in_tile_x, in_tile_y = (
        F.col(f"tile_{name}") == tile_index(F.col(name)) for name in _CELL
    )
    owned_cells = labelled.where(in_tile_x & in_tile_y)
    edges = (
        labelled.groupBy(*keys, *_CELL)
        .agg(F.min("node").alias("low"), F.collect_set("node").alias("labels"))
        .select("low", F.explode("labels").alias("high"))
    )
    return _merge_connected_components(owned_cells, edges).select(
        *cells.columns, "node.region_x", "node.region_y"
    )


def _merge_connected_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each row's ``node`` with the minimum node in its component, given edges from ``low`` to ``high``.

    Each node with a smaller neighbour takes its minimum neighbour as parent, and the resulting trees are contracted.
    This halves the number of connected nodes at least every two iterations, regardless of path length.
    """
    root_mapping = None
    while not (
        edges := checkpoint(edges.where(F.col("low") < F.col("high")).distinct())
    ).isEmpty():
        roots = _compress_paths(
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        )
        root_mapping = (
            roots
            if root_mapping is None
            else checkpoint(
                _remap_column(root_mapping, "root", roots).unionByName(roots)
            )
        )
        remapped_edges = _remap_column(
            _remap_column(edges, "low", roots), "high", roots
        )
        edges = remapped_edges.select(
            F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")
        )
    return df if root_mapping is None else _remap_column(df, "node", root_mapping)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Map each ``node`` of a forest to its ``root`` by pointer jumping, halving the depth on each iteration."""
    while True:
        updated = checkpoint(
            _remap_column(parents.withColumn("old", F.col("root")), "root", parents)
        )
        parents = updated.select("node", "root")
        if updated.where(F.col("old") != F.col("root")).isEmpty():
            return parents


def _remap_column(df: DataFrame, col_name: str, root_mapping: DataFrame) -> DataFrame:
    lookup = root_mapping.select(
        F.col("node").alias(col_name), F.col("root").alias("_target")
    )
    joined = attach(df, lookup, [col_name], "left", spread=df.columns)
    return joined.withColumn(col_name, F.coalesce("_target", col_name)).drop("_target")
