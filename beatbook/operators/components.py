"""Connected components for graphs and grid cells."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    posexplode,
    sequence,
    struct,
    when,
)

from beatbook.workspace import checkpoint_dataframe

TILE_SIDE = 256


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only incoming edges or a single edge to its root."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    # Checkpointing this join side lets adaptive query execution split the skewed partition of a high-degree root.
    return checkpoint_dataframe(
        edges.groupBy("high").agg(F.min("low").alias("smallest"))
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row of their own. Large-star and small-star steps alternate (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), so long chains shrink geometrically.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = checkpoint_dataframe(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        parents = _find_min_neighbours(edges).withColumnRenamed("high", "low")
        large_star = edges.join(parents, "low", "left").select(
            "high", coalesce("smallest", "low").alias("low")
        )
        new_high = when(col("low") == col("smallest"), col("high")).otherwise(
            col("low")
        )
        edges = large_star.join(_find_min_neighbours(large_star), "high")
        edges = checkpoint_dataframe(
            edges.select(
                new_high.alias("high"), col("smallest").alias("low")
            ).distinct()
        )
    return edges.toDF("node", "root")


def _find_tile_components(cells: DataFrame, tile_side: int) -> DataFrame:
    """Label each cell with the smallest cell connected to it within a tile. Tiles overlap by one row and column."""

    def flood_fill(tile: pa.Table) -> pa.Table:
        coords = list(zip(tile["cell_x"].to_pylist(), tile["cell_y"].to_pylist()))
        unvisited, roots = set(coords), {}
        for root in sorted(coords):
            stack = [root]
            while stack:
                x, y = coord = stack.pop()
                if coord in unvisited:
                    unvisited.remove(coord)
                    roots[coord] = root
                    stack += [
                        (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
                    ]
        xs, ys = (pa.array(axis, pa.int32()) for axis in zip(*map(roots.get, coords)))
        return tile.append_column("piece_x", xs).append_column("piece_y", ys)

    for axis in "xy":
        offset = col(f"cell_{axis}").cast("bigint") + tile_side // 2
        tiles = sequence(floor((offset - 1) / tile_side), floor(offset / tile_side))
        cells = cells.withColumn(f"tile_{axis}", explode(tiles))
    schema = f"{cells.schema.toNullable().toDDL()}, piece_x int, piece_y int"
    return cells.groupBy("tile_x", "tile_y").applyInArrow(flood_fill, schema)


def find_grid_components(
    cells: DataFrame, weight_col: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Group distinct cells (``cell_x``, ``cell_y``) that share a side or corner into 8-connected areas.

    Each cell gets its area's smallest cell as ``area_x`` and ``area_y``, the cell count as ``area_cells``, and
    the sum of ``weight_col`` as ``area_weight``. Tiles of bounded size are labelled independently, so only local
    components that meet at tile boundaries go through the iterative algorithm.
    """
    tiled_cells = _find_tile_components(
        cells.select("cell_x", "cell_y", weight_col), tile_side
    )
    # A cell belongs to at most four tiles.
    local_roots = collect_set(struct("piece_x", "piece_y")).alias("pieces")
    cells = checkpoint_dataframe(
        tiled_cells.groupBy("cell_x", "cell_y", weight_col).agg(local_roots)
    )
    cells = cells.withColumn("node", array_min("pieces"))
    roots = find_connected_components(cells.select("node", explode("pieces")))

    sizes = cells.groupBy("node").agg(
        count("*").alias("n_cells"), F.sum(weight_col).alias("piece_weight")
    )
    sizes = sizes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    areas = sizes.groupBy("root").agg(
        F.sum("n_cells").alias("area_cells"), F.sum("piece_weight").alias("area_weight")
    )
    node_areas = sizes.select("node", "root").join(checkpoint_dataframe(areas), "root")
    root_cols = col("root.piece_x").alias("area_x"), col("root.piece_y").alias("area_y")
    return cells.join(node_areas, "node").select(
        "cell_x", "cell_y", weight_col, *root_cols, "area_cells", "area_weight"
    )
