"""Shared near-duplicate search utilities: tiled pairwise comparison and distributed connected components.

Identical items form an equivalence class identified by ``key``, and only classes are compared. Tiles are bounded
in size, and no task has to hold an entire component. Each task returns a spanning forest of the edges it finds,
so its output is linear in its input regardless of graph density.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from beatbook.llm.expressions import record
from beatbook.operators.components import find_connected_components
from beatbook.workspace import broadcast_if_small, staged


class DisjointSets:
    """Vectorized union-find over the row indices of a table."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of rows. The root of a set is its smallest row index."""
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def followers(self) -> np.ndarray:
        """Return the indices of all non-root rows."""
        return np.flatnonzero(self.roots != np.arange(len(self.roots)))

    def links_to_roots(self, classes: pa.Table, row_indices: np.ndarray) -> pa.Table:
        """Return an edge from each given row (``key``, ``first_id``) to its root (``root_key``, ``root_id``)."""
        nodes = classes.select(["key", "first_id"])
        columns = (
            nodes.take(row_indices).columns
            + nodes.take(self.roots[row_indices]).columns
        )
        return pa.table(columns, names=["key", "first_id", "root_key", "root_id"])


def class_node(first_id: Column, key: Column) -> Column:
    """Build the graph node struct for an equivalence class. Nodes sort by their smallest id, nulls last."""
    return record(unnamed=first_id.isNull(), first_id=first_id, key=key)


def sort_in_node_order(classes: pa.Table) -> pa.Table:
    """Sort in :func:`class_node` order, so all tasks pick the same roots and merging takes few iterations."""
    return classes.sort_by([("first_id", "ascending"), ("key", "ascending")])


def compare_in_tiles(
    classes: DataFrame,
    group_cols: Sequence[str],
    rows_per_tile: int,
    compare_fn: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare all classes within each group, covering each pair in exactly one call to ``compare_fn``.

    Groups larger than ``rows_per_tile`` are hash-partitioned into tiles of about that size, and each pair of
    tiles is compared independently. ``compare_fn`` receives the rows in node order and the row indices of each
    tile. The two index arrays are equal when a tile is compared with itself.
    """

    def compare_tile_pair(rows: pa.Table) -> pa.Table:
        rows = sort_in_node_order(rows)
        left, right = (
            np.flatnonzero(pc.equal(rows["tile"], rows[side]))
            for side in ("low_tile", "high_tile")
        )
        return compare_fn(rows, left, right)

    tile_counts = classes.groupBy(*group_cols).agg(
        ceil(count("*") / rows_per_tile).cast("int").alias("n_tiles")
    )
    tiled = classes.join(
        broadcast_if_small(tile_counts.filter(col("n_tiles") > 1)),
        list(group_cols),
        "left",
    )
    n_tiles = coalesce("n_tiles", lit(1))
    tiled = tiled.withColumn("tile", pmod(F.hash("key"), n_tiles))
    tiled = tiled.withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
    tiled = tiled.withColumns(
        {"low_tile": least("tile", "partner"), "high_tile": greatest("tile", "partner")}
    )
    return (
        tiled.drop("n_tiles", "partner")
        .groupBy(*group_cols, "low_tile", "high_tile")
        .applyInArrow(compare_tile_pair, schema)
    )


def with_components(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, and ``is_root``, which flags its root class.

    Classes have a ``key`` and a ``first_id``; each edge connects these to a ``root_key`` and a ``root_id``. The
    result is materialized so adaptive query execution can split a skewed class when it is joined to its members.
    """
    endpoints = class_node(col("first_id"), col("key")), class_node(
        col("root_id"), col("root_key")
    )
    roots = find_connected_components(
        edges.select(*endpoints).toDF("one", "other")
    ).select("node.key", "root")
    component_cols = {
        "component_id": coalesce("root.first_id", "first_id"),
        "is_root": col("root").isNull(),
    }
    return staged(
        classes.join(roots, "key", "left").withColumns(component_cols).drop("root")
    )
