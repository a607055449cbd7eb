"""Near-duplicate embedding detection using tiled, quantised matrix multiplication.

Unit vectors are quantised to int8, and the norm of each vector's quantisation error is stored. For error norms e
and f, Cauchy-Schwarz bounds the true cosine to within e + f + ef of the quantised one. Only candidate pairs that
pass this bound are verified in double precision, so the result exactly matches a brute-force comparison.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    first,
    forall,
    lit,
    size,
    when,
    xxhash64,
)

from beatbook.llm.linking import DisjointSets, compare_in_tiles, with_components
from beatbook.llm.staging import materialize

MIN_COSINE = 0.98
TILE_ROWS = 4_096

_MAX_QUANTIZED_VALUE = 127
_ROUNDING_TOLERANCE = 1e-9
_ELEMENTS_PER_BLOCK = 2**20
_TILE_LINKS_SCHEMA = (
    "key string, first_id bigint, root_key string, root_id bigint, n_links bigint"
)


class Quantised(NamedTuple):
    """Unit vectors approximated as ``codes * scales``, with the norm of each quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> "Quantised":
        """Quantise each row to int8, scaling by its maximum absolute value."""
        scales = abs(unit_vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def cosine_ceilings(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a matrix of upper bounds on the cosine similarity between the ``left`` and ``right`` rows."""
        # BLAS has no int8 matrix multiplication. Floats are exact as long as every sum fits in the mantissa.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 <= 2**24
            else np.float64
        )
        dot_products = (
            self.codes[left].astype(dtype) @ self.codes[right].astype(dtype).T
        )
        error_bounds = np.outer(1 + self.errors[left], 1 + self.errors[right]) - (
            1 - _ROUNDING_TOLERANCE
        )
        return (
            dot_products * np.outer(self.scales[left], self.scales[right])
            + error_bounds
        )


def _find_similar_pairs(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the unique index pairs from two tiles that meet ``min_cosine``, in batches of bounded size."""
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(vectors, axis=1)
    quantised = Quantised.of(vectors / norms[:, None])
    is_same_tile = np.array_equal(left, right)
    for block in np.array_split(
        left, 1 + len(left) * len(right) // _ELEMENTS_PER_BLOCK
    ):
        rows, columns = np.nonzero(
            quantised.cosine_ceilings(block, right) >= min_cosine
        )
        candidates = np.stack([block[rows], right[columns]])
        if is_same_tile:
            candidates = candidates[:, candidates[0] < candidates[1]]
        for i, j in np.array_split(
            candidates,
            1 + candidates.size * vectors.shape[1] // _ELEMENTS_PER_BLOCK,
            axis=1,
        ):
            is_similar = (
                np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j])
                >= min_cosine
            )
            yield i[is_similar], j[is_similar]


def _link_tiles(
    min_cosine: float, classes: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Return the local component root and linked vector count for each exact-duplicate group linked in these tiles."""
    vectors = (
        classes["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(classes.num_rows, -1)
    )
    n_copies = classes["n_copies"].to_numpy()
    n_links = np.zeros(classes.num_rows, np.int64)
    components = DisjointSets(classes.num_rows)
    for left_idx, right_idx in _find_similar_pairs(
        vectors.astype(np.float64), left, right, min_cosine
    ):
        np.add.at(
            n_links, np.r_[left_idx, right_idx], n_copies[np.r_[right_idx, left_idx]]
        )
        components.unite(left_idx, right_idx)
    linked_idx = np.flatnonzero(n_links)
    return components.links_to_roots(classes, linked_idx).append_column(
        "n_links", pa.array(n_links[linked_idx])
    )


def _exact_duplicate_key() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the row is invalid for comparison."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hashes = [F.hex(xxhash64(lit(salt), "label", "embedding")) for salt in (0, 1)]
    return when(is_valid, concat_ws(":", *hashes))


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of linked rows), ``component_id`` (smallest id in
    its connected component) and ``kept`` (whether that id is the row's own). The cost is quadratic in the number of
    distinct vectors per label, and is distributed over pairs of tiles of about ``tile_rows`` rows.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions aren't compared. Duplicate rows are all returned and link to
    each other; sharing an id alone doesn't create a link. A row with a null id gets its component's id, or null if
    the component has none. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1.")
    keyed_df = vectors.select(
        col("vec_id").cast("bigint"),
        "label",
        "embedding",
        _exact_duplicate_key().alias("key"),
    )
    groups = keyed_df.filter(col("key").isNotNull()).groupBy(
        "key", "label", size("embedding").alias("width")
    )
    groups = materialize(
        groups.agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("n_copies"),
            first("embedding").alias("embedding"),
        )
    )
    tile_links = compare_in_tiles(
        groups,
        ["label", "width"],
        tile_rows,
        partial(_link_tiles, min_cosine),
        _TILE_LINKS_SCHEMA,
    )
    tile_links = materialize(tile_links)

    link_counts = tile_links.groupBy("key").agg(F.sum("n_links").alias("to_others"))
    n_links = (col("n_copies") - 1 + coalesce("to_others", lit(0))).alias("n_links")
    groups = with_components(
        groups.join(link_counts, "key", "left").select("key", "first_id", n_links),
        tile_links,
    )

    component_id = coalesce("component_id", "vec_id")
    # Fall back to the id as the join key for invalid rows, to avoid skew from null keys landing in one partition.
    keyed_df = keyed_df.select("vec_id", coalesce("key", F.hex("vec_id")).alias("key"))
    return keyed_df.join(groups, "key", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
