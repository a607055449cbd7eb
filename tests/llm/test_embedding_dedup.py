"""Test quantised, tiled embedding deduplication against all-pairs cosine similarity in double precision."""

import math

import numpy as np
import pytest

from beatbook.llm import queries
from beatbook.llm.embedding_dedup import Quantised, find_near_duplicate_vectors
from tests.llm.corpus import to_sorted_tuples, brute_force_component_ids, stored, table


def _reference_groups(rows):
    def normalize(vector):
        vector = np.array(
            [math.nan if value is None else value for value in vector or []], np.float32
        ).astype(float)
        return (
            vector / np.linalg.norm(vector)
            if np.isfinite(vector).all() and vector.any()
            else None
        )

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    labels = [row[2] for row in rows]

    def is_near_duplicate(i, j):
        comparable = (
            labels[i] is not None
            and labels[i] == labels[j]
            and unit_vectors[i] is not None
            and unit_vectors[j] is not None
        )
        return bool(
            comparable
            and len(unit_vectors[i]) == len(unit_vectors[j])
            and unit_vectors[i] @ unit_vectors[j] >= 0.98
        )

    for i, component_id in enumerate(brute_force_component_ids(ids, is_near_duplicate)):
        yield ids[i], sum(
            is_near_duplicate(i, j) for j in range(len(rows)) if j != i
        ), component_id, component_id == ids[i]


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_quantisation_error_bound_holds_and_is_tight_enough_to_prune(width):
    vectors = np.random.default_rng(width).standard_t(5, (200, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    indices = np.arange(200)
    quantised = Quantised.of(unit_vectors)
    slack = quantised.cosine_ceilings(indices, indices) - unit_vectors @ unit_vectors.T
    assert quantised.codes.dtype == np.int8 and slack.min() >= 0 and slack.mean() < 0.05


def test_tiled_dedup_matches_brute_force_on_chains_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=16) + rng.normal(0, 0.19, (120, 16))
    threshold_angle = math.acos(0.98)
    angles = np.cumsum(
        [threshold_angle + (1e-5 if i == 9 else -1e-5) for i in range(20)]
    )
    ids = iter(rng.permutation(1000).tolist())
    rows = [
        (next(ids), vector.tolist(), 1)
        for vector in [*cluster, *cluster[:5], *cluster[:2], 1e30 * cluster[0]]
    ]
    rows += [(next(ids), [math.cos(angle), math.sin(angle)], 1) for angle in angles]
    for vector in (
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ):
        rows += [(next(ids), vector, 2), (next(ids), vector, 2)]
    rows += [(next(ids), [1.0, 0.0], label) for label in (None, None, 2, 3)]
    rows += [(-7, [0.0, 1.0], 3)] * 2 + [
        (-7, [-1.0, 0.0], 3),
        (None, [1.0, 0.01], 3),
        (None, [1.0, 1.0], 3),
    ]
    actual_df = find_near_duplicate_vectors(
        table(spark, "embeddings", rows), tile_rows=30
    )
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        _reference_groups(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, "embeddings", [])).collect() == []


def test_embedding_groups_query_matches_brute_force(spark, small_dir):
    rows = [tuple(row.values()) for row in stored(small_dir, "embeddings")]
    assert to_sorted_tuples(
        queries.embedding_groups(spark, small_dir).collect()
    ) == to_sorted_tuples(_reference_groups(rows))
