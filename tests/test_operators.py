"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, desc, lit, rand

from beatbook.operators import roc, sampling
from beatbook.operators.components import (
    find_connected_components,
    find_grid_components,
)
from beatbook.operators.margins import aggregate_by_dimension
from beatbook.operators.ranking import get_latest_records, top_k
from beatbook.operators.roc import binned_auc, exact_auc
from beatbook.operators.timeline import asof_join_forward, with_event_history
from beatbook.session import create_small_dataframe
from tests.helpers import collect_sorted, pairwise_auc

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
SCORES_SCHEMA = "run int, label int, score double"


def test_top_k_breaks_ties_at_cutoff_by_key(spark):
    tied_rows = [(group, key, 5) for group in (1, 2) for key in ("c", None, "a")]
    df = create_small_dataframe(spark, tied_rows, "g int, k string, n int")
    order = [desc("n"), "k"]
    assert collect_sorted(
        top_k(df, order, 2, by=["g"]).select("g", "rank_no", "k")
    ) == [
        (1, 1, None),
        (1, 2, "a"),
        (2, 1, None),
        (2, 2, "a"),
    ]
    assert collect_sorted(top_k(df, order, 3).select("rank_no", "k")) == [
        (1, None),
        (2, None),
        (3, "a"),
    ]


def test_get_latest_records_returns_entire_latest_row(spark):
    rows = [
        (1, 5, None, "stored"),
        (1, 5, 1, None),
        (1, 4, 9, "old"),
        (None, 1, 1, "keyless"),
    ]
    versions = create_small_dataframe(
        spark, rows, "id int, time int, sequence int, text string"
    )
    assert collect_sorted(
        get_latest_records(versions, ["id"], ["time", "sequence"])
    ) == [(None, 1, 1, "keyless"), (1, 5, 1, None)]


def test_aggregate_by_dimension_distinguishes_null_from_grand_total(spark):
    df = create_small_dataframe(spark, [(None, True), (3, True)], "a int, b boolean")
    counts = aggregate_by_dimension(
        df, {"first": "a", "second": "b"}, [F.count("*").alias("n")], with_total=True
    )
    assert collect_sorted(counts.select("dimension", "value", "n")) == [
        (None, None, 2),
        ("first", None, 1),
        ("first", "3", 1),
        ("second", "true", 2),
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1),
            st.floats(allow_nan=False, allow_infinity=False),
            st.integers(1, 4),
        )
    )
)
def test_exact_auc_matches_pairwise_auc_for_finite_doubles(spark, rows):
    rows = [(0, 0.0, 1), (1, -0.0, 2), (0, 5e-324, 1), *rows]
    labels, scores = zip(
        *[(label, score) for label, score, weight in rows for _ in range(weight)]
    )
    weighted_df = create_small_dataframe(
        spark, rows, "label int, score double, weight bigint"
    )
    assert exact_auc(weighted_df, [], "weight").first().auc == pairwise_auc(
        labels, scores
    )


def _clustered_scores():
    rng = random.Random(3)
    spreads = {0: 1.0, 1: 1e-4, 2: 1e-9, 3: 1e-14}
    samples = [(run, rng.random()) for run in spreads for _ in range(1500)]
    return [
        (run, int(rng.random() < prob), 0.3 + (prob - 0.3) * spreads[run])
        for run, prob in samples
    ]


def test_auc_of_tightly_clustered_scores(spark):
    rows = _clustered_scores()
    expected = {
        run: pairwise_auc(*zip(*[row[1:] for row in rows if row[0] == run]))
        for run in range(4)
    }
    scores = create_small_dataframe(spark, rows, SCORES_SCHEMA)
    assert {
        row.run: row.auc for row in exact_auc(scores, ["run"]).collect()
    } == expected
    estimates = {
        row.run: row.auc for row in binned_auc(scores, ["run"], 0.002).collect()
    }
    assert estimates == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize("scores_per_slice", [0, 1500, 10**9])
def test_exact_auc_is_independent_of_bucket_width(spark, scores_per_slice):
    rows = _clustered_scores()
    scores = create_small_dataframe(spark, rows * 3, SCORES_SCHEMA)
    expected = pairwise_auc(*zip(*[row[1:] for row in rows]))
    assert (
        exact_auc(scores, [], scores_per_slice=scores_per_slice).first().auc == expected
    )


@pytest.mark.parametrize("spread", [0.5, 1e-4, 1e-7])
def test_bucket_width_adapts_to_score_density(spark, spread):
    scores = spark.range(1_000_000).select((0.5 + rand(1) * spread).alias("score"))
    bucket_start = roc._slice_start(
        col("score"), roc._choose_slice_width(scores, [], 50_000)
    )
    bucket_sizes = scores.select(bucket_start.alias("slice")).groupBy("slice").count()
    assert 50_000 / 256 < bucket_sizes.agg(F.max("count")).first()[0] < 2 * 50_000


def test_exact_auc_matches_unbinned_spark_evaluator(spark):
    scores = create_small_dataframe(
        spark, _clustered_scores(), SCORES_SCHEMA
    ).withColumn("score", bround("score", 2))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert exact_auc(scores, []).first().auc == pytest.approx(
        evaluator.evaluate(scores), abs=1e-12
    )


def test_exact_auc_does_not_overflow_on_trillions_of_rows(spark):
    rows = [(1, 0.9, 3 * 10**12), (1, 0.2, 10**12), (0, 0.2, 10**13)]
    scores = create_small_dataframe(
        spark, rows, "label int, score double, weight bigint"
    )
    assert exact_auc(scores, [], "weight").first().auc == pytest.approx(
        0.875, rel=1e-15
    )


def _events(seed, count, unit):
    rng = random.Random(seed)
    start = datetime(1969, 12, 31, 23)
    return [
        (
            event_id,
            rng.choice("aaab"),
            start + unit * rng.choice([0, rng.randrange(60), rng.randrange(3000)]),
            kind,
        )
        for event_id, kind in enumerate(rng.choices(["x", "y", None], k=count))
    ]


@pytest.mark.parametrize(
    "max_window_events",
    [0, 250, 500],
    ids=["all keys busy", "one key busy", "no key busy"],
)
def test_event_history_handles_bucket_boundaries_gaps_and_timestamp_skew(
    spark, max_window_events
):
    events = _events(1, 500, timedelta(seconds=1))
    lookback_seconds = 10
    expected = []
    for event_id, key, time, kind in events:
        prior = [
            ((time - other[2]).seconds, other[3])
            for other in events
            if other[1] == key and other[2] < time
        ]
        recent_kinds = [
            other_kind for age, other_kind in prior if age <= lookback_seconds
        ]
        seconds_since = min((age for age, _ in prior), default=None)
        expected.append(
            (
                event_id,
                len(recent_kinds),
                recent_kinds.count(kind) if kind else 0,
                seconds_since,
            )
        )
    df = create_small_dataframe(
        spark, events, "number int, key string, time timestamp_ntz, kind string"
    )
    history = with_event_history(
        df, "key", "time", "kind", lookback_seconds, max_window_events
    )
    assert (
        collect_sorted(
            history.select("number", "n_prior", "n_prior_same_kind", "seconds_since")
        )
        == expected
    )


@pytest.mark.parametrize("seconds", [1, 61])
@pytest.mark.parametrize("max_window_events", [0, 100, 10_000])
def test_asof_join_forward_handles_bucket_boundaries_and_ties(
    spark, seconds, max_window_events
):
    unit = timedelta(seconds=seconds, microseconds=7)
    events = _events(2, 300, unit)
    targets = _events(3, 60, unit)
    expected = [
        (
            event_id,
            min(
                (
                    (row[2], row[0])
                    for row in targets
                    if row[1] == key and row[2] >= time
                ),
                default=None,
            ),
        )
        for event_id, key, time, _ in events
    ]
    schema = "number int, key string, time timestamp_ntz, kind string"
    join_inputs = create_small_dataframe(spark, events, schema), create_small_dataframe(
        spark, targets, schema
    )
    joined_df = asof_join_forward(
        *join_inputs, "key", "time", "number", max_window_events
    )
    assert collect_sorted(joined_df.select("number", "upcoming")) == expected


def _reference_components(nodes, get_neighbours):
    roots = {}
    for root in sorted(nodes):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node in nodes and node not in roots:
                roots[node] = root
                frontier += get_neighbours(node)
    return roots


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(400), 400)
    edges = list(zip(chain, chain[1:])) + [(1500, node) for node in range(1400, 1600)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    nodes = {node for edge in edges for node in edge}
    roots = _reference_components(
        nodes, lambda node: [a + b - node for a, b in edges if node in (a, b)]
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted(
            find_connected_components(
                create_small_dataframe(spark, edges, "a int, b int")
            )
        )
        == expected
    )


@pytest.mark.parametrize("tile_side", [3, 8, 256])
def test_grid_components_are_independent_of_tile_size(spark, tile_side):
    rng = random.Random(7)
    cells = {
        (x, y): rng.randint(1, 9)
        for x in range(-15, 15)
        for y in range(-15, 15)
        if rng.random() < 0.35
    }
    cells |= {(100 + step, -100 - step): 1 for step in range(60)} | {
        (2**31 - 1, -(2**31)): 2
    }
    roots = _reference_components(
        cells,
        lambda cell: [
            (cell[0] + dx, cell[1] + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
        ],
    )
    sizes = Counter(roots.values())
    weights = {
        root: sum(cells[cell] for cell in cells if roots[cell] == root)
        for root in sizes
    }
    expected = sorted(
        (*cell, cells[cell], *root, sizes[root], weights[root])
        for cell, root in roots.items()
    )
    df = create_small_dataframe(
        spark,
        [(*cell, weight) for cell, weight in cells.items()],
        "cell_x int, cell_y int, w bigint",
    )
    assert collect_sorted(find_grid_components(df, "w", tile_side)) == expected


def test_random_split_is_exhaustive_reproducible_and_assigns_duplicates_independently(
    spark,
):
    duplicates = spark.range(30_000).select(lit("same").alias("text"))
    counts = dict(
        sampling.random_split(duplicates, {"a": 0.5, "b": 0.3, "c": 0.2})
        .groupBy("split_name")
        .count()
        .collect()
    )
    assert sum(counts.values()) == 30_000
    assert counts == pytest.approx({"a": 15_000, "b": 9_000, "c": 6_000}, abs=400)
    assert (
        sampling.random_split(spark.range(99)).collect()
        == sampling.random_split(spark.range(99)).collect()
    )


@pytest.mark.parametrize("shares", [{}, {"a": 0.5, "b": 0.6}, {"a": 1.5, "b": -0.5}])
def test_random_split_rejects_invalid_fractions(spark, shares):
    with pytest.raises(ValueError, match="sum to 1"):
        sampling.random_split(spark.range(1), shares)


def test_hash_sample_and_split_are_independent_of_partitioning_and_other_rows(spark):
    def sample_and_split(df):
        return collect_sorted(
            sampling.hash_split(sampling.hash_sample(df, "id"), "id").where("id < 4000")
        )

    sample = sample_and_split(spark.range(4000))
    assert sample == sample_and_split(spark.range(9000).repartition(7))
    assert len(sample) == pytest.approx(200, abs=60)


@pytest.mark.parametrize("n_circles", [1, 7])
def test_with_permuted_columns_produces_global_permutation(spark, n_circles):
    pairs = sampling.with_permuted_columns(spark.range(5000), ["id"], n_circles).select(
        "id", col("shuffled.id").alias("to")
    )
    pairs = pairs.toPandas()
    assert sorted(pairs["id"]) == sorted(pairs["to"]) == list(range(5000))
    assert abs(pairs["id"].corr(pairs["to"])) < 0.07
