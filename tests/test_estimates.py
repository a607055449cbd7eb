"""Check that sampling- and sketch-based queries stay within their documented error bounds."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from beatbook.analytics.estimates import find_frequent_blocks
from beatbook.catalog import QUERIES
from beatbook.session import create_small_dataframe
from beatbook.sources.tables import read_table
from beatbook.sql_fragments import IS_VALID_PROBABILITY
from tests.helpers import run_duckdb, pairwise_auc

VALID_SCORES_SQL = (
    f"SELECT * FROM model_scores WHERE label IN (0, 1) AND {IS_VALID_PROBABILITY}"
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_binomial(population_counts, sample_counts, fraction):
    for value, count in population_counts.items():
        if count >= 1000:
            assert abs(sample_counts[value] - fraction * count) <= 5 * math.sqrt(
                fraction * (1 - fraction) * count
            ), value


def test_sample_is_deterministic_unbiased_subset(spark, medium_dir):
    incidents = read_table(spark, medium_dir, "incidents").collect()
    sample = QUERIES["sample_five_percent"](spark, medium_dir).collect()
    assert sample == QUERIES["sample_five_percent"](spark, medium_dir).collect()
    assert not Counter(sample) - Counter(incidents)
    _assert_binomial({"all": len(incidents)}, {"all": len(sample)}, 0.05)
    for column in ("primary_type", "district", "incident_year"):
        _assert_binomial(
            Counter(row[column] for row in incidents),
            Counter(row[column] for row in sample),
            0.05,
        )


def test_train_test_split_assigns_every_row_once(spark, medium_dir):
    split_df = QUERIES["train_test_split"](spark, medium_dir)
    incidents = (
        read_table(spark, medium_dir, "incidents")
        .select(split_df.columns[:-1])
        .collect()
    )
    train, test = (
        split_df.where(col("split_name") == name).drop("split_name").collect()
        for name in ("train", "test")
    )
    assert Counter(train + test) == Counter(incidents)
    for column in ("primary_type", "arrest", "incident_year"):
        _assert_binomial(
            Counter(row[column] for row in incidents),
            Counter(row[column] for row in test),
            0.2,
        )


def test_sampled_arrest_rates_are_within_tolerance(spark, data_dir):
    estimates = {
        row.primary_type: row
        for row in QUERIES["sampled_arrest_rates"](spark, data_dir).collect()
    }
    frequent_types_sql = "SELECT primary_type, count(*) n, avg(arrest::INT) rate FROM incidents GROUP BY 1 HAVING n >= 1000"
    for exact in run_duckdb(data_dir, frequent_types_sql).to_pylist():
        estimate = estimates[exact["primary_type"]]
        assert abs(estimate.est_reports - exact["n"]) <= 22 * math.sqrt(exact["n"])
        assert abs(estimate.est_rate - exact["rate"]) <= 2.5 / math.sqrt(
            estimate.sample_flags
        )
    for row in estimates.values():
        assert row.est_reports == 20 * row.sample_rows
        assert (
            0 <= row.rate_low <= row.est_rate <= row.rate_high <= 1
            if row.sample_flags
            else row[-3:] == (None,) * 3
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = QUERIES["approx_distinct_cases"](spark, data_dir).collect()
    exact = run_duckdb(
        data_dir,
        """SELECT grouping(district) = 1, district, count(*), count(DISTINCT case_number), count(DISTINCT block)
           FROM incidents GROUP BY ROLLUP (district) HAVING count(*) > 0""",
    )
    exact_by_group = {
        tuple(row.values())[:2]: tuple(row.values())[2:] for row in exact.to_pylist()
    }
    assert Counter(row[:2] for row in rows) == Counter(exact_by_group.keys())
    for row in rows:
        assert row.reports == exact_by_group[row[:2]][0]
        assert row[2:] == pytest.approx(exact_by_group[row[:2]], rel=0.05)


def _assert_heavy_hitters(estimates, exact_counts):
    n_total = sum(exact_counts.values())
    assert {
        block for block, count in exact_counts.items() if count >= 0.002 * n_total
    } <= {row.block for row in estimates}
    for row in estimates:
        assert row.n_total == n_total
        assert (
            exact_counts[row.block]
            >= 0.001 * n_total
            >= abs(row.est_reports - exact_counts[row.block])
        )


def test_finds_all_heavy_hitter_blocks(spark, data_dir):
    blocks = run_duckdb(
        data_dir, "SELECT block FROM incidents WHERE block IS NOT NULL"
    )["block"].to_pylist()
    _assert_heavy_hitters(
        QUERIES["approx_heavy_blocks"](spark, data_dir).collect(), Counter(blocks)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    blocks = [f"rare {i}" for i in range(150_000)]
    blocks += [
        f"busy {frequency}"
        for frequency in range(100, 700, 10)
        for _ in range(frequency)
    ]
    random.Random(4).shuffle(blocks)
    incidents_df = create_small_dataframe(
        spark, [(block,) for block in blocks], "block string"
    )
    _assert_heavy_hitters(find_frequent_blocks(incidents_df).collect(), Counter(blocks))


def test_approximate_auc_is_within_tolerance(spark, data_dir):
    runs = run_duckdb(data_dir, VALID_SCORES_SQL).to_pandas().groupby("run_id")
    estimates = QUERIES["auc_approximate"](spark, data_dir).collect()
    assert sorted(row.run_id for row in estimates) == sorted(runs.groups)
    for row in estimates:
        run = runs.get_group(row.run_id)
        assert (row.n_positive, row.n_negative) == (
            run["label"].sum(),
            (1 - run["label"]).sum(),
        )
        has_both_classes = row.n_positive and row.n_negative
        assert row.auc == (
            pytest.approx(pairwise_auc(run["label"], run["score"]), abs=0.002)
            if has_both_classes
            else None
        )


def test_score_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    scores = (
        run_duckdb(data_dir, VALID_SCORES_SQL)
        .to_pandas()
        .groupby(["run_id", "label"])["score"]
    )
    rows = QUERIES["approx_score_quantiles"](spark, data_dir).collect()
    expected_keys = [
        (*key, pct) for key in sorted(scores.groups) for pct in (5, 25, 50, 75, 95)
    ]
    assert sorted(row[:3] for row in rows) == expected_keys
    for row in rows:
        group = scores.get_group((row.run_id, row.label)).to_numpy()
        assert row.n_rows == len(group) and row.score in group
        assert (
            np.mean(group < row.score) - 0.005
            <= row.pct / 100
            <= np.mean(group <= row.score) + 0.005
        )
