"""Tests for named queries on small synthetic inputs with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from beatbook.catalog import QUERIES
from tests.helpers import collect_sorted, make_incident, make_message, write_tables


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        actual = collect_sorted(
            QUERIES[query_name](spark, write_tables(tmp_path / query_name, **tables))
        )
        assert actual == [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in expected
        ]

    return assert_query_result


def _make_incidents(n_incidents, n_arrests, **overrides):
    return [
        make_incident(arrest=i < n_arrests, **overrides) for i in range(n_incidents)
    ]


def _make_runs(*train_seconds):
    model_names = ("logistic", "forest", "boosted")
    return [
        {
            "run_id": i,
            "sweep_id": 1,
            "model_name": model_names[i - 1],
            "train_order": i,
            "train_seconds": seconds,
        }
        for i, seconds in enumerate(train_seconds, start=1)
    ]


def _make_scores(run_id, *scores):
    """Build score rows for incidents 1 and 2 (no arrest) and incidents 3 and 4 (arrest)."""
    return [
        {
            "run_id": run_id,
            "incident_id": i,
            "label": int(i > 2),
            "score": score,
            "prediction": int(score > 0.5),
        }
        for i, score in enumerate(scores, start=1)
    ]


# Run 1 ranks three of the four positive-negative pairs correctly and misclassifies incidents 2 and 3.
# Runs 2 and 3 rank all four correctly, but run 3 never predicts an arrest.
SWEEP_TABLES = {
    "model_runs": _make_runs(1.0, 4.0, 8.0),
    "model_scores": _make_scores(1, 0.1, 0.6, 0.4, 0.9)
    + _make_scores(2, 0.1, 0.2, 0.7, 0.8)
    + _make_scores(3, 0.1, 0.2, 0.3, 0.4),
}


def test_yearly_chart_series_excludes_null_year(check):
    rows = [make_incident(incident_year=year) for year in (2021, None, 2019, 2021)]
    check("yearly_chart_series", [(2019, 1), (2021, 2)], incidents=rows)


def test_regimes_split_at_large_rate_gap_and_report_pooled_rates(check):
    group_counts = {"A": (100, 10), "B": (300, 60), "C": (100, 90), "RARE": (99, 50)}
    rows = [
        row
        for name, counts in group_counts.items()
        for row in _make_incidents(*counts, primary_type=name)
    ]
    expected = [
        ("A", 100, 0.1, "low", 70 / 400),
        ("B", 300, 0.2, "low", 70 / 400),
        ("C", 100, 0.9, "high", 0.9),
    ]
    check("arrest_rate_regimes", expected, incidents=rows)


def test_arrest_rate_shift_decomposes_into_rate_and_mix_effects(check):
    """Type A's rate rises by 0.2 at a mean share of 0.625, while the share of the higher-rate type B falls."""
    group_counts = {
        (2020, "A"): (10, 1),
        (2020, "B"): (10, 9),
        (2021, "A"): (30, 9),
        (2021, "B"): (10, 9),
    }
    group_counts[2023, "A"] = (1, 1)
    rows = [
        row
        for (year, name), counts in group_counts.items()
        for row in _make_incidents(*counts, incident_year=year, primary_type=name)
    ]
    null_shift = (None, None, None)
    expected = [
        (2020, 20, 0.5, *null_shift),
        (2021, 40, 0.45, -0.05, 0.125, -0.175),
        (2023, 1, 1.0, *null_shift),
    ]
    check("arrest_rate_shift", expected, incidents=rows)


def test_reporting_gap_requires_seven_days_without_incidents(check):
    rows = [
        make_incident(date_text=f"{day}/2024 11:00:00 PM")
        for day in ("02/17", "02/24", "02/30", "03/03", "03/03")
    ]
    check("reporting_gaps", [(date(2024, 2, 25), date(2024, 3, 2), 7)], incidents=rows)


def test_surplus_counts_duplicates_and_superseded_versions(check):
    rows = [
        make_incident(1),
        make_incident(1),
        make_incident(2),
        make_incident(2, primary_type="FIXED", updated_at=datetime(2025, 1, 1)),
    ]
    expected = [
        ("arrest", "false", 4, 2, 0.5),
        ("type", "FIXED", 1, 1, 0.0),
        ("type", "THEFT", 3, 1, 2 / 3),
        ("year", "2024", 4, 2, 0.5),
    ]
    check("repeated_row_surplus", expected, incidents=rows)


def test_district_arrest_rate_is_adjusted_for_type_mix(check):
    """Citywide arrest rates are 0.2 for type A, 0.8 for type B and 0.5 overall."""
    group_counts = {
        (1, "A"): (80, 20),
        (1, "B"): (20, 20),
        (2, "A"): (20, 0),
        (2, "B"): (80, 60),
    }
    rows = [
        row
        for (district, name), counts in group_counts.items()
        for row in _make_incidents(*counts, district=district, primary_type=name)
    ]
    expected = [(1, 100, 40, 32.0, 1.25, 0.625), (2, 100, 60, 68.0, 60 / 68, 30 / 68)]
    check("district_mix_adjusted_rate", expected, incidents=rows)


def test_feature_drift_counts_each_new_report_once(check):
    incidents = [make_incident(primary_type=name) for name in "AAAB"]
    feed = [
        make_message(1, primary_type="A"),
        *[make_message(2, primary_type="C")] * 2,
        make_message(3, "amend", primary_type="D"),
    ]
    expected = [
        (feature, 4, 2, 0.0, 0, 0) for feature in ("district", "domestic", "hour")
    ]
    check(
        "feature_drift",
        [*expected, ("primary_type", 4, 2, 0.5, 1, 1)],
        incidents=incidents,
        incident_feed=feed,
    )


def test_reconciliation_detects_record_mismatches_when_totals_match(check):
    tables = {
        "incidents": [
            make_incident(1),
            make_incident(2),
            make_incident(3, location_description="STREET"),
        ],
        "legacy_incidents": [
            make_incident(1),
            make_incident(2, primary_type="LARCENY"),
            make_incident(4),
        ],
    }
    expected_counts = [
        ("arrest", "false", 3, 3, 0, True),
        ("location", "STREET", 0, 1, 1, False),
        ("type", "LARCENY", 1, 0, -1, False),
        ("type", "THEFT", 2, 3, 1, False),
        ("year", "2024", 3, 3, 0, True),
    ]
    check("reconcile_legacy_counts", expected_counts, **tables)
    expected_records = [
        (2, "changed", 1, 1, True, False, False, False),
        (3, "only_current", 0, 1, *[None] * 4),
        (4, "only_legacy", 1, 0, *[None] * 4),
    ]
    check("reconcile_legacy_records", expected_records, **tables)


def test_run_with_no_positive_predictions_reports_all_metrics(check):
    metrics = {
        "auc": 1,
        "accuracy": 1 / 2,
        "f1": 1 / 3,
        "precision": 1 / 4,
        "recall": 1 / 2,
        "train_seconds": 8,
    }
    metrics |= {"tn": 2, "fp": 0, "fn": 2, "tp": 0}
    expected = [(1, 1, "logistic", *metric) for metric in sorted(metrics.items())]
    check(
        "run_metric_report",
        expected,
        model_runs=_make_runs(8.0),
        model_scores=_make_scores(1, 0.1, 0.2, 0.3, 0.4),
    )


def test_champion_model_breaks_ties_by_earliest_run(check):
    check("champion_model", [(1, 3, 2, "forest", 1.0, "boosted", 1.0)], **SWEEP_TABLES)


def test_slower_run_with_equal_auc_is_not_pareto_efficient(check):
    expected = [
        (1, 1, "logistic", 0.75, 1.0, 0.75, 4.0, True),
        (2, 1, "forest", 1.0, 4.0, 1.0, 1.0, True),
        (3, 1, "boosted", 1.0, 8.0, 1.0, 0.5, False),
    ]
    check("quality_time_tradeoff", expected, **SWEEP_TABLES)


def test_auc_confidence_interval_is_wide_for_small_sample(check):
    """For an AUC of 3/4, the Hanley-McNeil terms are Q1 = 3/5 and Q2 = 9/14."""
    std_error = math.sqrt((3 / 16 + (3 / 5 - 9 / 16) + (9 / 14 - 9 / 16)) / 4)
    perfect_auc_rows = [
        (run_id, 1, name, 1.0, 0.0, 1.0, 1.0, True)
        for run_id, name in ((2, "forest"), (3, "boosted"))
    ]
    expected = [
        (1, 1, "logistic", 0.75, std_error, 0.75 - 1.96 * std_error, 1.0, True),
        *perfect_auc_rows,
    ]
    check("auc_confidence_intervals", expected, **SWEEP_TABLES)


def test_best_threshold_is_closest_to_one_half_with_full_recall(check):
    expected = [
        (1, 39, 1.0, 2 / 3, 0.8, 0.5),
        (2, 50, 1.0, 1.0, 1.0, 1.0),
        (3, 29, 1.0, 1.0, 1.0, 0.0),
    ]
    check("best_decision_threshold", expected, **SWEEP_TABLES)


def test_model_disagreement_counts_rows_where_only_one_model_is_correct(check):
    expected = [
        (1, 1, 2, 4, 2, 0, 2, 0, 2.0),
        (1, 1, 3, 4, 1, 1, 1, 1, 0.0),
        (1, 2, 3, 4, 2, 2, 0, 0, 2.0),
    ]
    check("model_disagreement", expected, **SWEEP_TABLES)


def test_errors_by_segment_uses_latest_incident_versions(check):
    rows = [
        make_incident(1),
        make_incident(2),
        make_incident(3),
        make_incident(3, district=2, updated_at=datetime(2025, 1, 1)),
    ]
    expected = [
        (1, "district", None, 0, 0, 0, 1, None, 0.0),
        (1, "district", "1", 1, 1, 0, 0, 0.5, None),
        (1, "district", "2", 0, 0, 1, 0, None, 1.0),
        (1, "primary_type", None, 0, 0, 0, 1, None, 0.0),
        (1, "primary_type", "THEFT", 1, 1, 1, 0, 0.5, 1.0),
    ]
    check(
        "errors_by_segment",
        expected,
        incidents=rows,
        model_scores=_make_scores(1, 0.1, 0.6, 0.4, 0.9),
    )
