"""End-to-end tests for the batch jobs and their CLI, from input files to output tables."""

import math
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.ml import PipelineModel

from beatbook import cli
from beatbook.catalog import QUERIES
from beatbook.learning import sql as learning_sql
from beatbook.plans import sql
from beatbook.session import create_small_dataframe
from beatbook.sources.tables import read_table
from tests.helpers import (
    collect_sorted,
    assert_same_rows,
    run_duckdb,
    pairwise_auc,
    type_rate_auc,
)

MODEL_COLUMNS = ["district", "primary_type", "hour", "domestic_str", "label"]


def _run_command(spark, *argv):
    args = cli.parse_arguments([str(arg) for arg in argv])
    return args.run(spark, args)


def _assert_sweep(spark, results, output_dir, complete_rows, fraction):
    """Assert that the sweep metrics are consistent and match the output tables, and return them by model name."""
    results = {row.model_name: row for row in results}
    assert set(results) == {"logistic", "forest", "boosted"}
    assert len({row[1:5] for row in results.values()}) == 1
    for row in results.values():
        assert row.n_complete == len(complete_rows)
        for count, prob in (
            (row.n_train, 0.8 * fraction),
            (row.n_test, 0.2 * fraction),
        ):
            assert abs(count - prob * len(complete_rows)) <= 5 * math.sqrt(
                len(complete_rows) * prob * (1 - prob)
            )
        assert row.tn + row.fp + row.fn + row.tp + row.n_skipped == row.n_test
        assert (
            row.accuracy
            == row.weighted_recall
            == (row.tn + row.tp) / (row.n_test - row.n_skipped)
        )
    best_model = max(
        ("logistic", "forest", "boosted"), key=lambda name: results[name].auc
    )
    assert [name for name, row in results.items() if row.champion] == [best_model]

    def read_output(name):
        return spark.read.parquet(str(output_dir / name)).collect()

    comparison = {row.metric: row for row in read_output("model_comparison")}
    timing_metrics = ("train_seconds", "feature_seconds", "fit_seconds")
    assert set(comparison) == {
        "auc",
        "accuracy",
        "f1",
        "precision",
        "recall",
        *timing_metrics,
    }
    for name, row in results.items():
        assert (comparison["auc"][name], comparison["f1"][name]) == (
            row.auc,
            row.weighted_f1,
        )
        total_seconds, *step_seconds = (
            comparison[metric][name] for metric in timing_metrics
        )
        assert total_seconds == sum(step_seconds) and min(step_seconds) > 0
    assert [(row.model_name, row.auc) for row in read_output("champion")] == [
        (best_model, results[best_model].auc)
    ]
    (counts,) = read_output("row_counts")
    assert counts.n_sample == results[best_model].n_train + results[best_model].n_test
    importances = [row.importance for row in read_output("feature_importances")]
    assert len(importances) == 4 and importances == sorted(importances, reverse=True)
    return results


def test_model_sweep_on_all_rows(spark, medium_dir, tmp_path):
    complete_rows = run_duckdb(medium_dir, learning_sql.ASSEMBLE_FEATURES).to_pandas()
    rows = QUERIES["model_sweep_all_rows"](spark, medium_dir, str(tmp_path)).collect()
    results = _assert_sweep(spark, rows, tmp_path, complete_rows, 1)
    assert (
        min(results["forest"].auc, results["boosted"].auc)
        >= type_rate_auc(complete_rows, complete_rows) - 0.05
    )
    assert results["logistic"].auc < results["forest"].auc


def test_logged_sweep_appends_runs_and_scores_and_fits_sequentially(
    spark, small_dir, tmp_path
):
    runs = (
        QUERIES["log_training_sweep"](spark, small_dir, str(tmp_path))
        .orderBy("train_order")
        .collect()
    )
    assert [(run.train_order, run.model_name) for run in runs] == [
        (1, "logistic"),
        (2, "forest"),
        (3, "boosted"),
    ]
    for earlier, later in pairwise(runs):
        assert later.started_at >= earlier.started_at + timedelta(
            seconds=earlier.fit_seconds - 0.01
        )

    old_runs, old_scores = (
        read_table(spark, small_dir, name) for name in ("model_runs", "model_scores")
    )
    new_runs, new_scores = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("model_runs", "model_scores")
    )
    for old_df, new_df in ((old_runs, new_runs), (old_scores, new_scores)):
        assert_same_rows(new_df.where(f"run_id < {runs[0].run_id}"), old_df.toArrow())
    logged_runs = new_runs.where(f"sweep_id = {runs[0].sweep_id}").select(
        "run_id", "train_seconds"
    )
    assert collect_sorted(logged_runs) == [
        (run.run_id, run.feature_seconds + run.fit_seconds) for run in runs
    ]
    scores = new_scores.toPandas()
    for run in runs:
        run_scores = scores[scores["run_id"] == run.run_id]
        assert (len(run_scores), run_scores["score"].isna().sum()) == (
            run.n_complete - run.n_train,
            run.n_skipped,
        )
        assert run.auc == pytest.approx(
            pairwise_auc(run_scores.dropna()["label"], run_scores.dropna()["score"])
        )
        assert (run.total_runs, run.total_scores) == (
            old_runs.count() + 3,
            old_scores.count() + 3 * run.n_test,
        )


def test_published_models_use_only_builtin_spark_stages(spark, small_dir, tmp_path):
    rows = QUERIES["publish_portable_models"](
        spark, small_dir, str(tmp_path)
    ).toPandas()
    complete_rows = run_duckdb(small_dir, learning_sql.ASSEMBLE_FEATURES).to_pandas()
    assert (rows["probability"] == rows["trained_probability"]).all()
    assert (rows["prediction"] == (rows["probability"] > 0.5)).all()

    schema = "primary_type string, hour int, domestic boolean, district int, domestic_str string"
    for name in ("logistic", "forest", "boosted"):
        scores = rows[rows["model_name"] == name]
        assert (scores["n_rows"].sum(), scores["arrests"].sum()) == (
            len(complete_rows),
            complete_rows["label"].sum(),
        )
        _, primary_type, hour, domestic, district, *_, prob, prediction = next(
            scores.itertuples(index=False)
        )
        cases = [
            (primary_type, hour),
            ("NEVER SEEN", hour),
            (None, hour),
            (primary_type, None),
        ]
        input_df = create_small_dataframe(
            spark, [(*case, domestic, district, "mine") for case in cases], schema
        )
        pipeline = PipelineModel.load(
            str(tmp_path / "models" / name / "version-1" / "pipeline")
        )
        assert all(
            type(stage).__module__.startswith("pyspark.") for stage in pipeline.stages
        )
        assert pipeline.transform(input_df).collect() == [
            (primary_type, hour, domestic, district, "mine", prob, prediction)
        ]


def test_full_analysis_matches_report_and_model_jobs(spark, large_dir, tmp_path):
    records = run_duckdb(large_dir, sql.INGEST_INCIDENT_CSV).to_pandas()
    complete_rows = records.dropna(subset=MODEL_COLUMNS)
    job_rows = QUERIES["arrest_model_job"](
        spark, large_dir, str(tmp_path / "job")
    ).collect()
    results = _assert_sweep(spark, job_rows, tmp_path / "job", complete_rows, 0.05)
    assert (
        min(results["forest"].auc, results["boosted"].auc)
        >= type_rate_auc(complete_rows, complete_rows) - 0.08
    )

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "study" / name))

    (summary,) = QUERIES["full_analysis_run"](
        spark, large_dir, str(tmp_path / "study")
    ).collect()
    study = _assert_sweep(
        spark,
        read_output("model_metrics").collect(),
        tmp_path / "study",
        complete_rows,
        0.05,
    )
    assert study["forest"][1:5] == results["forest"][1:5]
    report = run_duckdb(large_dir, sql.INCIDENT_ANALYTICS_REPORT).to_pandas()
    top_ranked = report[report["rank_no"] == 1].set_index("section")
    (champion,) = [row for row in study.values() if row.champion]
    assert summary == (
        len(records),
        len(complete_rows),
        *top_ranked.loc[["type", "location", "type_rate"], "item"],
        records["incident_year"].mode().min(),
        top_ranked.loc["overall", "arrest_rate"],
        champion.model_name,
        champion.auc,
        "crime_code",
    )
    n_years = records["incident_year"].nunique()
    expected_counts = {
        "schema": 17,
        "record_preview": 3,
        "feature_preview": 5,
        "yearly_chart": n_years,
    }
    expected_counts |= {
        f"{section}_report": count
        for section, count in report["section"].value_counts().items()
    }
    assert {
        name: read_output(name).count() for name in expected_counts
    } == expected_counts
    assert read_output("record_count").first().records == len(records)


def test_new_incidents_are_scored_with_saved_forest(spark, medium_dir, tmp_path):
    scores = QUERIES["score_new_incidents"](spark, medium_dir, str(tmp_path))
    keys = ["message_id", "incident_id", "status"]
    assert_same_rows(
        scores.select(keys),
        run_duckdb(medium_dir, learning_sql.ENCODE_NEW_INCIDENTS).select(keys),
    )
    assert collect_sorted(scores) == collect_sorted(
        spark.read.parquet(str(tmp_path / "scores"))
    )
    scores = scores.toPandas()
    assert (scores["probability"].notna() == (scores["status"] == "ok")).all()
    labels = run_duckdb(
        medium_dir,
        "SELECT DISTINCT message_id, primary_type, arrest::INT AS label FROM incident_feed",
    )
    test = scores.merge(labels.to_pandas()).dropna()
    train = run_duckdb(medium_dir, learning_sql.ASSEMBLE_FEATURES).to_pandas()
    assert (
        pairwise_auc(test["label"], test["probability"])
        >= type_rate_auc(train, test) - 0.03
    )


def test_analysis_and_model_jobs_handle_empty_input(spark, empty_dir):
    assert collect_sorted(QUERIES["full_analysis_run"](spark, empty_dir)) == [
        (0, 0, *[None] * 8)
    ]
    models = QUERIES["arrest_model_job"](spark, empty_dir).collect()
    assert {row[1:] for row in models} == {(*[0] * 8, *[None] * 5, False)}


@pytest.mark.parametrize(
    "name", ["ingest_incident_csv", "validate_csv_lines", "export_incident_files"]
)
def test_rerun_overwrites_previous_output(
    spark, awkward_dir, small_dir, tmp_path, name
):
    QUERIES[name](spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        QUERIES[name](spark, small_dir, str(tmp_path)),
        run_duckdb(small_dir, getattr(sql, name.upper())),
    )


def test_hotspot_query_registers_incidents_view(spark, small_dir):
    QUERIES["location_hotspots"](spark, small_dir)
    statement = "SELECT count(*) AS n FROM incidents WHERE arrest"
    assert_same_rows(spark.sql(statement), run_duckdb(small_dir, statement))


def test_cli_builds_report_from_csv(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("Primary Type,Year,Arrest\nTHEFT,2020,true\nTHEFT,2021,false\n")
    options = ("--own-header", "--output", tmp_path / "out", "--format", "csv")
    assert collect_sorted(
        _run_command(spark, "report", "--input", csv_path, *options)
    ) == [
        ("overall", 1, None, 2, 0.5),
        ("type", 1, "THEFT", 2, None),
        ("year", 1, "2020", 1, None),
        ("year", 2, "2021", 1, None),
    ]
    (chart_path,) = (tmp_path / "out" / "yearly_chart").glob("*.csv")
    assert chart_path.read_text() == "incident_year,incidents\n2020,1\n2021,1\n"


def test_cli_runs_study_on_synthetic_incidents(spark, tmp_path):
    options = ("--fraction", 1, "--output", tmp_path, "--format", "json")
    (summary,) = _run_command(spark, "study", "--synthetic", 10_000, *options).collect()
    assert (summary.records, summary.top_rate_type, summary.top_feature) == (
        10_000,
        "NARCOTICS",
        "crime_code",
    )
    assert summary.champion in ("forest", "boosted") and summary.champion_auc > 0.8
    ingested = _run_command(
        spark,
        "ingest",
        "--synthetic",
        10_000,
        "--output",
        tmp_path / "plain",
        "--format",
        "json",
    )
    outputs = [
        sorted(spark.read.text(str(out / "incidents")).collect())
        for out in (tmp_path, tmp_path / "plain")
    ]
    assert outputs[0] == outputs[1] and len(outputs[0]) == ingested.count()


def test_main_runs_job_prints_result_and_stops_session(
    spark, tmp_path, capsys, monkeypatch
):
    stop_calls = []
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    monkeypatch.setattr(spark, "stop", lambda: stop_calls.append("stopped"))
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "1,C,01/02/2024 03:04:05 PM,B,THEFT,D,STREET,true,false,007,1,2,2024,\n"
    )
    cli.main(["report", "--input", str(csv_path), "--output", str(tmp_path / "out")])
    assert "STREET" in capsys.readouterr().out and stop_calls == ["stopped"]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out" / "yearly_chart"))
    ) == [(2024, 1)]


def test_cli_saves_model_and_scores_csv(spark, tmp_path):
    model_args = ("--model", tmp_path / "model")
    (report,) = _run_command(spark, "fit", "--synthetic", 3000, *model_args).collect()
    assert (report.model_name, report.n_train) == ("forest", 3000)
    csv_path = tmp_path / "export.csv"
    primary_types = ("NARCOTICS", "THEFT", "NEW TYPE", "")
    lines = [
        f"{incident_id},{name},01/02/2024 03:00:00 PM,false,7"
        for incident_id, name in enumerate(primary_types)
    ]
    csv_path.write_text("\n".join(["ID,Primary Type,Date,Domestic,District", *lines]))
    scores = _run_command(
        spark,
        "score",
        "--input",
        csv_path,
        "--own-header",
        "--output",
        tmp_path / "out",
        *model_args,
    )
    assert collect_sorted(scores.select("incident_id", "status", "prediction")) == [
        (0, "ok", 1),
        (1, "ok", 0),
        (2, "unseen", None),
        (3, "incomplete", None),
    ]


def test_cli_runs_queries_and_sql(spark, small_dir, tmp_path):
    _run_command(
        spark, "query", "type_frequency", "--data", small_dir, "--output", tmp_path
    )
    assert spark.read.parquet(str(tmp_path / "type_frequency")).count() == 10
    assert collect_sorted(
        _run_command(
            spark, "sql", "SELECT count(*) FROM model_runs", "--data", small_dir
        )
    ) == [(30,)]


def test_cli_runs_sql_on_csv_with_original_column_names(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        'Ward No.,Location Description,Arrest\n007,"A, B",true\n8,"A, B",true\n9,C,false\n'
    )
    query = "SELECT `Location Description`, max(`Ward No.`) FROM reports WHERE Arrest GROUP BY 1"
    assert collect_sorted(
        _run_command(spark, "sql", query, "--input", csv_path, "--view", "reports")
    ) == [("A, B", 8)]


def test_cli_lists_queries_and_validates_options(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    with pytest.raises(SystemExit):
        cli.parse_arguments(["stream", "score", "--input", "in", "--output", "out"])
    assert "needs --model" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.parse_arguments(
            ["train", "--input", "in", "--output", "out", "--fraction", "5"]
        )
    assert "at most 1" in capsys.readouterr().err
