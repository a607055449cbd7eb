"""Batch jobs exposed as named queries over a data directory.

Each writes under ``output_dir``, which defaults to a scratch directory that lasts until the application exits.
"""

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans import ingest, modelling, publishing, report, study
from beatbook.sources.csv_export import read_export
from beatbook.sources.line_archive import restore_files, unpack_lines
from beatbook.sources.output import OutputFolder
from beatbook.sources.tables import read_table
from beatbook.upkeep.running_tally import compare_summaries, type_year_summary
from beatbook.upkeep.store import IncidentStore
from beatbook.workspace import scratch_dir


def _get_output_folder(spark: SparkSession, output_dir: str | None) -> OutputFolder:
    return OutputFolder(spark, output_dir or scratch_dir(spark, "output"))


def _read_exported_records(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "incident_csv")
    return read_export(spark, unpack_lines(lines, scratch_dir(spark, "export")))


def ingest_incident_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived export's CSV files and load them into a typed table with the model columns."""
    export_dir = restore_files(
        read_table(spark, data_dir, "incident_csv"), scratch_dir(spark, "export")
    )
    return ingest.ingest(
        read_export(spark, export_dir), _get_output_folder(spark, output_dir)
    )


def validate_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the export lines that permissive parsing would silently corrupt."""
    return ingest.quarantine(
        read_table(spark, data_dir, "incident_csv"),
        _get_output_folder(spark, output_dir),
    )


def export_incident_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the incidents as Parquet, CSV and JSON partitioned by year, and return control totals per format."""
    return ingest.export_incidents(
        read_table(spark, data_dir, "incidents"),
        _get_output_folder(spark, output_dir).path,
    )


def incident_analytics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the reports on types, locations, years and arrest rates from the CSV export."""
    return report.write_reports(
        _read_exported_records(spark, data_dir), _get_output_folder(spark, output_dir)
    )


def arrest_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train three classifiers on a 5% sample of the CSV export, write their metrics and select the champion."""
    return modelling.compare_models(
        _read_exported_records(spark, data_dir), _get_output_folder(spark, output_dir)
    )


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all reports and model results from the CSV export, and return a one-row summary of the findings."""
    return study.run_study(
        _read_exported_records(spark, data_dir), _get_output_folder(spark, output_dir)
    )


def model_sweep_all_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, time and compare the three classifiers on every complete incident."""
    return modelling.compare_models(
        read_table(spark, data_dir, "incidents"),
        _get_output_folder(spark, output_dir),
        1.0,
    )


def log_training_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and time the three classifiers sequentially, and append the sweep to copies of the run and score logs."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("incidents", "model_runs", "model_scores")
    ]
    return publishing.log_sweep(*tables, _get_output_folder(spark, output_dir))


def publish_portable_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the three classifiers as plain Spark ML pipelines, and return their scores before and after reloading."""
    return publishing.publish_models(
        read_table(spark, data_dir, "incidents"),
        _get_output_folder(spark, output_dir).path,
    )


def logistic_arrest_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the arrest probability of every complete incident using logistic regression."""
    incidents = read_table(spark, data_dir, "incidents")
    return modelling.train_and_score(
        incidents, "logistic", _get_output_folder(spark, output_dir)
    )


def forest_arrest_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the arrest probability of every complete incident using a random forest."""
    incidents = read_table(spark, data_dir, "incidents")
    return modelling.train_and_score(
        incidents, "forest", _get_output_folder(spark, output_dir)
    )


def boosted_arrest_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the arrest probability of every complete incident using gradient-boosted trees."""
    incidents = read_table(spark, data_dir, "incidents")
    return modelling.train_and_score(
        incidents, "boosted", _get_output_folder(spark, output_dir)
    )


def score_new_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, then reload it and score the feed's new incidents."""
    output = _get_output_folder(spark, output_dir)
    model_dir = f"{output.path}/model"
    modelling.train_and_save(read_table(spark, data_dir, "incidents"), model_dir)
    return modelling.score_reports(
        read_table(spark, data_dir, "incident_feed"), model_dir, output
    )


def merge_feed_into_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the incident table, and return one row per incident."""
    store = IncidentStore(
        spark, f"{_get_output_folder(spark, output_dir).path}/current_incidents"
    )
    store.load(read_table(spark, data_dir, "incidents"))
    store.apply(read_table(spark, data_dir, "incident_feed"))
    return store.incidents()


def refresh_summary_from_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return incident counts by type and year, before and after applying the change feed."""
    output = _get_output_folder(spark, output_dir)
    summary = type_year_summary(spark, f"{output.path}/type_year_summary")
    summary_before = output.write(
        "summary_before_feed", summary.load(read_table(spark, data_dir, "incidents"))
    )
    summary.apply(read_table(spark, data_dir, "incident_feed"))
    return compare_summaries(summary_before, summary.table.read())
