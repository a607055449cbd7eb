"""Data quality checks exposed as named queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.quality import csv_audit, profile, reconcile
from beatbook.sources.tables import read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each incident column: data type, null count, distinct count and string lengths."""
    return profile.profile_columns(read_table(spark, data_dir, "incidents"))


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows the classifier drops per missing-value pattern, and whether they differ from the rest."""
    return profile.summarize_cleaning_losses(read_table(spark, data_dir, "incidents"))


def year_date_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the recorded year, which the yearly trend relies on, against the date string."""
    return profile.check_year_consistency(read_table(spark, data_dir, "incidents"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more with no reports, which distort the yearly trend."""
    return profile.find_reporting_gaps(read_table(spark, data_dir, "incidents"))


def repeated_row_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows and outdated versions inflate the counts in the basic analyses."""
    return reconcile.count_duplicate_surplus(read_table(spark, data_dir, "incidents"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each CSV export column and return it with the supporting counts."""
    return csv_audit.infer_column_types(read_table(spark, data_dir, "incident_csv"))


def reconcile_legacy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the counts in the basic analyses between the legacy and current systems."""
    legacy_df = read_table(spark, data_dir, "legacy_incidents")
    return reconcile.compare_counts(legacy_df, read_table(spark, data_dir, "incidents"))


def reconcile_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that differ between the legacy and current systems."""
    legacy_df = read_table(spark, data_dir, "legacy_incidents")
    return reconcile.compare_records(
        legacy_df, read_table(spark, data_dir, "incidents")
    )
