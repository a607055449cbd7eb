"""Named queries that evaluate the training runs logged in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.evaluation import curves, errors, leaderboard, metrics
from beatbook.functions.confusion import CONFUSION_CELLS, confusion_metrics
from beatbook.sources.tables import read_table


def _read_runs_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_runs"), read_table(
        spark, data_dir, "model_scores"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion counts and the number of rows skipped as invalid."""
    runs = metrics.with_confusion_metrics(*_read_runs_and_scores(spark, data_dir))
    return runs.select("run_id", "model_name", "n_rows", *CONFUSION_CELLS, "n_skipped")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's accuracy and support-weighted precision, recall and F1."""
    runs = metrics.with_confusion_metrics(*_read_runs_and_scores(spark, data_dir))
    return runs.select("run_id", "model_name", *confusion_metrics())


def auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's exact ROC AUC, without binning."""
    runs = metrics.with_auc(*_read_runs_and_scores(spark, data_dir))
    return runs.select("run_id", "model_name", "n_positive", "n_negative", "auc")


def auc_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC to within 0.002 using a histogram."""
    return metrics.approximate_auc(read_table(spark, data_dir, "model_scores"))


def run_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's metrics, training time and confusion counts in long format for dashboards."""
    return leaderboard.unpivot_metrics(
        metrics.with_all_metrics(*_read_runs_and_scores(spark, data_dir))
    )


def model_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models in each sweep on five metrics and training time."""
    return leaderboard.comparison(
        metrics.with_all_metrics(*_read_runs_and_scores(spark, data_dir))
    )


def champion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion and runner-up of each sweep by ROC AUC."""
    return leaderboard.select_champions(
        metrics.with_auc(*_read_runs_and_scores(spark, data_dir))
    )


def quality_time_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's ROC AUC and training time with the best run in its sweep."""
    return leaderboard.compute_tradeoffs(
        metrics.with_auc(*_read_runs_and_scores(spark, data_dir))
    )


def auc_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's 95% ROC AUC confidence interval, to check whether the champion's lead exceeds noise."""
    return leaderboard.compute_auc_intervals(
        metrics.with_auc(*_read_runs_and_scores(spark, data_dir))
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ROC and precision-recall points in 1% steps for threshold tuning."""
    return curves.compute_threshold_curve(read_table(spark, data_dir, "model_scores"))


def best_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes each run's arrest F1, along with the F1 at the default 50%."""
    return curves.find_best_threshold(read_table(spark, data_dir, "model_scores"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with observed arrest rates in ten score bins."""
    return curves.compute_calibration(read_table(spark, data_dir, "model_scores"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score percentiles for arrests and non-arrests, to show class separation."""
    return curves.compute_score_percentiles(read_table(spark, data_dir, "model_scores"))


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's false positives and false negatives by incident type and by district."""
    scores = read_table(spark, data_dir, "model_scores")
    return errors.compute_errors_by_segment(
        scores, read_table(spark, data_dir, "incidents")
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs in a sweep using McNemar's test."""
    return errors.compute_pairwise_disagreement(*_read_runs_and_scores(spark, data_dir))
