"""Rank and compare the runs within each sweep. The input is ``runs`` with metric columns added."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    first,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from beatbook.functions.confusion import CONFUSION_CELLS
from beatbook.operators.columns import filter_not_null

MODEL_NAMES = ("logistic", "forest", "boosted")

# Maps each metric in the comparison table to its source column.
COMPARED_METRICS = {
    "auc": "auc",
    "accuracy": "accuracy",
    "f1": "weighted_f1",
    "precision": "weighted_precision",
    "recall": "weighted_recall",
    "train_seconds": "train_seconds",
}


def _ranking_window(metric: str) -> WindowSpec:
    return Window.partitionBy("sweep_id").orderBy(
        desc_nulls_last(metric), "train_order", "run_id"
    )


def rank_by_metric(metric: str = "auc") -> Column:
    """Return a run's rank within its sweep, or null if the metric is null. Ties go to the run trained first."""
    return when(col(metric).isNotNull(), row_number().over(_ranking_window(metric)))


def unpivot_metrics(
    runs: DataFrame, metrics: Mapping[str, str] = COMPARED_METRICS
) -> DataFrame:
    """Unpivot ``metrics`` and the four confusion counts into one row per run and metric."""
    source_columns = {**metrics, **{cell: cell for cell in CONFUSION_CELLS}}
    value_columns = [
        col(column).cast("double").alias(name)
        for name, column in source_columns.items()
    ]
    id_columns = ["sweep_id", "run_id", "model_name"]
    return runs.select(*id_columns, *value_columns).unpivot(
        id_columns, list(source_columns), "metric", "value"
    )


def comparison(
    runs: DataFrame,
    model_names: Sequence[str] = MODEL_NAMES,
    metrics: Mapping[str, str] = COMPARED_METRICS,
) -> DataFrame:
    """Build a comparison table with one row per sweep and metric, and one column per model."""
    unpivoted = unpivot_metrics(runs, metrics).filter(col("metric").isin(*metrics))
    model_columns = [
        F.max(when(col("model_name") == name, col("value"))).alias(name)
        for name in model_names
    ]
    return unpivoted.groupBy("sweep_id", "metric").agg(*model_columns)


def select_champions(runs: DataFrame, metric: str = "auc") -> DataFrame:
    """Select the best and second-best run in each sweep by ``metric``."""

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    return (
        runs.withColumn("place", rank_by_metric(metric))
        .groupBy("sweep_id")
        .agg(
            count("place").alias("n_ranked"),
            *[
                value_at_rank(1, name).alias(name)
                for name in ("run_id", "model_name", metric)
            ],
            value_at_rank(2, "model_name").alias("runner_up"),
            value_at_rank(2, metric).alias(f"runner_up_{metric}"),
        )
    )


def compute_tradeoffs(runs: DataFrame) -> DataFrame:
    """Compute AUC ratio and speedup relative to the sweep's best run, among runs with a valid AUC and training time.

    ``efficient`` marks Pareto-optimal runs: no other run is at least as good on both AUC and time, and better on one.
    """
    auc = col("auc")
    train_seconds = col("train_seconds")
    valid_runs = filter_not_null(runs, "auc").filter(
        (train_seconds > 0) & (train_seconds < float("inf"))
    )
    sweep_window = Window.partitionBy("sweep_id")
    is_best_auc_for_time = auc == F.max(auc).over(sweep_window.orderBy(train_seconds))
    is_fastest_for_auc = train_seconds == F.min(train_seconds).over(
        sweep_window.orderBy(auc.desc())
    )
    return valid_runs.select(
        "run_id",
        "sweep_id",
        "model_name",
        auc,
        train_seconds,
        try_divide(auc, first(auc).over(_ranking_window("auc"))).alias("auc_ratio"),
        (first(train_seconds).over(_ranking_window("auc")) / train_seconds).alias(
            "speedup"
        ),
        (is_best_auc_for_time & is_fastest_for_auc).alias("efficient"),
    )


def compute_auc_intervals(runs: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute each run's AUC confidence interval and whether it overlaps that of the sweep's best run.

    Uses the Hanley-McNeil standard error (Radiology 143, 1982), which requires only the AUC and the
    positive and negative counts.
    """
    auc = col("auc")
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    variance_factor = (
        1
        + (n_positive - 1) * (1 - auc) / (2 - auc)
        + (n_negative - 1) * auc / (1 + auc)
    )
    std_error = sqrt(auc * (1 - auc) * variance_factor / n_positive / n_negative)
    interval_columns = {
        "std_error": std_error,
        "auc_low": greatest(auc - z * std_error, lit(0.0)),
        "auc_high": least(auc + z * std_error, lit(1.0)),
    }
    overlaps = (col("auc_high") >= first("auc_low").over(_ranking_window("auc"))).alias(
        "overlaps_leader"
    )
    return (
        filter_not_null(runs, "auc")
        .withColumns(interval_columns)
        .select("run_id", "sweep_id", "model_name", auc, *interval_columns, overlaps)
    )
