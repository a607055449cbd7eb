"""Confusion counts and classification metrics per run.

The optional ``weight_col`` is a frequency weight: the number of identical rows each row of ``scores`` represents.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beatbook.functions.confusion import confusion_counts, confusion_metrics
from beatbook.functions.rates import row_count
from beatbook.operators.roc import binned_auc, exact_auc


def rankable(scores: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a score in [0, 1]. Failed scoring produces null or -1."""
    return scores.filter(col("label").isin(0, 1) & col("score").between(0, 1))


def with_confusion_metrics(
    runs: DataFrame, scores: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Add each run's ``n_rows``, confusion counts and derived metrics."""
    counts = scores.groupBy("run_id").agg(
        row_count(weight_col).alias("n_rows"), *confusion_counts(weight_col)
    )
    return (
        runs.join(counts, "run_id", "left")
        .fillna(0, counts.columns[1:])
        .withColumns(confusion_metrics())
    )


def with_auc(
    runs: DataFrame, scores: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Add each run's ``n_positive``, ``n_negative`` and exact ``auc``."""
    auc_by_run = exact_auc(rankable(scores), ["run_id"], weight_col)
    return runs.join(auc_by_run, "run_id", "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def with_all_metrics(
    runs: DataFrame, scores: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Add the columns from both :func:`with_confusion_metrics` and :func:`with_auc`."""
    return with_auc(
        with_confusion_metrics(runs, scores, weight_col), scores, weight_col
    )


def approximate_auc(scores: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Approximate the ROC AUC of each run that has scores, with an error of at most ``tolerance``."""
    return binned_auc(rankable(scores), ["run_id"], tolerance)
