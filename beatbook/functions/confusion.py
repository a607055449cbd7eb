"""Confusion matrix counts and derived metrics for binary classifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide

from beatbook.functions.rates import count_where, row_count

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def has_valid_label_and_prediction() -> Column:
    """Return whether ``label`` and ``prediction`` are each 0 or 1."""
    return col("label").isin(0, 1) & col("prediction").isin(0, 1)


def confusion_counts(weight_col: str | None = None) -> list[Column]:
    """Return aggregates for the four confusion counts and ``n_skipped`` (invalid label or prediction)."""
    cell_counts = [
        count_where(
            (col("label") == label) & (col("prediction") == prediction), weight_col
        ).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return [
        *cell_counts,
        (
            row_count(weight_col)
            - count_where(has_valid_label_and_prediction(), weight_col)
        ).alias("n_skipped"),
    ]


def confusion_rate(cell: str, other_cell: str) -> Column:
    """Return ``cell / (cell + other_cell)``, e.g. ``confusion_rate("fp", "tn")`` is the false positive rate."""
    return try_divide(col(cell), col(cell) + col(other_cell))


def confusion_metrics() -> dict[str, Column]:
    """Return expressions for ``n_scored``, accuracy, and support-weighted precision, recall and F1.

    A per-class metric is 0 when its denominator is zero. The metrics are null if there are no scored rows.
    """
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    n_scored = tn + fp + fn + tp

    def weighted_average(negative_metric: Column, positive_metric: Column) -> Column:
        weighted_sum = coalesce(negative_metric, lit(0.0)) * (tn + fp) + coalesce(
            positive_metric, lit(0.0)
        ) * (tp + fn)
        return try_divide(weighted_sum, n_scored)

    def f1(n_correct: Column) -> Column:
        return try_divide(2 * n_correct, 2 * n_correct + fp + fn)

    accuracy = try_divide(tn + tp, n_scored)
    return {
        "n_scored": n_scored,
        "accuracy": accuracy,
        "weighted_precision": weighted_average(
            confusion_rate("tn", "fn"), confusion_rate("tp", "fp")
        ),
        # Equal to accuracy, because recall times support is a class's number of correct predictions.
        "weighted_recall": accuracy,
        "weighted_f1": weighted_average(f1(tn), f1(tp)),
    }
