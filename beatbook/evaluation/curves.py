"""Threshold curves, calibration and score percentiles per run. Only small histograms and sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from beatbook.evaluation.metrics import rankable
from beatbook.functions.confusion import CONFUSION_CELLS, confusion_rate
from beatbook.operators.columns import filter_not_null
from beatbook.operators.ranking import top_k

PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error of percentile_approx is at most 1 / accuracy.
_SKETCH_ACCURACY = 2000


def _round_score_to_step(n_steps: int) -> tuple[Column, Column]:
    """Round the score to the nearest ``k / n_steps`` and return both k and the rounded value.

    Comparing against the rounded value is exact, whereas ``floor(score * n_steps)`` bins scores like 0.29 incorrectly.
    """
    step = rint(col("score") * n_steps).cast("int")
    return step, step / n_steps


def compute_threshold_curve(scores: DataFrame) -> DataFrame:
    """Compute confusion counts and rates at thresholds 0%, 1%, ..., 100%. Scores above the threshold are positive."""
    step, threshold = _round_score_to_step(100)
    min_negative_pct = (step + (col("score") > threshold).cast("int")).alias(
        "cleared_from"
    )
    label_counts = array(*[count_if(col("label") == label) for label in (0, 1)]).alias(
        "counts"
    )
    bins = rankable(scores).groupBy("run_id", min_negative_pct).agg(label_counts)
    histogram = map_from_entries(collect_list(struct("cleared_from", "counts"))).alias(
        "histogram"
    )
    points = bins.groupBy("run_id").agg(histogram)
    points = points.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))

    run_window = Window.partitionBy("run_id")
    for label, negative_col, positive_col in ((0, "tn", "fp"), (1, "fn", "tp")):
        bin_count = coalesce(col("histogram")[col("threshold_pct")][label], lit(0))
        cumulative_count = F.sum(bin_count).over(run_window.orderBy("threshold_pct"))
        points = points.withColumns(
            {
                negative_col: cumulative_count,
                positive_col: F.sum(bin_count).over(run_window) - cumulative_count,
            }
        )
    return points.select(
        "run_id",
        "threshold_pct",
        *CONFUSION_CELLS,
        confusion_rate("tp", "fn").alias("tp_rate"),
        confusion_rate("fp", "tn").alias("fp_rate"),
        confusion_rate("tp", "fp").alias("flagged_precision"),
    )


def find_best_threshold(scores: DataFrame) -> DataFrame:
    """Return the threshold that maximizes arrest F1 for each run, along with the F1 at the default 50%.

    Arrests are the minority class, so recall is low at the default threshold. Ties are broken by distance
    from 50, then by the lower threshold. Runs without arrests are omitted.
    """
    pct, tp = col("threshold_pct"), col("tp")
    points = filter_not_null(compute_threshold_curve(scores), "tp_rate")
    points = points.withColumn(
        "arrest_f1", try_divide(2 * tp, 2 * tp + col("fp") + col("fn"))
    )
    default_f1 = F.max(when(pct == 50, col("arrest_f1"))).over(
        Window.partitionBy("run_id")
    )
    best_thresholds = top_k(
        points.withColumn("usual_f1", default_f1),
        [desc("arrest_f1"), F.abs(pct - 50), pct],
        1,
        ["run_id"],
    )
    return best_thresholds.select(
        "run_id", pct, "tp_rate", "flagged_precision", "arrest_f1", "usual_f1"
    )


def compute_calibration(scores: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean score, observed arrest rate and Brier score per equal-width bin. The last bin includes 1."""
    score, label = col("score"), col("label")
    step, bin_edge = _round_score_to_step(n_bins)
    bin_index = least(step - (score < bin_edge).cast("int"), lit(n_bins - 1))
    return (
        rankable(scores)
        .groupBy("run_id", bin_index.alias("band"))
        .agg(
            count("*").alias("n_rows"),
            avg(score).alias("mean_score"),
            avg(label).alias("arrest_rate"),
            avg((score - label) * (score - label)).alias("brier"),
        )
    )


def compute_score_percentiles(
    scores: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate score percentiles per run and label."""
    approx_percentiles = percentile_approx(
        "score", [pct / 100 for pct in percentiles], _SKETCH_ACCURACY
    )
    label_stats = (
        rankable(scores)
        .groupBy("run_id", "label")
        .agg(count("*").alias("n_rows"), approx_percentiles.alias("scores"))
    )
    exploded_percentiles = explode(
        map_from_arrays(lit(list(percentiles)), "scores")
    ).alias("pct", "score")
    return label_stats.select("*", exploded_percentiles).select(
        "run_id", "label", "pct", "n_rows", "score"
    )
