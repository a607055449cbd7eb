"""Error analysis by segment and pairwise disagreement between runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from beatbook.functions.confusion import (
    CONFUSION_CELLS,
    confusion_rate,
    confusion_counts,
    has_valid_label_and_prediction,
)
from beatbook.functions.rates import count_where
from beatbook.operators.margins import aggregate_by_dimension
from beatbook.upkeep.versions import get_current_versions

SEGMENT_COLUMNS = ("primary_type", "district")


def compute_errors_by_segment(scores: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute each run's confusion counts and error rates by type and by district, using current incident versions."""
    # Pre-aggregate so the join sees one row per run and incident, even if an incident was scored repeatedly.
    incident_counts = (
        scores.filter(has_valid_label_and_prediction())
        .groupBy("run_id", "incident_id")
        .agg(*confusion_counts())
    )
    enriched = incident_counts.join(
        get_current_versions(incidents, *SEGMENT_COLUMNS), "incident_id", "left"
    )
    segment_counts = aggregate_by_dimension(
        enriched,
        SEGMENT_COLUMNS,
        [F.sum(cell).alias(cell) for cell in CONFUSION_CELLS],
        by=["run_id"],
    )
    return segment_counts.select(
        "run_id",
        "dimension",
        col("value").alias("segment"),
        *CONFUSION_CELLS,
        confusion_rate("fp", "tn").alias("fp_rate"),
        confusion_rate("fn", "tp").alias("fn_rate"),
    )


def _run_result_struct(run_id_col: str, is_correct: Column) -> Column:
    return struct(col(run_id_col).alias("run_id"), is_correct.alias("is_right"))


def _is_run_correct(run_id_col: str) -> Column:
    """Return whether all of a run's predictions in ``pattern`` are correct, or null if it has none."""
    has_incorrect, has_correct = (
        array_contains("pattern", _run_result_struct(run_id_col, lit(is_correct)))
        for is_correct in (False, True)
    )
    return when(has_incorrect | has_correct, ~has_incorrect)


def compute_pairwise_disagreement(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute McNemar's statistic for each pair of runs in a sweep, over incidents with valid predictions from both.

    A run is correct on an incident if all its predictions for it are correct. To avoid a self-join on scores,
    incidents are counted by their pattern of per-run results, and only the distinct patterns are joined to
    the run pairs. A sweep has one run per model type, which bounds the number of patterns and pairs.
    """
    sweep_runs = runs.select("sweep_id", "run_id")
    predictions = scores.filter(has_valid_label_and_prediction()).join(
        sweep_runs, "run_id"
    )
    pattern = sort_array(
        collect_set(_run_result_struct("run_id", col("label") == col("prediction")))
    ).alias("pattern")
    pattern_counts = (
        predictions.groupBy("sweep_id", "incident_id")
        .agg(pattern)
        .groupBy("sweep_id", "pattern")
        .count()
    )

    run_pairs = sweep_runs.toDF("sweep_id", "run_a").join(
        sweep_runs.toDF("sweep_id", "run_b"), "sweep_id"
    )
    run_pairs = run_pairs.filter(col("run_a") < col("run_b"))
    a_correct = _is_run_correct("run_a")
    b_correct = _is_run_correct("run_b")
    outcomes = {
        "n_shared": a_correct.isNotNull() & b_correct.isNotNull(),
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    n_only_a = col("only_a_right")
    n_only_b = col("only_b_right")
    return (
        run_pairs.join(pattern_counts, "sweep_id", "left")
        .groupBy(*run_pairs.columns)
        .agg(
            *[
                count_where(condition, "count").alias(name)
                for name, condition in outcomes.items()
            ]
        )
        .withColumn(
            "mcnemar", try_divide((n_only_a - n_only_b) ** 2, n_only_a + n_only_b)
        )
    )
