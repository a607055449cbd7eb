"""Area under the ROC curve (AUC): the fraction of positive-negative pairs that the score ranks correctly.

Pairs are counted without being materialized: a cumulative sum gives the number of negatives below each positive,
and ties count as half. Counts are doubled and stored as decimals, so they stay exact at any scale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    log,
    shiftright,
    signum,
    try_divide,
    when,
)

from beatbook.functions.draws import SEED
from beatbook.functions.rates import count_where
from beatbook.workspace import broadcast_if_small, checkpoint_dataframe

# Scores are quantized to ticks on a log scale, with each tick covering at most 2^21 distinct doubles.
_TICK_BITS = 21
_TICKS_PER_LOG_UNIT = 2.0 ** (53 - _TICK_BITS)
# The natural logarithm of every positive double is greater than -_LOG_FLOOR.
_LOG_FLOOR = 746

# Candidate slice widths in ticks, and the target number of distinct scores per slice.
_WIDTH_STEP = 2**7
_SLICE_WIDTHS = [_WIDTH_STEP**power for power in range(1, 5)]
_SCORES_PER_SLICE = 500_000
_PROBE_FRACTION = 0.001


def _pair_count(positives: Column, negatives: Column) -> Column:
    return positives.cast("decimal(18,0)") * negatives.cast("decimal(18,0)")


def _total_pair_count() -> Column:
    return _pair_count(col("n_positive"), col("n_negative"))


def _pair_fraction(doubled_count_col: str) -> Column:
    return try_divide(
        col(doubled_count_col).cast("double"), 2 * _total_pair_count().cast("double")
    )


def _label_counts(weight_col: str | None) -> list[Column]:
    label = col("label")
    return [
        count_where(label == 1, weight_col).alias("n_positive"),
        count_where(label == 0, weight_col).alias("n_negative"),
    ]


def _merge_score_ranges(
    ranges: DataFrame, by: Sequence[str], parent: Column, *extra_aggs: Column
) -> DataFrame:
    """Merge score ranges, ordered by ``position``, into their parents and count concordant pairs across ranges.

    Pairs within a range count as ties, unless the range already has ``doubled_wins`` from an earlier merge.
    """
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    running_window = (
        Window.partitionBy(*by, "parent")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = F.sum(n_negative).over(running_window) - n_negative
    if "doubled_wins" in ranges.columns:
        doubled_wins = _pair_count(n_positive, 2 * negatives_below) + col(
            "doubled_wins"
        )
    else:
        doubled_wins = _pair_count(n_positive, 2 * negatives_below + n_negative)
    sums = [
        F.sum(name).alias(name) for name in ("n_positive", "n_negative", "doubled_wins")
    ]
    range_counts = ranges.withColumn("parent", parent).withColumn(
        "doubled_wins", doubled_wins
    )
    return (
        range_counts.groupBy(*by, "parent")
        .agg(*sums, *extra_aggs)
        .withColumnRenamed("parent", "position")
    )


def _slice_start(score: Column, width: Column) -> Column:
    """Return the first tick of the slice containing ``score``. The result is non-decreasing in the score."""
    log_scale = coalesce(signum(score) * (log(F.abs(score)) + _LOG_FLOOR), lit(0.0))
    return floor(log_scale * _TICKS_PER_LOG_UNIT / width) * width


def _choose_slice_width(
    scores: DataFrame, by: Sequence[str], scores_per_slice: int
) -> Column:
    """Return the largest width at which a sample shows no oversized slice, falling back to a single tick.

    Like range partition boundaries, the width only affects how work is distributed, never the result.
    """
    sample = scores.sample(_PROBE_FRACTION, SEED).select(
        *by, "score", explode(lit(_SLICE_WIDTHS)).alias("width")
    )
    slices = sample.groupBy(*by, "width", _slice_start(col("score"), col("width")))
    sizes = slices.agg((count_distinct("score") / _PROBE_FRACTION).alias("size"))
    next_narrower = F.min(
        when(col("size") > scores_per_slice, floor(col("width") / _WIDTH_STEP))
    )
    return sizes.agg(coalesce(next_narrower, lit(_SLICE_WIDTHS[-1]))).scalar()


def exact_auc(
    scores: DataFrame,
    by: Sequence[str],
    weight_col: str | None = None,
    scores_per_slice: int = _SCORES_PER_SLICE,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``auc`` per group; ``auc`` is null unless both labels occur.

    ``scores`` must have a 0/1 ``label`` and a finite ``score``. Rows are first aggregated by score, then ranked
    within slices of the score range, and the slices are merged in two more steps. This limits window partitions
    to a few million rows, regardless of group size or how tightly the scores cluster.
    ``scores`` is read twice, so materialize it first if it is expensive to compute.
    """
    ranges = scores.groupBy(*by, col("score").alias("position")).agg(
        *_label_counts(weight_col)
    )
    slice_start = _slice_start(
        col("position"), _choose_slice_width(scores, by, scores_per_slice)
    )
    for parent in (slice_start, shiftright("position", _TICK_BITS), lit(0)):
        ranges = _merge_score_ranges(ranges, by, parent)
    return ranges.select(
        *by, "n_positive", "n_negative", _pair_fraction("doubled_wins").alias("auc")
    )


def binned_auc(
    scores: DataFrame, by: Sequence[str], tolerance: float, n_bins: int = 4096
) -> DataFrame:
    """Approximate :func:`exact_auc` to within ``tolerance``. Requires scores from 0 to 1 and non-null group keys.

    Only a histogram is shuffled. Pairs within a bin count as ties, which bounds the error. Groups whose
    scores cluster too tightly to meet the tolerance fall back to the exact computation.
    """
    is_mixed = (F.min("score") < F.max("score")).alias("is_mixed")
    bins = scores.groupBy(*by, floor(col("score") * n_bins).alias("position"))
    bins = bins.agg(*_label_counts(None), is_mixed)
    merged = _merge_score_ranges(
        bins,
        by,
        lit(0),
        F.sum(when(col("is_mixed"), _total_pair_count())).alias("unordered"),
    )
    is_imprecise = coalesce(_pair_fraction("unordered") > tolerance, lit(False))
    auc = _pair_fraction("doubled_wins").alias("auc")
    estimates = checkpoint_dataframe(
        merged.select(
            *by, "n_positive", "n_negative", auc, is_imprecise.alias("is_rough")
        )
    )
    within_tolerance = estimates.filter(~col("is_rough")).drop("is_rough")
    fallback_keys = estimates.filter("is_rough").select(*by)
    if fallback_keys.isEmpty():
        return within_tolerance
    return within_tolerance.unionByName(
        exact_auc(
            scores.join(broadcast_if_small(fallback_keys), list(by), "left_semi"), by
        )
    )
