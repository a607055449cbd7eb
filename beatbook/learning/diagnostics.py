"""Model-free feature diagnostics: information gain and distribution drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, try_divide, when

from beatbook.functions.rates import count_where, entropy_bits
from beatbook.learning.prepare import (
    FEATURES,
    SOURCE_COLUMNS,
    filter_complete_rows,
    aggregate_feature_cells,
    with_features,
)
from beatbook.operators.margins import aggregate_by_dimension
from beatbook.session import create_small_dataframe
from beatbook.upkeep.versions import new_reports

# Smaller gains are floating-point noise.
_MIN_GAIN = 1e-9


def compute_information_gain(incidents: DataFrame) -> DataFrame:
    """Compute the label entropy, conditional entropy and information gain for each feature, in bits."""
    n_rows = col("n_rows")
    n_arrests = col("n_arrests")
    count_exprs = [
        F.sum("weight").alias("n_rows"),
        count_where(col("label") == 1, "weight").alias("n_arrests"),
    ]
    value_counts = aggregate_by_dimension(
        aggregate_feature_cells(filter_complete_rows(incidents)), FEATURES, count_exprs
    )
    entropies = value_counts.groupBy(col("dimension").alias("feature")).agg(
        count("*").alias("n_values"),
        entropy_bits(F.sum(n_arrests), F.sum(n_rows)).alias("label_entropy"),
        (F.sum(n_rows * entropy_bits(n_arrests, n_rows)) / F.sum(n_rows)).alias(
            "remaining_entropy"
        ),
    )
    gain = col("label_entropy") - col("remaining_entropy")
    return entropies.withColumn("gain", when(gain >= _MIN_GAIN, gain).otherwise(0.0))


def compute_feature_drift(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each feature's total variation distance between stored and newly reported incidents.

    Also counts the values that appear only in new reports, and the rows with those values. Null counts as a value.
    """
    existing_df = incidents.select(*SOURCE_COLUMNS, lit(False).alias("is_new"))
    new_df = new_reports(feed, *SOURCE_COLUMNS).select(*SOURCE_COLUMNS, lit(True))
    count_exprs = [
        count_if(~col("is_new")).alias("n_old"),
        count_if("is_new").alias("n_new"),
    ]
    cells = (
        with_features(existing_df.union(new_df))
        .groupBy(*FEATURES.values())
        .agg(*count_exprs)
    )
    sum_exprs = [F.sum(column).alias(column) for column in ("n_old", "n_new")]
    value_counts = aggregate_by_dimension(cells, FEATURES, sum_exprs).withColumnRenamed(
        "dimension", "feature"
    )

    feature_window = Window.partitionBy("feature")
    is_unseen = col("n_old") == 0
    old_share, new_share = (
        try_divide(column, F.sum(column).over(feature_window))
        for column in ("n_old", "n_new")
    )
    drift_stats = (
        value_counts.withColumn("gap", F.abs(old_share - new_share))
        .groupBy("feature")
        .agg(
            F.sum("n_old").alias("n_old"),
            F.sum("n_new").alias("n_new"),
            (F.sum("gap") / 2).alias("distance"),
            count_if(is_unseen).alias("unseen_values"),
            count_where(is_unseen, "n_new").alias("unseen_rows"),
        )
    )
    features_df = create_small_dataframe(
        incidents.sparkSession, [(name,) for name in FEATURES], "feature string"
    )
    # Safe to broadcast: the statistics have one row per feature.
    joined_df = features_df.join(broadcast(drift_stats), "feature", "left")
    return joined_df.fillna(0, ["n_old", "n_new", "unseen_values", "unseen_rows"])
