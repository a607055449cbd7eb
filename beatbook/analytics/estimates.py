"""Approximate aggregations that use sampling or fixed-size sketches to avoid large shuffles."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    rint,
    spark_partition_id,
    when,
    xxhash64,
)

from beatbook.analytics.overview import arrest_rate, tally
from beatbook.functions.draws import SEED
from beatbook.functions.rates import wilson_interval
from beatbook.operators.columns import filter_not_null
from beatbook.operators.sampling import SAMPLE_FRACTION, random_sample

# 2^15 registers give a standard error of about 0.6%.
_HLL_REGISTER_BITS = 15
# Merge per-partition sketches into this many groups first, so no single task has to merge them all.
_MERGE_GROUPS = 256


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)


def estimate_rates_from_sample(
    incidents: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Estimate each type's count and arrest rate from a sample, with a 95% Wilson interval for the rate."""
    counts = tally(random_sample(incidents, fraction, seed), "primary_type").select(
        "*", arrest_rate()
    )
    lower_bound, upper_bound = wilson_interval(col("arrest_rate"), col("outcomes"))
    return counts.select(
        "primary_type",
        col("reports").alias("sample_rows"),
        col("outcomes").alias("sample_flags"),
        rint(col("reports") / fraction).cast("bigint").alias("est_reports"),
        col("arrest_rate").alias("est_rate"),
        lower_bound.alias("rate_low"),
        upper_bound.alias("rate_high"),
    )


def estimate_distinct_counts(incidents: DataFrame) -> DataFrame:
    """Estimate distinct case and block counts per district and citywide from the same HyperLogLog sketches."""
    sketch_inputs = {"n_cases": col("case_number"), "n_blocks": col("block")}
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch_aggs = [
        hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _HLL_REGISTER_BITS
        ).alias(name)
        for name, column in sketch_inputs.items()
    ]
    partial_sketches = _with_merge_group(incidents).groupBy("district", "merge_group")
    partial_sketches = partial_sketches.agg(count("*").alias("reports"), *sketch_aggs)
    estimates = partial_sketches.rollup("district").agg(
        (grouping("district") == 1).alias("citywide"),
        F.sum("reports").alias("reports"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ],
    )
    return estimates.select("citywide", "district", "reports", *sketch_inputs)


def find_frequent_blocks(incidents: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy-hitter blocks among the reports with a non-null block.

    Returns every block with a share of at least ``min_share`` and none below ``min_share / 2``.
    A frequent-items sketch with m counters has an error below 3.5/m of the row count. The sketch is sized to
    keep that under ``min_share / 4``, and the filter threshold is midway between the two share bounds.
    """
    n_counters = math.ceil(20 / min_share)
    n_candidates = math.ceil(2 / min_share)
    sketch_agg = call_function("approx_top_k_accumulate", col("block"), lit(n_counters))
    grouped = _with_merge_group(filter_not_null(incidents, "block")).groupBy(
        "merge_group"
    )
    partial_sketches = grouped.agg(
        sketch_agg.alias("sketch"), count("*").alias("n_total")
    )
    merge_agg = call_function("approx_top_k_combine", col("sketch"), lit(n_counters))
    # Spark can't combine zero sketches. Group by a constant so that empty input yields no rows instead.
    merged = partial_sketches.groupBy(lit("city")).agg(
        merge_agg.alias("sketch"), F.sum("n_total").alias("n_total")
    )
    candidates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(n_candidates)
    )
    return (
        merged.select("n_total", inline(candidates))
        .filter(col("count") >= 0.75 * min_share * col("n_total"))
        .select(
            col("item").alias("block"), col("count").alias("est_reports"), "n_total"
        )
    )
