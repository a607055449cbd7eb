"""Sampling, dataset splitting and column permutation.

The random variants treat each row independently, including duplicates. They are reproducible for the same files,
settings and seed, even across task retries, as long as they are applied to a scan rather than to shuffle
output. The hash-based variants operate per key and are deterministic regardless of partitioning.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    floor,
    lead,
    lit,
    rand,
    struct,
    when,
)

from beatbook.functions.draws import SEED, hash_uniform

SAMPLE_FRACTION = 0.05
TRAIN_TEST_FRACTIONS = {"train": 0.8, "test": 0.2}


def _assign_split(draw: Column, fractions: Mapping[str | int, float]) -> Column:
    """Map a uniform random draw to a split name using the cumulative ``fractions``."""
    if (
        not fractions
        or min(fractions.values()) < 0
        or abs(sum(fractions.values()) - 1) > 1e-9
    ):
        raise ValueError(
            f"Shares must not be negative and must sum to 1, got {dict(fractions)}."
        )
    *upper_bounds, (last_split, _) = zip(
        fractions, accumulate(fractions.values()), strict=True
    )
    return coalesce(
        *[when(draw < bound, name) for name, bound in upper_bounds], lit(last_split)
    )


def random_sample(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``."""
    return df.sample(fraction=fraction, seed=seed)


def split_by_draw(
    df: DataFrame, draw: Column, fractions: Mapping[str | int, float]
) -> DataFrame:
    """Add ``split_name`` based on a uniform random ``draw``, which is evaluated once per row."""
    return (
        df.withColumn("_draw", draw)
        .withColumn("split_name", _assign_split(col("_draw"), fractions))
        .drop("_draw")
    )


def random_split(
    df: DataFrame,
    fractions: Mapping[str | int, float] = TRAIN_TEST_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add a random ``split_name``. A single draw assigns each row to exactly one split, without sorting."""
    return split_by_draw(df, rand(seed), fractions)


def hash_sample(
    df: DataFrame, key: str, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample each key with probability ``fraction``, keeping all of its rows."""
    return df.filter(hash_uniform(col(key), "sample", seed) < fraction)


def hash_split(
    df: DataFrame,
    key: str,
    fractions: Mapping[str | int, float] = TRAIN_TEST_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` by hashing ``key``. Rows with the same key share a split, which is stable as data grows."""
    return split_by_draw(df, hash_uniform(col(key), "split", seed), fractions)


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], n_buckets: int, seed: int = SEED
) -> DataFrame:
    """Add a ``shuffled`` struct with the ``columns`` of another random row, using each row's values exactly once.

    Rows are randomly assigned to ``n_buckets`` buckets, and values are cyclically shifted by one row within each.
    This permutes the whole table with one balanced shuffle and no global row numbering.
    """
    window = Window.partitionBy(floor(col("_seat") * n_buckets)).orderBy("_seat")
    values = struct(*columns)
    shifted_values = coalesce(lead(values).over(window), first(values).over(window))
    return (
        df.withColumn("_seat", rand(seed))
        .withColumn("shuffled", shifted_values)
        .drop("_seat")
    )
