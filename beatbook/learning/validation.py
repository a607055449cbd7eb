"""Model validation: k-fold cross-validation, learning curves and out-of-time backtesting."""

from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc_nulls_last, rank, when

from beatbook.evaluation.metrics import with_all_metrics, with_auc
from beatbook.functions.draws import SEED
from beatbook.functions.rates import sum_or_zero
from beatbook.learning.model import ArrestModel
from beatbook.learning.prepare import (
    filter_complete_rows,
    aggregate_feature_cells,
    in_split,
    part,
)
from beatbook.learning.sweep import run_sweep, score_cells
from beatbook.learning.training import TrainingSet
from beatbook.operators.columns import filter_not_null
from beatbook.operators.sampling import TRAIN_TEST_FRACTIONS, random_split
from beatbook.session import run_in_parallel, create_small_dataframe
from beatbook.workspace import checkpoint_dataframe

DEPTHS = (3, 5, 8)
SAMPLE_PERCENTAGES = (1, 5, 25, 100)


def cross_validate_depth(
    incidents: DataFrame,
    depths: Sequence[int] = DEPTHS,
    n_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate the random forest and return its ROC AUC for each depth and fold.

    The depth with the highest mean AUC is flagged as ``chosen``, with ties going to the shallower depth.
    All models share one scan of the input. Each held-out fold is excluded from its model's training,
    including category encoding.
    """
    spark = incidents.sparkSession
    folds = range(1, n_folds + 1)
    split_df = random_split(
        filter_complete_rows(incidents), dict.fromkeys(folds, 1 / n_folds), seed
    )
    cells = checkpoint_dataframe(aggregate_feature_cells(split_df, "split_name"))
    n_complete = cells.agg(sum_or_zero("weight")).first()[0]
    train_sets = run_in_parallel(
        spark, lambda fold: TrainingSet(part(cells, ~in_split(fold))), folds
    )

    def fit_trial(params: tuple[int, int]) -> tuple[ArrestModel, DataFrame]:
        depth, fold = params
        return train_sets[fold - 1].fit("forest", maxDepth=depth), cells.filter(
            in_split(fold)
        )

    grid = list(product(sorted(depths, reverse=True), folds))
    scores = score_cells(dict(enumerate(run_in_parallel(spark, fit_trial, grid))))
    trials = [
        (run_id, depth, fold, n_complete, n_complete - train_sets[fold - 1].n_rows)
        for run_id, (depth, fold) in enumerate(grid)
    ]
    runs = create_small_dataframe(
        spark,
        trials,
        "run_id int, max_depth int, fold int, n_complete bigint, n_test bigint",
    )
    rank_window = Window.orderBy(desc_nulls_last("mean_auc"), "max_depth")
    depth_window = Window.partitionBy("max_depth").orderBy("fold")
    all_folds_window = depth_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_auc(runs, scores, "weight")
        .select(
            *runs.columns[1:],
            "auc",
            avg("auc").over(all_folds_window).alias("mean_auc")
        )
        .withColumn(
            "chosen", (rank().over(rank_window) == 1) & col("mean_auc").isNotNull()
        )
    )


def compute_learning_curve(
    incidents: DataFrame,
    percentages: Sequence[int] = SAMPLE_PERCENTAGES,
    seed: int = SEED,
) -> DataFrame:
    """Train random forests on increasing fractions of one training split and evaluate them on the same test set.

    The samples are nested, so they share one scan. Each training row's ``split_name`` is the smallest
    percentage that includes it, and test rows are assigned to split 0.
    """
    spark = incidents.sparkSession
    steps = sorted({*percentages, 100})
    increments = {
        pct: TRAIN_TEST_FRACTIONS["train"] * (pct - prev) / 100
        for prev, pct in pairwise([0, *steps])
    }
    split_df = random_split(
        filter_complete_rows(incidents),
        {**increments, 0: TRAIN_TEST_FRACTIONS["test"]},
        seed,
    )
    cells = checkpoint_dataframe(aggregate_feature_cells(split_df, "split_name"))
    samples = run_in_parallel(
        spark,
        lambda pct: TrainingSet(part(cells, col("split_name").between(1, pct))),
        steps,
    )
    forests = run_in_parallel(spark, lambda sample: sample.fit("forest"), samples)

    scores = score_cells(
        {
            pct: (forest, cells.filter(in_split(0)))
            for pct, forest in zip(steps, forests, strict=True)
        }
    )
    sizes = [(pct, sample.n_rows) for pct, sample in zip(steps, samples, strict=True)]
    runs = with_all_metrics(
        create_small_dataframe(spark, sizes, "run_id int, n_train bigint"),
        scores,
        "weight",
    )
    return runs.withColumnsRenamed({"run_id": "sample_pct", "n_rows": "n_test"}).select(
        "sample_pct", "n_train", "n_test", "n_skipped", "auc", "accuracy"
    )


def backtest_latest_year(incidents: DataFrame) -> DataFrame:
    """Train the three classifiers on all earlier years and evaluate them on the latest, ignoring null years."""
    cells = checkpoint_dataframe(
        aggregate_feature_cells(
            filter_complete_rows(filter_not_null(incidents, "incident_year")),
            "incident_year",
        )
    )
    latest_year = cells.agg(F.max("incident_year")).first()[0]
    split_name = when(col("incident_year") == latest_year, "test").otherwise("train")
    runs = run_sweep(cells.withColumn("split_name", split_name), timed=False).runs
    n_arrests = col("n_positive").alias("n_arrests")
    return runs.select(
        "model_name", "n_train", "n_test", "n_skipped", n_arrests, "auc", "accuracy"
    )
