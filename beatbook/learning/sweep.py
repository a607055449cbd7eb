"""Train several models on one split and evaluate them on the same held-out incidents."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from beatbook.evaluation import leaderboard
from beatbook.evaluation.metrics import with_all_metrics
from beatbook.functions.confusion import CONFUSION_CELLS
from beatbook.functions.rates import count_where, sum_or_zero
from beatbook.learning.model import ArrestModel
from beatbook.learning.prepare import in_split, part
from beatbook.learning.training import TrainingSet
from beatbook.session import create_small_dataframe
from beatbook.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

_RUN_SCHEMA = (
    "run_id int, model_name string, started_at timestamp_ntz, feature_seconds double, fit_seconds double, "
    "train_seconds double, n_complete bigint, n_train bigint, n_test bigint"
)
_COMPARISON_COLUMNS = leaderboard.COMPARED_METRICS | {
    name: name for name in ("feature_seconds", "fit_seconds")
}
_METRICS = ("auc", "accuracy", "weighted_f1", "weighted_precision", "weighted_recall")


def score_cells(runs: Mapping[int, tuple[ArrestModel, DataFrame]]) -> DataFrame:
    """Score each run's cells with its model and return a weighted score log. Unseen categories get a null score."""
    scored_dfs = [
        model.score(cells).select(
            lit(run_id).alias("run_id"),
            "label",
            col("probability").alias("score"),
            "prediction",
            "weight",
        )
        for run_id, (model, cells) in runs.items()
    ]
    return checkpoint_dataframe(reduce(DataFrame.union, scored_dfs))


@dataclass(frozen=True)
class SweepResult:
    """The trained models of a sweep. ``runs`` holds one row of counts and test metrics per model."""

    training_set: TrainingSet
    models: dict[str, ArrestModel]
    runs: DataFrame

    def results(self) -> DataFrame:
        """Return each model's row counts, confusion matrix counts, metrics and champion flag."""
        count_cols = ("n_complete", "n_train", "n_test", "n_skipped")
        return self.runs.select(
            "model_name", *count_cols, *CONFUSION_CELLS, *_METRICS, "champion"
        )

    def comparison(self) -> DataFrame:
        """Return one row per metric and one column per model, including encoding, fit and total training times."""
        metric_order = array_position(lit(list(_COMPARISON_COLUMNS)), col("metric"))
        return (
            leaderboard.comparison(self.runs, list(self.models), _COMPARISON_COLUMNS)
            .drop("sweep_id")
            .orderBy(metric_order)
        )

    def champion(self) -> DataFrame:
        """Return one row with the best and second-best models by AUC, with nulls where there is no such model."""
        return leaderboard.select_champions(self.runs).drop("sweep_id", "run_id")


def run_sweep(cells: DataFrame, timed: bool = True) -> SweepResult:
    """Train the three classifiers on the cells with ``split_name`` 'train' and evaluate on those with 'test'.

    Cells in any other split only count towards ``n_complete``. If ``timed``, the models are fitted sequentially and
    the caller should run nothing else concurrently. Otherwise they are fitted in parallel.
    """
    cells = checkpoint_dataframe(cells)
    n_complete, n_test = cells.agg(
        sum_or_zero("weight"), count_where(in_split("test"), "weight")
    ).first()
    training_set = TrainingSet(part(cells, in_split("train")))
    log.info(
        "Of %d complete rows, %d are for training and %d for testing",
        n_complete,
        training_set.n_rows,
        n_test,
    )
    models = training_set.fit_in_turn() if timed else training_set.fit_side_by_side()

    test_cells = cells.filter(in_split("test"))
    scores = score_cells(
        {run_id: (model, test_cells) for run_id, model in enumerate(models.values())}
    )
    run_rows = [
        (
            run_id,
            name,
            *model.timing,
            model.timing.train_seconds,
            n_complete,
            training_set.n_rows,
            n_test,
        )
        for run_id, (name, model) in enumerate(models.items())
    ]
    runs = create_small_dataframe(cells.sparkSession, run_rows, _RUN_SCHEMA)
    runs = runs.withColumns({"sweep_id": lit(0), "train_order": col("run_id")})
    is_champion = leaderboard.rank_by_metric("auc").eqNullSafe(1)
    runs = with_all_metrics(runs, scores, "weight").withColumn("champion", is_champion)
    return SweepResult(training_set, models, checkpoint_dataframe(runs))
