"""Fit Spark ML classifiers on weighted cells, with adjustments to match training on unaggregated rows."""

import logging
import time
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, count, explode, least, lit

from beatbook.evaluation.leaderboard import MODEL_NAMES
from beatbook.functions.draws import SEED
from beatbook.functions.rates import count_where, sum_or_zero
from beatbook.learning.features import (
    ASSEMBLER_INPUT_COLUMNS,
    build_assembler,
    fit_indexers,
    index_categories,
)
from beatbook.learning.model import ArrestModel, FitTiming, utc_now
from beatbook.learning.prepare import (
    FEATURE_COLUMNS,
    filter_complete_rows,
    aggregate_feature_cells,
)
from beatbook.session import run_in_parallel
from beatbook.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

# Default Spark ML parameters for the three classifiers.
HYPERPARAMETERS = {
    "logistic": {"maxIter": 100, "regParam": 0.01},
    "forest": {
        "numTrees": 100,
        "maxDepth": 5,
        "maxBins": 64,
        "featureSubsetStrategy": "sqrt",
        "seed": SEED,
    },
    "boosted": {"maxIter": 50, "maxDepth": 5, "maxBins": 64, "seed": SEED},
}
# The forest's bootstrap samples each weighted row as a unit, so a cell is split into this many equal-weight rows (at
# most one per source row). A tree then misses a high-weight cell entirely with probability e^-5, which is below 1%.
PIECES_PER_CELL = 5

# The variance of a 0/1 label is half its Gini impurity, so regression trees yield a Gini forest that predicts
# the arrest probability. They also find the optimal split on crime type, by ordering the types by arrest rate.
# Spark's classification trees order them by arrest count, which misses rare types with high rates.
_ESTIMATORS = {
    "logistic": LogisticRegression,
    "forest": RandomForestRegressor,
    "boosted": GBTClassifier,
}
_CELLS_PER_TASK = 6_000


class TrainingSet:
    """Weighted training cells, the ``encoder`` fitted on them, and the encoded ``points``. Reusable across models.

    ``feature_seconds`` is the time spent building the category index and encoding the cells.
    """

    def __init__(self, cells: DataFrame, max_categories: int | None = None) -> None:
        weight = col("weight")
        key_cols = [*FEATURE_COLUMNS, "label"]
        self.spark = cells.sparkSession
        self.cells = checkpoint_dataframe(cells.select(*key_cols, weight))
        n_cells, self.n_rows, self.n_arrests, self._squared_weights = self.cells.agg(
            count("*"),
            sum_or_zero(weight),
            count_where(col("label") == 1, "weight"),
            sum_or_zero(weight**2),
        ).first()
        timer_start = time.perf_counter()
        self._indexers = fit_indexers(
            index_categories(self.cells, weight="weight"), max_categories=max_categories
        )
        self.encoder = PipelineModel([*self._indexers, build_assembler()])
        # Deterministic partitioning and sort order make seeded models reproducible across clusters.
        partitioned_df = self.cells.repartition(
            n_cells // _CELLS_PER_TASK + 1, *key_cols
        ).sortWithinPartitions(*key_cols)
        self.points = checkpoint_dataframe(
            self.encoder.transform(partitioned_df).select(
                *ASSEMBLER_INPUT_COLUMNS, "features", "label", weight
            )
        )
        self.feature_seconds = time.perf_counter() - timer_start

    @classmethod
    def of_incidents(
        cls, incidents: DataFrame, max_categories: int | None = None
    ) -> "TrainingSet":
        """Build a training set from all complete incidents."""
        return cls(
            aggregate_feature_cells(filter_complete_rows(incidents)), max_categories
        )

    @property
    def has_both_labels(self) -> bool:
        """Whether there are incidents with and without an arrest."""
        return 0 < self.n_arrests < self.n_rows

    def penalty(self, reg_param: float, ddof: int = 1) -> float:
        """Rescale ``reg_param`` so that it regularises the weighted cells as it would the unaggregated rows.

        Spark penalises coefficients by their feature's variance. Its weighted variance has the denominator
        W - sum(w^2)/W, whereas the variance of W unweighted rows has the denominator W - ``ddof``.
        """
        if self.n_rows <= ddof:
            return reg_param
        return (
            reg_param
            * max(self.n_rows - self._squared_weights / self.n_rows, 0)
            / (self.n_rows - ddof)
        )

    def fit(
        self, name: str, pieces_per_cell: int = PIECES_PER_CELL, **overrides
    ) -> ArrestModel:
        """Train one of the classifiers in ``HYPERPARAMETERS``. ``overrides`` add or replace Spark ML parameters.

        A higher ``pieces_per_cell`` brings the forest closer to row-level bootstrap sampling, but trains more slowly.
        """
        if not self.n_rows:
            return ArrestModel(None)
        started_at = utc_now()
        timer_start = time.perf_counter()
        estimator = self._learner(name, {**HYPERPARAMETERS[name], **overrides})
        classifier = estimator.fit(
            self._in_pieces(pieces_per_cell) if name == "forest" else self.points
        )
        timing = FitTiming(
            started_at, self.feature_seconds, time.perf_counter() - timer_start
        )
        log.info(
            "Trained the %s model on %d rows in %.1f s",
            name,
            self.n_rows,
            timing.train_seconds,
        )
        return ArrestModel(PipelineModel([*self.encoder.stages, classifier]), timing)

    def fit_in_turn(
        self, model_names: Sequence[str] = MODEL_NAMES
    ) -> dict[str, ArrestModel]:
        """Train several classifiers sequentially, so that their timings are comparable."""
        return {name: self.fit(name) for name in model_names}

    def fit_side_by_side(
        self, model_names: Sequence[str] = MODEL_NAMES
    ) -> dict[str, ArrestModel]:
        """Train several classifiers in parallel. This is faster, but contention for cores makes timings unreliable."""
        return dict(
            zip(
                model_names,
                run_in_parallel(self.spark, self.fit, model_names),
                strict=True,
            )
        )

    def _learner(self, name: str, params: dict) -> Estimator:
        """Build the estimator, adjusting its parameters for the cell weights and category cardinality."""
        if name == "logistic":
            adjusted_params = {"regParam": self.penalty(params["regParam"])}
        else:
            n_categories = max(len(indexer.labels) for indexer in self._indexers)
            adjusted_params = {
                "maxBins": max(params["maxBins"], n_categories),
                "cacheNodeIds": name == "forest",
            }
        return _ESTIMATORS[name](**params | adjusted_params, weightCol="weight")

    def _in_pieces(self, pieces_per_cell: int) -> DataFrame:
        if pieces_per_cell < 1:
            raise ValueError("pieces_per_cell must be at least 1.")
        n_pieces = least("weight", lit(pieces_per_cell)).cast("int")
        return self.points.withColumn(
            "weight", explode(array_repeat(col("weight") / n_pieces, n_pieces))
        )
