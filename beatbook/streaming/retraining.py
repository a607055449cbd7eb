"""Champion/challenger retraining from the change feed. The champion is only replaced by a better model.

The weighted feature cells of the current incidents are updated incrementally, so a new *generation* of models
never rescans the table's features. Generation 0 is trained on the stored incidents, and each micro-batch that
changes the cells adds a generation. The train/holdout split is a deterministic hash of the incident id, so the
incidents used to compare challengers with the champion never leak into any generation's training data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_xor, col, desc, xxhash64

from beatbook.evaluation.leaderboard import MODEL_NAMES
from beatbook.functions.rates import sum_or_zero
from beatbook.learning.model import ArrestModel
from beatbook.learning.prepare import (
    SOURCE_COLUMNS,
    filter_complete_rows,
    aggregate_feature_cells,
    in_split,
)
from beatbook.learning.sweep import score_cells
from beatbook.learning.training import TrainingSet
from beatbook.operators.roc import exact_auc
from beatbook.operators.sampling import hash_split
from beatbook.session import create_small_dataframe
from beatbook.streaming.runner import LiveTable, run
from beatbook.upkeep.running_tally import IncrementalAggregate

CHALLENGER_EVALUATIONS = LiveTable(
    "contests",
    "generation int, model_name string, n_train bigint, n_holdout bigint, auc double, "
    "champion_generation int, champion_name string, champion_auc double, promoted boolean, cells_digest bigint",
    ("generation", "model_name"),
)


def _split_feature_cells(incidents: DataFrame) -> DataFrame:
    return aggregate_feature_cells(
        hash_split(filter_complete_rows(incidents), "incident_id"), "split_name"
    )


def _compute_holdout_aucs(
    models: Sequence[ArrestModel], holdout: DataFrame, base_rate: float
) -> list[float | None]:
    """Return each model's ROC AUC on the full holdout set. Rows a model can't encode are scored with the base rate."""
    trained_runs = {
        run_id: (model, holdout)
        for run_id, model in enumerate(models)
        if model.pipeline is not None
    }
    if not trained_runs:
        return [None] * len(models)
    scores = score_cells(trained_runs).fillna(base_rate, ["score"])
    auc_by_run = dict(
        exact_auc(scores, ["run_id"], "weight")
        .select("run_id", "auc")
        .take(len(models))
    )
    return [auc_by_run.get(run_id) for run_id in range(len(models))]


class Retrainer:
    """Retrains models and stores the champions and the evaluation log in ``output_dir``.

    The best challenger is promoted if its ROC AUC exceeds the champion's by more than ``min_gain``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model_names: Sequence[str] = MODEL_NAMES,
        min_gain: float = 0.0,
    ) -> None:
        self._spark, self._output_dir = spark, output_dir
        self._model_names = model_names
        self._min_gain = min_gain
        self._contests = CHALLENGER_EVALUATIONS.open(spark, output_dir)
        self._cells = IncrementalAggregate(
            spark,
            f"{output_dir}/training_cells",
            [*SOURCE_COLUMNS, "arrest"],
            _split_feature_cells,
            ["weight"],
        )

    def follow(
        self, incidents: DataFrame, feed: DataFrame, interval: str | None = None
    ) -> DataFrame:
        """Load ``incidents``, retrain after each micro-batch that changes the cells, and return :meth:`history`."""
        self._cells.load(incidents)
        self._retrain_if_changed()

        def process_batch(batch: DataFrame, _: int) -> None:
            self._cells.apply(batch)
            self._retrain_if_changed()

        run(
            self._spark,
            feed.writeStream.foreachBatch(process_batch),
            self._contests.path,
            interval,
        )
        return self.history()

    def history(self) -> DataFrame:
        """Return each challenger's evaluation against the champion, with its promotion and serving status."""
        champion = self._champion()
        is_latest = col("generation") == (champion.generation if champion else -1)
        return (
            self._contests.read()
            .drop("cells_digest")
            .withColumn("in_service", col("promoted") & is_latest)
        )

    def model_in_service(self) -> ArrestModel:
        """Load the most recently promoted model. If there is none, return an untrained model that scores nothing."""
        champion = self._champion()
        return (
            ArrestModel.load(self._spark, self._model_dir(champion.generation))
            if champion
            else ArrestModel(None)
        )

    def _model_dir(self, generation: int) -> str:
        return f"{self._output_dir}/champions/generation-{generation}"

    def _champion(self) -> Row | None:
        promoted = (
            self._contests.read().filter("promoted").select("generation", "model_name")
        )
        return promoted.orderBy(desc("generation")).first()

    def _retrain_if_changed(self) -> None:
        """Retrain if the feature cells have changed since the last evaluation.

        Comparing with the pre-batch cells instead would miss changes when a batch is replayed.
        """
        cells = self._cells.table.read()
        generation = self._contests.version
        digest = cells.agg(bit_xor(xxhash64(*cells.columns))).first()[0] or 0
        if (
            generation < 0
            or self._contests.written(generation).first().cells_digest != digest
        ):
            self._hold_contest(generation + 1, cells, digest)

    def _hold_contest(self, generation: int, cells: DataFrame, digest: int) -> None:
        """Train and evaluate one generation. A promotion takes effect only when its log rows are committed."""
        training_set = TrainingSet(cells.filter(in_split("train")))
        holdout = cells.filter(in_split("test"))
        challengers = training_set.fit_side_by_side(self._model_names)
        base_rate = training_set.n_arrests / max(training_set.n_rows, 1)
        champion_auc, *challenger_aucs = _compute_holdout_aucs(
            [self.model_in_service(), *challengers.values()], holdout, base_rate
        )

        auc_threshold = (
            float("-inf") if champion_auc is None else champion_auc + self._min_gain
        )
        auc_by_name = dict(zip(challengers, challenger_aucs, strict=True))
        eligible_names = [
            name
            for name, auc in auc_by_name.items()
            if auc is not None and auc > auc_threshold
        ]
        best_name = max(eligible_names, key=auc_by_name.get, default=None)
        if best_name:
            challengers[best_name].save(self._spark, self._model_dir(generation))

        sizes = training_set.n_rows, holdout.agg(sum_or_zero("weight")).first()[0]
        champion = (*(self._champion() or (None, None)), champion_auc)
        rows = [
            (generation, name, *sizes, auc, *champion, name == best_name, digest)
            for name, auc in auc_by_name.items()
        ]
        self._contests.upsert(
            create_small_dataframe(
                self._spark, rows, CHALLENGER_EVALUATIONS.schema
            ).coalesce(1),
            generation,
        )
