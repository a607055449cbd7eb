"""Scoring and persistence for a trained classifier and its category indexers."""

from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from beatbook.learning.features import CODE_COLUMNS, encoding_status
from beatbook.learning.prepare import FEATURE_COLUMNS, with_features
from beatbook.sources import filesystem
from beatbook.workspace import broadcast_if_small

# Avoids a name collision: the input of a saved pipeline may already have a ``domestic_str`` column.
_DOMESTIC_TEXT_COLUMN = "_domestic_text"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the timestamps in the logs."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


class FitTiming(NamedTuple):
    """Fit start time, feature encoding duration and fit duration; all None if the model wasn't fitted in this run."""

    started_at: datetime | None = None
    feature_seconds: float | None = None
    fit_seconds: float | None = None

    @property
    def train_seconds(self) -> float | None:
        """Total feature encoding and fit time. Shared encoding time counts in full for each model."""
        return (
            None
            if self.fit_seconds is None
            else self.feature_seconds + self.fit_seconds
        )


@dataclass(frozen=True)
class ArrestModel:
    """An arrest model. ``pipeline`` holds indexers, assembler and classifier, or is None if the training set was empty."""

    pipeline: PipelineModel | None
    timing: FitTiming = FitTiming()

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``status``, the arrest ``probability`` and the 0/1 ``prediction`` to a batch or streaming DataFrame.

        No rows are dropped. ``probability`` and ``prediction`` are null unless ``status`` is ``ok``.
        """
        scored_df = with_features(df)
        has_code = [lit(False)]
        probability = lit(None).cast("double")
        if self.pipeline is not None:
            *indexers, assembler, classifier = self.pipeline.stages
            for indexer in indexers:
                # Assign unseen values an extra index after the last one instead of skipping their rows.
                scored_df = indexer.transform(
                    scored_df, {indexer.handleInvalid: "keep"}
                )
            scored_df = classifier.transform(assembler.transform(scored_df))
            has_code = [
                col(indexer.getOutputCol()) < len(indexer.labels)
                for indexer in indexers
            ]
            probability = _arrest_probability(classifier)
        status = encoding_status(has_code).alias("status")
        scored_df = scored_df.select(
            *df.columns, status, when(status == "ok", probability).alias("probability")
        )
        return scored_df.withColumn(
            "prediction", (col("probability") > 0.5).cast("int")
        )

    def score_table(self, df: DataFrame, cells: DataFrame | None = None) -> DataFrame:
        """Score a large table like :meth:`score`, running the model once per distinct feature combination.

        Finding the combinations takes an extra pass over ``df``, unless its aggregated ``cells`` are provided.
        """
        features_df = with_features(df)
        combinations = (
            (features_df if cells is None else cells)
            .select(*FEATURE_COLUMNS)
            .distinct()
        )
        scored_df = features_df.join(
            broadcast_if_small(self.score(combinations)), list(FEATURE_COLUMNS), "left"
        )
        # Null join keys never match, so rows with a missing feature have no status yet.
        status = coalesce("status", lit("incomplete")).alias("status")
        return scored_df.select(*df.columns, status, "probability", "prediction")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as the next version in ``model_dir``. Readers see the previous version until it is committed.

        Each version's ``pipeline`` subdirectory is a plain Spark ML pipeline that any application can load. It takes
        ``primary_type``, ``hour``, ``domestic`` and ``district``, adds the ``probability`` of an arrest and the 0/1
        ``prediction``, and skips rows with a missing feature or an unseen category.
        """
        version_dir = f"{model_dir}/version-{max(_list_saved_versions(spark, model_dir), default=0) + 1}"
        if self.pipeline is not None:
            _wrap_with_sql_stages(self.pipeline).write().overwrite().save(
                f"{version_dir}/pipeline"
            )
        filesystem.commit(spark, version_dir)

    @staticmethod
    def exists(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a committed model version."""
        return bool(_list_saved_versions(spark, model_dir))

    @staticmethod
    def pipeline_path(spark: SparkSession, model_dir: str) -> str | None:
        """Return the pipeline path of the latest committed version in ``model_dir``, or None if it has no pipeline."""
        versions = _list_saved_versions(spark, model_dir)
        if not versions:
            raise FileNotFoundError(f"{model_dir} holds no complete model.")
        version_dir = f"{model_dir}/version-{max(versions)}"
        return (
            f"{version_dir}/pipeline"
            if "pipeline" in filesystem.child_names(spark, version_dir)
            else None
        )

    @staticmethod
    def load(spark: SparkSession, model_dir: str) -> "ArrestModel":
        """Load the latest committed model version from ``model_dir``."""
        path = ArrestModel.pipeline_path(spark, model_dir)
        if path is None:
            return ArrestModel(None)
        stages = [
            stage
            for stage in PipelineModel.load(path).stages
            if not isinstance(stage, SQLTransformer)
        ]
        type_indexer, domestic_indexer, *remaining_stages = stages
        return ArrestModel(
            PipelineModel(
                [
                    type_indexer,
                    domestic_indexer.setInputCol("domestic_str"),
                    *remaining_stages,
                ]
            )
        )


def _wrap_with_sql_stages(pipeline: PipelineModel) -> PipelineModel:
    """Wrap the pipeline in two SQL stages that give all model types the same input and output schema."""
    type_indexer, domestic_indexer, assembler, classifier = pipeline.stages
    intermediate_cols = [
        _DOMESTIC_TEXT_COLUMN,
        *CODE_COLUMNS.values(),
        "features",
        "prediction",
    ]
    probability_sql = "least(greatest(prediction, 0D), 1D)"
    if classifier.hasParam("probabilityCol"):
        # SQL can't index a vector, but a dense vector casts losslessly to a JSON array string.
        probability_sql = "from_json(CAST(probability AS STRING), 'array<double>')[1]"
        intermediate_cols += ["rawPrediction", "probability"]
    input_stage = SQLTransformer(
        statement=f"SELECT *, CAST(domestic AS STRING) AS {_DOMESTIC_TEXT_COLUMN} FROM __THIS__ "
        "WHERE hour IS NOT NULL AND district IS NOT NULL"
    )
    output_stage = SQLTransformer(
        statement=f"SELECT * EXCEPT ({', '.join(intermediate_cols)}), {probability_sql} AS probability, "
        f"CAST({probability_sql} > 0.5D AS INT) AS prediction FROM __THIS__"
    )
    domestic_indexer = domestic_indexer.copy().setInputCol(_DOMESTIC_TEXT_COLUMN)
    return PipelineModel(
        [
            input_stage,
            type_indexer,
            domestic_indexer,
            assembler,
            classifier,
            output_stage,
        ]
    )


def _arrest_probability(classifier: Model) -> Column:
    """Return the expression that extracts the arrest probability from a fitted model's output."""
    if classifier.hasParam("probabilityCol"):
        return vector_to_array("probability")[1]
    # The forest predicts a mean of labels, which rounding error can push just outside [0, 1].
    return least(greatest("prediction", lit(0.0)), lit(1.0))


def _list_saved_versions(spark: SparkSession, model_dir: str) -> list[int]:
    names = [
        name
        for name in filesystem.child_names(spark, model_dir)
        if name.startswith("version-")
    ]
    return [
        int(name.split("-")[1])
        for name in names
        if filesystem.is_committed(spark, f"{model_dir}/{name}")
    ]
