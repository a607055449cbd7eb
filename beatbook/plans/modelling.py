"""Jobs for model training, comparison, feature importance and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand

from beatbook.functions.draws import SEED
from beatbook.learning.holdout import Holdout
from beatbook.learning.importance import get_impurity_importances
from beatbook.learning.model import ArrestModel, FitTiming
from beatbook.learning.prepare import (
    SOURCE_COLUMNS,
    filter_complete_rows,
    aggregate_feature_cells,
)
from beatbook.learning.sweep import SweepResult, run_sweep
from beatbook.learning.training import TrainingSet
from beatbook.operators.columns import ensure_columns
from beatbook.operators.sampling import (
    SAMPLE_FRACTION,
    TRAIN_TEST_FRACTIONS,
    split_by_draw,
)
from beatbook.session import create_small_dataframe
from beatbook.sources.output import OutputFolder
from beatbook.upkeep.versions import has_change_kind


def with_sample_draw(records: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``sample_draw``, the random value that assigns a record to a split, unless the column already exists."""
    return ensure_columns(records, {"sample_draw": rand(seed)})


def sample_and_split(
    records: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Return the complete records with ``split_name`` set to 'train' or 'test' if sampled, otherwise 'unused'."""
    split_fractions = {
        **{name: weight * fraction for name, weight in TRAIN_TEST_FRACTIONS.items()},
        "unused": 1 - fraction,
    }
    return split_by_draw(
        filter_complete_rows(with_sample_draw(records, seed)),
        col("sample_draw"),
        split_fractions,
    )


def write_sweep(sweep: SweepResult, output: OutputFolder) -> dict[str, DataFrame]:
    """Write a sweep's result tables and return them keyed by name."""
    n_sample = (col("n_train") + col("n_test")).alias("n_sample")
    return output.write_all(
        {
            "row_counts": sweep.runs.select(
                "n_complete", n_sample, "n_train", "n_test"
            ).distinct(),
            "model_metrics": sweep.results(),
            "model_comparison": sweep.comparison(),
            "champion": sweep.champion(),
            "feature_importances": get_impurity_importances(
                output.spark, sweep.models["forest"]
            ),
        }
    )


def compare_models(
    records: DataFrame,
    output: OutputFolder,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Train and evaluate the three classifiers on a sample of the complete records, with an 80/20 train/test split.

    Training time doesn't grow with the row count, so ``fraction=1`` costs little more than a small sample.
    """
    sweep = run_sweep(
        aggregate_feature_cells(sample_and_split(records, fraction, seed), "split_name")
    )
    return write_sweep(sweep, output)["model_metrics"]


def _build_training_report(
    model_name: str, training_set: TrainingSet, timing: FitTiming
) -> DataFrame:
    row = (
        model_name,
        training_set.n_rows,
        timing.train_seconds,
        timing.feature_seconds,
        timing.fit_seconds,
    )
    schema = "model_name string, n_train bigint, train_seconds double, feature_seconds double, fit_seconds double"
    return create_small_dataframe(training_set.spark, [row], schema)


def train_and_score(
    incidents: DataFrame, model_name: str, output: OutputFolder
) -> DataFrame:
    """Train one classifier on 80% of the complete incidents, and return all complete incidents with their scores.

    Also writes the training row count and training time to the ``training`` table.
    """
    holdout = Holdout(incidents)
    model = holdout.training_set.fit(model_name)
    output.write(
        "training",
        _build_training_report(model_name, holdout.training_set, model.timing),
    )
    features = (
        "primary_type",
        "hour",
        col("domestic_str").cast("boolean").alias("domestic"),
        "district",
    )
    return holdout.scored_by(model).select(
        "incident_id", *features, "label", "split_name", "probability", "prediction"
    )


def train_and_save(
    incidents: DataFrame, model_dir: str, model_name: str = "forest"
) -> DataFrame:
    """Train a classifier on all complete incidents, save it with its category encodings, and return a training report."""
    training_set = TrainingSet.of_incidents(incidents)
    model = training_set.fit(model_name)
    model.save(training_set.spark, model_dir)
    return _build_training_report(model_name, training_set, model.timing)


def _score_with_saved_model(df: DataFrame, model_dir: str, *key_cols: str) -> DataFrame:
    model = ArrestModel.load(df.sparkSession, model_dir)
    return model.score_table(df.select(*key_cols, *SOURCE_COLUMNS)).drop(
        *SOURCE_COLUMNS
    )


def score_records(
    records: DataFrame, model_dir: str, output: OutputFolder
) -> DataFrame:
    """Score records with a saved model and write each ID, status, probability and prediction to ``scores``."""
    return output.write(
        "scores", _score_with_saved_model(records, model_dir, "incident_id")
    )


def score_reports(feed: DataFrame, model_dir: str, output: OutputFolder) -> DataFrame:
    """Write ``scores`` for the feed's new incidents. Redeliveries are deduplicated last, once the rows are narrow."""
    scores = _score_with_saved_model(
        feed.filter(has_change_kind("new")), model_dir, "message_id", "incident_id"
    )
    return output.write("scores", scores.distinct())
