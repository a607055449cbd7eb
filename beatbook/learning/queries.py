"""Named queries over a data directory for data preparation, feature encoding, model validation and interpretation."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.learning import (
    diagnostics,
    effects,
    features,
    importance,
    prepare,
    validation,
)
from beatbook.learning.holdout import Holdout
from beatbook.learning.training import TrainingSet
from beatbook.operators import sampling
from beatbook.sources.schemas import INCIDENT_COLUMNS
from beatbook.sources.tables import read_table

_SPLIT_COLUMNS = (
    "incident_id",
    "date_text",
    "primary_type",
    "arrest",
    "domestic",
    "district",
)


def derive_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each incident's hour of day, 0/1 label and domestic flag as a string."""
    df = prepare.with_model_columns(read_table(spark, data_dir, "incidents"))
    return df.select("incident_id", "date_text", "hour", "label", "domestic_str")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that have all four features and a label, with ``hour`` added."""
    return prepare.filter_complete_rows(
        read_table(spark, data_dir, "incidents")
    ).select(*INCIDENT_COLUMNS, "hour")


def sample_five_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 5% random sample of the incidents."""
    return sampling.random_sample(read_table(spark, data_dir, "incidents"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each row to the training (80%) or test (20%) split."""
    return sampling.random_split(
        read_table(spark, data_dir, "incidents").select(
            *_SPLIT_COLUMNS, "incident_year"
        )
    )


def stable_sample_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a 5% sample and split it 80/20 by hashing the incident ID, so the result is independent of file layout."""
    df = read_table(spark, data_dir, "incidents").select(*_SPLIT_COLUMNS)
    return sampling.hash_split(sampling.hash_sample(df, "incident_id"), "incident_id")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the crime types and domestic flag values by descending frequency."""
    return features.index_categories(
        prepare.filter_complete_rows(read_table(spark, data_dir, "incidents"))
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete incident's feature vector as scalar columns alongside the raw categories."""
    return features.unpack_feature_vectors(
        features.build_feature_vectors(read_table(spark, data_dir, "incidents"))
    )


def encode_new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new reports with the stored incidents' category index, flagging failures in ``status``."""
    feed = read_table(spark, data_dir, "incident_feed")
    return features.encode_reports(feed, read_table(spark, data_dir, "incidents"))


def feature_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's information gain for the arrest label, in bits."""
    return diagnostics.compute_information_gain(
        read_table(spark, data_dir, "incidents")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between stored incidents and new reports."""
    incidents = read_table(spark, data_dir, "incidents")
    return diagnostics.compute_feature_drift(
        incidents, read_table(spark, data_dir, "incident_feed")
    )


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their impurity-based importance in the random forest."""
    split_df = sampling.random_split(
        prepare.filter_complete_rows(read_table(spark, data_dir, "incidents"))
    )
    training_set = TrainingSet(
        prepare.aggregate_feature_cells(split_df.filter(prepare.in_split("train")))
    )
    return importance.get_impurity_importances(spark, training_set.fit("forest"))


def boosted_permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient-boosted model's drop in test AUC when each feature is permuted."""
    holdout = Holdout(read_table(spark, data_dir, "incidents"))
    return importance.compute_permutation_importances(
        holdout.training_set.fit("boosted"), holdout.test_rows
    )


def cross_validated_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation over forest depths 3, 5 and 8, and identify the best depth."""
    return validation.cross_validate_depth(read_table(spark, data_dir, "incidents"))


def sample_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's learning curve: test metrics with 1%, 5%, 25% and 100% of the training rows."""
    return validation.compute_learning_curve(read_table(spark, data_dir, "incidents"))


def latest_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifiers on earlier years and evaluate them on the latest year."""
    return validation.backtest_latest_year(read_table(spark, data_dir, "incidents"))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the four-feature logistic regression fitted on all complete incidents."""
    return effects.compute_feature_coefficients(
        TrainingSet.of_incidents(read_table(spark, data_dir, "incidents"))
    )


def logistic_category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot logistic regression effect of every crime type, hour, domestic flag value and district."""
    return effects.compute_category_effects(
        TrainingSet.of_incidents(read_table(spark, data_dir, "incidents"))
    )


def logistic_encoding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression test AUC under ordinal and one-hot encoding."""
    return effects.compare_encodings(read_table(spark, data_dir, "incidents"))
