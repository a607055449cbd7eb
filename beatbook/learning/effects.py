"""Logistic regression models fitted to convergence for interpretation rather than serving. Both classes are required."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt

from beatbook.functions.draws import SEED
from beatbook.learning.features import (
    ASSEMBLER_INPUT_COLUMNS,
    fit_indexers,
    index_categories,
)
from beatbook.learning.prepare import (
    FEATURES,
    filter_complete_rows,
    aggregate_feature_cells,
    in_split,
)
from beatbook.learning.training import HYPERPARAMETERS, TrainingSet
from beatbook.operators.roc import exact_auc
from beatbook.operators.sampling import random_split
from beatbook.session import create_small_dataframe
from beatbook.workspace import broadcast_if_small, checkpoint_dataframe

_CONVERGENCE_PARAMS = {"maxIter": 1000, "tol": 1e-10}


def compute_feature_coefficients(training_set: TrainingSet) -> DataFrame:
    """Return the intercept and each feature's standard deviation and unstandardised coefficient."""
    spark = training_set.spark
    schema = "term string, std_dev double, coefficient double"
    if not training_set.has_both_labels:
        return create_small_dataframe(spark, [], schema)
    lr_model = training_set.fit("logistic", **_CONVERGENCE_PARAMS).pipeline.stages[-1]

    train_df = training_set.points
    n_rows = training_set.n_rows
    weight = col("weight").cast("double")
    means = train_df.agg(
        *[
            (F.sum(weight * col(column)) / n_rows).alias(column)
            for column in ASSEMBLER_INPUT_COLUMNS
        ]
    ).first()
    sums_of_squares = [
        F.sum(weight * (col(column) - means[column]) ** 2)
        for column in ASSEMBLER_INPUT_COLUMNS
    ]
    std_devs = train_df.agg(
        *[sqrt(sum_sq / (n_rows - 1)) for sum_sq in sums_of_squares]
    ).first()
    terms = zip(
        ASSEMBLER_INPUT_COLUMNS,
        std_devs,
        lr_model.coefficients.toArray().tolist(),
        strict=True,
    )
    return create_small_dataframe(
        spark, [("intercept", None, lr_model.intercept), *terms], schema
    )


def compute_category_effects(training_set: TrainingSet) -> DataFrame:
    """Return the intercept and each feature value's contribution to the log-odds of an arrest.

    No reference category is dropped. Regularisation, which weights each effect by its indicator's variance,
    makes the solution unique.
    """
    spark = training_set.spark
    schema = "feature string, category string, n_rows bigint, effect double"
    if not training_set.has_both_labels:
        return create_small_dataframe(spark, [], schema)
    string_cols = [
        col(column).cast("string").alias(name) for name, column in FEATURES.items()
    ]
    cells = training_set.cells.select(*string_cols, "label", "weight")
    category_index = index_categories(cells, list(FEATURES), "weight")
    code_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in FEATURES] for suffix in ("code", "indicators")
    )
    indexers = fit_indexers(category_index, dict(zip(FEATURES, code_cols, strict=True)))

    # Strip the indexer metadata so the encoder names its outputs by position; it rejects an empty string as a name.
    int_code_cols = [
        col(code_col).cast("int").alias(code_col) for code_col in code_cols
    ]
    indexed_df = (
        PipelineModel(indexers)
        .transform(cells)
        .select(*int_code_cols, "label", "weight")
    )
    encoder = OneHotEncoder(
        inputCols=code_cols, outputCols=one_hot_cols, dropLast=False
    ).fit(indexed_df)
    train_df = VectorAssembler(inputCols=one_hot_cols, outputCol="features").transform(
        encoder.transform(indexed_df)
    )
    reg_param = training_set.penalty(HYPERPARAMETERS["logistic"]["regParam"], ddof=0)
    lr_model = LogisticRegression(
        regParam=reg_param, weightCol="weight", **_CONVERGENCE_PARAMS
    ).fit(train_df)

    terms = [
        (name, value)
        for name, indexer in zip(FEATURES, indexers, strict=True)
        for value in indexer.labels
    ]
    effects = [
        (*term, effect)
        for term, effect in zip(
            terms, lr_model.coefficients.toArray().tolist(), strict=True
        )
    ]
    effects_df = category_index.join(
        create_small_dataframe(
            spark, effects, "feature string, category string, effect double"
        ),
        ["feature", "category"],
    )
    intercept_df = create_small_dataframe(
        spark, [("intercept", None, training_set.n_rows, lr_model.intercept)], schema
    )
    return intercept_df.unionByName(effects_df.drop("code"))


def compare_encodings(incidents: DataFrame, seed: int = SEED) -> DataFrame:
    """Compare logistic regression test AUC under ordinal and one-hot encoding, using the same 80/20 split.

    ``codes`` treats the crime type code as numeric, although the codes have no meaningful order. The gap to
    ``categories`` (one-hot) is the part of the tree models' advantage that is due to encoding alone.
    """
    cells = checkpoint_dataframe(
        aggregate_feature_cells(
            random_split(filter_complete_rows(incidents), seed=seed), "split_name"
        )
    )
    training_set = TrainingSet(cells.filter(in_split("train")))
    effects_df = broadcast_if_small(compute_category_effects(training_set))

    scored_df = (
        training_set.fit("logistic")
        .score(cells.filter(in_split("test")))
        .filter(col("status") == "ok")
    )
    scored_df = scored_df.withColumns(
        {"codes": col("probability"), "categories": lit(0.0)}
    )
    for name, column in FEATURES.items():
        feature_effects = effects_df.filter(col("feature") == name).select(
            "category", "effect"
        )
        scored_df = (
            scored_df.withColumn("category", col(column).cast("string"))
            .join(feature_effects, "category", "left")
            .withColumn("categories", col("categories") + coalesce("effect", lit(0.0)))
            .drop("effect")
        )
    scores = scored_df.unpivot(
        ["label", "weight"], ["codes", "categories"], "encoding", "score"
    )
    return exact_auc(checkpoint_dataframe(scores), ["encoding"], "weight")
