"""Impurity-based and permutation feature importances for the tree models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from beatbook.functions.display import format_text_bar
from beatbook.functions.draws import SEED
from beatbook.learning.features import ASSEMBLER_INPUT_COLUMNS
from beatbook.learning.model import ArrestModel
from beatbook.learning.prepare import FEATURE_COLUMNS, FEATURES, aggregate_feature_cells
from beatbook.operators.ranking import top_k
from beatbook.operators.roc import exact_auc
from beatbook.operators.sampling import with_permuted_columns
from beatbook.session import create_small_dataframe
from beatbook.workspace import checkpoint_dataframe

# Use many small permutation groups to balance the load across tasks.
_ROWS_PER_PERMUTATION_GROUP = 1_000
_BASELINE_FEATURE = "none"


def get_impurity_importances(spark: SparkSession, model: ArrestModel) -> DataFrame:
    """Rank a tree model's features by descending impurity-based importance, with a text bar for display."""
    importances = dict.fromkeys(ASSEMBLER_INPUT_COLUMNS, 0.0)
    if model.pipeline is not None:
        *_, assembler, tree_model = model.pipeline.stages
        importances = dict(
            zip(
                assembler.getInputCols(),
                tree_model.featureImportances.toArray().tolist(),
                strict=True,
            )
        )
    rows = [(i, *item) for i, item in enumerate(importances.items())]
    importances_df = create_small_dataframe(
        spark, rows, "slot int, feature string, importance double"
    )
    ranked_df = top_k(importances_df, [desc("importance"), "slot"], len(rows))
    return ranked_df.drop("slot").withColumn("bar", format_text_bar(col("importance")))


def compute_permutation_importances(
    model: ArrestModel, test_df: DataFrame, seed: int = SEED + 1
) -> DataFrame:
    """Compute the drop in AUC when each feature is permuted. ``test_df`` must hold materialised, complete rows.

    All features share one row permutation, and the model scores the aggregated cells instead of each permuted row.
    """

    def build_variant(name: str, permuted_col: str | None = None) -> Column:
        feature_cols = [
            col(f"shuffled.{column}" if column == permuted_col else column)
            for column in FEATURE_COLUMNS
        ]
        return struct(lit(name).alias("feature"), *feature_cols)

    valid_df = (
        model.score(test_df)
        .filter(col("status") == "ok")
        .select(*FEATURE_COLUMNS, "label")
    )
    permuted_df = with_permuted_columns(
        valid_df,
        FEATURE_COLUMNS,
        test_df.count() // _ROWS_PER_PERMUTATION_GROUP + 1,
        seed,
    )
    variants = array(
        build_variant(_BASELINE_FEATURE),
        *[build_variant(*feature) for feature in FEATURES.items()],
    )
    cells = aggregate_feature_cells(
        permuted_df.select("label", inline(variants)), "feature"
    )
    scores = checkpoint_dataframe(
        model.score(cells).select(
            "feature", "label", col("probability").alias("score"), "weight"
        )
    )
    auc_by_feature = dict(
        exact_auc(scores, ["feature"], "weight")
        .select("feature", "auc")
        .take(len(FEATURES) + 1)
    )
    rows = [
        (name, auc_by_feature.get(_BASELINE_FEATURE), auc_by_feature.get(name))
        for name in FEATURES
    ]
    auc_df = create_small_dataframe(
        test_df.sparkSession,
        rows,
        "feature string, base_auc double, shuffled_auc double",
    )
    return auc_df.withColumn("auc_drop", col("base_auc") - col("shuffled_auc"))
