"""Categorical encoding and feature vector assembly.

Codes always come from :func:`index_categories`. DataFrames are encoded with a join, which scales to any
cardinality. Models store the codes in a pipeline stage, so that both are saved and served together.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, when

from beatbook.functions.rates import row_count
from beatbook.learning.prepare import (
    FEATURE_COLUMNS,
    SOURCE_COLUMNS,
    filter_complete_rows,
    with_features,
)
from beatbook.operators.columns import all_not_null
from beatbook.operators.margins import aggregate_by_dimension
from beatbook.operators.ranking import top_k
from beatbook.upkeep.versions import new_reports
from beatbook.workspace import broadcast_if_small

# Maps each categorical column to its encoded output column.
CODE_COLUMNS = {"primary_type": "crime_code", "domestic_str": "dom_code"}
# Column order within the feature vector.
ASSEMBLER_INPUT_COLUMNS = ("crime_code", "hour", "dom_code", "district")
# A model holds all its categories in memory. Higher cardinality usually indicates IDs or free text, not categories.
MAX_MODEL_CATEGORIES = 100_000
MAX_CATEGORIES_SETTING = "spark.beatbook.maxCategories"


def index_categories(
    df: DataFrame,
    columns: Sequence[str] = tuple(CODE_COLUMNS),
    weight: str | None = None,
) -> DataFrame:
    """Index each column's values from 0 by descending frequency, breaking ties by code point."""
    value_counts = aggregate_by_dimension(
        df, columns, [row_count(weight).alias("n_rows")]
    )
    return top_k(
        value_counts, [desc("n_rows"), "value"], None, by=["dimension"]
    ).select(
        col("dimension").alias("feature"),
        col("value").alias("category"),
        (col("rank_no") - 1).alias("code"),
        "n_rows",
    )


def with_category_codes(df: DataFrame, category_index: DataFrame) -> DataFrame:
    """Add the code columns with Spark ML nominal metadata. Values missing from ``category_index`` get null."""
    category_index = broadcast_if_small(category_index)
    cardinalities = category_index.agg(
        *[count_if(col("feature") == column).alias(column) for column in CODE_COLUMNS]
    ).first()
    for column, code_col in CODE_COLUMNS.items():
        metadata = {
            "ml_attr": {
                "type": "nominal",
                "name": code_col,
                "num_vals": cardinalities[column],
            }
        }
        lookup_cols = col("category").alias(column), col("code").cast("double").alias(
            code_col, metadata=metadata
        )
        lookup_df = category_index.filter(col("feature") == column).select(*lookup_cols)
        df = df.join(lookup_df, column, "left")
    return df


def fit_indexers(
    category_index: DataFrame,
    code_cols: Mapping[str, str] = CODE_COLUMNS,
    max_categories: int | None = None,
) -> list[StringIndexerModel]:
    """Build one ``StringIndexerModel`` per column from ``category_index``. The indexers skip rows with unseen values.

    Raises ``ValueError`` above ``max_categories`` rather than dropping categories. The limit defaults to
    ``MAX_MODEL_CATEGORIES``, unless the session sets ``spark.beatbook.maxCategories``.
    """
    limit = max_categories or int(
        category_index.sparkSession.conf.get(
            MAX_CATEGORIES_SETTING, str(MAX_MODEL_CATEGORIES)
        )
    )
    index_rows = category_index.orderBy("code").take(limit + 1)
    if len(index_rows) > limit:
        raise ValueError(
            f"{list(code_cols)} hold more than {limit} categories; see {MAX_CATEGORIES_SETTING}."
        )
    labels = {
        column: [row.category for row in index_rows if row.feature == column]
        for column in code_cols
    }
    return [
        StringIndexerModel.from_labels(labels[column], column, code_col, "skip")
        for column, code_col in code_cols.items()
    ]


def build_assembler() -> VectorAssembler:
    """Build the stage that assembles the input columns into the ``features`` vector, preserving their names."""
    return VectorAssembler(
        inputCols=list(ASSEMBLER_INPUT_COLUMNS),
        outputCol="features",
        handleInvalid="keep",
    )


def build_feature_vectors(incidents: DataFrame) -> DataFrame:
    """Return the complete incidents with ``label`` and ``features``, ready for any Spark ML classifier."""
    complete_df = filter_complete_rows(incidents)
    return build_assembler().transform(
        with_category_codes(complete_df, index_categories(complete_df))
    )


def unpack_feature_vectors(df: DataFrame) -> DataFrame:
    """Expand each feature vector into scalar columns alongside the raw categorical values."""
    feature_cols = [
        col("_slots")[i].alias(name) for i, name in enumerate(ASSEMBLER_INPUT_COLUMNS)
    ]
    return df.withColumn("_slots", vector_to_array("features")).select(
        "incident_id", *CODE_COLUMNS, *feature_cols, "label"
    )


def encoding_status(has_code: Sequence[Column]) -> Column:
    """Return ``incomplete`` if a feature is null, ``unseen`` if a category has no code, and ``ok`` otherwise."""
    is_known = reduce(operator.and_, has_code)
    return (
        when(~all_not_null(*FEATURE_COLUMNS), "incomplete")
        .when(is_known, "ok")
        .otherwise("unseen")
    )


def encode_reports(feed: DataFrame, incidents: DataFrame) -> DataFrame:
    """Encode new reports with the stored incidents' category index. ``status`` gives the reason for any failure."""
    reports = with_features(new_reports(feed, "incident_id", *SOURCE_COLUMNS))
    encoded_df = with_category_codes(
        reports, index_categories(filter_complete_rows(incidents))
    )
    encoded_df = encoded_df.withColumn(
        "status", encoding_status([all_not_null(*CODE_COLUMNS.values())])
    )
    feature_cols = [
        when(col("status") == "ok", col(column).cast("int")).alias(column)
        for column in ASSEMBLER_INPUT_COLUMNS
    ]
    return encoded_df.select("message_id", "incident_id", "status", *feature_cols)
