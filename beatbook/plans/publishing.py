"""Jobs that log training runs for the evaluation jobs and publish models for other Spark applications."""

from collections.abc import Mapping
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from beatbook.evaluation.metrics import with_auc
from beatbook.functions.rates import count_where
from beatbook.learning.model import ArrestModel, FitTiming, utc_now
from beatbook.learning.prepare import FEATURE_COLUMNS, aggregate_feature_cells, in_split
from beatbook.learning.sweep import run_sweep
from beatbook.learning.training import TrainingSet
from beatbook.plans.modelling import sample_and_split
from beatbook.session import run_in_parallel, create_small_dataframe
from beatbook.sources.output import OutputFolder
from beatbook.sources.schemas import TABLE_TYPES
from beatbook.workspace import checkpoint_dataframe, staged

_PUBLISHED_SCHEMA = (
    "model_name string, primary_type string, hour int, domestic boolean, district int, n_rows bigint, arrests bigint, "
    "trained_probability double, probability double, prediction int"
)


def _append_to_log(
    log_df: DataFrame, new_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    return log_df.unionByName(
        new_df.select(
            *[col(name).cast(data_type) for name, data_type in column_types.items()]
        )
    )


def _get_max_or_zero(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0


def log_sweep(
    incidents: DataFrame, runs: DataFrame, scores: DataFrame, output: OutputFolder
) -> DataFrame:
    """Run a timed sweep on all complete incidents; write ``model_comparison`` and the updated run and score logs.

    Each run logs a score for every test row. Returns one row per model, with the AUC and log row counts computed
    from the written logs. A run with no usable training data is logged without a training time.
    """
    split_df = staged(
        sample_and_split(incidents, 1.0).select(
            "incident_id", *FEATURE_COLUMNS, "label", "split_name"
        )
    )
    feature_cells = checkpoint_dataframe(
        aggregate_feature_cells(split_df, "split_name")
    )
    sweep = run_sweep(feature_cells)
    output.write("model_comparison", sweep.comparison())

    last_run_id = max(
        _get_max_or_zero(runs, "run_id"), _get_max_or_zero(scores, "run_id")
    )
    now = lit(utc_now().isoformat()).cast("timestamp_ntz")
    train_order = col("train_order") + 1
    new_runs = sweep.runs.drop("auc", "n_positive", "n_negative").withColumns(
        {
            "train_order": train_order,
            "run_id": train_order.cast("bigint") + last_run_id,
            "sweep_id": lit(_get_max_or_zero(runs, "sweep_id") + 1).cast("bigint"),
            "started_at": coalesce("started_at", now),
        }
    )
    test_df = split_df.filter(in_split("test"))
    test_cells = feature_cells.filter(in_split("test"))
    new_scores = [
        model.score_table(test_df, test_cells).withColumns(
            {"run_id": lit(run_id), "scored_at": now}
        )
        for run_id, model in enumerate(sweep.models.values(), start=last_run_id + 1)
    ]
    new_scores = reduce(DataFrame.union, new_scores).withColumnRenamed(
        "probability", "score"
    )
    runs = output.write(
        "model_runs", _append_to_log(runs, new_runs, TABLE_TYPES["model_runs"])
    )
    scores = output.write(
        "model_scores", _append_to_log(scores, new_scores, TABLE_TYPES["model_scores"])
    )

    return with_auc(new_runs, scores.filter(col("run_id") > last_run_id)).select(
        *(
            "model_name",
            "train_order",
            "sweep_id",
            "run_id",
            "n_complete",
            "n_train",
            "n_test",
            "n_skipped",
            "auc",
        ),
        *FitTiming._fields,
        "train_seconds",
        lit(runs.count()).cast("bigint").alias("total_runs"),
        lit(scores.count()).cast("bigint").alias("total_scores"),
    )


def publish_models(incidents: DataFrame, output_dir: str) -> DataFrame:
    """Train the three classifiers on all complete incidents and save each under ``models/<name>``.

    Returns each model's probability for every feature combination, both before saving and after reloading it as a
    plain Spark ML pipeline. Unless both labels are present, nothing is saved and the result is empty.
    """
    spark = incidents.sparkSession
    training_set = TrainingSet.of_incidents(incidents)
    empty_df = create_small_dataframe(spark, [], _PUBLISHED_SCHEMA)
    if not training_set.has_both_labels:
        return empty_df
    models = training_set.fit_side_by_side()
    is_domestic = col("domestic_str").cast("boolean").alias("domestic")
    feature_combinations = training_set.cells.groupBy(
        "primary_type", "hour", is_domestic, "district"
    ).agg(
        F.sum("weight").alias("n_rows"),
        count_where(col("label") == 1, "weight").alias("arrests"),
    )

    def save_and_rescore(name: str) -> DataFrame:
        model_dir = f"{output_dir}/models/{name}"
        trained_scores = (
            models[name]
            .score(feature_combinations)
            .withColumnRenamed("probability", "trained_probability")
        )
        models[name].save(spark, model_dir)
        loaded_model = PipelineModel.load(ArrestModel.pipeline_path(spark, model_dir))
        return loaded_model.transform(
            trained_scores.drop("status", "prediction")
        ).withColumn("model_name", lit(name))

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, save_and_rescore, models),
        empty_df,
    )
