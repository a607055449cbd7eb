"""End-to-end study pipeline: ingest, profile, report, train models and summarize."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from beatbook.functions.draws import SEED
from beatbook.learning.features import unpack_feature_vectors
from beatbook.learning.prepare import (
    aggregate_feature_cells,
    in_split,
    with_model_columns,
)
from beatbook.learning.sweep import run_sweep
from beatbook.operators.sampling import SAMPLE_FRACTION
from beatbook.plans.ingest import ingest
from beatbook.plans.modelling import sample_and_split, with_sample_draw, write_sweep
from beatbook.plans.report import write_reports
from beatbook.quality.profile import describe_schema, preview
from beatbook.sources.output import OutputFolder
from beatbook.workspace import staged

RECORD_PREVIEW_ROWS = 3
FEATURE_PREVIEW_ROWS = 5


def _build_findings(
    reports: DataFrame, model_tables: dict[str, DataFrame]
) -> DataFrame:
    """Build the summary metrics from the written tables, so that the two are always consistent."""
    section = col("section")
    year = col("item").try_cast("int")

    def get_top_ranked(section_name: str, column: str = "item") -> Column:
        return F.max(
            when((section == section_name) & (col("rank_no") == 1), col(column))
        )

    def get_scalar(table_name: str, column: Column | str) -> Column:
        return model_tables[table_name].agg(F.max(column)).scalar()

    peak = F.min(
        when(
            (section == "year") & year.isNotNull(),
            struct(-col("reports"), year.alias("year")),
        )
    )
    top_feature = when((col("rank_no") == 1) & (col("importance") > 0), col("feature"))
    return reports.agg(
        get_top_ranked("overall", "reports").alias("records"),
        get_scalar("row_counts", "n_complete").alias("complete_records"),
        get_top_ranked("type").alias("top_type"),
        get_top_ranked("location").alias("top_location"),
        get_top_ranked("type_rate").alias("top_rate_type"),
        peak["year"].alias("peak_year"),
        get_top_ranked("overall", "arrest_rate").alias("arrest_rate"),
        get_scalar("champion", "model_name").alias("champion"),
        get_scalar("champion", "auc").alias("champion_auc"),
        get_scalar("feature_importances", top_feature).alias("top_feature"),
    )


def run_study(
    records: DataFrame,
    output: OutputFolder,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write all outputs of the analytics and model jobs, plus previews, and return ``findings``.

    The records are parsed once into a staging table, from which each job reads only what it needs.
    ``sample_draw`` is persisted in that table only, so that every step sees the same sample. The jobs
    run sequentially, so that resource contention doesn't distort the training times.
    """
    staged_df = staged(with_model_columns(with_sample_draw(records, seed)))
    incidents = staged_df.drop("sample_draw")
    split_df = sample_and_split(staged_df, fraction)
    ingest(incidents, output)
    reports = write_reports(incidents, output)
    sweep = run_sweep(aggregate_feature_cells(split_df, "split_name"))

    encoded_df = sweep.training_set.encoder.transform(
        split_df.filter(in_split("train"))
    )
    output.write_all(
        {
            "schema": describe_schema(incidents).coalesce(1),
            "record_count": incidents.agg(count("*").alias("records")),
            "record_preview": preview(incidents, RECORD_PREVIEW_ROWS),
            "feature_preview": preview(
                unpack_feature_vectors(encoded_df), FEATURE_PREVIEW_ROWS
            ),
        }
    )
    return output.write(
        "findings", _build_findings(reports, write_sweep(sweep, output))
    )
