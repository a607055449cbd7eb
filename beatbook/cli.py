"""The command line: run a job on CSV files, a named query, a stream or your own SQL."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.catalog import QUERIES
from beatbook.evaluation.leaderboard import MODEL_NAMES
from beatbook.functions.draws import SEED
from beatbook.learning.model import ArrestModel
from beatbook.operators.sampling import SAMPLE_FRACTION
from beatbook.plans.ingest import ingest
from beatbook.plans.modelling import compare_models, score_records, train_and_save
from beatbook.plans.report import write_reports
from beatbook.plans.study import run_study
from beatbook.session import build_session
from beatbook.sources.csv_export import (
    read_with_inferred_schema,
    read_export,
    read_header,
    stream_export,
)
from beatbook.sources.output import FORMATS, OutputFolder
from beatbook.sources.schemas import EXPORT_HEADER
from beatbook.sources.synthetic import generate_incidents
from beatbook.sources.tables import read_table, register_views, stream_folder
from beatbook.streaming import bursts, changes, counts, scoring
from beatbook.streaming.ingest import load_files
from beatbook.streaming.retraining import Retrainer

# Streaming jobs whose only input is the incident feed.
FEED_STREAMS = {
    "type-rates": counts.track_type_rates,
    "daily-counts": counts.track_daily_counts,
    "hotspots": counts.track_weekly_hotspots,
    "bursts": bursts.track_bursts,
    "states": changes.track_incident_states,
    "followups": changes.track_followups,
}
# The remaining streaming jobs, mapped to the extra option each requires, if any.
OTHER_STREAMS = {
    "csv": None,
    "merge": "data",
    "score": "model",
    "monitor": "data",
    "retrain": "data",
}


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.input is None:
        return generate_incidents(spark, args.synthetic)
    return read_export(
        spark,
        args.input,
        read_header(spark, args.input) if args.own_header else EXPORT_HEADER,
    )


def _get_output_folder(spark: SparkSession, args: Namespace) -> OutputFolder:
    return OutputFolder(spark, args.output, args.format)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    return ingest(_read_records(spark, args), _get_output_folder(spark, args))


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    return write_reports(_read_records(spark, args), _get_output_folder(spark, args))


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    return compare_models(
        _read_records(spark, args),
        _get_output_folder(spark, args),
        args.fraction,
        args.seed,
    )


def _study(spark: SparkSession, args: Namespace) -> DataFrame:
    return run_study(
        _read_records(spark, args),
        _get_output_folder(spark, args),
        args.fraction,
        args.seed,
    )


def _fit(spark: SparkSession, args: Namespace) -> DataFrame:
    return train_and_save(_read_records(spark, args), args.model, args.kind)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    return score_records(
        _read_records(spark, args), args.model, _get_output_folder(spark, args)
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    query = QUERIES[args.name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, args.output)
        if writes_tables
        else query(spark, args.data)
    )
    return (
        _get_output_folder(spark, args).write(args.name, result)
        if args.output
        else result
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.data:
        register_views(spark, args.data)
    if args.input:
        read_with_inferred_schema(spark, args.input).createOrReplaceTempView(args.view)
    return spark.sql(args.text)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.name == "csv":
        return load_files(stream_export(spark, args.input), args.output, args.every)
    if args.name == "monitor":
        scores = stream_folder(spark, args.input, "model_scores")
        runs = read_table(spark, args.data, "model_runs")
        return scoring.monitor_runs(scores, runs, args.output, args.every)
    feed = stream_folder(spark, args.input, "incident_feed")
    if args.name == "merge":
        return changes.merge_into_store(
            read_table(spark, args.data, "incidents"), feed, args.output, args.every
        )
    if args.name == "score":
        return scoring.score_messages(
            feed, ArrestModel.load(spark, args.model), args.output, args.every
        )
    if args.name == "retrain":
        return Retrainer(spark, args.output).follow(
            read_table(spark, args.data, "incidents"), feed, args.every
        )
    return FEED_STREAMS[args.name](feed, args.output, args.every)


def _add_input_options(command: ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="CSV file or folder")
    source.add_argument(
        "--synthetic", type=int, metavar="N", help="use N made-up incidents instead"
    )
    command.add_argument(
        "--own-header",
        action="store_true",
        help="find the columns by the input's header",
    )


def _add_output_options(command: ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="folder for the result tables")
    command.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="their format (default: parquet)",
    )


def _add_sampling_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--fraction",
        type=float,
        default=SAMPLE_FRACTION,
        help="share of the rows to model",
    )
    command.add_argument(
        "--seed", type=int, default=SEED, help="seed of the sample and the split"
    )


def _add_fit_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--kind",
        choices=MODEL_NAMES,
        default="forest",
        help="the classifier (default: forest)",
    )
    command.add_argument(
        "--model", required=True, help="folder in which to save it as the next version"
    )


def _add_score_options(command: ArgumentParser) -> None:
    command.add_argument("--model", required=True, help="folder of a saved model")


def _add_query_options(command: ArgumentParser) -> None:
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    command.add_argument("--data", required=True, help="folder with the stored tables")
    command.add_argument(
        "--output", help="folder for the result and any tables that the query writes"
    )
    command.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of the result"
    )


def _add_sql_options(command: ArgumentParser) -> None:
    command.add_argument("text")
    command.add_argument(
        "--data",
        help="folder with the stored tables, which become views of the same names",
    )
    command.add_argument(
        "--input",
        help="CSV file or folder, read with its own column names and inferred types",
    )
    command.add_argument(
        "--view", default="export", help="name of the view of --input (default: export)"
    )


def _add_stream_options(command: ArgumentParser) -> None:
    command.add_argument("name", choices=[*FEED_STREAMS, *OTHER_STREAMS])
    command.add_argument(
        "--input", required=True, help="folder in which the files land"
    )
    command.add_argument(
        "--output",
        required=True,
        help="folder for results and progress; reuse it to resume",
    )
    command.add_argument(
        "--every", metavar="INTERVAL", help="keep running, for example every '1 minute'"
    )
    command.add_argument("--model", help="folder of a saved model (for score)")
    command.add_argument(
        "--data", help="folder with the stored tables (for merge, monitor and retrain)"
    )


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse and validate the arguments. ``args.run(spark, args)`` runs the subcommand and returns its result."""
    parser = ArgumentParser(prog="beatbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(
        name: str,
        summary: str,
        handler: Callable,
        *option_groups: Callable[[ArgumentParser], None],
    ) -> None:
        command = subparsers.add_parser(name, help=summary, description=summary)
        for add_options in option_groups:
            add_options(command)
        command.add_argument(
            "--master", help="Spark master; by default that of spark-submit, or local"
        )
        command.add_argument(
            "--rows", type=int, default=60, help="result rows to print (default: 60)"
        )
        command.set_defaults(run=handler)

    io_options = (_add_input_options, _add_output_options)
    add_command("ingest", "load records into a typed table", _ingest, *io_options)
    add_command(
        "report",
        "write the reports on types, locations, years and arrest rates",
        _report,
        *io_options,
    )
    add_command(
        "train",
        "train three arrest classifiers, compare them and name the champion",
        _train,
        *io_options,
        _add_sampling_options,
    )
    add_command(
        "study",
        "do all of the above in one run and sum up the findings",
        _study,
        *io_options,
        _add_sampling_options,
    )
    add_command(
        "fit",
        "train one classifier on all complete records and save it",
        _fit,
        _add_input_options,
        _add_fit_options,
    )
    add_command(
        "score",
        "score records with a saved classifier",
        _score,
        *io_options,
        _add_score_options,
    )
    add_command(
        "query", "run a named query over a data folder", _query, _add_query_options
    )
    add_command(
        "sql", "run SQL text over stored tables or a CSV export", _sql, _add_sql_options
    )
    add_command(
        "stream", "follow the files that land in a folder", _stream, _add_stream_options
    )

    args = parser.parse_args(argv)
    required_option = OTHER_STREAMS.get(args.name) if args.command == "stream" else None
    if required_option and not getattr(args, required_option):
        parser.error(f"stream {args.name} needs --{required_option}")
    if "fraction" in args and not 0 < args.fraction <= 1:
        parser.error("--fraction must be above 0 and at most 1")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session and print the result."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:33}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("beatbook").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        args.run(spark, args).show(args.rows, truncate=False)
    finally:
        spark.stop()
