"""Command-line interface: one subcommand per stage and per job, plus one for the predefined queries."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import FEATURES
from sunledger.errors import ConfigurationError, SunledgerError
from sunledger.models.estimators import BoostedTrees, ElasticNet
from sunledger.operators import readings
from sunledger.operators.splits import (
    BASELINE_PCT,
    SWEEP_PCTS,
    materialize_by_date,
    split_by_time,
)
from sunledger.plans import prepare, repairs, scoring, versions
from sunledger.plans.incremental import IncrementalRawTable
from sunledger.plans.resends import CurrentReadings
from sunledger.plans.uploads import UploadTables
from sunledger.plans.workflow import Workflow
from sunledger.queries.catalog import QUERIES
from sunledger.session import build_session
from sunledger.sources import feeds
from sunledger.sources.feeds import Feed, Telemetry
from sunledger.sources.tables import HASH_BUCKETS
from sunledger.sources.upload_files import read_upload_lines
from sunledger.sources.warehouse import DEFAULT_DATABASE, Warehouse
from sunledger.streaming.hourly import HourlyPowerJob
from sunledger.streaming.ingest import ReadingIngestJob
from sunledger.streaming.job import StreamJob
from sunledger.streaming.predictions import StreamingPredictionJob, ensure_model
from sunledger.streaming.summaries import ErrorMonitorJob, InverterStatusJob
from sunledger.streaming.weather_join import WeatherJoinJob

HOURLY_PARTITIONED_STREAMS = {
    "ingest": ReadingIngestJob,
    "hourly-power": HourlyPowerJob,
}
STREAMS = (
    *HOURLY_PARTITIONED_STREAMS,
    "inverter-status",
    "weather-join",
    "predictions",
    "error-monitor",
)
OPTION_GROUPS = ("warehouse", "feeds", "layout", "model", "sweep", "export")
MAX_DISPLAY_ROWS = 30


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.output, args.database)


def _configure_standard_feed(feed: Feed, args: Namespace) -> Feed:
    if not args.input:
        raise ConfigurationError(
            f"Give --input, the folder that holds {feed.name}.{args.format}."
        )
    return replace(feed.in_folder(args.input, args.format), multi_line=args.multi_line)


def _build_telemetry(spark: SparkSession, args: Namespace) -> Telemetry:
    """Build telemetry from the custom feeds of each kind, falling back to the standard feeds under `--input`."""

    def resolve_feeds(feed_specs: list[list[str]], *defaults: Feed) -> tuple[Feed, ...]:
        schema = defaults[0].schema
        custom = [
            Feed(path, schema, pattern, path, args.format, args.multi_line)
            for path, pattern in feed_specs
        ]
        return tuple(
            custom or (_configure_standard_feed(feed, args) for feed in defaults)
        )

    generation = resolve_feeds(
        args.generation, feeds.GENERATION_DAYFIRST, feeds.GENERATION_ISO
    )
    if args.further_columns:
        extra_columns = args.further_columns.lower()
        generation = tuple(
            replace(feed, schema=f"{feed.schema}, {extra_columns}")
            for feed in generation
        )
    return Telemetry(
        spark, generation, resolve_feeds(args.weather, feeds.WEATHER), args.strict_times
    )


def _build_tree_estimator(args: Namespace) -> BoostedTrees:
    return BoostedTrees(
        tuple(args.features), args.tree_count, args.max_depth, args.learning_rate
    )


def run_stages(spark: SparkSession, args: Namespace) -> DataFrame:
    settings = {
        field.name: getattr(args, field.name)
        for field in fields(Workflow)
        if field.name in args
    }
    if "input" in args:
        settings.update(telemetry=_build_telemetry(spark, args))
    if "features" in args:
        settings.update(
            linear=ElasticNet(tuple(args.features)), trees=_build_tree_estimator(args)
        )
    workflow = Workflow(_warehouse(spark, args), **settings)
    if args.command == "run":
        return workflow.run(args.restart)
    workflow.run_stage(args.command)
    return workflow.summary([args.command])


def load_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    tables = UploadTables(_warehouse(spark, args), args.buckets)
    tables.load(read_upload_lines(spark, args.uploads), whole_files=True)
    return tables.quarantine.read().groupBy("reason").count()


def apply_load(spark: SparkSession, args: Namespace) -> None:
    telemetry = _build_telemetry(spark, args)
    IncrementalRawTable(_warehouse(spark, args)).apply(
        args.load_no, telemetry.generation(), telemetry.weather()
    )


def store_current(spark: SparkSession, args: Namespace) -> None:
    CurrentReadings(_warehouse(spark, args)).initialize(
        _build_telemetry(spark, args).generation()
    )


def merge_resends(spark: SparkSession, args: Namespace) -> None:
    resends = Telemetry(
        spark,
        (_configure_standard_feed(feeds.GENERATION_RESENDS, args),),
        (),
        args.strict_times,
    )
    CurrentReadings(_warehouse(spark, args)).merge(
        resends.generation(), args.delivery_no
    )


def save_model(spark: SparkSession, args: Namespace) -> None:
    warehouse = _warehouse(spark, args)
    examples_df = readings.examples(
        warehouse.table(prepare.CLEAN_TABLE), args.strict_features
    )
    scoring.fit_and_save(
        warehouse,
        split_by_time(examples_df, args.baseline_pct),
        _build_tree_estimator(args),
    )


def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args)
    examples_df = readings.examples(
        warehouse.table(prepare.CLEAN_TABLE), args.strict_features
    )
    return versions.retrain_and_promote(
        warehouse, materialize_by_date(examples_df), _build_tree_estimator(args)
    ).orderBy("version")


def correct_dc(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        repairs.correct_dc_units(_warehouse(spark, args), _build_telemetry(spark, args))
        .groupBy("dc_factor")
        .count()
    )


def regular_series(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        repairs.write_resampled_series(
            _warehouse(spark, args), _build_telemetry(spark, args)
        )
        .groupBy("state")
        .count()
    )


def fill_power(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args)
    model = versions.ModelRegistry(warehouse).in_service() if args.in_service else None
    imputed_df = scoring.fill_missing_power(
        warehouse, warehouse.table(prepare.RAW_TABLE), model
    )
    return imputed_df.groupBy("estimated").count()


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    warehouse = _warehouse(spark, args)
    files_per_batch = args.files_per_batch
    if args.job == "error-monitor":
        return ErrorMonitorJob(
            warehouse,
            _configure_standard_feed(feeds.SCORED_READINGS, args).stream(
                spark, files_per_batch
            ),
        )
    telemetry = _build_telemetry(spark, args)
    generation_df = telemetry.generation_stream(files_per_batch)
    if args.job == "weather-join":
        feed_names = [feed.name for feed in telemetry.feeds]
        return WeatherJoinJob(
            warehouse,
            generation_df,
            telemetry.weather_stream(files_per_batch),
            feed_names,
        )
    if args.job == "predictions":
        ensure_model(warehouse, telemetry)
        return StreamingPredictionJob(
            warehouse, generation_df, telemetry.weather_stream(files_per_batch)
        )
    if args.job == "inverter-status":
        return InverterStatusJob(warehouse, generation_df, args.buckets)
    return HOURLY_PARTITIONED_STREAMS[args.job](
        warehouse, generation_df, args.partition_hours
    )


def run_stream(spark: SparkSession, args: Namespace) -> None:
    job = _build_stream_job(spark, args)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.drain()


def run_query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    result_df = QUERIES[args.name](spark, args.input)
    if not args.save:
        return result_df
    result_df.write.parquet(args.save)
    return None


def _build_option_groups() -> dict[str, argparse.ArgumentParser]:
    groups = {name: argparse.ArgumentParser(add_help=False) for name in OPTION_GROUPS}

    add_arg = groups["warehouse"].add_argument
    add_arg(
        "--output",
        required=True,
        help="folder for tables, exports, figure data, models and job state",
    )
    add_arg(
        "--database",
        default=DEFAULT_DATABASE,
        help="catalog database of this output folder",
    )

    add_arg = groups["feeds"].add_argument
    add_arg(
        "--input", help="folder with the standard feeds, each named <feed>.<format>"
    )
    add_arg("--format", choices=["csv", "parquet"], default="csv")
    for kind in ("generation", "weather"):
        help_text = f"a {kind} feed and its time pattern, in place of the standard ones; repeatable"
        add_arg(
            f"--{kind}",
            nargs=2,
            action="append",
            default=[],
            metavar=("PATH", "PATTERN"),
            help=help_text,
        )
    add_arg(
        "--strict-times",
        action="store_true",
        help="stop at a malformed time or CSV line",
    )
    help_text = (
        "let quoted CSV fields hold line breaks; each file is then read by one task"
    )
    add_arg("--multi-line", action="store_true", help=help_text)
    help_text = "types for further generation columns, as in 'daily_yield double'; the build infers the rest"
    add_arg("--further-columns", metavar="COLUMNS", help=help_text)

    add_arg = groups["layout"].add_argument
    add_arg(
        "--partition-by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="partition the stored table",
    )

    add_arg = groups["model"].add_argument
    add_arg(
        "--features", nargs="+", choices=FEATURES, default=FEATURES, metavar="FEATURE"
    )
    add_arg(
        "--train-pct",
        type=int,
        default=BASELINE_PCT,
        dest="baseline_pct",
        metavar="PERCENT",
    )
    add_arg(
        "--trees",
        type=int,
        default=BoostedTrees.trees,
        dest="tree_count",
        metavar="COUNT",
    )
    add_arg("--max-depth", type=int, default=BoostedTrees.max_depth)
    add_arg("--learning-rate", type=float, default=BoostedTrees.learning_rate)
    add_arg(
        "--strict-features",
        action="store_true",
        help="stop at a daylight reading that lacks a feature",
    )

    add_arg = groups["sweep"].add_argument
    add_arg(
        "--sweep-pcts",
        nargs="*",
        type=int,
        default=SWEEP_PCTS,
        metavar="PERCENT",
        help="shares to refit at",
    )

    add_arg = groups["export"].add_argument
    add_arg(
        "--single-file",
        action="store_true",
        help="one CSV file per table; for small tables only",
    )
    return groups


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sunledger", description="Solar-plant telemetry on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    groups = _build_option_groups()

    def add_command(name: str, handler, help_text: str, *group_names: str):
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            parents=[groups[g] for g in group_names],
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command(
        "run", run_stages, "run all five stages, resuming a stopped run", *OPTION_GROUPS
    )
    add_arg(
        "--restart",
        action="store_true",
        help="do not keep the finished stages of a stopped run",
    )
    add_command(
        "build",
        run_stages,
        "join the feeds into the raw table",
        "warehouse",
        "feeds",
        "layout",
    )
    add_command(
        "clean",
        run_stages,
        "turn the raw table into the modelling table",
        "warehouse",
        "layout",
    )
    add_command(
        "train",
        run_stages,
        "store predictions, metrics and importances",
        "warehouse",
        "model",
        "sweep",
    )
    add_command(
        "export",
        run_stages,
        "write the three stage tables as CSV",
        "warehouse",
        "export",
    )
    add_command("report", run_stages, "store the data behind the figures", "warehouse")

    add_arg = add_command(
        "load-uploads",
        load_uploads,
        "validate and load uploaded CSV files",
        "warehouse",
    )
    add_arg(
        "--uploads",
        required=True,
        help="folder with one subfolder of CSV files per feed",
    )
    add_arg(
        "--buckets",
        type=int,
        default=HASH_BUCKETS,
        help="partitions of the tables; keep it for every load",
    )
    add_arg = add_command(
        "apply-load",
        apply_load,
        "add a load to the incremental raw table",
        "warehouse",
        "feeds",
    )
    add_arg("--load-no", type=int, required=True)
    add_command(
        "store-current",
        store_current,
        "store one row per inverter and time",
        "warehouse",
        "feeds",
    )
    add_arg = add_command(
        "merge-resends",
        merge_resends,
        "merge corrections into those rows",
        "warehouse",
        "feeds",
    )
    add_arg(
        "--delivery-no",
        type=int,
        required=True,
        help="1 for the first delivery of resends, and so on",
    )
    add_command(
        "save-model",
        save_model,
        "fit the trees on the modelling table",
        "warehouse",
        "model",
    )
    add_command(
        "retrain",
        retrain,
        "fit versions on growing history and promote the better ones",
        "warehouse",
        "model",
    )
    add_arg = add_command(
        "fill-power",
        fill_power,
        "estimate missing AC power with the saved model",
        "warehouse",
    )
    add_arg(
        "--in-service",
        action="store_true",
        help="use the version that retraining put into service",
    )
    add_command(
        "correct-dc",
        correct_dc,
        "store readings with DC power on the scale of AC power",
        "warehouse",
        "feeds",
    )
    add_command(
        "regular-series",
        regular_series,
        "store each inverter's power per quarter hour",
        "warehouse",
        "feeds",
    )

    add_arg = add_command(
        "stream", run_stream, "run a streaming job", "warehouse", "feeds"
    )
    add_arg("job", choices=STREAMS)
    add_arg(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute'; else stop when caught up",
    )
    add_arg("--files-per-batch", type=int)
    add_arg(
        "--partition-hours",
        type=int,
        default=1,
        help="for ingest and hourly-power; keep it across restarts",
    )
    add_arg(
        "--buckets",
        type=int,
        default=HASH_BUCKETS,
        help="for inverter-status; keep it across restarts",
    )

    add_arg = add_command(
        "query", run_query, "run a ready-made query on a folder of Parquet tables"
    )
    add_arg("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    add_arg("--input", required=True)
    add_arg(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, creating a SparkSession if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sunledger").setLevel(logging.INFO)
    try:
        result_df = args.run(spark or build_session(f"sunledger {args.command}"), args)
    except SunledgerError as error:
        print(f"sunledger: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0
