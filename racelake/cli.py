"""Command-line interface: ``python -m racelake <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from racelake.jobs import backfill, ingest, maintenance, publish
from racelake.jobs.collect import collect_pages, was_rate_limited
from racelake.operators.worklist import FIRST_SEASON, LAST_SEASON, watched_units
from racelake.plans.catalog import all_queries
from racelake.runtime import build_session, materialize
from racelake.sources.buckets import list_buckets, read_buckets
from racelake.sources.datasets import DATASETS, RACE_ENDPOINTS
from racelake.sources.lake import Lake
from racelake.sources.objects import KeyLayout, normalize_object_keys
from racelake.sources.tables import Tables
from racelake.sources.transports import FetchOptions, HttpTransport
from racelake.streaming.service import FetchHealthJob, LapAssemblyJob, SeasonTotalsJob
from racelake.streaming.sessions import (
    SlicksInRainAlertJob,
    TyreBoardJob,
    WeatherWindowsJob,
)

STREAMS = {
    "lap_assembly": LapAssemblyJob,
    "season_totals": SeasonTotalsJob,
    "fetch_health": FetchHealthJob,
    "weather_windows": WeatherWindowsJob,
    "slicks_in_rain": SlicksInRainAlertJob,
    "tyre_board": TyreBoardJob,
}


def _show_counts(rows: DataFrame, *group_cols: str) -> None:
    rows.groupBy(*group_cols).count().orderBy(*group_cols).show(100, truncate=False)


def _load_work_list(source: Tables, args: argparse.Namespace) -> DataFrame:
    units = watched_units(source["watchlist"], args.first_season, args.last_season)
    return (
        units.filter(col("circuit_id").isin(args.circuits)) if args.circuits else units
    )


def _standardise_keys(objects: DataFrame, args: argparse.Namespace) -> DataFrame:
    return normalize_object_keys(
        objects, dict(alias.split("=", 1) for alias in args.aliases)
    )


def _load_source_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Load the input tables. If buckets are given, ``lake_objects`` is built by listing them."""
    if not args.buckets:
        return Tables(spark, args.data)
    return Tables(
        spark,
        args.data,
        lake_objects=materialize(
            _standardise_keys(list_buckets(spark, args.buckets), args)
        ),
    )


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the pages that the watchlist needs and append them to the response logs."""
    source = _load_source_tables(spark, args)
    options = FetchOptions(
        args.url,
        args.page_size,
        args.timeout,
        args.pause,
        group_size=args.group_size,
        fresh_for_s=args.fresh_for,
    )
    transport = HttpTransport(args.connections)
    landed = ingest.get_landed_units(source, args.lake, "laps")
    endpoints = [
        endpoint for endpoint in RACE_ENDPOINTS if endpoint.dataset in args.datasets
    ]
    slugs = source.or_empty("series_slugs")
    requests = collect_pages(
        _load_work_list(source, args),
        transport,
        args.data,
        options,
        landed,
        endpoints,
        slugs,
    )
    _show_counts(requests, "season", "dataset", "outcome")
    if was_rate_limited(requests):
        raise SystemExit(
            "Rate limited. Progress is saved; run the same command again later."
        )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the watchlist's units into the lake."""
    source = _load_source_tables(spark, args)
    report = ingest.ingest_datasets(
        args.datasets, _load_work_list(source, args), source, args.lake
    )
    _show_counts(report, "dataset", "status", "reason")
    if not report.filter(col("status") == ingest.JOB_FAILED).isEmpty():
        raise SystemExit(
            "At least one dataset could not be ingested; see the log above."
        )


def _run_migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate buckets of single-document objects into the lake."""
    report = maintenance.migrate_objects(
        _standardise_keys(read_buckets(spark, args.buckets), args), args.lake
    )
    report.groupBy("dataset").sum("moved", "quarantined", "records").show(
        truncate=False
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing lap and tyre documents in the buckets, resuming from their checkpoints."""
    source = Tables(spark, args.data)
    layout = KeyLayout(args.laps_key, args.tyres_key, args.checkpoint_key)
    report = backfill.backfill_bucket(
        _load_work_list(source, args), source, args.buckets, layout
    )
    _show_counts(report, "laps_status", "tyres_status")


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the lake's documents as one object each."""
    _show_counts(
        publish.publish_lake(Lake(spark, args.lake), args.buckets, args.datasets),
        "action",
    )


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each season's documents into one batch and print the superseded folders that can be expired."""
    for dataset in args.datasets:
        store = Lake(spark, args.lake)[dataset]
        store.compact()
        for folder in store.superseded_folders():
            print(folder)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrive in <inbox>/<table>/."""
    job_class = STREAMS[args.job]
    static_inputs = (
        [Tables(spark, args.data)["result_pages"]]
        if job_class is LapAssemblyJob
        else []
    )
    job = job_class(spark, args.out, *static_inputs)
    job.start(args.inbox, args.every).awaitTermination()
    job.result().show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the predefined queries."""
    query = all_queries()[args.name]
    paths = {"out_dir": args.out, "bucket_root": args.buckets}
    rows = query(
        spark,
        args.data,
        **{
            name: paths[name]
            for name in paths.keys() & inspect.signature(query).parameters
        },
    )
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show()


def _build_parser() -> argparse.ArgumentParser:
    def make_option(name: str, **kwargs: object) -> argparse.ArgumentParser:
        parent_parser = argparse.ArgumentParser(add_help=False)
        parent_parser.add_argument(name, **kwargs)
        return parent_parser

    data = make_option("--data", required=True, help="folder of the input tables")
    lake = make_option("--lake", required=True, help="root folder of the lake")
    buckets = make_option(
        "--buckets", required=True, help="folder that holds one bucket per series"
    )
    optional_buckets = make_option(
        "--buckets", help="folder of buckets to read instead of the table of objects"
    )
    aliases = make_option(
        "--aliases",
        nargs="+",
        default=[],
        metavar="NAME=DATASET",
        help="the buckets' own names",
    )
    datasets = make_option(
        "--datasets", nargs="+", choices=DATASETS, default=list(DATASETS)
    )
    filters = make_option(
        "--circuits", nargs="+", help="only these of the watched circuits"
    )
    filters.add_argument("--first-season", type=int, default=FIRST_SEASON)
    filters.add_argument("--last-season", type=int, default=LAST_SEASON)

    parser = argparse.ArgumentParser(
        prog="racelake", description="Ingest, check and analyse motor-racing data."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, run: Callable[..., None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    fetch = add_command(
        "fetch", _run_fetch, data, lake, filters, datasets, optional_buckets, aliases
    )
    fetch.add_argument(
        "--url",
        required=True,
        help="address of the timing service; may hold {series_id} or {slug}",
    )
    fetch.add_argument("--page-size", type=int, default=FetchOptions.page_size)
    fetch.add_argument(
        "--timeout",
        type=float,
        default=FetchOptions.timeout_s,
        help="seconds to wait for an answer",
    )
    fetch.add_argument(
        "--pause",
        type=float,
        default=FetchOptions.pause_s,
        help="seconds between two requests",
    )
    fetch.add_argument(
        "--connections", type=int, default=1, help="downloads that run at once"
    )
    fetch.add_argument(
        "--group-size",
        type=int,
        default=FetchOptions.group_size,
        help="downloads between two saves",
    )
    fetch.add_argument(
        "--fresh-for",
        type=float,
        default=FetchOptions.fresh_for_s,
        help="seconds before asking again",
    )
    add_command(
        "ingest", _run_ingest, data, lake, filters, datasets, optional_buckets, aliases
    )
    add_command("migrate", _run_migrate, buckets, lake, aliases)
    backfill_parser = add_command("backfill", _run_backfill, data, buckets, filters)
    for name, template in vars(KeyLayout()).items():
        backfill_parser.add_argument(
            f"--{name}-key", default=template, help="default: %(default)s"
        )
    add_command("publish", _run_publish, lake, buckets, datasets)
    add_command("compact", _run_compact, lake, datasets)
    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--inbox", required=True)
    stream.add_argument(
        "--out", required=True, help="folder for the job's state and results"
    )
    stream.add_argument(
        "--data",
        help="folder of the stored tables; lap_assembly reads the results from it",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    query = add_command("query", _run_query, data, optional_buckets)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--out", help="where a query that writes puts its lake, tables or model"
    )
    query.add_argument(
        "--save",
        help="write all result rows to this new Parquet folder instead of showing some",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, using ``spark`` if given or else a session with the recommended settings."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{query.__doc__.splitlines()[0]}"
                for name, query in all_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args.run(spark or build_session(), args)
