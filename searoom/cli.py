"""Command-line interface. Jobs without a valid result print an error and exit with status 1."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searoom.functions.clock import collect_distinct_dates
from searoom.operators import cleaning, maps, vessels
from searoom.plans import file_sync
from searoom.plans.ledger import EncounterLedger
from searoom.plans.search import NoEncounterError, run_search
from searoom.plans.staged import STAGES, StagedSearch
from searoom.queries import catalogue
from searoom.session import build_session
from searoom.settings import DEFAULTS, Settings
from searoom.sources.csv_files import CsvFolder, file_day, read_csv_folder
from searoom.sources.files import Location
from searoom.sources.store import Store
from searoom.sources.tables import MissingColumnsError, read_deliveries
from searoom.streaming import alerts, ingest, settling
from searoom.streaming.feed import Feed

FEED_JOBS = {
    "clean-pings": ingest.CleanPings,
    "rejection-counts": ingest.RejectionCounts,
    "distinct-pings": ingest.DistinctPings,
    "latest-positions": ingest.LatestPositions,
    "cell-traffic": settling.CellTraffic,
    "gps-spikes": settling.GpsSpikes,
    "close-pairs": settling.ClosePairs,
    "silence-alerts": settling.SilenceAlerts,
    "collision-alerts": alerts.CollisionAlerts,
    "delivery-alerts": alerts.DeliveryAlerts,
}


class MissingDaysError(RuntimeError):
    """Raised when days are still missing after all deliveries have been applied."""


def search(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Find the strongest collision-like encounter, and store its record, tracks and map."""
    raw_df = _read_position_reports(spark, args)
    if args.names:
        matches_df = vessels.search_names(
            cleaning.clean_reports(raw_df, settings), args.names
        )
        matches_df.show(100, truncate=False)
    store = Store(spark, args.output)
    outcome = run_search(raw_df, store, settings)
    with store.new_folder("map") as folder:
        geojson = maps.geojson(outcome.result, store.read("tracks")).first().geojson
        Location(spark, f"{folder}/encounter.geojson").create(geojson)
    if outcome.is_doubtful:
        store.read("diagnostics").orderBy("score_rank").show(50, truncate=False)
    outcome.require_result().show(vertical=True, truncate=False)
    for name in ("result", "tracks", "map"):
        print(f"{name}:", *store.folders(name))


def staged(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run the search in stored stages, going on from the last finished one."""
    pipeline = StagedSearch(
        _read_position_reports(spark, args), Store(spark, args.output), settings
    )
    pipeline.run(args.until)
    pipeline.summary().show()


def merge(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Merge the daily files that are new into the table of each pair's closest encounter."""
    ledger = EncounterLedger(Store(spark, args.output), settings)
    if args.csv:
        folder = _read_csv(spark, args.input, ledger.loaded_days)
        raw_df = folder.reports
        days = set(map(file_day, folder.loaded))
    else:
        raw_df = spark.read.parquet(args.input)
        days = collect_distinct_dates(raw_df, "file_day")
    if None in days:
        raise MissingColumnsError(
            "some reports have no file_day; a CSV file's path must name it"
        )
    ledger.load_days(raw_df, days)
    print("encounters:", *ledger.store.folders("encounters"))


def sync(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Apply new delivery attempts to the store of daily files, and list the days still missing."""
    store = Store(spark, args.output)
    file_sync.sync(store, *read_deliveries(spark, args.input))
    missing_days = collect_distinct_dates(
        file_sync.get_day_status(store, settings).filter("is_missing"), "file_day"
    )
    if missing_days:
        raise MissingDaysError(
            f"missing days: {', '.join(sorted(map(str, missing_days)))}"
        )
    print("all days are held")


def stream(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run a feed job on the files that have arrived in a folder, or keep following the folder."""
    job = FEED_JOBS[args.job](Store(spark, args.output), settings)
    is_csv = args.csv or isinstance(job, alerts.DeliveryAlerts)
    feed = Feed(args.input, is_csv, args.files_per_batch)
    if args.follow:
        job.start(feed, processingTime=f"{args.follow} seconds").awaitTermination()
        return
    job.catch_up(feed)
    if args.finish:
        job.finish()


def query(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run a ready-made query on a data folder, and store its rows under its name."""
    query_fn = catalogue()[args.name]
    optional_kwargs = {"settings": settings, "output_dir": args.output}
    query_params = inspect.signature(query_fn).parameters
    result_df = query_fn(
        spark,
        args.input,
        **{k: v for k, v in optional_kwargs.items() if k in query_params},
    )
    store = Store(spark, f"{args.output}/queries")
    store.replace(args.name, result_df).show()
    print(f"{args.name}:", *store.folders(args.name))


def _read_position_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        _read_csv(spark, args.input).reports
        if args.csv
        else spark.read.parquet(args.input)
    )


def _read_csv(
    spark: SparkSession, path: str, skip_days: Collection[date] = ()
) -> CsvFolder:
    folder = read_csv_folder(spark, path, skip_days)
    if folder.refused and not folder.loaded:
        reasons = "; ".join(sorted(set(folder.refused.values())))
        raise MissingColumnsError(f"no CSV file can be loaded: {reasons}")
    return folder


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="searoom", description="Vessel encounters on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(handler: Callable, input_help: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="folder for the job's tables")
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a setting",
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        return subparser

    reports_help = "Parquet table of raw reports"
    search_parser, staged_parser, merge_parser = (
        add_command(handler, reports_help) for handler in (search, staged, merge)
    )
    stream_parser = add_command(
        stream, "folder in which Parquet files of raw reports arrive"
    )
    for subparser in (search_parser, staged_parser, merge_parser, stream_parser):
        subparser.add_argument(
            "--csv", action="store_true", help="input is a folder of CSV files"
        )
    search_parser.add_argument(
        "--names", nargs="+", metavar="TEXT", help="first list these vessels"
    )
    staged_parser.add_argument("--until", choices=STAGES, default=STAGES[-1])

    add_command(sync, "data folder with file_deliveries and delivery_lines")
    add_command(query, "data folder").add_argument(
        "--name",
        required=True,
        choices=catalogue(),
        metavar="NAME",
        help="one of: %(choices)s",
    )

    stream_parser.add_argument("--job", required=True, choices=FEED_JOBS)
    stream_parser.add_argument("--files-per-batch", type=int)
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--follow", type=int, metavar="SECONDS", help="look again this often"
    )
    mode_group.add_argument(
        "--finish", action="store_true", help="the feed has ended: settle it all"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        settings = DEFAULTS.with_assignments(args.set)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("searoom").setLevel(logging.INFO)
    spark = build_session(args.local)
    if args.local:
        spark.sparkContext.setLogLevel("ERROR")
    try:
        args.run(spark, args, settings)
    except (MissingColumnsError, MissingDaysError, NoEncounterError) as error:
        print(f"searoom: {error}", file=sys.stderr)
        return 1
    return 0
