"""Build and analyze a history of rail fares.

A command fails only on a fatal error, such as a missing store. Failed searches, lookups and
rows are recorded in the store and do not abort the command.
"""

import logging
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from faretrail import catalog
from faretrail.operators.searches import search_plan
from faretrail.plans import archive, audit, daily, ingest, merge, network, report
from faretrail.session import build_session
from faretrail.settings import REPORT_PERIOD, REPORT_ROUTE_ID, Period
from faretrail.sources import inventory, landing, schemas, sqlite
from faretrail.sources.buckets import BucketedHistory
from faretrail.sources.store import Store, StoreError
from faretrail.sources.versions import publish
from faretrail.streaming import alerts, deliveries, fares
from faretrail.streaming.ingest import ingest_landed_lines, ingest_landed_runs

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

STREAMS = {
    "latest-fares": fares.LatestFares,
    "rolling-prices": fares.RollingRoutePrices,
    "collection-spells": fares.CollectionSpells,
    "price-drops": alerts.PriceDropAlerts,
    "deliveries": deliveries.DeliveredOffers,
    "failures": alerts.FailureAlerts,
    "rejects": alerts.RejectAlerts,
}

FORMATS = ("parquet", "json")

PATH_HELP = {
    "store": "folder of the fare store",
    "archive": "folder of the archive",
    "requests": "wanted station names",
    "lookups": "landed answers to name searches",
    "rules": "route rules",
    "pages": "landed search pages, as Parquet",
    "lines": "folder of raw JSON Lines pages",
    "landing": "folder in which files land, or a table of a store",
    "progress": "folder in which the job remembers what it has read",
    "tables": "folder of tables, such as a store",
    "file": "SQLite file that every machine can read at this path",
    "journeys": "journey files",
    "offers": "offer files",
    "output": "folder for the results; earlier results in it are kept",
}


def _store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.base)


def _read_input(
    spark: SparkSession, args: Namespace, path: str, table: schemas.Table
) -> DataFrame:
    if args.format == "parquet":
        return landing.read_parquet(spark, path, table)
    return landing.read_json_lines(_store(spark, args), path, table)


def _read_station_inputs(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return [
        _read_input(spark, args, args.requests, schemas.STATION_REQUESTS),
        _read_input(spark, args, args.lookups, schemas.LOCATION_LOOKUPS),
    ]


def _period_from_args(args: Namespace) -> Period:
    return Period(args.first_day, args.last_day)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        publish(df, output_path)
    else:
        df.show(truncate=60)


def _log_ingested(result: ingest.Ingested) -> None:
    counts = result.journeys.count, result.offers.count, result.failure_count
    log.info("Added %d journeys and %d offers; met %d failures", *counts)


def sync_stations(spark: SparkSession, args: Namespace) -> None:
    """Resolve requested station names, update the station table atomically and report the matches."""
    _write_or_show(
        network.sync_stations(
            _store(spark, args), *_read_station_inputs(spark, args)
        ).rows,
        args.output,
    )


def build_routes(spark: SparkSession, args: Namespace) -> None:
    """Insert and report the routes generated from the route rules."""
    rules = _read_input(spark, args, args.rules, schemas.ROUTE_RULES)
    _write_or_show(network.build_routes(_store(spark, args), rules).rows, args.output)


def build_network(spark: SparkSession, args: Namespace) -> None:
    """Update the stations, then the routes, and report the row counts for each."""
    rules = _read_input(spark, args, args.rules, schemas.ROUTE_RULES)
    result = network.build_network(
        _store(spark, args), *_read_station_inputs(spark, args), rules
    )
    _write_or_show(result.load_counts(), args.output)


def start_network(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap the bundled network of eight stations and 42 routes from JSON Lines lookups."""
    network.bootstrap_network(_store(spark, args), args.lookups).load_counts().show()


def run_day(spark: SparkSession, args: Namespace) -> None:
    """Update the network, ingest the landed pages, audit the store and write the report."""
    rules = _read_input(spark, args, args.rules, schemas.ROUTE_RULES)
    pages = landing.read_parquet(spark, args.pages, schemas.JOURNEY_PAGES)
    result = daily.run_day(
        _store(spark, args),
        *_read_station_inputs(spark, args),
        rules,
        pages,
        args.output,
        _period_from_args(args),
    )
    _log_ingested(result.ingested)
    result.audit.where("breaches > 0").show()


def archive_journeys(spark: SparkSession, args: Namespace) -> None:
    """Move journeys that arrived before a cutoff time, and their offers, to an archive."""
    archive.archive_past_journeys(
        _store(spark, args), Store(spark, args.archive), args.before
    )


def list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the store's unreferenced daily partition folders so a retention policy can delete them."""
    for folder in _store(spark, args).layout().obsolete_folders():
        print(folder)


def audit_store(spark: SparkSession, args: Namespace) -> None:
    """Count the store's constraint violations, scanning only the days that changed since the last audit."""
    store = _store(spark, args)
    store.require(*schemas.LIVE_TABLES)
    result = audit.audit_incrementally(store)
    _write_or_show(result.by_day if args.by_day else result.totals, args.output)


def bucket_history(spark: SparkSession, args: Namespace) -> None:
    """Refresh the journey-bucketed copy of the history, which subsequent analytics queries read."""
    BucketedHistory(_store(spark, args)).refresh(args.buckets)


def plan_searches(spark: SparkSession, args: Namespace) -> None:
    """Write the search plan for a collection run."""
    store = _store(spark, args)
    store.require(schemas.ROUTES)
    publish(
        search_plan(store.read(schemas.ROUTES), args.run_start, args.debug), args.output
    )


def ingest_pages(spark: SparkSession, args: Namespace) -> None:
    """Ingest journeys and offers from landed pages into the store."""
    pages = landing.read_parquet(spark, args.pages, schemas.JOURNEY_PAGES)
    _log_ingested(ingest.ingest_pages(_store(spark, args), pages))


def ingest_lines(spark: SparkSession, args: Namespace) -> None:
    """Ingest journeys and offers from raw JSON Lines pages, quarantining malformed lines."""
    _log_ingested(
        ingest.ingest_lines(_store(spark, args), landing.read_lines(spark, args.lines))
    )


def ingest_landed(spark: SparkSession, args: Namespace) -> None:
    """Incrementally ingest the page files that landed since the last invocation, then exit."""
    ingest_fn = ingest_landed_runs if args.format == "parquet" else ingest_landed_lines
    ingest_fn(
        _store(spark, args), args.landing, args.progress, max_files=args.max_files
    )


def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Import the four tables of an existing history into a new store."""
    inventory.import_tables(_store(spark, args), args.tables)


def import_sqlite(spark: SparkSession, args: Namespace) -> None:
    """Import the history from a single-machine collector's SQLite file into a new store."""
    history = sqlite.read_history(spark, args.file)
    for table in schemas.HISTORY_TABLES:
        inventory.import_table(_store(spark, args), table, history[table.name])


def merge_journeys(spark: SparkSession, args: Namespace) -> None:
    """Merge another collector's journeys and report the mapping from source IDs to store IDs."""
    journeys = _read_input(spark, args, args.journeys, schemas.JOURNEY_EXPORTS)
    _write_or_show(merge.merge_journeys(_store(spark, args), journeys), args.output)


def merge_export(spark: SparkSession, args: Namespace) -> None:
    """Merge another collector's journeys and offers and report the outcome for each offer."""
    journeys = _read_input(spark, args, args.journeys, schemas.JOURNEY_EXPORTS)
    offers = _read_input(spark, args, args.offers, schemas.OFFER_EXPORTS)
    _write_or_show(
        merge.merge_export(_store(spark, args), journeys, offers), args.output
    )


def price_development(spark: SparkSession, args: Namespace) -> None:
    """Write a period's priced offers with lead times and station names."""
    publish(
        report.read_price_development(
            _store(spark, args), _period_from_args(args), args.routes
        ),
        args.output,
    )


def price_report(spark: SparkSession, args: Namespace) -> None:
    """Write all routes' price curves and summaries for a period."""
    report.write_price_report(
        _store(spark, args), args.output, _period_from_args(args)
    ).show(truncate=False)


def route_curves(spark: SparkSession, args: Namespace) -> None:
    """Write one route's price curves for a period, as data points and as a chart."""
    report_args = _store(spark, args), args.output, _period_from_args(args), args.route
    report.write_route_curves(*report_args)
    if chart_path := report.write_route_chart(*report_args):
        log.info("Drew the curves in %s", chart_path)
    else:
        log.info("Route %d has no curves in this period", args.route)


def export_history(spark: SparkSession, args: Namespace) -> None:
    """Export a period's history sorted by journey and observation time."""
    report.export_history(_store(spark, args), args.output, _period_from_args(args))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from newly landed offers (or pages, for failures and rejects)."""
    STREAMS[args.name](spark, args.output).update(args.landing)


def stream_summary(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the lead-time summary from newly landed offers and journeys."""
    fares.LeadTimeSummary(spark, args.output).update(args.offers, args.journeys)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query."""
    _write_or_show(catalog.queries()[args.name](spark, args.tables), args.output)


def list_queries() -> None:
    for name, function in catalog.queries().items():
        print(f"{name:30}{function.__doc__}")


def _add_command(
    subparsers: Action, run: Command, *path_options: str
) -> ArgumentParser:
    """Register a subcommand named after its handler function, with the given required path options."""
    subparser = subparsers.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
    subparser.set_defaults(run=run)
    for option in path_options:
        subparser.add_argument(f"--{option}", required=True, help=PATH_HELP[option])
    if "store" in path_options:
        subparser.add_argument(
            "--base", help="read-only folder of tables that the store continues"
        )
    return subparser


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="faretrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    add_command = partial(_add_command, subparsers)
    optional_output_help = (
        "folder for the whole result; without it, the first rows are shown"
    )

    def add_load_command(run: Command, *path_options: str) -> None:
        subparser = add_command(run, "store", *path_options)
        subparser.add_argument(
            "--format", choices=FORMATS, default="parquet", help="of the input"
        )
        subparser.add_argument("--output", help=optional_output_help)

    def add_report_command(run: Command, *path_options: str) -> ArgumentParser:
        subparser = add_command(run, "store", *path_options, "output")
        subparser.add_argument(
            "--first-day", type=date.fromisoformat, default=REPORT_PERIOD.first_day
        )
        subparser.add_argument(
            "--last-day", type=date.fromisoformat, default=REPORT_PERIOD.last_day
        )
        return subparser

    add_load_command(sync_stations, "requests", "lookups")
    add_load_command(build_routes, "rules")
    add_load_command(build_network, "requests", "lookups", "rules")
    add_command(start_network, "store", "lookups")

    plan_parser = add_command(plan_searches, "store", "output")
    plan_parser.add_argument(
        "--run-start", type=datetime.fromisoformat, required=True, help="with an offset"
    )
    plan_parser.add_argument(
        "--debug", action="store_true", help="plan the single search of a debug run"
    )

    add_command(ingest_pages, "store", "pages")
    add_command(ingest_lines, "store", "lines")
    landed_parser = add_command(ingest_landed, "store", "landing", "progress")
    landed_parser.add_argument("--max-files", type=int, help="files per batch")
    landed_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="json for raw JSON Lines"
    )

    add_command(import_tables, "store", "tables")
    add_command(import_sqlite, "store", "file")
    add_load_command(merge_journeys, "journeys")
    add_load_command(merge_export, "journeys", "offers")

    add_report_command(price_development).add_argument(
        "--routes", type=int, nargs="+", help="default: all"
    )
    add_report_command(price_report)
    add_report_command(route_curves).add_argument(
        "--route", type=int, default=REPORT_ROUTE_ID
    )
    add_report_command(export_history)

    daily_parser = add_report_command(run_day, "requests", "lookups", "rules", "pages")
    daily_parser.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="of names, lookups and rules",
    )
    archive_parser = add_command(archive_journeys, "store", "archive")
    archive_parser.add_argument(
        "--before", type=datetime.fromisoformat, required=True, help="with an offset"
    )
    add_command(list_obsolete, "store")
    audit_parser = add_command(audit_store, "store")
    audit_parser.add_argument(
        "--by-day", action="store_true", help="show on which days the breaches lie"
    )
    audit_parser.add_argument("--output", help=optional_output_help)
    add_command(bucket_history, "store").add_argument(
        "--buckets", type=int, help="default: as before, or as in a shuffle"
    )

    add_command(stream, "landing", "output").add_argument("name", choices=STREAMS)
    add_command(stream_summary, "offers", "journeys", "output")

    query_parser = add_command(query, "tables")
    query_parser.add_argument(
        "name",
        choices=catalog.queries(),
        metavar="NAME",
        help="see the command `queries`",
    )
    query_parser.add_argument("--output", help=optional_output_help)
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faretrail").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except (StoreError, FileNotFoundError, ValueError, PySparkException) as error:
        log.error("%s", error)
        return 1
    return 0
