"""Query entry points that run the jobs against a folder of tables without modifying it.

Jobs that write use a scratch store layered over the folder and return the results read back from it.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.metrics import counts_to_df
from faretrail.operators import pages, searches
from faretrail.operators.curves import explode_curve_points
from faretrail.operators.history import build_offer_history, with_previous_offers
from faretrail.operators.routes import with_station_names
from faretrail.operators.stations import classify_station_changes
from faretrail.plans import archive, audit, daily, ingest, merge, network, report
from faretrail.scratch import checkpoint, new_scratch_path
from faretrail.settings import ARCHIVE_CUTOFF, NEXT_RUN, REPORT_PERIOD, REPORT_ROUTE_ID
from faretrail.sources.buckets import BucketedHistory, read_history
from faretrail.sources.schemas import (
    JOURNEY_EXPORTS,
    JOURNEY_KEY,
    JOURNEY_PAGES,
    JOURNEYS,
    LOCATION_LOOKUPS,
    OFFER_EXPORTS,
    OFFERS,
    PAGE_LINES,
    REJECTS,
    ROUTE_KEY,
    ROUTE_RULES,
    ROUTES,
    STATION_REQUESTS,
    STATIONS,
)
from faretrail.sources.store import Store
from faretrail.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def station_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the requested station names and return each station with its change status."""
    store = Store.scratch(spark, folder)
    stations_before = store.read(STATIONS)
    try:
        network.sync_stations(
            store, *read_tables(spark, folder, STATION_REQUESTS, LOCATION_LOOKUPS)
        )
    except network.StationUpdateError as error:
        log.warning("%s", error)
    return classify_station_changes(store.read(STATIONS), stations_before)


def insert_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the route rules and return the inserted routes with their assigned ids."""
    return network.build_routes(
        Store.scratch(spark, folder), read_table(spark, folder, ROUTE_RULES)
    ).rows


def route_build(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the route rules and return all routes, with `rule_no` set for the newly inserted ones."""
    store = Store.scratch(spark, folder)
    new_routes = network.build_routes(
        store, read_table(spark, folder, ROUTE_RULES)
    ).rows.select("route_id", "rule_no")
    return (
        store.read(ROUTES)
        .join(new_routes, "route_id", "left")
        .select(*ROUTE_KEY, "route_id", "rule_no")
    )


def _try_build_network(store: Store, folder: str) -> network.NetworkBuildResult | None:
    inputs = read_tables(
        store.spark, folder, STATION_REQUESTS, LOCATION_LOOKUPS, ROUTE_RULES
    )
    try:
        return network.build_network(store, *inputs)
    except network.StationUpdateError as error:
        log.warning("%s", error)
        return None


def build_network(spark: SparkSession, folder: str) -> DataFrame:
    """Sync stations, build routes and return all routes with their current station names."""
    store = Store.scratch(spark, folder)
    previous_max_id = (
        store.read(ROUTES).selectExpr("greatest(max(route_id), 0)").scalar()
    )
    is_new = (F.col("route_id") > previous_max_id).alias("is_new")
    _try_build_network(store, folder)
    named_routes = with_station_names(store.read(ROUTES), store.read(STATIONS), "left")
    return named_routes.select(
        *ROUTE_KEY, "origin_name", "destination_name", "route_id", is_new
    )


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts of saved stations and inserted routes, or no rows if the station update is rejected."""
    result = _try_build_network(Store.scratch(spark, folder), folder)
    return (
        result.load_counts()
        if result
        else spark.createDataFrame([], "table_name string, row_count bigint")
    )


def search_plan(
    spark: SparkSession, folder: str, run_start: datetime = NEXT_RUN
) -> DataFrame:
    """Return the planned searches for both a full run and a debug run."""
    routes = read_table(spark, folder, ROUTES)
    full_plan = searches.search_plan(routes, run_start)
    return full_plan.unionByName(searches.search_plan(routes, run_start, debug=True))


def insert_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the journeys from the landed pages and return the resulting journey table."""
    store = Store.scratch(spark, folder)
    accepted = pages.accepted_results(
        pages.classify_search_results(read_table(spark, folder, JOURNEY_PAGES))
    )
    inserted = ingest.insert_journeys(
        store, checkpoint(accepted.drop("price", "currency"))
    )
    return store.read(JOURNEYS).select(
        *JOURNEY_KEY, "journey_id", "token", inserted.is_new.alias("is_new")
    )


def insert_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed pages and return the newly inserted offers."""
    store = Store.scratch(spark, folder)
    ingested = ingest.ingest_pages(store, read_table(spark, folder, JOURNEY_PAGES))
    new_offers = build_offer_history(ingested.offers.rows, store.read(JOURNEYS))
    return new_offers.select(*JOURNEY_KEY, "scrape_ts", "price", "currency")


def reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reject table for the landed pages."""
    store = Store.scratch(spark)
    classified = pages.classify_search_results(read_table(spark, folder, JOURNEY_PAGES))
    store.append_missing(REJECTS, pages.failures(classified))
    return store.read(REJECTS)


def ingest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed pages and return all offers, flagging the new ones."""
    store = Store.scratch(spark, folder)
    ingested = ingest.ingest_pages(store, read_table(spark, folder, JOURNEY_PAGES))
    return build_offer_history(store.read(OFFERS), store.read(JOURNEYS)).select(
        *JOURNEY_KEY,
        "scrape_ts",
        "price",
        "currency",
        ingested.offers.is_new.alias("is_new")
    )


def ingest_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw lines into an empty store and return its offers."""
    store = Store.scratch(spark)
    ingest.ingest_lines(store, read_table(spark, folder, PAGE_LINES))
    return build_offer_history(store.read(OFFERS), store.read(JOURNEYS)).select(
        *JOURNEY_KEY, "scrape_ts", "price", "currency", "token"
    )


def merge_exported_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the exported journeys and return the mapping from export journey ids to store journey ids."""
    return merge.merge_journeys(
        Store.scratch(spark, folder), read_table(spark, folder, JOURNEY_EXPORTS)
    )


def merge_exported_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the export and return the outcome for each exported offer."""
    exported = read_tables(spark, folder, JOURNEY_EXPORTS, OFFER_EXPORTS)
    return merge.merge_export(Store.scratch(spark, folder), *exported)


def price_development(spark: SparkSession, folder: str) -> DataFrame:
    """Return every priced offer in the report period with its lead time and station names."""
    return report.read_price_development(Store(spark, folder), REPORT_PERIOD)


def price_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the price report and return each route's legend and summary."""
    return report.write_price_report(
        Store(spark, folder), new_scratch_path(spark, "report"), REPORT_PERIOD
    )


def price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Write one price series per journey and return the exploded curve points."""
    output_dir = new_scratch_path(spark, "report")
    return explode_curve_points(
        report.write_price_series(Store(spark, folder), output_dir, REPORT_PERIOD)
    )


def route_price_curves(
    spark: SparkSession, folder: str, route_id: int = REPORT_ROUTE_ID
) -> DataFrame:
    """Write the single-route report and return its curve points."""
    output_dir = new_scratch_path(spark, "report")
    return report.write_route_curves(
        Store(spark, folder), output_dir, REPORT_PERIOD, route_id
    )


def overlay_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one SVG chart per route with all of its price curves overlaid."""
    return report.render_route_charts(Store(spark, folder), REPORT_PERIOD)


def ordered_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the report period's history and return it with row numbers."""
    return report.export_history(
        Store(spark, folder), new_scratch_path(spark, "report"), REPORT_PERIOD
    )


def daily_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily setup, ingest, audit and report, and return the results for each pre-existing route."""
    store = Store.scratch(spark, folder)
    routes_before = store.read(ROUTES)
    inputs = read_tables(
        spark, folder, STATION_REQUESTS, LOCATION_LOOKUPS, ROUTE_RULES, JOURNEY_PAGES
    )
    return daily.run_day(
        store, *inputs, new_scratch_path(spark, "report"), REPORT_PERIOD
    ).by_route(routes_before)


def archive_past_journeys(
    spark: SparkSession, folder: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive past journeys and return each journey's storage location and payload size."""
    stores = Store.scratch(spark, folder), Store.scratch(spark)
    archive.archive_past_journeys(*stores, cutoff)
    return archive.summarize_journey_storage(*stores)


def ingest_after_archive(
    spark: SparkSession, folder: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Run archive, ingest and merge twice, and return connection totals across the live and archive stores."""
    store = Store.scratch(spark, folder)
    archive_store = Store.scratch(spark)
    previous_max_id = store.highest_id(JOURNEYS)
    for _ in range(2):
        archive.archive_past_journeys(store, archive_store, cutoff)
        ingest.ingest_pages(store, read_table(spark, folder, JOURNEY_PAGES))
        merge.merge_export(
            store, *read_tables(spark, folder, JOURNEY_EXPORTS, OFFER_EXPORTS)
        )
    stored_id = F.when(F.col("journey_id") <= previous_max_id, F.col("journey_id"))
    totals = archive.compute_connection_totals(store, archive_store).withColumn(
        "journey_id", stored_id
    )
    return totals.withColumnRenamed("journey_id", "stored_journey_id")


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed pages and return the accepted, inserted and rejected counts observed during the writes."""
    ingested = ingest.ingest_pages(
        Store.scratch(spark, folder), read_table(spark, folder, JOURNEY_PAGES)
    )
    return counts_to_df(spark, ingested.counts, "figure")


def audit_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return violation totals after an ingest, reusing the previous audit and rescanning only the changed days."""
    store = Store.scratch(spark, folder)
    audit.audit_incrementally(store)
    ingest.ingest_pages(store, read_table(spark, folder, JOURNEY_PAGES))
    return audit.audit_incrementally(store).totals


def bucketed_offer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each offer with its journey and previous offer, using a copy bucketed by journey to avoid a shuffle."""
    store = Store.scratch(spark, folder)
    BucketedHistory(store).refresh()
    return with_previous_offers(build_offer_history(*read_history(store))).drop(
        "offer_id", "arrival", "token"
    )
