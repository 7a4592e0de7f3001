"""Standalone queries that run each operator on a folder of tables, for inspecting individual job steps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.functions import slimming, times
from faretrail.operators import (
    constraints,
    curves,
    history,
    pages,
    routes,
    searches,
    sightings,
    spelling,
    stations,
)
from faretrail.operators.exports import compute_price_agreement
from faretrail.settings import NEXT_RUN, REPORT_PERIOD
from faretrail.sources.buckets import read_history
from faretrail.sources.schemas import (
    ARCHIVED_JOURNEYS,
    HISTORY_TABLES,
    JOURNEY_EXPORTS,
    JOURNEY_PAGES,
    JOURNEYS,
    LOCATION_LOOKUPS,
    OFFER_EXPORTS,
    OFFERS,
    PAGE_KEY,
    RESULT_KEY,
    ROUTE_RULES,
    ROUTES,
    SEARCH_KEY,
    STATION_REQUESTS,
    STATIONS,
)
from faretrail.sources.store import Store
from faretrail.sources.tables import empty_table, read_table, read_tables


def missing_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested station names that are not stored and need a lookup."""
    missing = stations.find_missing_stations(
        *read_tables(spark, folder, STATION_REQUESTS, STATIONS)
    )
    return missing.select(*STATION_REQUESTS.columns)


def top_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-ranked stop from the latest lookup of each search term."""
    return stations.get_top_location(read_table(spark, folder, LOCATION_LOOKUPS))


def resolved_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations that the missing names resolve to."""
    lookups = read_table(spark, folder, LOCATION_LOOKUPS)
    return stations.filter_resolved_stations(
        stations.join_lookup_results(missing_stations(spark, folder), lookups)
    )


def upsert_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the station table after upserting the resolved stations, before name validation."""
    return stations.upsert_stations(
        read_table(spark, folder, STATIONS), resolved_stations(spark, folder)
    )


def station_lookup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each requested name by outcome, such as stored, exact match, alias or failed."""
    return stations.classify_lookup_outcomes(
        *read_tables(spark, folder, STATION_REQUESTS, LOCATION_LOOKUPS, STATIONS)
    )


def station_name_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names that map to multiple station ids."""
    return stations.find_name_conflicts(
        *read_tables(spark, folder, STATIONS, LOCATION_LOOKUPS)
    )


def station_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest stored station for each unknown name."""
    return spelling.suggest_station_names(
        *read_tables(spark, folder, STATION_REQUESTS, STATIONS)
    )


def route_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the origin-destination pairs of the rules with an explicit destination."""
    return routes.expand_pair_rules(*read_tables(spark, folder, ROUTE_RULES, STATIONS))


def route_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the origin-destination pairs of the hub rules."""
    return routes.expand_hub_rules(*read_tables(spark, folder, ROUTE_RULES, STATIONS))


def route_union(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct origin-destination pairs of all rules, each with its lowest rule number."""
    return routes.deduplicate_route_pairs(
        routes.expand_rules(*read_tables(spark, folder, ROUTE_RULES, STATIONS))
    )


def route_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how many routes each rule would insert."""
    return routes.count_pairs_by_rule(
        *read_tables(spark, folder, ROUTE_RULES, STATIONS, ROUTES)
    )


def route_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the origin and destination names of each route."""
    return routes.get_route_labels(*read_tables(spark, folder, ROUTES, STATIONS))


def select_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the routes selected for a full run and for a debug run."""
    stored_routes = read_table(spark, folder, ROUTES)
    return searches.select_run_routes(stored_routes).unionByName(
        searches.select_run_routes(stored_routes, debug=True)
    )


def search_grid(
    spark: SparkSession, folder: str, run_start: datetime = NEXT_RUN
) -> DataFrame:
    """Return every combination of route and travel date for a full run."""
    return searches.build_search_grid(read_table(spark, folder, ROUTES), run_start)


def search_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time window of each landed search."""
    return searches.with_search_windows(
        read_table(spark, folder, JOURNEY_PAGES).select(*SEARCH_KEY).distinct()
    )


def search_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned searches that should be fetched again."""
    return searches.find_coverage_gaps(read_table(spark, folder, JOURNEY_PAGES))


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the data volume and status of each landed run."""
    return searches.summarize_run_health(read_table(spark, folder, JOURNEY_PAGES))


def _read_results(spark: SparkSession, folder: str) -> DataFrame:
    return pages.explode_journeys(read_table(spark, folder, JOURNEY_PAGES))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return pages.explode_journey_documents(read_table(spark, folder, JOURNEY_PAGES))


def _read_page_chain(spark: SparkSession, folder: str) -> DataFrame:
    return pages.mark_page_chain(
        pages.parse_distinct_pages(read_table(spark, folder, JOURNEY_PAGES))
    )


def _read_classified_results(spark: SparkSession, folder: str) -> DataFrame:
    return pages.classify_search_results(read_table(spark, folder, JOURNEY_PAGES))


def explode_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per landed result."""
    return _read_results(spark, folder).select(
        *RESULT_KEY,
        "token",
        "departure",
        "arrival",
        "price",
        "currency",
        "leg_count",
        "ride_count"
    )


def journey_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the departure and arrival times of each landed result."""
    return _read_results(spark, folder).select(*RESULT_KEY, "departure", "arrival")


def extract_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the token, price and currency of each landed result."""
    return _read_results(spark, folder).select(
        *RESULT_KEY, "token", "price", "currency"
    )


def filter_arrival_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed results that arrive before the evening cutoff."""
    return pages.filter_arrival_cutoff(_read_results(spark, folder)).select(
        *RESULT_KEY, "arrival", "last_arrival"
    )


def filter_search_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed results within the time window and the transfer limit."""
    filtered = pages.filter_search_options(_read_results(spark, folder))
    return filtered.select(*RESULT_KEY, "departure", "arrival", "transfers")


def page_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct page with its fault, if any."""
    return _read_page_chain(spark, folder).select(
        *PAGE_KEY, "deliveries", "fault", "in_chain"
    )


def page_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the consecutive valid pages of each search, starting from its first page."""
    return (
        _read_page_chain(spark, folder)
        .where("in_chain")
        .select(*PAGE_KEY, "later_than", "later_ref")
    )


def page_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results in each search's page chain, up to and including the first page with a late arrival."""
    flagged = pages.mark_past_cutoff(
        pages.classify_chain_results(_read_page_chain(spark, folder))
    )
    return flagged.where("pos >= 0 AND NOT past_cutoff").select(*RESULT_KEY, "verdict")


def abort_on_missing_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results in each search's page chain, up to the first missing arrival or other fatal error."""
    flagged = pages.mark_past_abort(
        pages.classify_chain_results(_read_page_chain(spark, folder))
    )
    return flagged.where("pos >= 0 AND NOT past_abort").select(*RESULT_KEY, "verdict")


def search_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report how far each search was processed and why processing stopped."""
    return pages.search_outcomes(_read_classified_results(spark, folder))


def resolve_journey_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted results that match a stored journey, with its id."""
    accepted = pages.accepted_results(_read_classified_results(spark, folder))
    resolved = sightings.resolve_journey_ids(
        accepted, read_table(spark, folder, JOURNEYS)
    )
    return resolved.select(*RESULT_KEY, "journey_id")


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the journeys on the landed pages with the ids they would be assigned in an empty store."""
    accepted = pages.accepted_results(_read_classified_results(spark, folder))
    return sightings.new_journeys(accepted, empty_table(spark, JOURNEYS), above=0)


def first_wins_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cases where keeping a run's first offer discards a lower price."""
    return sightings.find_missed_lower_prices(
        pages.accepted_results(_read_classified_results(spark, folder))
    )


def slim_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the compacted payload of each valid document, with its leg counts and stop ids."""
    return sightings.compact_documents(_documents(spark, folder)).drop("document")


def payload_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the compacted payload of each valid document, with its size before and after compaction."""
    return sightings.compact_documents(_documents(spark, folder)).selectExpr(
        *RESULT_KEY,
        "payload",
        "octet_length(document) AS landed_bytes",
        "octet_length(payload) AS slim_bytes"
    )


def slim_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ride in each landed document, in its stored JSON format."""
    rides = F.posexplode(slimming.slim_rides("document")).alias("place", "ride")
    return (
        _documents(spark, folder)
        .select(*RESULT_KEY, rides)
        .selectExpr(*RESULT_KEY, "place + 1 AS ride_no", "ride")
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export rows that violate a store constraint."""
    return constraints.validate_export(
        *read_tables(spark, folder, JOURNEY_EXPORTS, OFFER_EXPORTS, ROUTES)
    )


def collector_price_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute, per route, how often a second collector's prices match the nearest stored observations."""
    history_df = history.build_offer_history(*read_history(Store(spark, folder)))
    return compute_price_agreement(
        *read_tables(spark, folder, OFFER_EXPORTS, JOURNEY_EXPORTS, ROUTES), history_df
    )


def store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows that violate each store constraint."""
    archived = Store(spark, folder).read(ARCHIVED_JOURNEYS)
    return constraints.audit_store(
        *read_tables(spark, folder, *HISTORY_TABLES), archived
    )


def epoch_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored journeys with timestamps as epoch seconds, the exchange format between collectors."""
    return read_table(spark, folder, JOURNEYS).select(
        "journey_id",
        "route_id",
        times.epoch_seconds("departure").alias("departure_epoch"),
        times.epoch_seconds("arrival").alias("arrival_epoch"),
        "token",
    )


def _read_period_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.build_priced_history(
        *read_tables(spark, folder, OFFERS, JOURNEYS), REPORT_PERIOD
    )


def filter_priced_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the priced offers in the report period."""
    return history.filter_priced_offers(
        read_table(spark, folder, OFFERS), REPORT_PERIOD
    ).drop("payload")


def offer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each offer with its journey's route and departure."""
    history_df = history.build_offer_history(*read_history(Store(spark, folder)))
    return history_df.select(
        "journey_id", "scrape_ts", "route_id", "departure", "price", "currency"
    )


def days_in_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lead time of each offer."""
    history_df = history.build_offer_history(*read_history(Store(spark, folder)))
    return history_df.select("offer_id", "scrape_ts", "departure", "days_in_advance")


def ordered_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report period's history sorted by journey and observation time."""
    return history.sort_history(_read_period_history(spark, folder))


def distinct_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the journeys that have a price curve in the report period."""
    return curves.distinct_journeys(_read_period_history(spark, folder))


def offer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each route's offer coverage for the legend of its overlay plot."""
    return curves.summarize_offer_coverage(
        _read_period_history(spark, folder), route_labels(spark, folder)
    )


def price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-route counts and ranges for the report period."""
    return curves.summarize_prices(_read_period_history(spark, folder))


def overlay_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's price curve overlay as a 2D histogram."""
    return curves.compute_overlay_density(_read_period_history(spark, folder))


def overlay_curve_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return an unbiased sample of 20 complete price curves per route."""
    return curves.sample_curves(_read_period_history(spark, folder))
