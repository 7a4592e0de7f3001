"""Analytics queries with default settings, run against a store or any other folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from faretrail.analytics import connections, itineraries, market, movements, sketches
from faretrail.operators.routes import get_hubs
from faretrail.scratch import new_scratch_path
from faretrail.sources.buckets import read_history
from faretrail.sources.schemas import (
    FARE_PROBES,
    JOURNEYS,
    OFFERS,
    ROUTE_RULES,
    ROUTES,
    STATIONS,
)
from faretrail.sources.store import Store
from faretrail.sources.tables import read_table, read_tables
from faretrail.sources.versions import publish


def top_price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest price rises and drops per route."""
    return movements.top_price_jumps(read_table(spark, folder, OFFERS))


def hidden_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the price changes and dips that probes detect between consecutive stored offers."""
    return movements.hidden_price_moves(
        *read_tables(spark, folder, OFFERS, FARE_PROBES)
    )


def fare_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute transition counts and probabilities between fare levels per route."""
    return movements.fare_transitions(read_table(spark, folder, OFFERS))


def fare_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly network-wide fare index."""
    return movements.fare_index(*read_history(Store(spark, folder)))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find price outliers, such as zero fares or fares ten times the median."""
    return movements.price_outliers(*read_history(Store(spark, folder)))


def departure_slot_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Compare average fares by departure weekday and hour."""
    return market.departure_slot_fares(*read_history(Store(spark, folder)))


def fare_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up fare statistics at the network, origin, route and route-month levels."""
    return market.fare_rollup(*read_tables(spark, folder, OFFERS, JOURNEYS, ROUTES))


def direction_asymmetry(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each route's fares with those of the reverse route."""
    return market.direction_asymmetry(
        *read_tables(spark, folder, OFFERS, JOURNEYS, ROUTES)
    )


def transfer_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize fares and travel times by transfer count and train type."""
    return itineraries.transfer_premium(*read_tables(spark, folder, OFFERS, JOURNEYS))


def transfer_station_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize connection wait times by transfer station."""
    return itineraries.transfer_station_waits(read_table(spark, folder, OFFERS))


def approx_frequent_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent ride segments across offers."""
    return itineraries.frequent_segments(read_table(spark, folder, OFFERS))


def payload_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields present in the stored JSON payloads."""
    return itineraries.payload_field_census(read_table(spark, folder, OFFERS))


def journey_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Link journeys that are rescheduled versions of the same train."""
    return itineraries.journey_lineage(*read_tables(spark, folder, OFFERS, JOURNEYS))


def round_trip_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cheapest return trip within a week for each journey."""
    return connections.round_trip_fares(
        *read_tables(spark, folder, OFFERS, JOURNEYS, ROUTES)
    )


def split_ticket_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips where two split tickets cost less than one through ticket."""
    return connections.split_ticket_savings(
        *read_tables(spark, folder, OFFERS, JOURNEYS, ROUTES)
    )


def beyond_ticket_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Find hidden-city savings from booking to a farther station and leaving at a transfer."""
    return connections.beyond_ticket_savings(
        *read_tables(spark, folder, OFFERS, JOURNEYS, ROUTES)
    )


def route_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the route graph."""
    return connections.network_components(*read_tables(spark, folder, STATIONS, ROUTES))


def cheapest_ticket_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Find the all-time lowest total fare from each hub to each station."""
    hubs = get_hubs(*read_tables(spark, folder, ROUTE_RULES, STATIONS))
    return connections.cheapest_ticket_chains(
        *read_tables(spark, folder, OFFERS, ROUTES), hubs
    )


def earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Find the earliest arrival from each hub at each station per day."""
    hubs = get_hubs(*read_tables(spark, folder, ROUTE_RULES, STATIONS))
    return connections.earliest_arrivals(
        *read_tables(spark, folder, JOURNEYS, ROUTES), hubs
    )


def approx_journey_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct journeys per route and period from a materialized table of daily sketches."""
    daily_sketches = sketches.daily_journey_sketches(read_table(spark, folder, OFFERS))
    return sketches.journey_counts(
        publish(daily_sketches, new_scratch_path(spark, "journey_sketches"))
    )


def approx_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate network-wide price percentiles by days before departure."""
    return sketches.price_bands(*read_tables(spark, folder, OFFERS, JOURNEYS))
