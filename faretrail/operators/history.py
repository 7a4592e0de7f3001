"""Join offers to their journeys, producing the input for every report and analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faretrail.algorithms.numbering import add_row_numbers
from faretrail.functions.money import is_fare
from faretrail.functions.times import days_between, local_date
from faretrail.operators.routes import get_route_labels, select_routes
from faretrail.settings import HORIZON_DAYS, Period
from faretrail.sources.schemas import OFFER_KEY


def journey_window() -> WindowSpec:
    """Return a window over each journey's offers, ordered by scrape time. There is at most one offer per run."""
    return Window.partitionBy("journey_id").orderBy("scrape_ts")


def filter_priced_offers(offers: DataFrame, period: Period | None = None) -> DataFrame:
    """Keep offers with a non-null price (any currency, including 0), optionally within a period."""
    priced = offers.where("price IS NOT NULL")
    return (
        priced.where(F.col("scrape_ts").between(period.start, period.end))
        if period
        else priced
    )


def with_travel_date(journeys: DataFrame) -> DataFrame:
    return journeys.withColumn("travel_date", local_date("departure"))


def with_days_in_advance(history: DataFrame) -> DataFrame:
    return history.withColumn("days_in_advance", days_between("scrape_ts", "departure"))


def build_offer_history(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Join each offer to its journey and add its lead time. `route_id` is taken from the journey."""
    return with_days_in_advance(offers.drop("route_id").join(journeys, "journey_id"))


def with_previous_offers(history: DataFrame) -> DataFrame:
    """Number each journey's offers in `observation_no` and add `previous_price`, null if that offer had no price."""
    return history.withColumns(
        {
            "observation_no": F.row_number().over(journey_window()),
            "previous_price": F.lag("price").over(journey_window()),
        }
    )


def build_priced_history(
    offers: DataFrame, journeys: DataFrame, period: Period | None = None
) -> DataFrame:
    return build_offer_history(filter_priced_offers(offers, period), journeys)


def build_fare_history(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Build the history of offers that are valid fares, whose prices can be compared and aggregated."""
    return build_offer_history(offers.where(is_fare()), journeys)


def filter_within_horizon(history: DataFrame) -> DataFrame:
    """Keep offers from the start of the booking horizon up to departure, and add their `lead_week`."""
    within_horizon = history.where(f"days_in_advance BETWEEN 0 AND {HORIZON_DAYS}")
    return within_horizon.withColumn(
        "lead_week", F.expr("CAST(days_in_advance DIV 7 AS int)")
    )


def latest_fares(offers: DataFrame) -> DataFrame:
    """Return each journey's latest `scrape_ts` and `price`. The price is null if that offer was not a valid fare."""
    fare = F.when(is_fare(), F.col("price"))
    return offers.groupBy("journey_id").agg(
        F.max("scrape_ts").alias("scrape_ts"),
        F.max_by(fare, "scrape_ts").alias("price"),
    )


def label_journeys(
    journeys: DataFrame,
    routes: DataFrame,
    stations: DataFrame,
    route_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Add station names to the journeys of the given routes (default all), dropping those with an unknown station."""
    labels = get_route_labels(select_routes(routes, route_ids), stations)
    return select_routes(journeys, route_ids).drop("token").join(labels, "route_id")


def build_price_development(
    offers: DataFrame, labelled_journeys: DataFrame, period: Period
) -> DataFrame:
    """Return every priced offer in a period for the labelled journeys, with its lead time.

    The journeys already carry the station names, so the offers are joined only once, and on journey
    rather than on route, where a hot key can cause skew.
    """
    return build_priced_history(offers, labelled_journeys, period).select(
        "journey_id",
        "scrape_ts",
        "route_id",
        "origin_name",
        "destination_name",
        "departure",
        "days_in_advance",
        "price",
        "currency",
    )


def sort_history(history: DataFrame) -> DataFrame:
    """Sort the history by journey and scrape time, and add row numbers in that order."""
    columns = [*OFFER_KEY, "price", "currency", "departure"]
    return add_row_numbers(history.select(*columns), OFFER_KEY, "row_no").select(
        "row_no", *columns
    )
