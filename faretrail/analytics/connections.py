"""Queries that combine journeys and routes: round trips, split tickets, ticket chains and reachability."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.graphs import connected_components, detours, least_labels
from faretrail.algorithms.keys import null_safe_join
from faretrail.algorithms.ranges import range_min_join
from faretrail.functions.documents import parse_json_object, rides
from faretrail.functions.money import cents, is_fare
from faretrail.functions.times import DAY_SECONDS, epoch_seconds, seconds_between
from faretrail.operators.history import (
    build_fare_history,
    latest_fares,
    with_travel_date,
)
from faretrail.operators.routes import (
    find_reverse_routes,
    compute_station_degrees,
    with_station_names,
)
from faretrail.operators.searches import with_search_windows
from faretrail.scratch import checkpoint, materialize
from faretrail.sources.schemas import ROUTE_KEY, SEARCH_KEY

MIN_TRANSFER_TIME = timedelta(minutes=5)


def _to_seconds(duration: timedelta) -> int:
    return int(duration.total_seconds())


def round_trip_fares(
    offers: DataFrame,
    journeys: DataFrame,
    routes: DataFrame,
    min_stay: timedelta = timedelta(hours=2),
    max_stay: timedelta = timedelta(days=7),
) -> DataFrame:
    """For each journey with a current fare, find the cheapest return journey (excluding itself) and the total price."""
    fares = checkpoint(
        latest_fares(offers)
        .where("price IS NOT NULL")
        .join(journeys.join(find_reverse_routes(routes), "route_id"), "journey_id")
        .select(
            "route_id",
            "reverse_route_id",
            "arrival",
            F.struct(cents("price").alias("cents"), "departure", "journey_id").alias(
                "fare"
            ),
        )
    )
    outbound = fares.select(
        "route_id",
        F.col("reverse_route_id").alias("way_back"),
        (epoch_seconds("arrival") + _to_seconds(min_stay)).alias("start"),
        "fare",
    )
    inbound = fares.selectExpr(
        "route_id AS way_back", "unix_seconds(fare.departure) AS at", "fare AS value"
    )
    width = _to_seconds(max_stay - min_stay)
    trips = range_min_join(
        outbound, inbound, ["way_back"], width, min(width, DAY_SECONDS), barred="fare"
    )
    return trips.selectExpr(
        "fare.journey_id",
        "route_id",
        "least.journey_id AS return_journey_id",
        "least.departure AS return_departure",
        "fare.cents + least.cents AS total_cents",
    )


def split_ticket_savings(
    offers: DataFrame,
    journeys: DataFrame,
    routes: DataFrame,
    max_transfer_time: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find searches where two connecting tickets cost less than the cheapest through ticket.

    Candidate two-hop paths are found in the route graph first, and only then joined to the offers.
    """
    served_routes = routes.join(journeys.select("route_id").distinct(), "route_id")
    triangles = materialize(detours(checkpoint(served_routes)), "detours")
    triangle_routes = triangles.selectExpr(
        "explode(array(direct, first, second)) AS route_id"
    ).distinct()
    timetable = null_safe_join(
        with_travel_date(journeys), triangle_routes, ["route_id"], "left_semi"
    )
    fares = checkpoint(
        build_fare_history(offers, timetable).select(
            *SEARCH_KEY,
            epoch_seconds("departure").alias("at"),
            (epoch_seconds("arrival") + _to_seconds(MIN_TRANSFER_TIME)).alias("start"),
            cents("price").alias("value"),
        )
    )

    direct_fares = fares.groupBy(*SEARCH_KEY).agg(F.min("value").alias("direct_cents"))
    candidates = direct_fares.withColumnRenamed("route_id", "direct").join(
        triangles, "direct"
    )
    first_legs = (
        candidates.join(
            fares.withColumnRenamed("route_id", "first"),
            ["scrape_ts", "first", "travel_date"],
        )
        .where("value < direct_cents")
        .selectExpr(
            "* EXCEPT (first, second, at, value)",
            "second AS route_id",
            "value AS first_cents",
        )
    )
    width = _to_seconds(max_transfer_time - MIN_TRANSFER_TIME)
    return (
        range_min_join(first_legs, fares, SEARCH_KEY, width, block=width)
        .where("first_cents + least < direct_cents")
        .groupBy(
            F.col("direct").alias("route_id"),
            "scrape_ts",
            "travel_date",
            "direct_cents",
        )
        .agg(
            F.expr(
                "min(struct(first_cents + least AS split_cents, via AS via_id)) AS best"
            )
        )
        .selectExpr("* EXCEPT (best)", "best.*")
    )


def beyond_ticket_savings(
    offers: DataFrame, journeys: DataFrame, routes: DataFrame
) -> DataFrame:
    """Find searches where it is cheapest to book to a farther station and exit at a transfer (hidden-city ticketing).

    Each offer is exploded to one row for its destination and one per transfer station. A single
    aggregation then finds the cheapest fare of each kind, which avoids a self-join of the offers.
    """
    legs = parse_json_object(
        "payload", "legs array<struct<walking boolean, destination struct<id string>>>"
    )["legs"]
    # Parse payloads before the join to avoid shuffling them.
    offer_stops = (
        offers.where(is_fare())
        .withColumn("stops", rides(legs).destination.id)
        .drop("payload")
    )
    transfers_sql = "array_remove(array_compact(slice(stops, 1, greatest(array_size(stops) - 1, 0))), destination_id)"
    candidates = build_fare_history(
        offer_stops, with_travel_date(journeys).join(routes, "route_id")
    ).select(
        "scrape_ts",
        "travel_date",
        "origin_id",
        F.struct(cents("price").alias("cents"), "offer_id", "destination_id").alias(
            "ticket"
        ),
        F.expr(
            f"explode(array_union(array(destination_id), coalesce({transfers_sql}, array())))"
        ).alias("alight_at"),
    )
    return (
        candidates.groupBy(
            "scrape_ts",
            "travel_date",
            "origin_id",
            F.col("alight_at").alias("destination_id"),
        )
        .agg(
            F.expr(
                "min(IF(ticket.destination_id = alight_at, ticket.cents, NULL)) AS direct_cents"
            ),
            F.expr(
                "min(IF(ticket.destination_id = alight_at, NULL, ticket)) AS beyond"
            ),
        )
        .where("beyond.cents < direct_cents")
        .join(routes, ROUTE_KEY)
        .selectExpr(
            "route_id",
            "scrape_ts",
            "travel_date",
            "direct_cents",
            *(
                f"beyond.{name} AS beyond_{name}"
                for name in ("cents", "offer_id", "destination_id")
            ),
        )
    )


def network_components(stations: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each station's weakly connected component in the route graph, with its size and the station's degrees."""
    edges = with_station_names(routes, stations).select(*ROUTE_KEY)
    components = connected_components(edges).toDF("station_id", "network_id")
    sizes = components.groupBy("network_id").agg(
        (F.count("*") + 1).alias("network_size")
    )
    members = (
        stations.join(components, "station_id", "left")
        .join(compute_station_degrees(edges), "station_id", "left")
        .withColumn("network_id", F.coalesce("network_id", "station_id"))
    )
    return (
        null_safe_join(members, sizes, ["network_id"], "left")
        .select("station_id", "network_id", "network_size", "out_routes", "in_routes")
        .fillna({"network_size": 1, "out_routes": 0, "in_routes": 0})
    )


def cheapest_ticket_chains(
    offers: DataFrame, routes: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Find the cheapest path from each hub to each station at all-time lowest fares; ties go to fewer tickets."""
    min_fares = (
        offers.where(is_fare())
        .groupBy("route_id")
        .agg(cents(F.min("price")).alias("cents"))
    )
    tickets = materialize(
        routes.join(min_fares, "route_id").drop("route_id"), "tickets"
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        next_hops = frontier.join(
            tickets, F.expr("station_id = origin_id AND hub_id <> destination_id")
        )
        return next_hops.selectExpr(
            "hub_id",
            "destination_id AS station_id",
            "struct(cost.total_cents + cents AS total_cents, cost.tickets + 1 AS tickets) AS cost",
        )

    sources = hubs.selectExpr(
        "*", "hub_id AS station_id", "struct(0L AS total_cents, 0 AS tickets) AS cost"
    )
    chains = least_labels(
        expand_frontier(sources), ["hub_id", "station_id"], "cost", expand_frontier
    )
    return chains.select("hub_id", "station_id", "cost.*")


def earliest_arrivals(
    journeys: DataFrame, routes: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Compute the earliest arrival at each station from each hub, connecting journeys with the same travel date."""
    valid_journeys = journeys.where(
        seconds_between("departure", "arrival").between(1, DAY_SECONDS)
    )
    timetable = with_travel_date(valid_journeys).join(routes, "route_id")
    timetable = materialize(
        timetable.select("travel_date", *ROUTE_KEY, "departure", "arrival"), "timetable"
    )

    def to_arrivals(hops: DataFrame) -> DataFrame:
        return hops.where("destination_id <> hub_id").selectExpr(
            "hub_id",
            "travel_date",
            "destination_id AS station_id",
            "arrival AS earliest_arrival",
        )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        origins = frontier.withColumnRenamed("station_id", "origin_id")
        hops = origins.join(timetable, ["travel_date", "origin_id"])
        return to_arrivals(
            hops.where(
                seconds_between("earliest_arrival", "departure")
                >= _to_seconds(MIN_TRANSFER_TIME)
            )
        )

    hub_departures = with_search_windows(
        timetable.join(hubs, F.expr("origin_id = hub_id"))
    )
    initial_arrivals = to_arrivals(hub_departures.where("departure >= first_departure"))
    key = ["hub_id", "travel_date", "station_id"]
    return least_labels(initial_arrivals, key, "earliest_arrival", expand_frontier)
