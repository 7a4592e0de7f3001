"""Test analytics edge cases that the larger comparison tests are unlikely to cover."""

from datetime import date, timedelta

from faretrail.analytics import connections, itineraries
from faretrail.sources.schemas import JOURNEYS, OFFERS, ROUTES
from tests.building import berlin, make_df, tuples

SEEN_AT = berlin("2026-06-01 05:00")


def test_field_census_distinguishes_payloads_with_similar_schemas(spark):
    payloads = [
        '{"legs":[{"a":1},{"a":1}]}',
        '{"legs":[{"a":1},{"A":1}]}',
        '{"legs":[{"a":null},{"a":null}]}',
        '{"legs":[7,{"b":1}]}',
        '{"legs":[7,{"c":1}]}',
        '{"x":1,"y":1}',
        '{"x: BIGINT, y":1}',
        '{"z":1,"z":2}',
        '{"z":{"twice":1,"twice":2}}',
    ]
    offers_df = make_df(
        spark,
        OFFERS,
        [(n, n, 1, SEEN_AT, None, None, payload) for n, payload in enumerate(payloads)],
    )
    assert tuples(
        itineraries.payload_field_census(offers_df),
        "field_path",
        "offer_count",
        "filled_count",
    ) == [
        ("legs", 5, 5),
        ("legs.A", 1, 1),
        ("legs.a", 3, 2),
        ("legs.b", 1, 1),
        ("legs.c", 1, 1),
        ("x", 1, 1),
        ("x: BIGINT, y", 1, 1),
        ("y", 1, 1),
        ("z", 2, 2),
    ]


def timetable(spark, trips):
    """Build offers, journeys and routes from (stations, departure, minutes, price) tuples, e.g. ("AB", ...)."""
    route_ids = {
        stations: route_id
        for route_id, stations in enumerate(dict.fromkeys(trip[0] for trip in trips), 1)
    }
    journeys, offers = [], []
    for journey_id, (stations, departure, minutes, price) in enumerate(trips, 1):
        departure_ts = berlin(f"2026-06-{departure}")
        journeys.append(
            (
                journey_id,
                route_ids[stations],
                departure_ts,
                departure_ts + timedelta(minutes=minutes),
            )
        )
        offers.append(
            (journey_id, journey_id, route_ids[stations], SEEN_AT, price, "EUR")
        )
    routes = [(route_id, *stations) for stations, route_id in route_ids.items()]
    return (
        make_df(spark, OFFERS, offers),
        make_df(spark, JOURNEYS, journeys),
        make_df(spark, ROUTES, routes),
    )


def make_hub_df(spark, station_id):
    return make_df(spark, {"hub_id": "string"}, [(station_id,)])


def test_split_ticket_requires_transfer_of_five_minutes_to_two_hours(spark):
    trips = [
        ("AC", "05 08:00", 300, 50.0),
        ("AB", "05 08:00", 60, 10.0),
        ("AD", "05 08:00", 60, 20.0),
    ]
    trips += [
        ("BC", "05 09:04:59", 60, 1.0),
        ("BC", "05 11:00:01", 60, 1.0),
        ("BC", "05 11:00", 60, 30.0),
    ]
    trips += [("DC", "05 09:05", 60, 20.0)]
    savings_df = connections.split_ticket_savings(*timetable(spark, trips))
    assert tuples(savings_df) == [(1, SEEN_AT, date(2026, 6, 5), 5000, 4000, "B")]


def test_round_trip_requires_distinct_return_two_hours_to_one_week_after_arrival(spark):
    trips = [
        ("AB", "05 08:00", 60, 10.0),
        ("BA", "05 10:59:59", 60, 1.0),
        ("BA", "12 09:00:01", 60, 1.0),
    ]
    trips += [("BA", "12 09:00", 60, 5.0), ("BA", "05 11:00", 60, 6.0)]
    # This self-loop journey arrives before it departs, so it falls within its own return window.
    trips += [("CC", "05 12:00", -180, 1.0), ("CC", "05 13:00", 60, 9.0)]
    round_trips_df = connections.round_trip_fares(*timetable(spark, trips))
    assert tuples(round_trips_df, "journey_id", "return_journey_id", "total_cents") == [
        (1, 4, 1500),
        (6, 7, 1000),
    ]


def test_ticket_chains_break_price_ties_by_fewest_tickets(spark):
    fares = {
        "AB": 1.0,
        "BC": 1.0,
        "AC": 2.0,
        "CD": 1.0,
        "AD": 3.01,
        "DA": 1.0,
        "EA": 1.0,
    }
    offers_df, _, routes_df = timetable(
        spark, [(stations, "05 08:00", 60, fare) for stations, fare in fares.items()]
    )
    chains_df = connections.cheapest_ticket_chains(
        offers_df, routes_df, make_hub_df(spark, "A")
    )
    assert tuples(chains_df) == [
        ("A", "B", 100, 1),
        ("A", "C", 200, 1),
        ("A", "D", 300, 2),
    ]


def test_earliest_arrival_search_starts_at_eight_and_stays_within_one_travel_date(
    spark,
):
    trips = [
        ("AB", "05 07:59:59", 10, 1.0),
        ("AB", "05 08:00", 60, 1.0),
        ("BC", "05 09:04", 10, 1.0),
    ]
    trips += [
        ("BC", "05 09:05", 60, 1.0),
        ("AC", "05 08:00", 180, 1.0),
        ("CD", "06 00:00", 60, 1.0),
    ]
    _, journeys_df, routes_df = timetable(spark, trips)
    arrivals_df = connections.earliest_arrivals(
        journeys_df, routes_df, make_hub_df(spark, "A")
    )
    assert tuples(arrivals_df, "station_id", "earliest_arrival") == [
        ("B", berlin("2026-06-05 09:00")),
        ("C", berlin("2026-06-05 10:05")),
    ]
