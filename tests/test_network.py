"""Tests for station sync, route generation and search planning."""

import json
import logging
from datetime import date, datetime

import pytest

from faretrail.operators import routes, searches
from faretrail.plans import network
from faretrail.plans import queries as job_queries
from faretrail.sources.schemas import (
    JOURNEYS,
    LOCATION_LOOKUPS,
    QUARANTINED_LINES,
    ROUTE_RULES,
    ROUTES,
    STATION_REQUESTS,
    STATIONS,
    UNRESOLVED_REQUESTS,
)
from tests import odd_tables
from tests.building import make_df, tuples, utc

NAMES = list("ABCDEFGH")
# A connects only to B, and there is no route between D and E.
RULES = [
    (1, "A", "B", []),
    (2, "B", None, []),
    (3, "C", None, ["A"]),
    (4, "D", None, ["A", "E"]),
    (5, "E", None, ["A", "D"]),
    *((rule_no, name, None, ["A"]) for rule_no, name in enumerate("FGH", 6)),
]


def make_station_inputs(spark, responses):
    """Build request and lookup DataFrames from (term, result) pairs; a result is a location list or an error string."""
    lookups = [
        (
            (index, term, result, None)
            if isinstance(result, str)
            else (index, term, None, result)
        )
        for index, (term, result) in enumerate(responses)
    ]
    requests = enumerate(term for term, _ in responses)
    return make_df(spark, STATION_REQUESTS, requests), make_df(
        spark, LOCATION_LOOKUPS, lookups
    )


@pytest.fixture
def inputs(spark):
    responses = [
        (name, [(f"0{9 - index}", name, "stop")]) for index, name in enumerate(NAMES)
    ]
    return *make_station_inputs(spark, responses), make_df(spark, ROUTE_RULES, RULES)


def test_build_network_populates_empty_store_and_is_idempotent(store, inputs):
    result = network.build_network(store, *inputs)
    assert tuples(result.load_counts()) == [("routes", 42), ("stations", 8)]
    assert [
        count for _, count in tuples(result.new_routes.groupBy("rule_no").count())
    ] == [1, 7, 6, 5, 5, 6, 6, 6]
    assert [
        route_id for _, route_id in tuples(result.new_routes, "rule_no", "route_id")
    ] == list(range(1, 43))
    assert tuples(routes.get_route_labels(store.read(ROUTES), store.read(STATIONS)))[
        0
    ] == (1, "A", "B")

    routes_before = tuples(store.read(ROUTES))
    assert tuples(network.build_network(store, *inputs).load_counts()) == [
        ("routes", 0),
        ("stations", 0),
    ]
    assert tuples(store.read(ROUTES)) == routes_before


def test_bootstrap_builds_42_routes_and_quarantines_only_malformed_lines(
    store, tmp_path
):
    names = [
        json.loads(line)["search_term"]
        for line in (network.STARTER_DATA_DIR / "names.jsonl").read_bytes().splitlines()
    ]
    stops = [
        {"id": str(index), "name": name, "kind": "stop"}
        for index, name in enumerate(names)
    ]
    valid_lines = [
        json.dumps(
            {"lookup_id": index, "search_term": stop["name"], "locations": [stop]}
        )
        for index, stop in enumerate(stops)
    ]
    # Synthetic, deliberately malformed lines: a truncated later response and a response without an ID.
    malformed_lines = [
        f'{{"lookup_id": 99, "search_term": "{names[0]}", "locations": [',
        '{"search_term": "Nowhere"}',
    ]
    (tmp_path / "lookups.jsonl").write_text(
        "\n".join([*valid_lines[:4], *malformed_lines, *valid_lines[4:]]),
        encoding="utf-8",
    )

    for expected_counts in (
        [("routes", 42), ("stations", 8)],
        [("routes", 0), ("stations", 0)],
    ):
        assert (
            tuples(
                network.bootstrap_network(
                    store, str(tmp_path / "lookups.jsonl")
                ).load_counts()
            )
            == expected_counts
        )
        assert tuples(store.read(QUARANTINED_LINES), "status", "line_text") == list(
            zip(["corrupt", "invalid"], malformed_lines)
        )


def test_new_routes_do_not_reuse_route_ids_of_orphaned_journeys(spark, store, inputs):
    store.append(
        JOURNEYS,
        make_df(spark, JOURNEYS, [(1, 7, utc("2026-06-20"), utc("2026-06-21"))]),
    )
    assert min(
        tuples(network.build_network(store, *inputs).new_routes, "route_id")
    ) == (8,)


def test_restart_after_station_sync_builds_routes(store, inputs):
    network.sync_stations(store, *inputs[:2])
    assert tuples(network.build_network(store, *inputs).load_counts()) == [
        ("routes", 42),
        ("stations", 0),
    ]


def test_sync_upserts_resolved_stations_and_records_unresolved_requests(
    spark, store, caplog
):
    store.replace(STATIONS, make_df(spark, STATIONS, [("1", "Alpha")]))
    responses = [
        ("Alpha", [("7", "Never asked", "stop")]),
        (
            "Beta",
            [
                ("5", "Beta Road", "address"),
                ("2", "Beta", "stop"),
                ("9", "Beta West", "stop"),
            ],
        ),
        ("Alfa", [("1", "Alpha East", "stop")]),
        ("Alfa Central", [("1", "Alpha Central", "stop")]),
        ("Nowhere", []),
        ("Offline", "timed out"),
    ]
    with caplog.at_level(logging.INFO, "faretrail"):
        resolved_df = network.sync_stations(
            store, *make_station_inputs(spark, responses)
        ).rows

    assert tuples(store.read(STATIONS)) == [("1", "Alpha Central"), ("2", "Beta")]
    assert tuples(resolved_df, "search_term", "is_alias") == [
        ("Alfa", True),
        ("Alfa Central", True),
        ("Beta", False),
    ]
    assert "Saved 3 stations, 2 of them" in caplog.text
    assert tuples(
        store.read(UNRESOLVED_REQUESTS), "search_term", "outcome", "detail"
    ) == [
        ("Nowhere", "not_found", None),
        ("Offline", "failed", "timed out"),
    ]


@pytest.mark.parametrize("name", ["A", None])
def test_duplicate_or_null_station_name_rejects_entire_update(spark, store, name):
    store.replace(STATIONS, make_df(spark, STATIONS, [("1", "A"), ("2", "B")]))
    responses = [("C", [("3", "C", "stop")]), ("Old A", [("4", name, "stop")])]
    with pytest.raises(network.StationUpdateError):
        network.build_network(
            store,
            *make_station_inputs(spark, responses),
            make_df(spark, ROUTE_RULES, RULES),
        )
    assert tuples(store.read(STATIONS)) == [("1", "A"), ("2", "B")]
    assert store.read(ROUTES).isEmpty()


def test_queries_return_unchanged_network_after_rejected_update(
    spark, odd_rows, tmp_path
):
    conflicting_lookup = (99, "Unasked", None, [("99", "Alpha", "stop")])
    data_dir = odd_tables.write(
        odd_rows | {"location_lookups": [*odd_tables.LOOKUPS, conflicting_lookup]},
        tmp_path,
    )
    assert tuples(job_queries.station_sync(spark, data_dir), "action") == [
        ("kept",)
    ] * len(odd_rows["stations"])
    assert tuples(job_queries.build_network(spark, data_dir), "is_new") == [
        (False,)
    ] * len(odd_rows["routes"])


def test_new_route_ids_follow_existing_ids_in_rule_order(spark, odd_rows, odd_folder):
    routes_df = job_queries.route_build(spark, odd_folder)
    existing_routes = tuples(routes_df.where("rule_no IS NULL"), *ROUTES.columns)
    assert existing_routes == [tuple(route.values()) for route in odd_rows["routes"]]
    route_ids = [route_id for _, route_id in tuples(routes_df, "rule_no", "route_id")]
    assert route_ids == sorted(set(route_ids)) and len(route_ids) > len(existing_routes)


def test_search_plan_offsets_are_relative_to_local_run_date(spark):
    routes_df = make_df(spark, ROUTES, [(1, "01", "02"), (2, "02", "01")])
    travel_dates = tuples(
        searches.search_plan(routes_df, utc("2026-06-03 22:30")), "travel_date"
    )
    assert (len(travel_dates), travel_dates[0], travel_dates[-1]) == (
        48,
        (date(2026, 6, 5),),
        (date(2026, 8, 13),),
    )

    debug_plan_df = searches.search_plan(routes_df, utc("2026-06-03 22:30"), debug=True)
    search_window = utc("2026-08-03 06:00"), utc("2026-08-03 18:15")
    assert tuples(debug_plan_df) == [
        ("debug", 1, date(2026, 8, 3), 60, "01", "02", *search_window, 3)
    ]

    with pytest.raises(ValueError, match="offset"):
        searches.search_plan(routes_df, datetime(2026, 6, 4, 5))
