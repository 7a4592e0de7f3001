"""Tests for the physical plan properties that performance at scale depends on."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from faretrail import catalog
from faretrail.algorithms.graphs import detours
from faretrail.analytics import connections, itineraries, movements
from faretrail.operators import spelling
from faretrail.plans import report
from faretrail.plans.ingest import ingest_pages
from faretrail.settings import REPORT_PERIOD, Period
from faretrail.sources.inventory import import_table, import_tables
from faretrail.sources.schemas import JOURNEY_PAGES, JOURNEYS, OFFERS, ROUTES, STATIONS
from faretrail.sources.store import Store
from tests.building import configured, make_df, search, tuples, utc

QUERIES = catalog.queries()

# Simulate tables that are too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "9999",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, sample_folder):
    with configured(spark, LARGE_SCALE_CONF):
        yield lambda name: get_executed_plan(QUERIES[name](spark, sample_folder))


def test_queries_avoid_cartesian_products_nested_loops_and_row_udfs(
    spark, plan, monkeypatch
):
    plans = []

    def capture_plans(cls, method, get_df):
        original = getattr(cls, method)

        def wrapper(self, *args, **kwargs):
            plans.append(get_executed_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    with ThreadPoolExecutor(max_workers=6) as pool:
        plans += list(pool.map(plan, QUERIES))

    assert len(plans) > 2 * len(QUERIES)
    assert not [
        text
        for text in plans
        if re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", text)
    ]


def test_report_prunes_partitions_and_columns(spark, store, odd_folder):
    import_tables(store, odd_folder)
    with configured(spark, LARGE_SCALE_CONF):
        prices_df = report.read_price_development(
            store, Period(date(2026, 6, 5), date(2026, 6, 8))
        )
        (scan,) = [
            line
            for line in get_executed_plan(prices_df).splitlines()
            if "offers.parquet" in line
        ]
    scrape_dates = set(
        re.findall(r"scrape_date=2026-([\d-]+)", " ".join(prices_df.inputFiles()))
    )
    assert scrape_dates == {"06-04", "06-05", "06-08"}
    assert re.search(
        r"PushedFilters: .*IsNotNull\(price\).*GreaterThanOrEqual\(scrape_ts", scan
    )
    assert "payload" not in scan


def test_report_scans_only_arrival_partitions_referenced_by_offers(spark, store):
    def get_partitions_and_count(df):
        return (
            sorted(
                re.findall(r"arrival_date=2026-([\d-]+)", " ".join(df.inputFiles()))
            ),
            df.count(),
        )

    scrape_ts = utc("2026-06-10 03:00")
    referenced_ts = utc("2026-01-05 08:00")
    unreferenced_ts = utc("2026-02-05 08:00")
    import_table(
        store, STATIONS, make_df(spark, STATIONS, [("A", "Alpha"), ("B", "Beta")])
    )
    import_table(store, ROUTES, make_df(spark, ROUTES, [(1, "A", "B"), (2, "B", "A")]))
    import_table(
        store,
        JOURNEYS,
        make_df(
            spark,
            JOURNEYS,
            [
                (5, 1, referenced_ts, referenced_ts),
                (6, 1, unreferenced_ts, unreferenced_ts),
            ],
        ),
    )
    import_table(store, OFFERS, make_df(spark, OFFERS, [(9, 5, 1, scrape_ts, 10.0)]))
    searches = [
        search("2026-06-20", 1.0),
        search("2026-06-21", None),
        search("2026-06-22", 1.0, days_later=-30),
    ]
    ingest_pages(
        store,
        make_df(
            spark,
            JOURNEY_PAGES,
            [*searches, search("2026-06-23", 1.0) | {"route_id": 2}],
        ),
    )

    assert get_partitions_and_count(
        report.read_period_history(store, REPORT_PERIOD)
    ) == (["01-05", "06-20", "06-23"], 3)
    assert get_partitions_and_count(
        report.read_price_development(store, REPORT_PERIOD)
    ) == (["01-05", "06-20", "06-23"], 3)
    assert get_partitions_and_count(
        report.read_price_development(store, REPORT_PERIOD, [2])
    ) == (["06-23"], 1)

    store.append(OFFERS, make_df(spark, OFFERS, [(8, 6, 1, scrape_ts, 10.0)]))
    assert report.read_price_development(store, REPORT_PERIOD).count() == 4


@pytest.mark.parametrize("named_route", [1, 2], ids=["own_route", "stray_route"])
def test_route_filter_is_pushed_down_unless_an_offer_has_a_mismatched_route(
    spark, store, named_route
):
    scrape_ts = utc("2026-06-10 03:00")
    departure = utc("2026-06-20 08:00")
    history = {
        "stations": [("A", "Alpha"), ("B", "Beta")],
        "routes": [(1, "A", "B")],
        "journeys": [(5, 1, departure, departure)],
        "offers": [(9, 5, named_route, scrape_ts, 10.0)],
    }
    for table in (STATIONS, ROUTES, JOURNEYS, OFFERS):
        import_table(store, table, make_df(spark, table, history[table.name]))
    with configured(spark, LARGE_SCALE_CONF):
        prices_df = report.read_price_development(store, REPORT_PERIOD, [1])
        (scan,) = [
            line
            for line in get_executed_plan(prices_df).splitlines()
            if "offers.parquet" in line
        ]
    assert bool(re.search(r"PushedFilters: [^\]]*route_id", scan)) == (named_route == 1)
    assert prices_df.count() == 1


@pytest.mark.parametrize(
    "analysis", [itineraries.train_changes, itineraries.payload_field_census]
)
def test_payloads_are_not_shuffled(spark, sample_folder, analysis):
    def get_shuffled_columns(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        node_columns = (
            [node.output().toString()] if "Exchange" in node.nodeName() else []
        )
        return node_columns + [
            columns for child in children for columns in get_shuffled_columns(child)
        ]

    with configured(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        executed_plan = (
            analysis(Store(spark, sample_folder).read(OFFERS))
            ._jdf.queryExecution()
            .executedPlan()
        )
    assert get_shuffled_columns(executed_plan) and not [
        names for names in get_shuffled_columns(executed_plan) if "payload" in names
    ]
    assert (
        analysis is itineraries.train_changes
        or executed_plan.toString().count("FileScan") == 1
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("search_plan", 0),
        ("explode_journeys", 1),
        ("search_coverage_gaps", 1),
        ("search_outcomes", 2),
        ("top_price_jumps", 2),
    ],
)
def test_windows_and_aggregates_reuse_their_shuffles(plan, name, shuffles):
    assert plan(name).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "name",
    ["filter_search_options", "search_outcomes", "slim_payloads", "transfer_premium"],
)
def test_filters_do_not_duplicate_json_parsing(spark, sample_folder, name):
    with configured(spark, {"spark.sql.debug.maxToStringFields": "999"}):
        optimized_plan = (
            QUERIES[name](spark, sample_folder)
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )
    assert optimized_plan.count("from_json(") == 1


def test_page_chain_audit_does_not_parse_json(plan):
    assert "from_json" not in plan("page_chain_audit")


@pytest.mark.parametrize("name", ["top_price_jumps", "overlay_curve_sample"])
def test_top_n_per_route_is_limited_before_the_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit \[route_id.*Partial", plan(name))


def make_skewed_route_data(spark, num_journeys):
    """Return offers and journeys: one journey per second, one offer each, and a third each on routes 1 and 2."""
    journeys = spark.range(0, num_journeys, 1, 8).selectExpr(
        "id AS journey_id",
        "IF(id % 3 = 0, id + 3, id % 3) AS route_id",
        "timestamp_seconds(86400 + id) AS departure",
        "timestamp_seconds(90000 + id) AS arrival",
    )
    offers = journeys.selectExpr(
        "journey_id AS offer_id",
        "journey_id",
        "timestamp_seconds(0) AS scrape_ts",
        "double(IF(journey_id = 299999, 1, 20 + journey_id % 7)) AS price",
        "'EUR' AS currency",
    )
    return offers.checkpoint(), journeys.checkpoint()


def test_median_join_splits_skewed_partitions(spark):
    with configured(spark, LARGE_SCALE_CONF | LOW_SKEW_THRESHOLD_CONF):
        outliers = movements.price_outliers(*make_skewed_route_data(spark, 300_000))
        assert [row.offer_id for row in outliers.collect()] == [299_999]
        assert "SortMergeJoin(skew=true)" in get_executed_plan(outliers)


def test_round_trip_fares_avoid_join_explosion_on_skewed_routes(spark):
    routes = make_df(spark, ROUTES, [(1, "A", "B"), (2, "B", "A")])
    trips = connections.round_trip_fares(
        *make_skewed_route_data(spark, 300_000), routes
    ).where("route_id = 1")
    assert tuples(trips.groupBy("return_journey_id").count()) == [
        (299_999, (299_999 - 10_800) // 3 + 1)
    ]


def test_detours_avoid_join_explosion_on_hub_vertices(spark):
    hub_edges = spark.range(1, 100_000).selectExpr("stack(2, id, 0L, id, -id, id, 0L)")
    shortcut_edge = spark.range(1).selectExpr("id", "1L", "2L")
    assert tuples(detours(hub_edges.union(shortcut_edge)), "direct", "via") == [
        (-1, 2),
        (0, 0),
        (2, 1),
    ]


def test_fuzzy_matches_are_counted_without_join_explosion(spark):
    def make_similar_names(first_code_point):
        return make_df(
            spark,
            {"name": "string"},
            [(f"Halt {chr(first_code_point + n)}",) for n in range(10_000)],
        )

    stations = make_similar_names(0x4E00).select(
        F.col("name").alias("station_id"), F.col("name").alias("station_name")
    )
    suggestions = spelling.suggest_station_names(
        make_similar_names(0xAC00).toDF("search_term"), stations
    )
    assert tuples(suggestions.groupBy("match_count", "distance").count()) == [
        (10_000, 1, 10_000)
    ]
