"""Test routine store operations: the daily pipeline, partition pruning, and archiving."""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from faretrail.functions.slimming import slim_rides
from faretrail.operators.sightings import compact_documents
from faretrail.plans import archive, daily
from faretrail.plans.ingest import ingest_pages
from faretrail.settings import REPORT_PERIOD
from faretrail.sources import queries as source_queries
from faretrail.sources import schemas, tables
from faretrail.sources.schemas import (
    JOURNEY_PAGES,
    JOURNEYS,
    OFFERS,
    PAGE_LINES,
    REJECTS,
)
from faretrail.sources.store import Store, StoreError
from faretrail.sources.tables import read_table
from tests.building import SCRAPE_TS, document, make_df, page, records, tuples, utc

CUTOFF = utc("2026-07-01")
TIMETABLE = [
    (1, 1, SCRAPE_TS, CUTOFF),
    (2, 1, SCRAPE_TS, CUTOFF - timedelta(seconds=1), "token"),
    (900, 1, SCRAPE_TS, utc("2026-06-20")),
]
# These synthetic payloads do not need to be valid JSON.
PAYLOADS = [
    (1, "live"),
    (1, "live"),
    (2, "same"),
    (2, "same"),
    (2, "Same"),
    (2, None),
    (2, ""),
    (7, "orphan"),
]
HISTORY = [
    (i, journey_id, 1, utc("2026-06-04") + timedelta(days=i), i or None, "EUR", payload)
    for i, (journey_id, payload) in enumerate(PAYLOADS)
]


@pytest.fixture
def places(spark, store, tmp_path):
    store.append(JOURNEYS, make_df(spark, JOURNEYS, TIMETABLE))
    store.append(OFFERS, make_df(spark, OFFERS, HISTORY))
    return store, Store(spark, str(tmp_path / "archive"))


def run_with_write_failure(monkeypatch, table, job):
    """Run a job and inject a failure just before it writes to the given table."""
    original_write_rows = tables.write_rows

    def write_or_fail(df, target_table, *args, **kwargs):
        if target_table is table:
            raise OSError("stopped")
        return original_write_rows(df, target_table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(tables, "write_rows", write_or_fail)
        job()


def test_archiving_recovers_from_write_failures_without_data_loss_or_duplicates(
    spark, places, monkeypatch
):
    def run_archive_job():
        archive.archive_past_journeys(*places, CUTOFF)

    def assert_history_is_complete():
        expected_dfs = make_df(spark, JOURNEYS, TIMETABLE), make_df(
            spark, OFFERS, HISTORY
        )
        assert [
            tuples(df.drop("place")) for df in archive.read_full_history(*places)
        ] == list(map(tuples, expected_dfs))

    live_store, archive_store = places
    for table in (archive.PAST_OFFERS, OFFERS, schemas.ARCHIVED_JOURNEYS):
        run_with_write_failure(monkeypatch, table, run_archive_job)
        assert live_store.read(OFFERS).count() == len(HISTORY)
    assert_history_is_complete()
    run_archive_job()
    run_archive_job()
    assert_history_is_complete()
    assert tuples(archive_store.read(archive.PAST_DOCUMENTS), "payload") == [
        ("",),
        ("Same",),
        ("same",),
    ]
    assert tuples(read_table(spark, live_store.root, OFFERS), "journey_id") == [
        (1,),
        (1,),
        (7,),
    ]

    pages_df = make_df(
        spark,
        JOURNEY_PAGES,
        [page("2026-07-20", 0, [document("t", "2026-07-20", "08:00", "09:00", 5.0)])],
    )
    ingest_pages(live_store, pages_df)
    assert [
        journey_id > 900
        for (journey_id,) in tuples(live_store.read(JOURNEYS), "journey_id")
    ] == [False, True]


def test_live_rows_are_retained_when_archive_verification_fails(spark, places):
    live_store, archive_store = places
    archive_store.append(
        archive.PAST_JOURNEYS,
        make_df(spark, JOURNEYS, [(*TIMETABLE[1][:4], "another token")]),
    )
    with pytest.raises(StoreError, match="does not give back"):
        archive.archive_past_journeys(live_store, archive_store, CUTOFF)
    assert live_store.read(JOURNEYS).count() == len(TIMETABLE)


def test_rerun_completes_failed_daily_job_despite_rejected_station_update(
    spark, store, monkeypatch, tmp_path
):
    store.replace(
        schemas.STATIONS, make_df(spark, schemas.STATIONS, [("1", "A"), ("2", "B")])
    )
    store.append(schemas.ROUTES, make_df(spark, schemas.ROUTES, [(1, "1", "2")]))
    travel_date = "2026-06-20"
    input_dfs = [
        make_df(spark, schemas.STATION_REQUESTS, [(1, "Old A")]),
        make_df(
            spark, schemas.LOCATION_LOOKUPS, [(1, "Old A", None, [("3", "A", "stop")])]
        ),
        make_df(spark, schemas.ROUTE_RULES, [(1, "B", "A", [])]),
        make_df(
            spark,
            JOURNEY_PAGES,
            [
                page(
                    travel_date,
                    0,
                    [document("t", travel_date, "08:00", "09:00", 5.0), "{}"],
                )
            ],
        ),
    ]

    def run_daily_job():
        return daily.run_day(store, *input_dfs, str(tmp_path / "report"), REPORT_PERIOD)

    run_with_write_failure(monkeypatch, OFFERS, run_daily_job)
    result = run_daily_job()
    assert tuples(result.by_route(store.read(schemas.ROUTES))) == [
        (1, 0, 1, 1, "from A to B", 1, 1, 5.0, 5.0)
    ]
    assert {row["breaches"] for row in records(result.audit)} == {0}


def test_new_and_late_arriving_runs_read_only_their_own_date_partitions(spark, store):
    def make_page(days_ago, travel_date):
        documents = [document("t", travel_date, "08:00", "09:00", 5.0), "{}"]
        return page(
            travel_date, 0, documents, scrape_ts=SCRAPE_TS - timedelta(days=days_ago)
        )

    ingest_pages(store, make_df(spark, JOURNEY_PAGES, [make_page(30, "2026-05-20")]))
    for table in (JOURNEYS, OFFERS, REJECTS):
        (middle_partition,) = Path(store.path(table)).glob("*_date=*")
        # Add a corrupt file so that any read of this partition fails.
        (middle_partition / "broken.parquet").write_text("not parquet")
    result = ingest_pages(
        store,
        make_df(
            spark,
            JOURNEY_PAGES,
            [make_page(0, "2026-06-20"), make_page(60, "2026-04-20")],
        ),
    )
    assert (
        result.journeys.rows.count(),
        result.offers.rows.count(),
        result.rejects.count(),
    ) == (2, 2, 2)


def test_document_compaction_handles_duplicate_keys_and_large_numbers(spark, store):
    # Synthetic document covering edge cases that JSON allows.
    time_fields = '"plannedDeparture":"2026-06-20T08:00:00Z","plannedArrival":"2026-06-20T09:00:00Z"'
    extra_fields = f'"big":1e400,"long":{"7" * 42},"fine":0.1000000000000000000001,"lone":"\\ud800"'
    ride_json = f'{{"origin":{{"id":"1","name":"A"}},"destination":{{"name":"B"}},"p":1,"p":2,{time_fields},{extra_fields}}}'
    document_json = f'{{"x":1,"x":null,"remarks":[{{"a":1,"a":1}}],"legs":[{{"walking":true,{time_fields}}},{ride_json}],{extra_fields}}}'

    def parse_json(payload):
        return json.loads(payload, parse_float=Decimal)

    expected_ride = parse_json(ride_json) | {"origin": {"id": "1"}, "destination": {}}
    documents_df = make_df(spark, {"document": "string"}, [(document_json,)])
    (compacted,) = records(
        compact_documents(documents_df).withColumn("rides", slim_rides("document"))
    )
    (stored,) = records(
        ingest_pages(
            store,
            make_df(spark, JOURNEY_PAGES, [page("2026-06-20", 0, [document_json])]),
        ).offers.rows
    )
    assert (
        parse_json(compacted["payload"])
        == parse_json(stored["payload"])
        == parse_json(document_json) | {"legs": [expected_ride]}
    )
    assert (
        list(map(parse_json, compacted["rides"])),
        compacted["walk_count"],
        compacted["stop_ids"],
    ) == ([expected_ride], 1, "1,?")


def test_scan_journey_pages_returns_documents_from_raw_pages(spark, tmp_path):
    journeys = [{"legs": [], "refreshToken": "é"}, {"price": {"amount": 1.5}}]
    header = {
        "scrape_ts": "2026-06-04T03:00:00Z",
        "route_id": 1,
        "travel_date": "2026-06-20",
        "page_no": 0,
    }
    lines = [
        (1, "a", json.dumps(header | {"journeys": journeys})),
        (2, "a", json.dumps(header | {"journeys": []})),
    ]
    make_df(spark, PAGE_LINES, lines).write.parquet(f"{tmp_path}/page_lines.parquet")
    scanned_rows = tuples(
        source_queries.scan_journey_pages(spark, str(tmp_path)), "pos", "journey"
    )
    assert [(pos, json.loads(text)) for pos, text in scanned_rows] == list(
        enumerate(journeys)
    )
