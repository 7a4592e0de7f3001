"""Tests for streaming jobs with restarts, late or duplicate data, and replayed batches."""

from datetime import timedelta

import pytest

from faretrail.plans.ingest import ingest_pages
from faretrail.sources.batches import UpsertTable, partition_by_id_range
from faretrail.sources.schemas import JOURNEY_PAGES, JOURNEYS, OFFERS, REJECTS, Table
from faretrail.sources.store import Store
from faretrail.sources.versions import VersionedFolder
from faretrail.streaming import alerts, fares, replay
from faretrail.streaming.ingest import ingest_landed_runs
from tests.building import SCRAPE_TS, document, make_df, page, search, tuples, utc

START = utc("2026-06-01 03:00")
DAY = "2026-06-20"


def offer(journey_id, offset_hours, price):
    return (
        journey_id * 1000 + offset_hours,
        journey_id,
        1,
        START + timedelta(hours=offset_hours),
        price,
        "EUR",
    )


@pytest.fixture
def land(spark, tmp_path):
    def write_landing_file(table, rows):
        path = str(tmp_path / f"landed_{table.name}")
        make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(path)
        return path

    return write_landing_file


def make_table_write_matcher(table):
    return lambda versioned_folder, *_: f"/{table.name}/" in versioned_folder.folder


def test_late_and_duplicate_runs_are_ingested_exactly_once(
    store, land, stop_once, tmp_path
):
    def make_run_pages(offset_days, price):
        results = [document("t", DAY, "08:00", "09:00", price), "{}"]
        return [
            page(DAY, 0, results, scrape_ts=SCRAPE_TS + timedelta(days=offset_days))
        ]

    def run_ingest_job():
        ingest_landed_runs(store, landing_path, str(tmp_path / "progress"), max_files=1)

    landing_path = land(JOURNEY_PAGES, make_run_pages(0, 20.0))
    stop_once(run_ingest_job, Store, "append", lambda _, table, *args: table is OFFERS)
    land(JOURNEY_PAGES, make_run_pages(-60, 10.0))
    land(JOURNEY_PAGES, make_run_pages(0, 99.0))
    run_ingest_job()
    assert tuples(store.read(OFFERS), "price") == [(10.0,), (20.0,)]
    assert (store.read(JOURNEYS).count(), store.read(REJECTS).count()) == (1, 2)

    files_before = sorted((tmp_path / "store").rglob("*"))
    run_ingest_job()
    assert sorted((tmp_path / "store").rglob("*")) == files_before


def test_latest_fares_handle_out_of_order_and_duplicate_offers(
    spark, land, stop_once, tmp_path
):
    latest_fares = fares.LatestFares(spark, str(tmp_path))
    landing_path = land(OFFERS, [offer(1, 48, 30.0), offer(2, 0, 10.0)])
    latest_fares.update(landing_path)
    land(OFFERS, [offer(1, 24, 20.0), offer(2, 24, None), offer(1, 48, 30.0)])
    stop_once(
        lambda: latest_fares.update(landing_path),
        VersionedFolder,
        "write",
        make_table_write_matcher(fares.LATEST_FARES),
    )
    latest_fares.update(landing_path)
    assert tuples(latest_fares.read(), "journey_id", "price", "offer_count") == [
        (1, 30.0, 2),
        (2, None, 2),
    ]


def test_store_table_can_be_used_as_streaming_source(spark, store, tmp_path):
    latest_fares = fares.LatestFares(spark, str(tmp_path))
    for hours, price in [(0, 10.0), (72, 12.0)]:
        store.append(OFFERS, make_df(spark, OFFERS, [offer(1, hours, price)]))
        latest_fares.update(f"{store.root}/offers.parquet")
    assert tuples(latest_fares.read(), "price", "offer_count") == [(12.0, 2)]


@pytest.mark.parametrize(
    "table", [alerts.PRICE_DROPS, alerts.LOWEST_FARES], ids=lambda table: table.name
)
def test_price_drops_alert_once_across_restarts(
    spark, land, stop_once, tmp_path, table
):
    drop_alerts = alerts.PriceDropAlerts(spark, str(tmp_path))
    landing_path = land(OFFERS, [offer(1, 0, 100.0), offer(1, 1, 200.0)])
    drop_alerts.update(landing_path)
    land(OFFERS, [offer(1, 4, 81.01), offer(1, 3, 0.0), offer(1, 2, 90.0)])
    stop_once(
        lambda: drop_alerts.update(landing_path),
        VersionedFolder,
        "write",
        make_table_write_matcher(table),
    )
    land(OFFERS, [offer(1, 5, 72.9)])
    drop_alerts.update(landing_path)
    assert tuples(drop_alerts.read(), "price_cents", "previous_low_cents") == [
        (7290, 8101),
        (9000, 10000),
    ]


def test_failure_alerts_deduplicate_redelivered_pages(spark, land, stop_once, tmp_path):
    # The error messages are synthetic test data.
    failed_page = page(DAY, 0, None, error_text="Timed out\n" + "🚧" * 2000)
    old_page = page(
        DAY, 1, None, error_text="Refused", scrape_ts=SCRAPE_TS - timedelta(days=400)
    )
    debug_page = page("2026-08-03", 0, None, error_text="Only a trial")
    failure_alerts = alerts.FailureAlerts(spark, str(tmp_path))
    landing_path = land(
        JOURNEY_PAGES, [failed_page, failed_page, debug_page, page(DAY, 1, [])]
    )
    stop_once(
        lambda: failure_alerts.update(landing_path),
        VersionedFolder,
        "write",
        make_table_write_matcher(alerts.FAILURE_OUTBOX),
    )
    land(JOURNEY_PAGES, [failed_page, old_page])
    failure_alerts.update(landing_path)
    assert tuples(failure_alerts.read(), "headline", "detail") == [
        ("Refused", "Refused"),
        ("Timed out", failed_page["error_text"][:1800]),
    ]


def test_gap_of_exactly_84_hours_extends_session(spark, land, tmp_path):
    sessions = fares.CollectionSpells(spark, str(tmp_path))
    for rows in ([offer(1, 0, 1.0)], [offer(1, 84, None)], [offer(1, 169, 1.0)]):
        sessions.update(land(OFFERS, rows))
    assert tuples(sessions.read(), "first_seen", "offer_count", "priced_count") == [
        (START, 2, 1),
        (START + timedelta(hours=169), 1, 1),
    ]
    sessions.update(land(OFFERS, [offer(1, 100, 1.0)]))
    assert tuples(sessions.read(), "first_seen", "offer_count") == [(START, 4)]
    assert (
        spark.read.parquet(
            *map(str, tmp_path.glob("collection_spells/batches/v00000003-*"))
        ).count()
        == 1
    )


def test_rolling_windows_include_data_arriving_months_late(spark, land, tmp_path):
    incremental, single_batch = (
        fares.RollingRoutePrices(spark, str(tmp_path / name))
        for name in ("rolling", "at_once")
    )
    for hours in (0, 1500, 1700, 24):
        landing_path = land(OFFERS, [offer(1, hours, 10.0 + hours)])
        incremental.update(landing_path)
    single_batch.update(landing_path)
    assert tuples(incremental.read()) == tuples(single_batch.read())
    assert tuples(incremental.read().groupBy("mean_price").count())[:3] == [
        (10.0, 1),
        (22.0, 6),
        (34.0, 1),
    ]


def test_offers_are_buffered_until_their_journey_lands_and_counted_once(
    spark, land, stop_once, tmp_path
):
    summary = fares.LeadTimeSummary(spark, str(tmp_path))
    departure = START + timedelta(days=5)
    landing_paths = (
        land(OFFERS, [offer(1, 0, 10.0), offer(2, 0, 30.0), offer(3, 0, 99.0)]),
        land(JOURNEYS, [(1, 7, departure)]),
    )
    summary.update(*landing_paths)
    assert tuples(summary.read()) == [(7, 5, 1, 10.0, 10.0, 10.0, START)]

    land(JOURNEYS, [(2, 7, departure), (1, 7, departure)])
    stop_once(
        lambda: summary.update(*landing_paths),
        VersionedFolder,
        "write",
        make_table_write_matcher(fares.LEAD_TIME_TOTALS),
    )
    land(OFFERS, [offer(2, 121, 0.0), offer(1, 121, None)])
    summary.update(*landing_paths)
    assert tuples(summary.read(), "days_in_advance", "offer_count", "mean_price") == [
        (-1, 1, 0.0),
        (5, 2, 20.0),
    ]


def test_upserts_are_compacted_without_changing_any_version(spark, tmp_path):
    counters = Table("counters", {"name": "string", "value": "bigint"}, key=["name"])
    table = UpsertTable(spark, str(tmp_path), counters, compact_every=2)
    for batch_id, name in enumerate("abaca"):
        table.upsert(make_df(spark, counters, [(name, batch_id)]), batch_id)
    table.upsert(make_df(spark, counters, [("a", 99)]), 4)

    assert tuples(table.read()) == [("a", 4), ("b", 1), ("c", 3)]
    assert tuples(table.read(up_to=3)) == [("a", 2), ("b", 1), ("c", 3)]
    assert table.read(up_to=-1).isEmpty()
    assert all("snapshots" in file for file in table.read().inputFiles())


def test_batch_scans_and_compacts_only_partitions_containing_its_keys(spark, tmp_path):
    counters = Table("counters", {"id": "bigint", "value": "bigint"}, key=["id"])
    table = UpsertTable(
        spark, str(tmp_path), counters, partition_by_id_range("id", 10), compact_every=1
    )
    for batch_id, ids in enumerate([range(30), [11], [12]]):
        table.upsert(
            make_df(spark, counters, [(row_id, batch_id) for row_id in ids]), batch_id
        )

    matched_df = table.lookup(spark.range(10, 13), up_to=2)
    assert tuples(matched_df) == [(10, 0), (11, 1), (12, 2)]
    assert all("/part=1/" in file for file in matched_df.inputFiles())
    assert [
        path.name for path in tmp_path.glob("counters/snapshots/v00000002-*/part=*")
    ] == ["part=1"]
    assert table.read().count() == 30


def test_ids_from_each_ingest_map_to_separate_partitions(spark, store, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        JOURNEYS,
        partition_by_id_range("journey_id"),
        compact_every=2,
    )
    for batch_id, day in enumerate(
        ["2026-06-20", "2026-06-21", "2026-06-22", "2026-06-23"]
    ):
        inserted_df = ingest_pages(
            store, make_df(spark, JOURNEY_PAGES, [search(day, 1.0)])
        ).journeys.rows
        table.upsert(inserted_df, batch_id)
    matched_df = table.lookup(
        make_df(spark, JOURNEYS, tuples(inserted_df)).select("journey_id"), up_to=3
    )
    assert tuples(matched_df) == tuples(inserted_df)
    assert ["/batches/v00000003-" in file for file in matched_df.inputFiles()] == [True]


def test_deletes_persist_after_compaction_and_keys_can_be_reinserted(spark, tmp_path):
    counters = Table("counters", {"id": "bigint", "value": "bigint"}, key=["id"])
    table = UpsertTable(
        spark, str(tmp_path), counters, partition_by_id_range("id", 10), compact_every=2
    )
    batches = [
        ([None, 1, 2, 11], []),
        ([], []),
        ([], [2]),
        ([], [11, 55]),
        ([2], []),
        ([11], [1]),
    ]
    for batch_id, changes in enumerate(batches):
        upserts, deletes = (
            make_df(spark, counters, [(row_id, batch_id) for row_id in ids])
            for ids in changes
        )
        table.upsert(upserts, batch_id, deletes)

    assert tuples(table.read(up_to=1), "id") == [(None,), (1,), (2,), (11,)]
    assert tuples(table.read(up_to=4)) == [(None, 0), (1, 0), (2, 4)]
    assert tuples(table.read()) == [(None, 0), (2, 4), (11, 5)]
    (snapshot_path,) = tmp_path.glob("counters/snapshots/v00000004-*")
    assert tuples(spark.read.parquet(str(snapshot_path)).dropna(), "id") == [(1,), (2,)]


def test_search_split_across_files_is_reassembled_on_ingest(store, land, tmp_path):
    results = [
        ("08:00", "09:00", 10.0),
        ("12:00", "13:00", 20.0),
        ("21:00", "22:00", 30.0),
        ("15:00", "16:00", 40.0),
    ]
    for page_no in (1, 3, 0, 2):
        landing_path = land(
            JOURNEY_PAGES, [page(DAY, page_no, [document("t", DAY, *results[page_no])])]
        )
    ingest_landed_runs(store, landing_path, str(tmp_path / "progress"), max_files=1)
    assert tuples(store.read(OFFERS), "price") == [(10.0,), (20.0,)]


def test_rejects_alert_once_after_preceding_pages_land(
    spark, land, stop_once, tmp_path
):
    first_page = page(DAY, 0, [document("t", DAY, None, "09:00", 1.0)])
    second_page = page(DAY, 1, ["{}"])
    reject_alerts = alerts.RejectAlerts(spark, str(tmp_path))
    landing_path = land(
        JOURNEY_PAGES,
        [second_page, page(DAY, 2, ["{}"]), page("2026-08-03", 0, ["{}"])],
    )
    reject_alerts.update(landing_path)
    assert reject_alerts.read().isEmpty()

    land(JOURNEY_PAGES, [first_page])
    stop_once(
        lambda: reject_alerts.update(landing_path),
        VersionedFolder,
        "write",
        make_table_write_matcher(alerts.REJECT_OUTBOX),
    )
    reject_alerts.update(land(JOURNEY_PAGES, [first_page, second_page]))
    assert tuples(reject_alerts.read(), "page_no", "scope", "reason", "arrival") == [
        (0, "row", "bad_departure", utc(f"{DAY} 07:00")),
        (1, "search", "no_legs", None),
    ]


def test_price_drops_compare_late_offers_only_to_earlier_ones_and_skip_duplicates(
    spark, land, tmp_path
):
    drop_alerts = alerts.PriceDropAlerts(spark, str(tmp_path))
    drop_alerts.update(
        land(OFFERS, [offer(1, 10, 100.0), offer(2, 0, 100.0), offer(2, 20, 50.0)])
    )
    drop_alerts.update(
        land(
            OFFERS,
            [
                offer(1, 0, 50.0),
                offer(2, 10, 80.0),
                offer(2, 10, 80.0),
                offer(2, 20, 50.0),
            ],
        )
    )
    assert tuples(drop_alerts.read(), "journey_id", "price_cents") == [
        (2, 5000),
        (2, 8000),
    ]


def test_replay_batches_contain_complete_runs_in_order(spark):
    run_starts = [
        SCRAPE_TS + timedelta(days=day, milliseconds=offset_ms)
        for day in range(6)
        for offset_ms in (0, 700)
    ]
    pages = make_df(
        spark,
        JOURNEY_PAGES,
        [page(DAY, 0, [], scrape_ts=start) for start in run_starts],
    )
    batches = [
        [start for (start,) in tuples(batch, "scrape_ts")]
        for batch in replay.in_run_order(pages)
    ]
    assert batches == [run_starts[:4], run_starts[4:8], run_starts[8:]]
