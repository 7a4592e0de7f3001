"""Test streaming reads from a store across appends and archiving."""

import subprocess
import sys
from datetime import timedelta

import pyarrow.parquet as pq
from pyspark import cloudpickle

from faretrail.plans.archive import archive_past_journeys
from faretrail.sources import tables
from faretrail.sources.feed import StoreFeed, read_table_stream
from faretrail.sources.schemas import JOURNEYS, OFFERS
from faretrail.sources.store import Store
from faretrail.sources.versions import VersionedFolder
from faretrail.streaming.deliveries import DeliveredOffers
from faretrail.streaming.fares import CollectionSpells
from faretrail.streaming.files import process_available_batches
from tests.building import make_arrow_table, make_df, corrupt_parquet_files, tuples, utc

START = utc("2026-06-01 23:30")
CUTOFF = utc("2026-07-01")
PAST_JOURNEY, FUTURE_JOURNEY = 1, 2
TIMETABLE = [
    (PAST_JOURNEY, 1, START, utc("2026-06-20")),
    (FUTURE_JOURNEY, 1, START, utc("2026-07-20")),
]


def run(day):
    """Return one offer per journey plus one orphaned offer. The payloads are made up for the test."""
    scrape_ts = START + timedelta(days=day)
    payload = f"document {day // 2}" if day % 5 else None
    return [
        (10 * day + journey_id, journey_id, 1, scrape_ts, float(day), "EUR", payload)
        for journey_id in (1, 2, 3)
    ]


def append(store, table, rows):
    store.append(table, make_df(store.spark, table, rows))


def test_running_total_counts_each_offer_once_across_archiving(spark, store, tmp_path):
    archive = Store.scratch(spark)
    sessions = CollectionSpells(spark, str(tmp_path))

    def update_and_count_offers():
        sessions.update(f"{store.root}/offers.parquet")
        return sessions.read().selectExpr("sum(offer_count)").first()[0]

    append(store, JOURNEYS, TIMETABLE)
    append(store, OFFERS, run(1))
    assert update_and_count_offers() == 3
    append(store, OFFERS, run(2))
    archive_past_journeys(store, archive, CUTOFF)
    append(store, OFFERS, run(0))
    corrupt_parquet_files(
        archive.root,
        *store.layout().obsolete_folders(),
        *store.layout().locate(OFFERS, ["2026-06-02"]).day_folders,
    )
    assert update_and_count_offers() == 9


def test_new_stream_reads_all_rows_intact_from_export_store_and_archive(
    spark, tmp_path
):
    exported_offers = [offer for day in range(12) for offer in run(day)]
    appended_offers = [*run(12), (999, FUTURE_JOURNEY, 1, None)]
    exported_offers.append((998, FUTURE_JOURNEY, 1, utc("1969-12-31 23:00")))
    for table, rows in ((JOURNEYS, TIMETABLE), (OFFERS, exported_offers)):
        pq.write_table(
            make_arrow_table(table, rows),
            tmp_path / f"{table.name}.parquet",
            row_group_size=5,
        )
    store = Store(spark, f"{tmp_path}/a store", str(tmp_path))
    archive = Store(spark, f"{tmp_path}/an archive")
    append(store, OFFERS, appended_offers)
    archive_past_journeys(store, archive, CUTOFF)

    for table, rows in (
        (JOURNEYS, TIMETABLE),
        (OFFERS, exported_offers + appended_offers),
    ):
        batches = []
        stream_df = read_table_stream(store, table, payloads=True, task_bytes=4000)
        process_available_batches(
            stream_df,
            lambda batch_df, _: batches.append(tuples(batch_df)),
            f"{tmp_path}/progress/{table.name}",
        )
        assert batches == [tuples(make_df(spark, table, rows))]


def test_interrupted_batch_and_insert_are_processed_exactly_once(
    spark, store, stop_once, tmp_path
):
    deliveries = DeliveredOffers(spark, str(tmp_path))
    append(store, OFFERS, run(1))
    stop_once(
        lambda: deliveries.update(store), VersionedFolder, "write", lambda *_: True
    )
    append(store, OFFERS, run(2))
    stop_once(
        lambda: append(store, OFFERS, run(3)), tables, "write_rows", lambda *_: True
    )
    deliveries.update(store)
    append(store, OFFERS, [])
    deliveries.update(store)
    expected = [(1, 1.0, 3), (1, 2.0, 3), (2, 3.0, 3)]
    assert tuples(deliveries.read(), "catch_up", "min_price", "offer_count") == expected


def test_data_source_unpickles_without_faretrail_installed(tmp_path):
    script = "import pickle, sys; sys.modules['faretrail'] = None; pickle.load(sys.stdin.buffer).name()"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(StoreFeed),
        cwd=tmp_path,
        check=True,
    )
