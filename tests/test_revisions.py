"""Tests that late-arriving observations revise live and archived offers and propagate to downstream consumers."""

import json

import pytest

from faretrail.plans.archive import (
    archive_past_journeys,
    compute_connection_totals,
    read_full_history,
)
from faretrail.plans.ingest import ingest_pages
from faretrail.sources import tables
from faretrail.sources.feed import read_table_stream
from faretrail.sources.schemas import (
    JOURNEY_PAGES,
    OFFER_REVISIONS,
    OFFERS,
    PAST_OFFERS,
)
from faretrail.sources.store import Store
from faretrail.streaming.fares import LatestFares
from faretrail.streaming.files import process_available_batches
from tests.building import document, make_df, page, tuples, utc

CUTOFF = utc("2026-07-01")


def ingest_search(store, day, *prices):
    """Ingest one search of a scrape run. All searches list the same trains; the earliest day takes precedence."""
    journeys = [
        document("t", "2026-06-20", f"1{hour}:00", f"1{hour}:30", price)
        for hour, price in enumerate(prices)
    ]
    ingest_pages(
        store,
        make_df(store.spark, JOURNEY_PAGES, [page(f"2026-06-{day}", 0, journeys)]),
        revise=True,
    )


def read_price_history(store, archive):
    """Return the location (live or archive), price and payload price of each offer."""
    offers = tuples(read_full_history(store, archive)[1], "place", "price", "payload")
    return [
        (location, price, json.loads(payload)["price"]["amount"])
        for location, price, payload in offers
    ]


@pytest.fixture
def archive(spark):
    return Store.scratch(spark)


def test_archived_offer_is_restored_revised_and_rearchived(store, archive, tmp_path):
    ingest_search(store, 23, 99.0, 30.0)
    offer_ids = tuples(store.read(OFFERS), "offer_id")
    archive_past_journeys(store, archive, CUTOFF)
    ingest_search(store, 20, 10.0)
    assert read_price_history(store, archive) == [("archive", 30, 30), ("live", 10, 10)]

    archive_past_journeys(store, archive, CUTOFF)
    assert read_price_history(store, archive) == [
        ("archive", 10, 10),
        ("archive", 30, 30),
    ]
    assert tuples(
        compute_connection_totals(store, archive), "offer_count", "min_price"
    ) == [(1, 10), (1, 30)]
    assert tuples(store.read_known(OFFERS), "offer_id") == offer_ids

    streamed_rows = []
    process_available_batches(
        read_table_stream(store, OFFERS, payloads=True),
        lambda batch, _: streamed_rows.extend(tuples(batch)),
        f"{tmp_path}/progress",
    )
    assert streamed_rows == tuples(read_full_history(store, archive)[1].drop("place"))


def test_revision_does_not_block_retry_of_interrupted_archive_job(
    store, archive, stop_once
):
    def run_archive_job():
        archive_past_journeys(store, archive, CUTOFF)

    ingest_search(store, 23, 99.0)
    stop_once(
        run_archive_job,
        tables,
        "write_rows",
        lambda _, table, *args: table is PAST_OFFERS,
    )
    ingest_search(store, 20, 10.0)
    run_archive_job()
    assert read_price_history(store, archive) == [("archive", 10, 10)]


def test_revisions_are_logged_once_and_propagate_to_latest_fares(
    spark, store, stop_once, tmp_path
):
    def update_and_read_fares():
        LatestFares(spark, str(tmp_path)).update(store)
        return tuples(
            LatestFares(spark, str(tmp_path)).read(), "price", "currency", "offer_count"
        )

    ingest_search(store, 23, 99.0, 30.0)
    assert update_and_read_fares() == [(30, "EUR", 1), (99, "EUR", 1)]

    stop_once(
        lambda: ingest_search(store, 22, 50.0),
        tables,
        "write_rows",
        lambda _, table, *args: table is OFFER_REVISIONS,
    )
    ingest_search(store, 22, 50.0)
    ingest_search(store, 20, None)
    assert tuples(store.read(OFFER_REVISIONS), "former_price", "price") == [
        (50, None),
        (99, 50),
    ]
    assert update_and_read_fares() == [(None, None, 1), (30, "EUR", 1)]
