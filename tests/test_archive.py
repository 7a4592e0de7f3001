"""One history without doubles, when pages and exports reach a store that has been archived."""

from datetime import timedelta
from pathlib import Path

import pytest

from faretrail.plans.archive import (
    archive_past_journeys,
    compute_connection_totals,
    read_full_history,
)
from faretrail.plans.ingest import ingest_pages
from faretrail.plans.merge import merge_export, merge_journeys
from faretrail.sources.inventory import import_table
from faretrail.sources.schemas import (
    ARCHIVED_JOURNEYS,
    JOURNEY_EXPORTS,
    JOURNEY_PAGES,
    JOURNEYS,
    OFFER_EXPORTS,
    OFFERS,
    PAST_DOCUMENTS,
    ROUTES,
)
from faretrail.sources.store import Store, StoreError
from faretrail.sources.tables import read_table
from tests.building import (
    SCRAPE_TS,
    berlin,
    make_df,
    search,
    corrupt_parquet_files,
    tuples,
    utc,
)

PAST, FUTURE = "2026-06-20", "2026-07-20"
CUTOFF = utc("2026-07-01")
PAST_TIMES = berlin(f"{PAST} 08:00"), berlin(f"{PAST} 09:00")
RUN_START = SCRAPE_TS.replace(microsecond=0)


def ingest_searches(store, *searches):
    return ingest_pages(store, make_df(store.spark, JOURNEY_PAGES, searches))


@pytest.fixture(scope="module")
def archived_once(spark):
    """Return a store with a future journey scraped twice, and its archive with a past journey scraped once."""
    store = Store.scratch(spark)
    archive = Store.scratch(spark)
    store.append(ROUTES, make_df(spark, ROUTES, [(1, "1", "2")]))
    ingest_searches(store, search(FUTURE, 20.0), search(FUTURE, 21.0, days_later=30))
    ingest_searches(store, search(PAST, 10.0))
    archive_past_journeys(store, archive, CUTOFF)
    return store, archive


@pytest.fixture
def places(spark, archived_once):
    """Return a store and an archive layered on `archived_once`, so tests do not modify the shared fixture."""
    return tuple(Store.scratch(spark, base_store.root) for base_store in archived_once)


def test_replay_is_idempotent_and_late_offer_links_to_archived_journey(places):
    store, archive = places
    (archived_id,) = tuples(store.read(ARCHIVED_JOURNEYS), "journey_id")
    result = ingest_searches(
        store,
        search(PAST, 99.0),
        search(FUTURE, 99.0),
        search(PAST, 10.0, days_later=-3),
    )
    assert (result.journeys.count, tuples(result.offers.rows, "journey_id")) == (
        0,
        [archived_id],
    )
    expected = [(1, "archive", 2, 10.0), (1, "live", 2, 20.0)]
    assert (
        tuples(
            compute_connection_totals(*places),
            "journey_rows",
            "place",
            "offer_count",
            "min_price",
        )
        == expected
    )

    archive_past_journeys(store, archive, CUTOFF - timedelta(days=100))
    _, offers_df = read_full_history(*places)
    assert tuples(offers_df.dropna(), "place", "price") == [("archive", 10.0)] * 2 + [
        ("live", 20.0),
        ("live", 21.0),
    ]
    assert (
        len(set(tuples(offers_df, "offer_id"))) == 4
        and archive.read(PAST_DOCUMENTS).count() == 1
    )


def test_merge_matches_archived_rows_and_assigns_unused_ids_to_new_rows(spark, places):
    store, _ = places
    departure, arrival, scrape_ts = (
        int(ts.timestamp()) for ts in (*PAST_TIMES, SCRAPE_TS)
    )
    # The tokens are made up for the test.
    journeys_df = make_df(
        spark,
        JOURNEY_EXPORTS,
        [(1, 7, 1, departure, arrival, "theirs"), (2, 8, 1, 0, arrival, "new")],
    )
    offers_df = make_df(
        spark,
        OFFER_EXPORTS,
        [
            (1, 1, 7, scrape_ts, 99.0),
            (2, 2, 7, scrape_ts + 60, 11.0),
            (3, 3, 8, scrape_ts, 12.0),
        ],
    )
    outcomes = tuples(
        merge_export(store, journeys_df, offers_df), "row_no", "outcome", "price"
    )
    assert outcomes == [
        (1, "known", 10.0),
        (2, "inserted", 11.0),
        (3, "inserted", 12.0),
    ]
    assert tuples(merge_journeys(store, journeys_df), "row_no", "token") == [
        (1, "t"),
        (2, "new"),
    ]

    all_journeys_df, all_offers_df = read_full_history(*places)
    assert (
        len(set(tuples(all_journeys_df, "journey_id"))) == all_journeys_df.count() == 3
    )
    assert len(set(tuples(all_offers_df, "offer_id"))) == all_offers_df.count() == 5


def test_archiving_rewrites_only_affected_partitions_and_ingest_skips_obsolete_and_archived_files(
    spark, store
):
    archive = Store.scratch(spark)
    ingest_searches(
        store,
        search(PAST, 10.0),
        search(FUTURE, 20.0),
        search(FUTURE, 21.0, days_later=30),
    )
    unaffected_files = {
        file
        for table in (JOURNEYS, OFFERS)
        for file in store.read(table).inputFiles()
        if "=2026-07" in file
    }
    archive_past_journeys(store, archive, CUTOFF)
    files_before_rerun = sorted(Path(store.root).rglob("*"))
    archive_past_journeys(store, archive, CUTOFF)

    assert sorted(Path(store.root).rglob("*")) == files_before_rerun
    assert len(unaffected_files) == 2 and unaffected_files < {
        *store.read(JOURNEYS).inputFiles(),
        *store.read(OFFERS).inputFiles(),
    }
    obsolete_folders = store.layout().obsolete_folders()
    assert [Path(folder).name for folder in obsolete_folders] == [
        f"arrival_date={PAST}",
        "scrape_date=2026-06-04",
    ]
    corrupt_parquet_files(archive.root, *obsolete_folders)
    assert (
        ingest_searches(
            store, search(PAST, 99.0), search(FUTURE, 22.0, days_later=31)
        ).offers.count
        == 1
    )
    assert tuples(read_table(spark, store.root, OFFERS), "price") == [
        (20.0,),
        (21.0,),
        (22.0,),
    ]


def test_imported_journey_with_two_ids_gets_one_offer_per_run(spark, store):
    archive = Store.scratch(spark)
    duplicates_df = make_df(
        spark, JOURNEYS, [(journey_id, 1, *PAST_TIMES) for journey_id in (4, 5)]
    )
    import_table(store, JOURNEYS, duplicates_df)
    import_table(store, OFFERS, make_df(spark, OFFERS, [(1, 5, 1, RUN_START, 10.0)]))
    archive_past_journeys(store, archive, CUTOFF)
    with pytest.raises(StoreError, match="has been archived"):
        import_table(store, JOURNEYS, duplicates_df)

    ingest_searches(store, search(PAST, 1.0), search(PAST, 30.0, days_later=3))
    totals_df = compute_connection_totals(store, archive)
    assert tuples(
        totals_df, "journey_rows", "journey_id", "offer_count", "min_price"
    ) == [(2, 4, 2, 10.0)]
