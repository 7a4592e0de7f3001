"""Tests for merging another collector's export into the store."""

import pytest

from faretrail.operators.constraints import audit_store
from faretrail.plans import merge
from faretrail.sources.schemas import (
    HISTORY_TABLES,
    JOURNEY_EXPORTS,
    JOURNEY_KEY,
    JOURNEYS,
    OFFER_EXPORTS,
    OFFERS,
    QUARANTINED_JOURNEYS,
    QUARANTINED_OFFERS,
    ROUTES,
    STATIONS,
)
from faretrail.sources.store import Store, StoreError
from faretrail.sources.tables import read_tables
from tests.building import make_df, tuples, utc

# The tokens are dummy values.
EXPORTED_JOURNEYS = [
    (1, 10, 1, 60, 120, "ignored"),
    (2, 11, 1, 60, 180, None),
    (3, 12, 1, 60, 180, "second"),
    (4, 13, 1, 0, 60, "a"),
    (5, 13, 1, 0, 61, "b"),
    (6, 14, 2, 60, 120, "c"),
    (7, 15, 1, 60, 10**10, "d"),
    (8, None, 1, 60, 240, "e"),
]
EXPORTED_OFFERS = [
    (1, 1, 10, 5, 99.0, "EUR"),
    (2, 1, 12, 5, None, None),
    (3, None, 11, 5, 7.0, "EUR"),
    (4, 4, 13, 5, 7.0, "EUR"),
    (5, 5, 14, 5, 7.0, "EUR"),
    (6, 6, 10, -1, 7.0, "EUR"),
]


@pytest.fixture
def exports(spark, store):
    store.append(ROUTES, make_df(spark, ROUTES, [(1, "1", "2")]))
    store.append(
        JOURNEYS,
        make_df(
            spark,
            JOURNEYS,
            [(3, 1, utc("1970-01-01 00:01"), utc("1970-01-01 00:02"), "own")],
        ),
    )
    store.append(
        OFFERS,
        make_df(spark, OFFERS, [(8, 3, 1, utc("1970-01-01 00:00:05"), 20.0, "CHF")]),
    )
    return make_df(spark, JOURNEY_EXPORTS, EXPORTED_JOURNEYS), make_df(
        spark, OFFER_EXPORTS, EXPORTED_OFFERS
    )


def test_merge_is_idempotent_and_quarantines_invalid_rows(store, exports):
    assert tuples(
        merge.merge_export(store, *exports), "row_no", "outcome", "price"
    ) == [
        (1, "known", 20.0),
        (2, "inserted", None),
        (3, "repeat", None),
        (4, "rejected", None),
        (5, "rejected", None),
        (6, "rejected", None),
    ]
    assert tuples(store.read(JOURNEYS), "token") == [(None,), ("a",), ("b",), ("own",)]
    assert tuples(store.read(QUARANTINED_JOURNEYS), "row_no", "reason") == [
        (6, "unknown_route"),
        (7, "bad_time"),
        (8, "no_id"),
    ]
    assert tuples(store.read(QUARANTINED_OFFERS), "row_no", "reason") == [
        (4, "ambiguous_journey"),
        (5, "unknown_journey"),
        (6, "bad_time"),
    ]

    output_tables = (JOURNEYS, OFFERS, QUARANTINED_JOURNEYS, QUARANTINED_OFFERS)
    before = [tuples(store.read(table)) for table in output_tables]
    merge.merge_export(store, *exports)
    assert [tuples(store.read(table)) for table in output_tables] == before


def test_rerun_merges_offers_when_only_journeys_were_merged(store, exports):
    merge.merge_journeys(store, exports[0])
    journeys_before = tuples(store.read(JOURNEYS))
    merge.merge_export(store, *exports)
    assert (tuples(store.read(JOURNEYS)), store.read(OFFERS).count()) == (
        journeys_before,
        2,
    )


def test_merge_requires_routes(spark, store):
    with pytest.raises(StoreError, match="routes"):
        merge.merge_journeys(store, make_df(spark, JOURNEY_EXPORTS, EXPORTED_JOURNEYS))


def test_edge_case_export_adds_no_constraint_violations(spark, odd_folder):
    store = Store.scratch(spark, base=odd_folder)
    violations_before = tuples(audit_store(*map(store.read, HISTORY_TABLES)))
    journey_exports_df, offer_exports_df = read_tables(
        spark, odd_folder, JOURNEY_EXPORTS, OFFER_EXPORTS
    )
    mapped_journeys = set(
        tuples(
            merge.merge_journeys(store, journey_exports_df), "journey_id", *JOURNEY_KEY
        )
    )
    merge.merge_export(store, journey_exports_df, offer_exports_df)
    assert mapped_journeys <= set(
        tuples(store.read(JOURNEYS), "journey_id", *JOURNEY_KEY)
    )
    assert tuples(audit_store(*map(store.read, HISTORY_TABLES))) == violations_before


def test_audit_counts_injected_constraint_violations(spark):
    noon = utc("2026-06-04 12:00")
    audit_df = audit_store(
        make_df(spark, STATIONS, [("1", "A"), ("2", "A"), ("3", None)]),
        make_df(spark, ROUTES, [(1, "1", "2"), (1, "1", "9")]),
        make_df(
            spark,
            JOURNEYS,
            [(1, 1, noon, noon), (2, 1, noon, noon), (3, 1, noon, noon)],
        ),
        make_df(spark, OFFERS, [(1, 7, 1, noon), (2, None, 1, noon)]),
    )
    assert tuples(audit_df.where("breaches > 0")) == [
        ("journeys", "repeated_key", 2),
        ("offers", "null_field", 1),
        ("offers", "unknown_journey_id", 1),
        ("routes", "repeated_id", 1),
        ("routes", "unknown_destination_id", 1),
        ("stations", "null_field", 1),
        ("stations", "repeated_key", 1),
    ]
