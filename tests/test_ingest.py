"""Tests for batch ingestion of landed pages: result filtering, failure recovery and idempotency."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from faretrail.operators import constraints, curves, history, pages
from faretrail.operators import queries as operator_queries
from faretrail.plans.ingest import ingest_lines, ingest_pages
from faretrail.sources import landing
from faretrail.sources.schemas import (
    HISTORY_TABLES,
    JOURNEY_PAGES,
    JOURNEYS,
    OFFERS,
    PAGE_KEY,
    QUARANTINED_LINES,
    REJECTS,
)
from faretrail.sources.store import Store
from faretrail.sources.tables import read_table
from tests.building import (
    SCRAPE_TS,
    berlin,
    document,
    make_df,
    page,
    records,
    ride,
    tuples,
)

FRIDAY = "2026-06-05"
MONDAY = "2026-06-08"
THURSDAY = "2026-06-11"

# Synthetic search results as (token, departure, arrival, price), keyed by travel date and page number.
RESULTS = {
    (FRIDAY, 0): [
        ("t1", "08:10", "10:30", 29.99),
        ("t2", "08:10", "10:30", 19.99),
        ("t3", "09:00", "11:20", None),
    ],
    (FRIDAY, 1): [
        ("t4", "09:00", "11:20", 39.99),
        ("t5", "16:00", "20:15", 49.99),
        ("t6", "17:00", "19:30", 0.0),
    ],
    (FRIDAY, 2): [("t7", "17:30", "20:00", 59.99)],
    (MONDAY, 0): [
        ("t8", "07:55", "10:00", 24.99),
        ("t9", "09:00", None, 34.99),
        ("t10", "10:00", "12:00", 44.99),
    ],
    (THURSDAY, 0): [
        ("t11", "08:30", "n/a", 14.99),
        ("t12", None, "12:00", 54.99),
        ("t13", "11:00", "13:00", 64.99),
    ],
    (THURSDAY, 1): [("t14", "12:00", "14:00", 74.99)],
}
PAGES = [
    page(day, page_no, [document(token, day, *rest) for token, *rest in results])
    for (day, page_no), results in RESULTS.items()
]
STORED = [("t1", 29.99), ("t13", 64.99), ("t3", None), ("t6", 0.0), ("t8", 24.99)]


def ingest_rows(store, rows):
    return ingest_pages(store, make_df(store.spark, JOURNEY_PAGES, rows))


def read_stored_offers(store):
    return tuples(
        history.build_offer_history(store.read(OFFERS), store.read(JOURNEYS)),
        "token",
        "price",
    )


def snapshot_store(store):
    return [tuples(store.read(table)) for table in (JOURNEYS, OFFERS, REJECTS)]


def test_ingest_applies_cutoff_abort_and_deduplication_rules(store):
    result = ingest_rows(store, PAGES)
    assert read_stored_offers(store) == STORED
    assert (result.journeys.rows.count(), result.offers.rows.count()) == (5, 5)
    assert tuples(store.read(REJECTS), "scope", "reason", "pos", "detail") == [
        ("row", "bad_departure", 1, PAGES[4]["journeys"][1]),
        ("search", "no_arrival", 1, PAGES[3]["journeys"][1]),
    ]
    summary_df = curves.summarize_prices(
        history.build_priced_history(store.read(OFFERS), store.read(JOURNEYS))
    )
    assert tuples(summary_df) == [(1, 4, 4, 0.0, 64.99, 1, 7, "0.00 - 64.99")]


def test_replay_is_idempotent_and_later_run_adds_only_offers(store):
    ingest_rows(store, PAGES)
    before = snapshot_store(store)
    ingest_rows(store, PAGES[::-1] * 2)
    assert snapshot_store(store) == before

    ingest_rows(
        store, [row | {"scrape_ts": SCRAPE_TS + timedelta(hours=1)} for row in PAGES]
    )
    assert tuples(store.read(JOURNEYS)) == before[0]
    assert len(set(tuples(store.read(OFFERS), "offer_id"))) == 10


def test_ingesting_new_day_does_not_scan_earlier_offer_partitions(store):
    ingest_rows(store, PAGES)
    # Add a corrupt file so that any scan of this partition fails.
    (
        Path(store.root) / "offers.parquet/scrape_date=2026-06-04/broken.parquet"
    ).write_text("not parquet")
    next_scrape_ts = SCRAPE_TS + timedelta(days=1)
    ingest_rows(store, [row | {"scrape_ts": next_scrape_ts} for row in PAGES])
    assert store.read_days(OFFERS, [next_scrape_ts.date()]).count() == 5


def test_backfill_and_redelivery_do_not_overwrite_existing_rows(store):
    ingest_rows(store, PAGES[:1])
    conflicting_docs = [document("other", FRIDAY, "08:10", "10:30", 5.0)]
    ingest_rows(
        store,
        [
            page(FRIDAY, 0, conflicting_docs),
            page(FRIDAY, 0, conflicting_docs, scrape_ts=SCRAPE_TS - timedelta(days=3)),
        ],
    )
    assert read_stored_offers(store) == [("t1", 5.0), ("t1", 29.99), ("t3", None)]


@pytest.mark.parametrize("interrupted", [OFFERS, REJECTS], ids=lambda table: table.name)
def test_rerun_recovers_from_failure_between_writes(store, interrupted, monkeypatch):
    original_append = Store.append

    def failing_append(self, table, df):
        if table is interrupted:
            raise OSError("stopped")
        return original_append(self, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Store, "append", failing_append)
        ingest_rows(store, PAGES)
    journeys_before = tuples(store.read(JOURNEYS))

    ingest_rows(store, PAGES)
    assert tuples(store.read(JOURNEYS)) == journeys_before
    assert read_stored_offers(store) == STORED
    assert store.read(REJECTS).count() == 2


@pytest.mark.parametrize(
    ("change", "outcome", "pages_read"),
    [
        ({}, "truncated", 3),
        ({"journeys": []}, "truncated", 3),
        ({"error_text": "timed out"}, "failed", 1),
        ({"journeys": None}, "failed", 1),
        ({"later_than": "C1"}, "truncated", 1),
        ({"later_ref": None}, "truncated", 2),
        ({"page_no": 5}, "truncated", 1),
        (
            {"journeys": [document("late", FRIDAY, "19:00", "20:15", 9.0)]},
            "complete",
            2,
        ),
        (
            {"journeys": [document("late", FRIDAY, "19:00", "21:00", 9.0), "{}"]},
            "aborted",
            2,
        ),
        (
            {
                "journeys": [
                    json.dumps(
                        {"legs": [ride(None, f"{FRIDAY}T23:00:00Z", origin=None)]}
                    )
                ]
            },
            "complete",
            2,
        ),
        (
            {
                "journeys": [
                    json.dumps(
                        {"legs": [ride(None, f"{FRIDAY}T10:00:00Z", origin=None)]}
                    )
                ]
            },
            "aborted",
            2,
        ),
    ],
)
def test_middle_page_determines_search_outcome(spark, change, outcome, pages_read):
    page_rows = [
        page(FRIDAY, page_no, [document("t", FRIDAY, "08:00", "09:00", 9.0)])
        for page_no in range(3)
    ]
    page_rows[1] |= change
    outcomes_df = pages.search_outcomes(
        pages.classify_search_results(make_df(spark, JOURNEY_PAGES, page_rows))
    )
    assert tuples(outcomes_df, "outcome", "pages_landed", "pages_read") == [
        (outcome, 3, pages_read)
    ]


def expected_slim_document(raw_json):
    journey = json.loads(raw_json)
    rides = [leg for leg in journey["legs"] if leg.get("walking") is not True]
    for leg in rides:
        for endpoint in ("origin", "destination"):
            leg[endpoint] = {
                name: value for name, value in leg[endpoint].items() if name == "id"
            }
    return journey | {"legs": rides}


def test_slimming_preserves_remaining_fields_of_edge_case_documents(
    spark, odd_rows, odd_folder
):
    def get_page_key(row):
        return tuple(row[name] for name in PAGE_KEY)

    documents_by_page = {
        get_page_key(row): row["journeys"] for row in odd_rows["journey_pages"]
    }
    rides_by_key = {
        (*get_page_key(row), row["pos"], row["ride_no"]): row["ride"]
        for row in records(operator_queries.slim_legs(spark, odd_folder))
    }
    payloads = records(operator_queries.payload_json(spark, odd_folder))
    assert len(payloads) > 300
    for row in payloads:
        raw_json = documents_by_page[get_page_key(row)][row["pos"]]
        assert json.loads(row["payload"]) == expected_slim_document(raw_json)
        assert (row["landed_bytes"], row["slim_bytes"]) == (
            len(raw_json.encode()),
            len(row["payload"].encode()),
        )
        for ride_no, leg in enumerate(expected_slim_document(raw_json)["legs"], 1):
            assert (
                json.loads(rides_by_key[*get_page_key(row), row["pos"], ride_no]) == leg
            )


def test_edge_case_ingest_preserves_constraints_and_payload_consistency(
    spark, odd_folder
):
    store = Store.scratch(spark, base=odd_folder)

    def get_violations():
        audit_df = constraints.audit_store(*map(store.read, HISTORY_TABLES))
        return tuples(audit_df.where("violation <> 'unknown_route_id'"))

    violations_before = get_violations()
    inserted_offers = records(
        ingest_pages(store, read_table(spark, odd_folder, JOURNEY_PAGES)).offers.rows
    )
    assert get_violations() == violations_before
    assert len(inserted_offers) > 50
    for offer in inserted_offers:
        payload = json.loads(offer["payload"])
        assert payload == expected_slim_document(offer["payload"])
        assert (payload["price"] or {}).get("amount") == offer["price"]


def line(page_no, price):
    return json.dumps(
        {
            "scrape_ts": SCRAPE_TS.isoformat(),
            "route_id": 1,
            "travel_date": FRIDAY,
            "page_no": page_no,
            "laterThan": f"c{page_no}",
            "laterRef": f"c{page_no + 1}",
            "journeys": [
                json.loads(
                    document(f"t{page_no}", FRIDAY, f"1{page_no}:00", "18:00", price)
                )
            ],
        }
    )


def test_raw_file_ingest_is_idempotent_and_quarantines_malformed_lines(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The truncated line and the HTML line are synthetic, deliberately corrupt records.
    (landing_dir / "b.jsonl").write_text(
        "\n".join([line(0, 10.0), "", line(0, 11.0), line(2, 30.0)[:-1], "{}"])
    )
    (landing_dir / "c.jsonl").write_text(
        "\n".join([line(0, 12.0), "<html>", line(1, 20.0), line(3, 40.0)])
    )

    ingest_lines(store, landing.read_lines(spark, str(landing_dir)))
    (landing_dir / "a.jsonl").write_text("\n")
    ingest_lines(store, landing.read_lines(spark, str(landing_dir)))

    assert read_stored_offers(store) == [("t0", 10.0), ("t1", 20.0)]
    assert (
        tuples(store.read(OFFERS), "scrape_ts") == [(berlin("2026-06-04 05:00"),)] * 2
    )
    assert tuples(
        store.read(QUARANTINED_LINES), "file_name", "status", "line_text"
    ) == [
        ("b.jsonl", "corrupt", line(2, 30.0)[:-1]),
        ("b.jsonl", "invalid", "{}"),
        ("c.jsonl", "corrupt", "<html>"),
    ]
