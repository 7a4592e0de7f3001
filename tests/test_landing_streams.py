"""Tests for streaming ingestion: output must not depend on how pages are split across files and micro-batches."""

import json
import os
from datetime import timedelta

import pytest

from faretrail.operators.history import build_offer_history
from faretrail.plans.ingest import ingest_lines
from faretrail.sources import landing, tables
from faretrail.sources.schemas import (
    JOURNEY_KEY,
    JOURNEY_PAGES,
    JOURNEYS,
    OFFERS,
    QUARANTINED_LINES,
    REJECTS,
)
from faretrail.sources.store import Store
from faretrail.streaming.files import (
    process_available_batches,
    add_line_ids,
    read_line_stream,
)
from faretrail.streaming.ingest import ingest_landed_lines, ingest_landed_runs
from faretrail.streaming.searches import OpenSearchBuffer
from tests.building import (
    SCRAPE_TS,
    configured,
    document,
    make_df,
    page,
    records,
    tuples,
)

DAY, LATER_DAY = "2026-06-20", "2026-06-23"


def make_journey_document(hour, price):
    return document("t", DAY, f"{hour:02d}:00", f"{hour + 1:02d}:00", price)


@pytest.fixture
def catch_up(spark, store, tmp_path):
    """Return a helper that writes each list of pages to a landing file and ingests one file per micro-batch."""

    def write_and_ingest(*page_batches):
        for pages in page_batches:
            make_df(spark, JOURNEY_PAGES, pages).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/landing")
        ingest_landed_runs(
            store, f"{tmp_path}/landing", f"{tmp_path}/progress", max_files=1
        )

    return write_and_ingest


def test_deduplication_keeps_first_offer_in_run_regardless_of_arrival_order(
    spark, store, catch_up, stop_once
):
    next_run_page = page(
        DAY,
        0,
        [make_journey_document(8, 50.0)],
        scrape_ts=SCRAPE_TS + timedelta(days=1),
    )
    catch_up(
        [
            page(
                LATER_DAY,
                0,
                [make_journey_document(8, 99.0), make_journey_document(12, 30.0)],
            ),
            next_run_page,
        ]
    )
    offer_ids = tuples(store.read(OFFERS), "offer_id")
    next_day_files = store.read_days(OFFERS, ["2026-06-05"]).inputFiles()

    stop_once(
        lambda: catch_up([page(DAY, 0, [make_journey_document(8, 10.0)])]),
        Store,
        "rewrite",
        lambda *_: True,
    )
    catch_up([page("2026-06-21", 0, [make_journey_document(8, 77.0)])])
    offers = tuples(store.read(OFFERS), "price", "payload")
    assert [
        (price, json.loads(payload)["price"]["amount"]) for price, payload in offers
    ] == [(10, 10), (30, 30), (50, 50)]
    assert tuples(store.read(OFFERS), "offer_id") == offer_ids
    assert store.read_days(OFFERS, ["2026-06-05"]).inputFiles() == next_day_files


def test_buffer_retains_only_pending_documents_and_evicts_finished_searches(
    spark, store, catch_up, tmp_path
):
    def read_buffered_pages():
        pages_df = OpenSearchBuffer(spark, f"{tmp_path}/progress").held_pages()
        return tuples(pages_df.selectExpr("route_id", "page_no", "size(journeys)"))

    # Field overrides for page 1 of each route's search. The error text is synthetic.
    page_overrides = [
        {},
        {"journeys": [make_journey_document(21, 0.0)]},
        {"journeys": ["{}"]},
        {"error_text": "refused"},
    ]
    page_overrides += [{"later_than": "another cursor"}, {"later_ref": None}]
    route_ids = range(len(page_overrides))
    catch_up(
        [
            page(
                DAY,
                page_no,
                [make_journey_document(8 + page_no, 1.0)],
                route_id=route_id,
            )
            for route_id in route_ids
            for page_no in (0, 2)
        ]
    )
    assert read_buffered_pages() == [
        (route_id, *page_state)
        for route_id in route_ids
        for page_state in ((0, 0), (2, 1))
    ]

    catch_up(
        [
            page(DAY, 1, [], route_id=route_id) | overrides
            for route_id, overrides in enumerate(page_overrides)
        ]
    )
    assert read_buffered_pages() == [(0, 0, 0), (0, 1, 0), (0, 2, 0)]

    redelivered_pages = [
        page(
            DAY, page_no, [make_journey_document(12 + page_no, 99.0)], route_id=route_id
        )
        for route_id in route_ids
        for page_no in range(3)
    ]
    catch_up(
        [*redelivered_pages, page(DAY, 3, [make_journey_document(21, 0.0)], route_id=0)]
    )
    assert read_buffered_pages() == []
    assert tuples(store.read(OFFERS), "route_id", "price") == [
        (route_id, 1.0) for route_id in (0, *route_ids)
    ]


def test_micro_batch_ingest_matches_single_batch_load(
    spark, store, odd_rows, stop_once, tmp_path
):
    def snapshot_store(target_store):
        history_df = build_offer_history(
            target_store.read(OFFERS), target_store.read(JOURNEYS)
        )
        return [
            tuples(
                history_df, *JOURNEY_KEY, "scrape_ts", "price", "currency", "payload"
            ),
            tuples(target_store.read(JOURNEYS), *JOURNEY_KEY),
            tuples(target_store.read(REJECTS)),
            tuples(
                target_store.read(QUARANTINED_LINES), "file_name", "line_text", "status"
            ),
        ]

    def run_ingest():
        ingest_landed_lines(
            store, str(landing_dir), f"{tmp_path}/progress", max_files=1
        )

    landing_dir = tmp_path / "landing"
    raw_lines = [line["line_text"] for line in odd_rows["page_lines"]]
    landing_dir.mkdir()
    for file_no in range(3):
        # Some pages are redelivered with different prices, and one deliberately corrupt line appears six times.
        conflicting_lines = [
            text.replace('"amount": 1', '"amount": 7')
            for text in raw_lines[file_no::10]
        ]
        # Each file also lists the same train under an earlier travel date than the previous file.
        header = {
            "scrape_ts": SCRAPE_TS.isoformat(),
            "route_id": 5,
            "travel_date": f"2026-06-2{2 - file_no}",
            "page_no": 0,
        }
        conflicting_lines.append(
            json.dumps(
                header | {"journeys": [json.loads(make_journey_document(8, file_no))]}
            )
        )
        (landing_dir / f"{file_no}.jsonl").write_text(
            "\n".join([*raw_lines[file_no::3], "<html>", *conflicting_lines, "<html>"])
        )
    stop_once(run_ingest, tables, "write_rows", lambda _, table, *args: table is OFFERS)
    run_ingest()

    batch_store = Store.scratch(spark)
    ingest_lines(batch_store, landing.read_lines(spark, str(landing_dir)))
    expected = snapshot_store(batch_store)
    assert (
        snapshot_store(store) == expected and all(expected) and store.layout().rewrites
    )


@pytest.mark.parametrize("max_files", [None, 2])
def test_lines_are_ordered_by_mtime_path_and_position_regardless_of_batch_size(
    spark, tmp_path, max_files
):
    mtime_offsets = {
        "z.jsonl": 1,
        "a+b 100%.jsonl": 2,
        **{f"{name}.jsonl": 2 for name in "bcde"},
    }
    mtime_offsets |= {"f/a.jsonl": 2, "0.jsonl": 3}
    landing_dir = tmp_path / "the landing"
    collected_lines = []
    for name, mtime_offset in (
        mtime_offsets | {"_unfinished/a.jsonl": 0, ".hidden": 0}
    ).items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(
            "\n".join(f"line {line_no}" for line_no in range(250))
        )
        os.utime(landing_dir / name, (10**9 + mtime_offset,) * 2)

    def collect_batch(batch_df, _):
        collected_lines.extend(
            records(add_line_ids(batch_df).orderBy("line_id").drop("line_id"))
        )

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        process_available_batches(
            read_line_stream(spark, str(landing_dir), max_files),
            collect_batch,
            f"{tmp_path}/progress",
        )
    assert collected_lines == [
        {"file_name": name, "line_text": f"line {line_no}"}
        for name in mtime_offsets
        for line_no in range(250)
    ]
