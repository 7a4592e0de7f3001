"""Test shuffle and write behavior of store jobs, and that optimizations lose no data. All payloads are synthetic."""

from datetime import timedelta
from hashlib import md5, sha256
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from faretrail.algorithms import keys
from faretrail.plans import archive
from faretrail.plans.ingest import ingest_pages
from faretrail.sources import inventory, queries, tables
from faretrail.sources.feed import read_table_stream
from faretrail.sources.schemas import (
    HISTORY_TABLES,
    JOURNEY_PAGES,
    JOURNEYS,
    OFFERS,
    PAST_DOCUMENTS,
)
from faretrail.sources.store import Store, StoreError
from faretrail.streaming.files import process_available_batches
from tests.building import configured, make_df, search, tuples, utc

SEEN, PAST, CUTOFF, FUTURE = map(
    utc, ("2026-06-01", "2026-06-20", "2026-07-01", "2026-07-20")
)


def offer(offer_id, journey_id, payload):
    return (
        offer_id,
        journey_id,
        1,
        SEEN + timedelta(minutes=10 * offer_id),
        float(offer_id),
        "EUR",
        payload,
    )


def append(store, table, *rows):
    store.append(table, make_df(store.spark, table, rows))


def get_shuffle_column_types(df, column):
    """Return the column's data type in each shuffle that includes it, with automatic broadcast joins disabled."""

    def get_types(node):
        is_shuffle = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        node_types = (
            [node.schema().apply(column).dataType().simpleString()]
            if is_shuffle
            else []
        )
        return node_types + [
            dtype
            for i in range(node.children().size())
            for dtype in get_types(node.children().apply(i))
        ]

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(df.sparkSession, settings):
        return get_types(df.select("*")._jdf.queryExecution().executedPlan())


def get_sorts_and_shuffles(df, column):
    """Return the names of the Sort and Exchange nodes that include the column, in reverse execution order."""

    def get_operators(node):
        is_match = node.nodeName() in ("Sort", "Exchange") and column in list(
            node.schema().fieldNames()
        )
        children = (node.children().apply(i) for i in range(node.children().size()))
        return [node.nodeName()] * is_match + [
            operator for child in children for operator in get_operators(child)
        ]

    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return get_operators(df.select("*")._jdf.queryExecution().executedPlan())


def find_short_digest_collision():
    text_by_prefix = {}
    for text in map(str, count()):
        if (
            existing_text := text_by_prefix.setdefault(
                sha256(text.encode()).digest()[:4], text
            )
        ) != text:
            return existing_text, text


@pytest.fixture
def past(spark):
    return Store.scratch(spark)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written as Parquet, in write order."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


def test_digests_are_truncated_only_when_prefix_is_unique_within_journey(
    store, past, tmp_path
):
    text_a, text_b = find_short_digest_collision()
    first_batch = [
        offer(1, 1, text_a),
        offer(2, 1, text_b),
        offer(3, 2, text_a),
        offer(4, 3, text_b),
        offer(5, 3, None),
    ]
    second_batch = [offer(6, 2, text_b), offer(7, 2, text_a), offer(8, 1, text_a)]
    append(store, JOURNEYS, *((journey_id, 1, SEEN, PAST) for journey_id in (1, 2, 3)))
    for offers in (first_batch, second_batch):
        append(store, OFFERS, *offers)
        archive.archive_past_journeys(store, past, CUTOFF)

    lengths_df = past.read(PAST_DOCUMENTS).selectExpr("journey_id", "length(digest)")
    assert tuples(lengths_df) == [(1, 32), (1, 32), (2, 4), (2, 32), (3, 4)]
    streamed_rows = []
    process_available_batches(
        read_table_stream(store, OFFERS, payloads=True),
        lambda batch_df, _: streamed_rows.extend(tuples(batch_df)),
        f"{tmp_path}/progress",
    )
    assert (
        streamed_rows
        == tuples(archive.read_full_history(store, past)[1].drop("place"))
        == first_batch + second_batch
    )


@pytest.mark.parametrize("held_text", ["text", "altered"])
def test_archived_document_with_full_digest_is_reused_unless_altered(
    spark, store, past, held_text
):
    schema = {
        "journey_id": "bigint",
        "route_id": "bigint",
        "arrival": "timestamp",
        "payload": "string",
    }
    archived_df = make_df(spark, schema, [(1, 1, PAST, held_text)])
    past.append(
        PAST_DOCUMENTS,
        archived_df.selectExpr("*", "unhex(sha2('text', 256)) AS digest"),
    )
    append(store, JOURNEYS, (1, 1, SEEN, PAST))
    append(store, OFFERS, offer(1, 1, "text"))
    if held_text == "text":
        archive.archive_past_journeys(store, past, CUTOFF)
        assert tuples(archive.read_full_history(store, past)[1]) == [
            (*offer(1, 1, "text"), "archive")
        ]
    else:
        with pytest.raises(StoreError, match="does not give back"):
            archive.archive_past_journeys(store, past, CUTOFF)
        assert tuples(store.read(OFFERS)) == [offer(1, 1, "text")]
    assert past.read(PAST_DOCUMENTS).count() == 1


def test_ingest_shuffles_documents_once_and_uses_zstd_regardless_of_session_codec(
    spark, store, written
):
    with configured(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        ingest_pages(
            store, make_df(spark, JOURNEY_PAGES, [search("2026-06-20", 10.0)] * 2)
        )
    assert get_shuffle_column_types(written[-1], "payload") + get_shuffle_column_types(
        written[-1], "journeys"
    ) == ["string"]
    (file,) = store.read(OFFERS).inputFiles()
    assert file.endswith(".zstd.parquet")
    assert tuples(
        store.read(OFFERS).selectExpr("get_json_object(payload, '$.price.amount')")
    ) == [("10.0",)]


@pytest.mark.parametrize(
    "is_crowded", [False, True], ids=["sparse_bitmap", "crowded_bitmap"]
)
def test_retained_offers_are_shuffled_only_on_bitmap_collisions(
    store, past, monkeypatch, is_crowded
):
    offers = [offer(i, i or None, f"document {i}") for i in range(200)]
    append(
        store,
        JOURNEYS,
        *((i, 1, SEEN, PAST if i % 2 else FUTURE) for i in range(1, 190)),
    )
    append(store, OFFERS, *offers)
    shuffled_ids = []
    original_gathered_by_day = tables.gathered_by_day

    def spy_gathered_by_day(df, table):
        shuffled_ids.extend(tuples(df, "offer_id") if table is OFFERS else [])
        return original_gathered_by_day(df, table)

    for module in (tables, archive):
        monkeypatch.setattr(
            module, "gathered_by_day", spy_gathered_by_day, raising=False
        )
    if is_crowded:
        monkeypatch.setattr(keys, "BITMAP_WORDS", 1)
    archive.archive_past_journeys(store, past, CUTOFF)

    assert bool(shuffled_ids) == is_crowded
    assert tuples(store.read(OFFERS)) == offers[:190:2] + offers[190:]
    assert tuples(archive.read_full_history(store, past)[1].drop("place")) == offers


@pytest.fixture
def hand_over_steps(store, past, monkeypatch):
    """Return the sorts and shuffles applied to payloads when archiving offers, including edge-case rows."""
    operators = []
    original_bucketed = archive.bucketed

    def spy_bucketed(df, *args, **kwargs):
        operators.extend(get_sorts_and_shuffles(df, "payload"))
        return original_bucketed(df, *args, **kwargs)

    monkeypatch.setattr(archive, "bucketed", spy_bucketed)
    append(
        store,
        JOURNEYS,
        (1, 1, SEEN, PAST),
        (1, 1, SEEN, PAST - timedelta(days=1)),
        (2, 1, SEEN, FUTURE),
    )
    expired_offers = [
        offer(1, 1, "same"),
        offer(1, 1, "same"),
        offer(2, 1, None),
        offer(3, 1, ""),
        offer(4, 1, "same"),
    ]
    retained_offers = [offer(5, 2, "same"), offer(6, None, "same"), offer(7, 9, None)]
    append(store, OFFERS, *expired_offers, *retained_offers)
    archive.archive_past_journeys(store, past, CUTOFF)

    assert tuples(store.read(OFFERS)) == retained_offers
    assert (
        tuples(archive.read_full_history(store, past)[1].drop("place"))
        == expired_offers + retained_offers
    )
    assert tuples(past.read(PAST_DOCUMENTS), "payload", "arrival") == [
        (payload, PAST - timedelta(days=1)) for payload in ("", "same")
    ]
    return operators


def test_archived_documents_are_sorted_once_after_shuffle(hand_over_steps):
    assert hand_over_steps[:2] == ["Sort", "Exchange"]


def test_archived_documents_are_not_sorted_before_shuffle(hand_over_steps):
    assert hand_over_steps[-1] == "Exchange"


def test_is_clustered_by_day_is_false_when_days_span_all_partitions(spark):
    def make_scrape_df(day_expr):
        return spark.range(0, 800, 1, 8).selectExpr(
            f"timestamp_seconds(86400 * ({day_expr})) AS scrape_ts"
        )

    assert tables.is_clustered_by_day(make_scrape_df("id DIV 40"), OFFERS)
    assert not tables.is_clustered_by_day(make_scrape_df("id % 20"), OFFERS)


@pytest.mark.parametrize(("rows_per_task", "is_shuffled"), [(4, True), (5, False)])
def test_retained_offers_are_shuffled_only_when_task_exceeds_row_limit(
    spark, monkeypatch, rows_per_task, is_shuffled
):
    retained_offers = [
        offer(1, 2, "twice"),
        offer(1, 2, "twice"),
        offer(2, 2, None),
        offer(3, None, ""),
        offer(4, 9, "text"),
    ]
    offers_df = make_df(
        spark, OFFERS, [*retained_offers, offer(5, 1, "leaves")]
    ).repartition(1)
    shuffled_rows = []

    def spy_gathered_by_day(df, table):
        shuffled_rows.extend(tuples(df.select(*table.columns)))
        return tables.gathered_by_day(df, table)

    monkeypatch.setattr(archive, "gathered_by_day", spy_gathered_by_day)
    monkeypatch.setattr(tables, "_ROWS_PER_TASK", rows_per_task)
    journey_id_dfs = (
        spark.createDataFrame(ids, "journey_id long")
        for ids in ([(1,)], [(2,), (9,), (None,)])
    )
    assert (
        tuples(
            archive._get_retained_offers(offers_df, *journey_id_dfs).select(
                *OFFERS.columns
            )
        )
        == retained_offers
    )
    assert shuffled_rows == (retained_offers if is_shuffled else [])


def test_storage_summary_does_not_shuffle_documents(store, past):
    append(store, JOURNEYS, (1, 1, SEEN, PAST), (2, 1, SEEN, FUTURE))
    append(
        store,
        OFFERS,
        offer(1, 1, "é"),
        offer(2, 1, "é"),
        offer(3, 1, None),
        offer(4, 2, "abc"),
        offer(5, 2, ""),
    )
    archive.archive_past_journeys(store, past, CUTOFF)
    summary_df = archive.summarize_journey_storage(store, past)
    assert "string" not in get_shuffle_column_types(summary_df, "payload")
    metrics = tuples(
        summary_df,
        "journey_id",
        "offer_count",
        "payload_bytes",
        "held_payloads",
        "held_bytes",
    )
    assert metrics == [(1, 3, 4, 1, 2), (2, 2, 3, 2, 3)]


def test_document_checksums_are_shuffled_as_binary(spark, tmp_path):
    rows_by_table = {
        JOURNEYS.name: [(2, 1, SEEN, PAST)],
        OFFERS.name: [offer(1, 1, "text"), offer(2, 1, None)],
    }
    for table in HISTORY_TABLES:
        make_df(spark, table, rows_by_table.get(table.name, [])).write.parquet(
            f"{tmp_path}/{table.name}.parquet"
        )
    result_df = queries.table_io(spark, str(tmp_path))
    assert get_shuffle_column_types(result_df, "payload_md5") == ["binary"]
    assert tuples(result_df, "offer_id", "payload_md5") == [
        (None, None),
        (1, md5(b"text").hexdigest()),
        (2, None),
    ]


def test_import_shuffles_documents_once_and_populates_arrivals(spark, store, written):
    journeys = [
        (1, 1, SEEN, PAST),
        (2, 2, SEEN, PAST),
        (2, 2, SEEN, FUTURE),
        (None, 3, SEEN, PAST),
    ]
    offers = [
        offer(1, 1, "twice"),
        offer(1, 1, "twice"),
        offer(2, 2, None),
        offer(3, 9, ""),
        offer(4, None, "text"),
    ]
    inventory.import_table(store, JOURNEYS, make_df(spark, JOURNEYS, journeys))
    inventory.import_table(store, OFFERS, make_df(spark, OFFERS, offers))
    assert get_shuffle_column_types(written[-1], "payload") == ["string"]
    assert tuples(store.read(OFFERS)) == offers
    arrivals = tuples(store.read(OFFERS.in_full), "offer_id", "arrival")
    assert arrivals == [(1, PAST), (1, PAST), (2, None), (3, None), (4, None)]
