"""Tests for the store, versioned tables, landing files and shared scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from faretrail import scratch
from faretrail.sources import inventory, landing
from faretrail.sources.schemas import (
    HISTORY_TABLES,
    JOURNEYS,
    OFFERS,
    PAGE_LINES,
    STATIONS,
)
from faretrail.sources.store import ID_BLOCK_SIZE, Store, StoreError
from faretrail.sources.tables import read_table
from faretrail.sources.versions import publish, read_latest_version
from tests.building import configured, make_df, records, tuples, utc
from tests.comparing import assert_tables_equal

THREE_DAY_OFFERS = [
    (70, 1, 1, utc("2026-06-03 23:59:59")),
    (20, 1, 1, utc("2026-06-04 00:00:00")),
    (30, 9, 1, utc("2026-06-05 12:00:00")),
]


def test_store_requires_a_path(spark):
    with pytest.raises(StoreError, match="required"):
        Store(spark, "")


def test_missing_tables_read_as_empty_with_expected_schema(store):
    for table in HISTORY_TABLES:
        assert store.read(table).dtypes == list(table.columns.items())
        assert store.read(table).isEmpty()
    with pytest.raises(StoreError, match="lacks stations"):
        store.require(STATIONS)

    store.create_missing(*HISTORY_TABLES)
    store.require(*HISTORY_TABLES)
    assert all(store.read(table).isEmpty() for table in HISTORY_TABLES)


def test_import_is_lossless_and_idempotent(spark, store, odd_folder):
    inventory.import_tables(store, odd_folder)
    inventory.import_tables(store, odd_folder)
    for table in HISTORY_TABLES:
        assert_tables_equal(
            read_table(spark, store.root, table), read_table(spark, odd_folder, table)
        )


def test_read_days_scans_only_requested_partitions(spark, store):
    store.append(OFFERS, make_df(spark, OFFERS, THREE_DAY_OFFERS))
    # Add a corrupt file so that any scan of this partition fails.
    (
        Path(store.root) / "offers.parquet/scrape_date=2026-06-03/broken.parquet"
    ).write_text("not parquet")
    assert tuples(store.read_days(OFFERS, [date(2026, 6, 4)]), "offer_id") == [(20,)]
    assert tuples(
        store.read_days(OFFERS, [date(2026, 6, day) for day in (4, 5, 6)]), "offer_id"
    ) == [(20,), (30,)]
    assert (
        store.read_days(OFFERS, []).isEmpty()
        and store.read_days(OFFERS, [date(2020, 1, 1)]).isEmpty()
    )


def test_ids_are_reserved_above_stored_ids_orphan_references_and_earlier_blocks(
    spark, store, odd_folder
):
    store.append(OFFERS, make_df(spark, OFFERS, THREE_DAY_OFFERS))
    store.append(JOURNEYS, make_df(spark, JOURNEYS, [(1,)]))
    assert (store.reserve_ids(OFFERS), store.reserve_ids(JOURNEYS, OFFERS)) == (70, 9)
    assert Store(spark, store.root).reserve_ids(OFFERS) == 70 + ID_BLOCK_SIZE
    with pytest.raises(StoreError, match="ids of its own"):
        inventory.import_tables(store, odd_folder)


def test_overlay_store_extends_base_without_modifying_it(spark, store):
    store.replace(STATIONS, make_df(spark, STATIONS, [("1", "Old")]))
    store.append(OFFERS, make_df(spark, OFFERS, THREE_DAY_OFFERS[:2]))
    files_before = sorted(Path(store.root).rglob("*"))

    overlay_store = Store.scratch(spark, base=store.root)
    overlay_store.replace(STATIONS, make_df(spark, STATIONS, [("1", "New")]))
    overlay_store.append_missing(OFFERS, make_df(spark, OFFERS, THREE_DAY_OFFERS))
    assert tuples(overlay_store.read(STATIONS)) == [("1", "New")]
    assert tuples(overlay_store.read(OFFERS), "offer_id") == [(20,), (30,), (70,)]
    assert sorted(Path(store.root).rglob("*")) == files_before


def test_failed_replace_leaves_existing_table_intact(spark, store):
    store.replace(STATIONS, make_df(spark, STATIONS, [("1", "Alpha")]))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "string(id) AS station_id",
        "IF(id = 7, raise_error('stopped'), 'Name') AS station_name",
    )
    with pytest.raises(PySparkException):
        store.replace(STATIONS, failing_df)
    assert tuples(store.read(STATIONS)) == [("1", "Alpha")]

    store.replace(STATIONS, make_df(spark, STATIONS, [("2", "Beta")]))
    assert tuples(store.read(STATIONS)) == [("2", "Beta")]


def test_publish_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileNotFoundError):
        read_latest_version(spark, str(tmp_path))
    first_version = publish(spark.range(1), str(tmp_path))
    publish(spark.range(2), str(tmp_path))
    assert (
        first_version.count(),
        read_latest_version(spark, str(tmp_path)).count(),
    ) == (1, 2)
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_line_ids_follow_file_order_when_files_are_split(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} line {number}" for number in range(size)]
        for name, size in [("a", 40), ("b", 900)]
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        actual = records(
            landing.read_lines(spark, str(tmp_path)).orderBy("line_id").drop("line_id")
        )
    assert actual == [
        {"file_name": text[0], "line_text": text}
        for text in lines_by_file["a"] + lines_by_file["b"]
    ]


@pytest.mark.parametrize(
    ("journeys", "documents"),
    [
        ('[{"a":1,"a":2},{}]', ['{"a":1,"a":2}', "{}"]),
        ('[null,"{}",7,[{}],{"a":null}]', [None, '"{}"', "7", "[{}]", '{"a":null}']),
        ("[]", []),
        *((not_an_array, None) for not_an_array in ['""', '"[]"', "{}", "null"]),
    ],
)
def test_documents_keep_their_json_type_and_do_not_fail_line_parsing(
    spark, journeys, documents
):
    header = '"scrape_ts":"2026-06-04T03:00:00Z","route_id":1,"travel_date":"2026-06-05","page_no":0'
    lines = make_df(
        spark, PAGE_LINES, [(1, "a.jsonl", f'{{"journeys":{journeys},{header}}}')]
    )
    (parsed,) = records(landing.parse_page_lines(lines))
    expected_count = None if documents is None else len(documents)
    assert (parsed["status"], parsed["journeys"], parsed["journey_count"]) == (
        "ok",
        documents,
        expected_count,
    )


def test_scratch_path_uses_session_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_uncommitted_files_from_a_killed_write_are_ignored(spark, store):
    df = make_df(spark, JOURNEYS, [(1,)])
    # Simulate a job that was killed after a task commit but before the job commit.
    df.write.parquet(
        f"{store.root}/journeys.parquet/_temporary/0/task_20260604050000_0001_m_000000"
    )
    assert store.read(JOURNEYS).isEmpty()
    store.append(JOURNEYS, df)
    assert store.read(JOURNEYS).count() == 1


def test_tidy_step_and_loop_state_delete_intermediate_tables(spark):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    input_df = scratch.materialize(spark.range(3), "given")
    intermediate_paths = []

    @scratch.tidy_step
    def double_twice(df):
        state = scratch.LoopState("doubling")
        for _ in range(2):
            df = state.replace(df.selectExpr("id * 2 AS id"))
            assert not any(map(Path.exists, intermediate_paths))
            intermediate_paths.extend(get_input_paths(df))
        return df

    assert tuples(double_twice(input_df)) == [(0,), (4,), (8,)]
    assert not any(map(Path.exists, intermediate_paths)) and all(
        map(Path.exists, get_input_paths(input_df))
    )
