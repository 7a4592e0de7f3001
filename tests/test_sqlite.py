"""Tests for importing a single-machine collector's SQLite database into a store."""

import sqlite3
from contextlib import closing

import pytest

from faretrail import cli
from faretrail.sources import sqlite
from faretrail.sources.schemas import JOURNEYS, OFFERS, ROUTES, STATIONS
from tests.building import tuples, utc

# All values, including the token, are synthetic test data.
HISTORY_SQL = """
    CREATE TABLE stations (id TEXT, name TEXT);
    CREATE TABLE routes (id INTEGER PRIMARY KEY, origin INTEGER, destination INTEGER);
    CREATE TABLE journeys (id INTEGER PRIMARY KEY, route, departure, arrival, token);
    CREATE TABLE offers (id INTEGER PRIMARY KEY, date, journey, price, currency, raw_response);
    INSERT INTO stations VALUES ('007', 'Süd'), ('8', 'Nord'), ('08', 'Ost');
    INSERT INTO routes VALUES (1, '007', '8'), (2, '8', '404');
    INSERT INTO journeys VALUES (5, 2, 0, 60, NULL), (9, 1, 60, 120, 'token');
"""


@pytest.fixture
def file(tmp_path):
    with closing(sqlite3.connect(tmp_path / "fares #1.db")) as conn:
        conn.executescript(HISTORY_SQL)
    return str(tmp_path / "fares #1.db")


def test_import_is_idempotent_and_preserves_ids(spark, store, file):
    for _ in range(2):
        assert (
            cli.main(["import-sqlite", "--store", store.root, "--file", file], spark)
            == 0
        )
    assert tuples(store.read(STATIONS)) == [
        ("007", "Süd"),
        ("08", "Ost"),
        ("8", "Nord"),
    ]
    assert tuples(store.read(ROUTES)) == [(1, "007", "8"), (2, "8", "404")]
    assert tuples(store.read(JOURNEYS)) == [
        (5, 2, utc("1970-01-01 00:00"), utc("1970-01-01 00:01"), None),
        (9, 1, utc("1970-01-01 00:01"), utc("1970-01-01 00:02"), "token"),
    ]
    assert store.read(OFFERS).isEmpty()


def test_row_id_ranges_cover_each_offer_exactly_once(spark, file):
    offer_ids = [3, 4, 12, 13, 22, 53]
    with closing(sqlite3.connect(file)) as conn, conn:
        conn.executemany(
            "INSERT INTO offers VALUES (?, ?, 5, 20, NULL, '{}')",
            [(n, n) for n in offer_ids],
        )
    offers = sqlite.read_history(spark, file, rows_per_task=10)["offers"]
    expected = [
        (n, 5, 2, utc(f"1970-01-01 00:00:{n:02}"), 20.0, None, "{}") for n in offer_ids
    ]
    assert tuples(offers, *OFFERS.columns) == expected


def test_import_fails_on_missing_file_without_creating_it(spark, store, tmp_path):
    assert (
        cli.main(
            [
                "import-sqlite",
                "--store",
                store.root,
                "--file",
                str(tmp_path / "none.db"),
            ],
            spark,
        )
        == 1
    )
    assert not list(tmp_path.iterdir())
