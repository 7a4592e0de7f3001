"""Test query plans and incremental refresh for the history copy bucketed by journey."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from faretrail import catalog
from faretrail.operators.history import build_offer_history
from faretrail.plans.archive import archive_past_journeys
from faretrail.sources.buckets import BucketedHistory, read_history
from faretrail.sources.schemas import JOURNEYS, OFFERS
from faretrail.sources.store import Store, StoreError
from tests.building import make_df, corrupt_parquet_files, tuples, utc

START = utc("2026-06-01 03:00")
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def insert_scrape_run(store, day):
    """Append ten new journeys and one offer for every journey inserted so far."""
    departure = START + timedelta(days=20 + day)
    scrape_ts = START + timedelta(days=day)
    journeys = [
        (
            journey_id,
            journey_id % 3,
            departure,
            departure + timedelta(minutes=journey_id),
        )
        for journey_id in range(10 * day + 10)
    ]
    offers = [
        (
            100 * day + journey_id,
            journey_id,
            route_id,
            scrape_ts,
            10.0 + day,
            "EUR",
            "{}",
        )
        for journey_id, route_id, *_ in journeys
    ]
    store.append(JOURNEYS, make_df(store.spark, JOURNEYS, journeys[-10:]))
    store.append(OFFERS, make_df(store.spark, OFFERS, offers))


def stored(store):
    return [tuples(store.read(OFFERS).drop("payload")), tuples(store.read(JOURNEYS))]


def shuffles(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_refresh_is_incremental_and_does_not_commit_when_interrupted(
    spark, store, stop_once
):
    bucketed_history = BucketedHistory(store)
    insert_scrape_run(store, 0)
    with pytest.raises(StoreError, match="no bucketed copy"):
        bucketed_history.read(OFFERS)
    bucketed_history.refresh()
    insert_scrape_run(store, 1)
    expected = stored(store)
    stop_once(
        bucketed_history.refresh,
        DataFrameWriter,
        "insertInto",
        lambda _, table_name: "offers" in table_name,
    )
    assert (
        not bucketed_history.is_current()
        and bucketed_history.read(OFFERS).count() == 10
    )
    assert list(map(tuples, read_history(store))) == expected

    corrupt_parquet_files(*store.layout().locate(OFFERS, ["2026-06-01"]).day_folders)
    bucketed_history.refresh()
    # Simulate a new session, which starts with an empty catalog.
    for table in spark.catalog.listTables(pattern="faretrail_*"):
        spark.sql(f"DROP TABLE {table.name}")
    assert list(map(tuples, read_history(store))) == expected


def test_archiving_forces_full_rebuild(spark, store):
    bucketed_history = BucketedHistory(store)
    insert_scrape_run(store, 0)
    bucketed_history.refresh(buckets=2)
    archive_past_journeys(
        store, Store.scratch(spark), START + timedelta(days=20, minutes=4)
    )
    assert not bucketed_history.is_current()
    bucketed_history.refresh()
    assert bucketed_history.is_current() and list(
        map(tuples, read_history(store))
    ) == stored(store)
    assert bucketed_history.read(OFFERS).count() == 6
