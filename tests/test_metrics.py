"""Tests for observed metrics collected during writes."""

import logging
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import functions as F

from faretrail.metrics import ObservedMetrics
from faretrail.plans.ingest import ingest_pages
from faretrail.plans.network import build_network
from faretrail.sources import schemas
from tests.building import document, make_df, page

DAY = "2026-06-20"


@contextmanager
def no_job(spark):
    job_group_id = uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id) == []


def forbid_count_calls(spark, monkeypatch):
    def failing_count(_):
        raise AssertionError("A count would be a job of its own")

    monkeypatch.setattr(type(spark.range(0)), "count", failing_count)


def test_ingest_counts_trigger_no_extra_spark_jobs(spark, store, monkeypatch):
    journey_docs = [
        document("t", DAY, departure, "12:00", 5.0)
        for departure in ("08:00", "08:00", "09:00", None)
    ]
    pages_df = make_df(spark, schemas.JOURNEY_PAGES, [page(DAY, 0, journey_docs)] * 2)
    forbid_count_calls(spark, monkeypatch)
    results = [
        ingest_pages(store, batch_df)
        for batch_df in (pages_df, pages_df, pages_df.limit(0))
    ]
    with no_job(spark):
        assert [list(result.counts.values()) for result in results] == [
            [3, 2, 2, 1],
            [3, 0, 0, 1],
            [0, 0, 0, 0],
        ]


def test_network_counts_trigger_no_extra_spark_jobs(spark, store, monkeypatch, caplog):
    lookups = [
        (index, name, None, [(str(index), name, "stop")])
        for index, name in enumerate("ABC")
    ]
    forbid_count_calls(spark, monkeypatch)
    with caplog.at_level(logging.INFO, "faretrail"):
        result = build_network(
            store,
            make_df(spark, schemas.STATION_REQUESTS, enumerate("ABCD")),
            make_df(spark, schemas.LOCATION_LOOKUPS, lookups),
            make_df(spark, schemas.ROUTE_RULES, [(1, "A", None, [])]),
        )
    assert "1 names had no hit" in caplog.text and "Inserted 2 routes" in caplog.text
    with no_job(spark):
        assert dict(result.load_counts().collect()) == {"stations": 3, "routes": 2}


def test_metrics_are_empty_when_optimizer_prunes_empty_relation(spark):
    metrics = ObservedMetrics(rows=F.count("*"), ids=F.collect_set("id"))
    spark.range(5).join(metrics.watch(spark.range(0)), "id").limit(0).collect()
    assert (metrics["rows"], metrics["ids"]) == (0, [])
