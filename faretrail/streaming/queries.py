"""Streaming queries that replay a folder of tables in several deliveries, restarting the job after each one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from faretrail.operators.history import build_offer_history
from faretrail.plans.archive import archive_past_journeys
from faretrail.plans.ingest import ingest_pages
from faretrail.plans.merge import merge_export
from faretrail.scratch import new_scratch_path
from faretrail.settings import ARCHIVE_CUTOFF, NEXT_ARCHIVE_CUTOFF
from faretrail.sources.schemas import (
    JOURNEY_EXPORTS,
    JOURNEY_KEY,
    JOURNEY_PAGES,
    JOURNEYS,
    OFFER_EXPORTS,
    OFFERS,
    PAGE_LINES,
    QUARANTINED_LINES,
    Table,
)
from faretrail.sources.store import Store
from faretrail.sources.tables import read_table, read_tables
from faretrail.streaming.alerts import FailureAlerts, PriceDropAlerts, RejectAlerts
from faretrail.streaming.deliveries import DeliveredOffers
from faretrail.streaming.fares import (
    CollectionSpells,
    LatestFares,
    LeadTimeSummary,
    RollingRoutePrices,
)
from faretrail.streaming.files import StreamJob
from faretrail.streaming.ingest import ingest_landed_lines, ingest_landed_runs
from faretrail.streaming.replay import (
    NUM_DELIVERIES,
    DeliverySplitter,
    in_any_order,
    in_run_order,
    write_landing_files,
    replay,
)


def _replay_job(
    spark: SparkSession,
    folder: str,
    job_type: type[StreamJob],
    *sources: tuple[Table, DeliverySplitter]
) -> DataFrame:
    """Replay the source tables through a streaming job and return its output table."""
    unused_columns = () if job_type.reads_documents else ("payload", "journeys")
    deliveries = {
        new_scratch_path(spark, table.name): splitter(
            read_table(spark, folder, table).drop(*unused_columns)
        )
        for table, splitter in sources
    }
    output_path = new_scratch_path(spark, "stream")
    replay(deliveries, lambda: job_type(spark, output_path).update(*deliveries))
    return job_type(spark, output_path).read()


def stream_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw lines, with each search's pages spread across deliveries, and return the offer history."""
    store = Store.scratch(spark)
    lines = read_table(spark, folder, PAGE_LINES)
    landing_path = new_scratch_path(spark, "landing")
    progress_path = new_scratch_path(spark, "progress")
    for delivery in range(NUM_DELIVERIES):
        write_landing_files(
            lines.where(F.pmod("line_id", F.lit(NUM_DELIVERIES)) == delivery),
            landing_path,
        )
        ingest_landed_lines(store, landing_path, progress_path)
    quarantined_count = (
        store.read(QUARANTINED_LINES)
        .select(F.count("*"))
        .scalar()
        .alias("quarantined_lines")
    )
    history = build_offer_history(store.read(OFFERS), store.read(JOURNEYS))
    return history.select(
        *JOURNEY_KEY, "scrape_ts", "price", "currency", quarantined_count
    )


def stream_store_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offers streamed from the store in four incremental runs, interleaved with ingest, merge and archive."""
    store = Store.scratch(spark, folder)
    archive = Store.scratch(spark)
    output_path = new_scratch_path(spark, "stream")

    def consume_new_offers() -> None:
        DeliveredOffers(spark, output_path).update(store)

    consume_new_offers()
    ingest_pages(store, read_table(spark, folder, JOURNEY_PAGES))
    archive_past_journeys(store, archive, ARCHIVE_CUTOFF)
    consume_new_offers()
    merge_export(store, *read_tables(spark, folder, JOURNEY_EXPORTS, OFFER_EXPORTS))
    consume_new_offers()
    archive_past_journeys(store, archive, NEXT_ARCHIVE_CUTOFF)
    consume_new_offers()
    return DeliveredOffers(spark, output_path).read()


def stream_latest_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest fare for each journey."""
    return _replay_job(spark, folder, LatestFares, (OFFERS, in_any_order))


def stream_rolling_route_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return price statistics per route over seven-day sliding windows."""
    return _replay_job(spark, folder, RollingRoutePrices, (OFFERS, in_run_order))


def stream_collection_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions of uninterrupted data collection for each route."""
    return _replay_job(spark, folder, CollectionSpells, (OFFERS, in_run_order))


def stream_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return price statistics per route and lead day, with many offers arriving before their journeys."""
    return _replay_job(
        spark, folder, LeadTimeSummary, (OFFERS, in_any_order), (JOURNEYS, in_any_order)
    )


def stream_price_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fares that dropped at least 10% below their journey's previous minimum."""
    return _replay_job(spark, folder, PriceDropAlerts, (OFFERS, in_run_order))


def stream_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alert outbox for failed requests."""
    return _replay_job(spark, folder, FailureAlerts, (JOURNEY_PAGES, in_any_order))


def stream_reject_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alert outbox for aborted searches and rejected results, with searches split across deliveries."""
    return _replay_job(spark, folder, RejectAlerts, (JOURNEY_PAGES, in_any_order))
