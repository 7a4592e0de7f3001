"""Price development reports for a period, read from a store and written to an output folder."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.operators import curves, history
from faretrail.operators.charts import render_overlay_charts
from faretrail.operators.routes import get_route_labels, select_routes
from faretrail.scratch import checkpoint, materialize
from faretrail.settings import Period
from faretrail.sources import filesystem
from faretrail.sources.schemas import HISTORY_TABLES, JOURNEYS, OFFERS, ROUTES, STATIONS
from faretrail.sources.store import Store
from faretrail.sources.versions import publish, read_latest_version

log = logging.getLogger(__name__)


def get_report_folder(
    output_dir: str, period: Period, route_id: int | None = None
) -> str:
    scope = "all_routes" if route_id is None else f"route{route_id}"
    return f"{output_dir}/{scope}_{period.label}"


def read_period_history(store: Store, period: Period) -> DataFrame:
    """Read the period's priced offers joined to their journeys, scanning only the relevant date partitions."""
    store.require(JOURNEYS, OFFERS)
    return history.build_offer_history(*_read_priced_offers_and_journeys(store, period))


def read_price_development(
    store: Store, period: Period, route_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the period's priced offers with lead time and station names, optionally filtered by route."""
    store.require(*HISTORY_TABLES)
    can_filter_offers = route_ids is None or store.offers_follow_routes()
    offers, journeys = _read_priced_offers_and_journeys(
        store, period, route_ids if can_filter_offers else None
    )
    journeys = history.label_journeys(
        journeys, store.read(ROUTES), store.read(STATIONS), route_ids
    )
    if not can_filter_offers:
        # With accurate size statistics, Spark can broadcast the filtered journeys instead of shuffling all offers.
        journeys = materialize(journeys, "journeys")
    return history.build_price_development(offers, journeys, period)


def _read_priced_offers_and_journeys(
    store: Store, period: Period, route_ids: Sequence[int] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the period's priced offers and the journeys in the arrival-date partitions they reference."""
    priced_offers = history.filter_priced_offers(
        store.read_days(OFFERS.in_full, period.utc_days), period
    )
    # Files in each date partition are sorted by route, so this filter skips the row groups of other routes.
    offers = select_routes(priced_offers, route_ids)
    return offers.select(*OFFERS.columns), store.read_referred(JOURNEYS, offers)


def write_price_series(store: Store, output_dir: str, period: Period) -> DataFrame:
    """Write one row per journey with its ordered points. Nothing is written for an empty period.

    The files are sorted by route so that file statistics can locate a route's curves. This avoids
    both a directory per route and a single large file for a busy route.
    """
    series = checkpoint(curves.build_price_series(read_period_history(store, period)))
    if series.isEmpty():
        return series
    return publish(
        series.orderBy("route_id", "journey_id"),
        f"{get_report_folder(output_dir, period)}/curves",
    )


def read_route_curves(
    spark: SparkSession, output_dir: str, period: Period, route_id: int
) -> DataFrame:
    """Read one route's curve points from a published all-routes report."""
    series = read_latest_version(
        spark, f"{get_report_folder(output_dir, period)}/curves"
    )
    return curves.explode_curve_points(select_routes(series, [route_id]))


def compute_series_stats(store: Store, series: DataFrame) -> DataFrame:
    """Compute the legend and summary for each route that has curves and whose stations both exist."""
    return curves.compute_report_stats(
        curves.explode_curve_points(series),
        get_route_labels(store.read(ROUTES), store.read(STATIONS)),
    )


def write_price_report(store: Store, output_dir: str, period: Period) -> DataFrame:
    """Write all curves and each route's summary, and return the summary."""
    store.require(*HISTORY_TABLES)
    series = write_price_series(store, output_dir, period)
    summary = compute_series_stats(store, series)
    if series.isEmpty():
        log.info("No priced offers from %s to %s", period.first_day, period.last_day)
        return summary
    return publish(summary, f"{get_report_folder(output_dir, period)}/summary")


def write_route_curves(
    store: Store, output_dir: str, period: Period, route_id: int
) -> DataFrame:
    """Write one route's curve points, ready for plotting."""
    price_development = read_price_development(store, period, [route_id])
    points = price_development.selectExpr(
        "journey_id",
        "row_number() OVER (PARTITION BY journey_id ORDER BY days_in_advance, scrape_ts) AS point_no",
        "days_in_advance",
        "scrape_ts",
        "price",
        "origin_name",
        "destination_name",
    )
    return publish(points, get_report_folder(output_dir, period, route_id))


def render_route_charts(
    store: Store, period: Period, route_ids: Sequence[int] | None = None
) -> DataFrame:
    """Render each route's curves as an SVG overlay chart, optionally filtered by route."""
    series = checkpoint(
        curves.build_price_series(read_price_development(store, period, route_ids))
    )
    return render_overlay_charts(
        series, checkpoint(compute_series_stats(store, series))
    )


def write_route_chart(
    store: Store, output_dir: str, period: Period, route_id: int
) -> str | None:
    """Write one route's overlay chart as an SVG file and return its path, or None if the route has no curves."""
    chart = render_route_charts(store, period, [route_id]).first()
    if chart is None:
        return None
    path = f"{get_report_folder(output_dir, period, route_id)}/overlay-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}.svg"
    filesystem.create_file(store.spark, path, chart.svg.encode())
    return path


def export_history(store: Store, output_dir: str, period: Period) -> DataFrame:
    """Write the period's history so that its files, read in path order, are sorted by journey and time."""
    sorted_history = history.sort_history(read_period_history(store, period))
    # Spark's five-digit part-file numbers no longer sort lexicographically beyond 100,000 files.
    partitioned = sorted_history.withColumn(
        "part", F.format_string("%010d", F.spark_partition_id())
    )
    folder = f"{get_report_folder(output_dir, period)}/history"
    return publish(
        partitioned.sortWithinPartitions("part", "row_no"), folder, ["part"]
    ).drop("part")
