"""Tests for the output of the report jobs."""

import re
from collections import Counter
from datetime import date
from pathlib import Path
from statistics import mean
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from faretrail.operators import charts, curves, history
from faretrail.plans import report
from faretrail.settings import REPORT_PERIOD, Period
from faretrail.sources.schemas import JOURNEYS, OFFERS
from faretrail.sources.store import Store, StoreError
from faretrail.sources.tables import read_tables
from faretrail.sources.versions import read_latest_version
from tests import odd_tables
from tests.building import configured, make_df, records, tuples


@pytest.fixture
def odd_store(spark, odd_folder):
    return Store(spark, odd_folder)


def test_report_raises_when_store_is_missing(store, tmp_path):
    with pytest.raises(StoreError, match="No store at"):
        report.write_price_report(store, str(tmp_path), REPORT_PERIOD)


def test_single_route_curves_match_full_report(spark, odd_store, tmp_path):
    summary = report.write_price_report(odd_store, str(tmp_path), REPORT_PERIOD)
    report.write_route_curves(odd_store, str(tmp_path), REPORT_PERIOD, route_id=2)

    written_summary = read_latest_version(
        spark, f"{tmp_path}/all_routes_2026-06-04_2026-07-05/summary"
    )
    assert tuples(written_summary) == tuples(summary)
    point_columns = ["journey_id", "point_no", "days_in_advance", "scrape_ts", "price"]
    route_points = tuples(
        read_latest_version(spark, f"{tmp_path}/route2_2026-06-04_2026-07-05"),
        *point_columns,
    )
    assert route_points and route_points == tuples(
        report.read_route_curves(spark, str(tmp_path), REPORT_PERIOD, 2), *point_columns
    )


def test_empty_period_succeeds_and_writes_nothing(odd_store, tmp_path):
    summary = report.write_price_report(
        odd_store, str(tmp_path), Period(date(2020, 1, 1), date(2020, 1, 31))
    )
    assert summary.isEmpty()
    assert not list(tmp_path.iterdir())


def test_price_development_can_be_filtered_by_route(odd_store):
    unfiltered_df = report.read_price_development(odd_store, REPORT_PERIOD)
    filtered_df = report.read_price_development(
        odd_store, REPORT_PERIOD, [2, 3, 99, 12345]
    )
    assert tuples(filtered_df) == tuples(unfiltered_df.where("route_id IN (2, 3)"))


def test_export_is_globally_sorted_when_read_in_path_order(spark, odd_store, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exported_df = report.export_history(odd_store, str(tmp_path), REPORT_PERIOD)
    files = sorted(tmp_path.rglob("part-*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len({file.parent for file in files}) == len(files) > 1
    assert all(re.fullmatch(r"part=\d{10}", file.parent.name) for file in files)
    assert [row["row_no"] for row in rows] == list(range(1, exported_df.count() + 1))
    assert rows == sorted(rows, key=lambda row: (row["journey_id"], row["scrape_ts"]))


def test_rasterization_leaves_no_gaps_and_counts_overlaps(spark):
    columns = {
        "journey_id": "bigint",
        "days_in_advance": "int",
        "price": "double",
        "scrape_ts": "timestamp",
    }
    endpoints = [
        (1, 0, 30.0),
        (1, 70, 10.0),
        (2, 0, 10.0),
        (2, 35, 10.0),
        (2, 70, 10.0),
        (3, 35, 10.0),
    ]
    series = curves.build_price_series(
        make_df(spark, columns, endpoints).selectExpr("*", "1L AS route_id")
    )
    cells = {
        (x, y): count
        for _, x, y, count in tuples(
            charts.rasterize_curves(series, charts.compute_chart_axes(series))
        )
    }

    width = charts.GRID_WIDTH
    height = charts.GRID_HEIGHT
    diagonal_cells = [(x, round(height * x / width)) for x in range(width + 1)]
    horizontal_cells = [(x, height) for x in range(width + 1)]
    assert cells == Counter([*diagonal_cells, *horizontal_cells, (width // 2, height)])


def test_outliers_are_clamped_without_stretching_the_axes(spark):
    columns = {
        "journey_id": "bigint",
        "days_in_advance": "int",
        "price": "double",
        "scrape_ts": "timestamp",
    }
    inliers = [(days, days, 90.0 - days) for days in range(71)]
    outliers = [(100, -20_640, 55.0), (101, 35, 550.0), (102, 35, 0.0)]
    series = curves.build_price_series(
        make_df(spark, columns, inliers + outliers).selectExpr("*", "1L AS route_id")
    )
    axes = charts.compute_chart_axes(series)
    assert tuples(axes) == [(1, 0, 70, 20.0, 90.0, 3)]

    width = charts.GRID_WIDTH
    height = charts.GRID_HEIGHT
    inlier_cells = {
        (days * width // 70, round(days * height / 70)) for days in range(71)
    }
    outlier_cells = {(0, height // 2), (width // 2, 0), (width // 2, height)}
    assert (
        set(tuples(charts.rasterize_curves(series, axes), "x", "y"))
        == inlier_cells | outlier_cells
    )
    labels = spark.sql(
        "SELECT 1L AS route_id, 'A' AS origin_name, 'B' AS destination_name"
    )
    chart = charts.render_overlay_charts(
        series, curves.compute_report_stats(curves.explode_curve_points(series), labels)
    )
    assert "drawn at the edge: 3." in chart.first().svg


def test_every_reported_route_has_a_well_formed_chart_with_summary_stats(
    spark, odd_rows, tmp_path
):
    renamed_stations = [
        station | {"station_name": f"<{station['station_name']}> & 100%"}
        for station in odd_rows["stations"]
    ]
    store = Store(
        spark, odd_tables.write(odd_rows | {"stations": renamed_stations}, tmp_path)
    )
    output_path = str(tmp_path / "report")
    svg_by_route = dict(tuples(report.render_route_charts(store, REPORT_PERIOD)))
    summary = records(report.write_price_report(store, output_path, REPORT_PERIOD))
    assert sorted(svg_by_route) == sorted(row["route_id"] for row in summary)
    for row in summary:
        text = "".join(ElementTree.fromstring(svg_by_route[row["route_id"]]).itertext())
        assert row["caption"] in text and f"{row['max_price']:.2f}" in text
        assert (
            "{offer_count} offers for {journey_count} journeys, seen between {first_date}".format(
                **row
            )
            in text
        )

    assert (
        Path(report.write_route_chart(store, output_path, REPORT_PERIOD, 2)).read_text(
            encoding="utf-8"
        )
        == svg_by_route[2]
    )
    assert report.write_route_chart(store, output_path, REPORT_PERIOD, 12345) is None


def test_sampling_is_deterministic_and_keeps_complete_curves(spark, odd_folder):
    priced_df = history.build_priced_history(
        *read_tables(spark, odd_folder, OFFERS, JOURNEYS), REPORT_PERIOD
    )
    sample_df = curves.sample_curves(priced_df)
    assert tuples(sample_df) == tuples(
        curves.sample_curves(priced_df.repartition(5, "price"))
    )

    total_counts, sampled_counts = (
        dict(tuples(curves.distinct_journeys(df).groupBy("route_id").count()))
        for df in (priced_df, sample_df)
    )
    assert min(total_counts.values()) < 20 < max(total_counts.values())
    assert sampled_counts == {
        route_id: min(20, count) for route_id, count in total_counts.items()
    }
    assert tuples(sample_df) == tuples(
        priced_df.join(sample_df, "journey_id", "left_semi"), *sample_df.columns
    )


def test_sampling_is_uniform_within_routes(spark):
    priced_df = spark.range(10_000).selectExpr(
        "id AS journey_id",
        "0 AS scrape_ts",
        "id DIV 100 AS route_id",
        "1 AS days_in_advance",
        "1D AS price",
    )
    positions = [
        journey_id % 100
        for (journey_id,) in tuples(curves.sample_curves(priced_df), "journey_id")
    ]
    decile_counts = Counter(position // 10 for position in positions)
    assert mean(positions) == pytest.approx(49.5, abs=2)
    assert all(150 < count < 250 for count in decile_counts.values())
