"""Test sketch-based estimates against exact results."""

import numpy as np
import pytest

from faretrail.analytics import queries, sketches
from faretrail.crosscheck import load_sql
from tests.building import records, tuples
from tests.comparing import run_sql

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_folder", "odd_folder"]
)


@parametrize_datasets
def test_approx_journey_counts_are_within_tolerance(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(
        tuple(row.values())
        for row in run_sql(data_dir, load_sql("exact_journey_counts")).to_pylist()
    )
    estimated = tuples(queries.approx_journey_counts(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03, abs=1
    )


def test_sketches_stay_small_and_count_distinct_journeys_for_large_route(spark):
    offers_df = spark.range(600_000).selectExpr(
        "id % 200000 AS journey_id",
        "1L AS route_id",
        "timestamp_seconds(id DIV 100000 * 86400) AS scrape_ts",
        "1D AS price",
    )
    daily_sketches_df = sketches.daily_journey_sketches(offers_df)
    assert daily_sketches_df.selectExpr("max(length(journeys))").first()[0] < 20_000
    for row in records(sketches.journey_counts(daily_sketches_df)):
        assert (row["offer_count"], row["journey_estimate"]) == (
            600_000,
            pytest.approx(200_000, rel=0.03),
        )


@parametrize_datasets
def test_price_band_rank_error_is_within_one_percent(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    fares_pdf = (
        run_sql(data_dir, load_sql("observed_fares"))
        .select(["days_in_advance", "price"])
        .to_pandas()
    )
    prices_by_lead_time = {
        days: group.to_numpy()
        for days, group in fares_pdf.groupby("days_in_advance").price
        if 0 <= days <= 70
    }
    bands = records(queries.approx_price_bands(spark, data_dir))
    assert sorted(row["days_in_advance"] for row in bands) == sorted(
        prices_by_lead_time
    )
    for row in bands:
        group = prices_by_lead_time[row["days_in_advance"]]
        assert row["offer_count"] == len(group)
        for name, quantile in sketches.PRICE_BANDS.items():
            assert row[name] in group
            assert np.sum(group < row[name]) <= (quantile + 0.01) * len(group) + 1
            assert np.sum(group <= row[name]) >= (quantile - 0.01) * len(group) - 1
