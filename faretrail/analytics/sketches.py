"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.times import utc_date
from faretrail.operators.history import (
    build_fare_history,
    filter_priced_offers,
    filter_within_horizon,
)

# 2^14 HyperLogLog buckets give a standard error below 1%.
SKETCH_BITS = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PRICE_BANDS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def daily_journey_sketches(offers: DataFrame) -> DataFrame:
    """Count priced offers and build a HyperLogLog sketch of their journey IDs per route and UTC day."""
    return (
        filter_priced_offers(offers)
        .groupBy("route_id", utc_date("scrape_ts").alias("day"))
        .agg(
            F.count("*").alias("offer_count"),
            F.hll_sketch_agg("journey_id", SKETCH_BITS).alias("journeys"),
        )
    )


def journey_counts(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into offer counts and distinct journey estimates per route, monthly and overall."""
    return (
        daily_sketches.selectExpr(
            "*", "explode(array(date_format(day, 'yyyy-MM'), 'ALL')) AS period"
        )
        .groupBy("route_id", "period")
        .agg(
            F.sum("offer_count").alias("offer_count"),
            F.hll_sketch_estimate(F.hll_union_agg("journeys")).alias(
                "journey_estimate"
            ),
        )
    )


def price_bands(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Compute approximate network-wide fare quantiles by days before departure."""
    quantiles = F.percentile_approx(
        "price", list(PRICE_BANDS.values()), QUANTILE_ACCURACY
    )
    band_cols = (quantiles[index].alias(name) for index, name in enumerate(PRICE_BANDS))
    fares = filter_within_horizon(build_fare_history(offers, journeys))
    return fares.groupBy("days_in_advance").agg(
        F.count("*").alias("offer_count"), *band_cols
    )
