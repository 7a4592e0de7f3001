"""Price curves and summary statistics for their overlay charts.

A curve is one journey's prices ordered by ascending lead time. It has at most one point per run, so it
stays small regardless of how many journeys its route has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import top_n_per_key
from faretrail.functions.times import utc_date


def distinct_journeys(history: DataFrame) -> DataFrame:
    return history.select("route_id", "journey_id").distinct()


def build_price_series(history: DataFrame) -> DataFrame:
    """Return one row per journey with its sorted `points`, without averaging or gap filling."""
    points = F.sort_array(
        F.collect_list(F.struct("days_in_advance", "scrape_ts", "price"))
    )
    return history.groupBy("journey_id", "route_id").agg(points.alias("points"))


def explode_curve_points(series: DataFrame) -> DataFrame:
    """Explode each series into one row per point, numbered from 1."""
    with_point_count = series.selectExpr("*", "array_size(points) AS point_count")
    return with_point_count.selectExpr(
        "*", "posexplode(points) AS (place, point)"
    ).selectExpr(
        "journey_id", "place + 1 AS point_no", "route_id", "point_count", "point.*"
    )


def _count_aggs() -> list[Column]:
    return [
        F.count("*").alias("offer_count"),
        F.count_distinct("journey_id").alias("journey_count"),
    ]


def _date_range_aggs() -> list[Column]:
    return [
        utc_date(F.min("scrape_ts")).alias("first_date"),
        utc_date(F.max("scrape_ts")).alias("last_date"),
    ]


def _value_range_aggs() -> list[Column]:
    return [
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("days_in_advance").alias("min_days"),
        F.max("days_in_advance").alias("max_days"),
    ]


def _with_captions(stats: DataFrame, labels: DataFrame) -> DataFrame:
    caption_expr = "concat('from ', origin_name, ' to ', destination_name) AS caption"
    return labels.selectExpr("route_id", caption_expr).join(stats, "route_id")


def summarize_prices(history: DataFrame) -> DataFrame:
    """Compute offer and journey counts and the price and lead-time ranges per route."""
    stats = history.groupBy("route_id").agg(*_count_aggs(), *_value_range_aggs())
    return stats.withColumn(
        "price_range", F.format_string("%.2f - %.2f", "min_price", "max_price")
    )


def summarize_offer_coverage(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Build each route's chart legend: captions, counts and the UTC dates of the first and last offer."""
    legend = _with_captions(
        history.groupBy("route_id").agg(*_count_aggs(), *_date_range_aggs()), labels
    )
    return legend.selectExpr(
        "*", "concat('between ', first_date, ' and ', last_date) AS period_caption"
    )


def compute_report_stats(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the legend and summary statistics in a single pass over the history."""
    return _with_captions(
        history.groupBy("route_id").agg(
            *_count_aggs(), *_date_range_aggs(), *_value_range_aggs()
        ),
        labels,
    )


def compute_overlay_density(history: DataFrame, bin_width: int = 5) -> DataFrame:
    """Bin each route's offers by lead days and price, giving a grid that can be plotted for any number of curves."""
    cells = history.groupBy(
        "route_id",
        "days_in_advance",
        F.expr(f"floor(price / {bin_width}) * {bin_width} AS price_from"),
    ).agg(*_count_aggs())
    share_expr = (
        "offer_count / sum(offer_count) OVER (PARTITION BY route_id, days_in_advance)"
    )
    return cells.withColumn("share", F.expr(share_expr))


def sample_curves(
    history: DataFrame, curves_per_route: int = 20, seed: int = 0
) -> DataFrame:
    """Return the full curves of a uniform sample of each route's journeys. Deterministic for a given seed."""
    sample_hash = F.xxhash64(F.lit(seed), "route_id", "journey_id")
    sampled = top_n_per_key(
        distinct_journeys(history),
        ["route_id"],
        [sample_hash, "journey_id"],
        curves_per_route,
        "draw",
    )
    return history.join(sampled.select("journey_id"), "journey_id", "left_semi").select(
        "journey_id", "scrape_ts", "route_id", "days_in_advance", "price"
    )
