"""Fare aggregations by departure slot, network level and route direction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.times import local_date, local_hour, local_weekday
from faretrail.operators.history import (
    journey_window,
    build_fare_history,
    with_travel_date,
    filter_within_horizon,
)
from faretrail.operators.routes import find_reverse_routes


def departure_slot_fares(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Average fares by local departure weekday and hour, also as a ratio to the route and lead-week mean."""
    journeys_with_slot = journeys.withColumns(
        {
            "weekday": local_weekday("departure"),
            "departure_hour": local_hour("departure"),
        }
    )
    slot_totals = (
        filter_within_horizon(build_fare_history(offers, journeys_with_slot))
        .groupBy("route_id", "lead_week", "weekday", "departure_hour")
        .agg(F.count("*").alias("offers"), F.sum("price").alias("total"))
    )
    over_clause = "OVER (PARTITION BY route_id, lead_week)"
    return (
        slot_totals.withColumn(
            "usual_price",
            F.expr(f"sum(total) {over_clause} / sum(offers) {over_clause}"),
        )
        .groupBy("weekday", "departure_hour")
        .agg(
            F.sum("offers").alias("offer_count"),
            F.count_distinct("route_id").alias("route_count"),
            F.expr("sum(total) / sum(offers) AS mean_price"),
            F.expr("sum(total / usual_price) / sum(offers) AS mean_ratio"),
        )
    )


def fare_rollup(offers: DataFrame, journeys: DataFrame, routes: DataFrame) -> DataFrame:
    """Roll up fare statistics at the network, origin, route and route-month levels.

    Offers are pre-aggregated by route, month and run before the grouping sets expand them. Each journey
    is counted only in the run that first observed it, so distinct journey counts are additive.
    """
    journeys_with_month = journeys.withColumn(
        "month", F.trunc(local_date("departure"), "month")
    )
    pre_aggregated = (
        build_fare_history(offers, journeys_with_month)
        .withColumn("is_first", F.row_number().over(journey_window()) == 1)
        .groupBy("route_id", "month", "scrape_ts")
        .agg(
            F.count("*").alias("offer_count"),
            F.count_if("is_first").alias("journey_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum("price").alias("price_sum"),
        )
        .join(routes, "route_id")
    )
    agg_exprs = [
        F.sum("offer_count").alias("offer_count"),
        F.sum("journey_count").alias("journey_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("price_sum").alias("price_sum"),
    ]
    rollup_cols = ["origin_id", "destination_id", "month"]
    grouping_sets = [
        ["scrape_ts", *rollup_cols[:depth]] for depth in range(len(rollup_cols) + 1)
    ]
    per_run = pre_aggregated.groupingSets(grouping_sets, "scrape_ts", *rollup_cols).agg(
        *agg_exprs
    )
    return (
        per_run.groupBy(*rollup_cols)
        .agg(F.count("*").alias("run_count"), *agg_exprs)
        .selectExpr(
            """CASE WHEN origin_id IS NULL THEN 'network'
                    WHEN destination_id IS NULL THEN 'origin'
                    WHEN month IS NULL THEN 'route'
                    ELSE 'month' END AS group_level""",
            "coalesce(origin_id, 'ALL') AS origin_id",
            "coalesce(destination_id, 'ALL') AS destination_id",
            "coalesce(date_format(month, 'yyyy-MM'), 'ALL') AS travel_month",
            "offer_count",
            "journey_count",
            "run_count",
            "min_price",
            "max_price",
            "price_sum / offer_count AS mean_price",
        )
    )


def direction_asymmetry(
    offers: DataFrame, journeys: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compare the lowest fares of each route and its reverse, matched on run and travel date."""
    route_pairs = find_reverse_routes(routes).selectExpr(
        "route_id",
        "least(route_id, reverse_route_id) AS out_id",
        "greatest(route_id, reverse_route_id) AS back_id",
    )
    paired_journeys = with_travel_date(journeys).join(
        route_pairs.where("out_id < back_id"), "route_id"
    )
    min_fares = (
        build_fare_history(offers, paired_journeys)
        .groupBy("out_id", "back_id", "scrape_ts", "travel_date")
        .agg(
            F.expr("min(IF(route_id = out_id, price, NULL)) AS fare"),
            F.expr("min(IF(route_id = back_id, price, NULL)) AS reverse_fare"),
        )
    )
    return (
        min_fares.where("fare IS NOT NULL AND reverse_fare IS NOT NULL")
        .groupBy(
            F.col("out_id").alias("route_id"),
            F.col("back_id").alias("reverse_route_id"),
        )
        .agg(
            F.count("*").alias("match_count"),
            F.expr("count_if(fare < reverse_fare) AS cheaper_count"),
            F.expr("count_if(fare > reverse_fare) AS dearer_count"),
            F.avg("fare").alias("mean_fare"),
            F.avg("reverse_fare").alias("reverse_mean_fare"),
        )
    )
