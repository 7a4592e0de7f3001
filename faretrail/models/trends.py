"""Least-squares models of log fares. Both are fitted exactly from sums aggregated in Spark."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.times import local_weekday
from faretrail.operators.history import build_fare_history, filter_within_horizon
from faretrail.scratch import checkpoint
from faretrail.settings import HORIZON_DAYS

LEAD_WEEKS = HORIZON_DAYS // 7 + 1
NUM_SHARED_EFFECTS = LEAD_WEEKS + 7


def fit_route_price_trend(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Fit a log-linear trend per route, returning the fare at departure and its daily growth factor."""
    return (
        filter_within_horizon(build_fare_history(offers, journeys))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("offer_count"),
            F.expr(
                "exp(regr_intercept(ln(price), days_in_advance)) AS price_at_departure"
            ),
            F.expr("exp(-regr_slope(ln(price), days_in_advance)) AS daily_factor"),
            F.expr("min(days_in_advance) < max(days_in_advance) AS has_slope"),
        )
        .where("has_slope")
        .drop("has_slope")
    )


def fit_fare_factor_model(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Model fares as the product of a route factor, a lead-week factor and a weekday factor.

    The route fixed effects drop out of the normal equations regardless of the number of routes
    (Frisch-Waugh-Lovell theorem). This leaves a small system for the effects shared by all routes;
    each route's effect is then its mean residual.
    """
    journeys_with_weekday = journeys.withColumn("weekday", local_weekday("departure"))
    cells = checkpoint(
        filter_within_horizon(build_fare_history(offers, journeys_with_weekday))
        .groupBy("route_id", "lead_week", "weekday")
        .agg(F.count("*").alias("offer_count"), F.expr("sum(ln(price)) AS log_sum"))
        .selectExpr(
            "*",
            f"{LEAD_WEEKS} + weekday - 1 AS weekday_effect",
            "sum(offer_count) OVER (PARTITION BY route_id) AS route_count",
            "sum(log_sum) OVER (PARTITION BY route_id) AS route_log_sum",
        )
    )
    effects = F.lit(_solve_shared_effects(cells).tolist())
    route_effect_expr = "(route_log_sum - sum(shared * offer_count) OVER (PARTITION BY route_id)) / route_count"
    return cells.withColumn(
        "shared", effects[F.col("lead_week")] + effects[F.col("weekday_effect")]
    ).selectExpr(
        "route_id",
        "lead_week",
        "weekday",
        "offer_count",
        f"exp({route_effect_expr} + shared) AS fitted_price",
    )


def _solve_shared_effects(cells: DataFrame) -> np.ndarray:
    """Solve the normal equations for the shared effects, with all variables demeaned per route.

    Columns 0 to 17 of the augmented matrix are the effect indicators, and the last is the log price.
    """
    observed_expr = f"""
        CASE WHEN term = {NUM_SHARED_EFFECTS} THEN log_sum
             WHEN term IN (lead_week, weekday_effect) THEN offer_count
             ELSE 0 END
    """
    expected_expr = (
        "sum(observed) OVER (PARTITION BY route_id, term) / route_count * offer_count"
    )
    entries = (
        cells.selectExpr("*", f"explode(sequence(0, {NUM_SHARED_EFFECTS})) AS term")
        .withColumn("observed", F.expr(observed_expr))
        .withColumn("centred", F.expr(f"observed - {expected_expr}"))
        .selectExpr(
            "explode(array(lead_week, weekday_effect)) AS effect", "term", "centred"
        )
        .groupBy("effect", "term")
        .agg(F.sum("centred"))
    )
    equations = np.zeros((NUM_SHARED_EFFECTS, NUM_SHARED_EFFECTS + 1))
    for effect, term, value in entries.collect():
        equations[effect, term] = value
    # The effects are only identified up to additive constants, so the system is singular; any solution is valid.
    return np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[0]
