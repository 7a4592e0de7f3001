"""Allocate the provider's request budget to the routes and dates whose fares change most often."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.numbering import add_row_numbers
from faretrail.functions.times import DAY_SECONDS, seconds_between, utc_date
from faretrail.operators.history import (
    journey_window,
    build_offer_history,
    with_travel_date,
    filter_within_horizon,
)
from faretrail.scratch import checkpoint
from faretrail.settings import HORIZON_DAYS

SEARCH_TARGET_KEY = ["route_id", "travel_date"]

# Smoothing prior: a route or date needs about this many changes before its own history outweighs the average.
PRIOR_CHANGES = 5


@dataclass(frozen=True)
class RequestBudget:
    """The provider's rate limit and the settings for allocating it.

    `requests_per_search` is the mean number of pages per search, plus headroom for longer searches.
    `utilisation` reserves part of the day for retries. `exploration_share` is the fraction of searches
    for routes that have never had an offer, so that their first offers are detected.
    """

    requests_per_second: float = 1.0
    requests_per_search: float = 2.5
    utilisation: float = 0.95
    exploration_share: float = 0.05

    @property
    def seconds_per_search(self) -> float:
        return self.requests_per_search / self.requests_per_second

    @property
    def searches_per_day(self) -> float:
        return self.utilisation * DAY_SECONDS / self.seconds_per_search


def count_price_changes(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Count price changes and days observed per route, travel date and lead week."""
    price_changed = ~F.col("price").eqNullSafe(F.lag("price").over(journey_window()))
    days_observed = (
        seconds_between(F.lag("scrape_ts").over(journey_window()), "scrape_ts")
        / DAY_SECONDS
    )
    return (
        filter_within_horizon(build_offer_history(offers, with_travel_date(journeys)))
        .withColumns({"changed": price_changed, "days_watched": days_observed})
        .where("days_watched > 0")
        .groupBy(*SEARCH_TARGET_KEY, "lead_week")
        .agg(
            F.count_if("changed").alias("changes"),
            F.sum("days_watched").alias("days_watched"),
        )
    )


def estimate_change_rates(
    offers: DataFrame, journeys: DataFrame, routes: DataFrame
) -> DataFrame:
    """Estimate fare changes per day for every route and travel date, as of the day after the last scrape.

    The network-wide base rate for the lead week is scaled by smoothed route and date factors and by
    the number of journeys. Routes with no history count as one average journey.
    """
    change_counts = checkpoint(count_price_changes(offers, journeys))
    journey_counts = (
        with_travel_date(journeys)
        .groupBy(*SEARCH_TARGET_KEY)
        .agg(F.count("*").alias("journeys"))
    )
    # Small enough to broadcast: one row per lead week of the booking horizon.
    base_rates = F.broadcast(
        change_counts.groupBy("lead_week").agg(
            F.expr("(sum(changes) + 1) / (sum(days_watched) + 1) AS base_rate")
        )
    )
    date_stats = (
        change_counts.join(base_rates, "lead_week")
        .groupBy(*SEARCH_TARGET_KEY)
        .agg(
            F.sum("changes").alias("changes"),
            F.expr("sum(days_watched * base_rate) AS expected"),
        )
        .join(journey_counts, SEARCH_TARGET_KEY)
    )
    route_stats = date_stats.groupBy("route_id").agg(
        F.expr(
            f"(sum(changes) + {PRIOR_CHANGES}) / (sum(expected) + {PRIOR_CHANGES}) AS route_factor"
        ),
        F.avg("journeys").alias("usual_journeys"),
    )

    plan_date = offers.select(F.date_add(utc_date(F.max("scrape_ts")), 1)).scalar()
    mean_rate = change_counts.selectExpr(
        "(coalesce(sum(changes), 0) + 1) / (coalesce(sum(days_watched), 0) + 1)"
    ).scalar()
    date_factor = f"coalesce((changes + {PRIOR_CHANGES}) / (expected * route_factor + {PRIOR_CHANGES}), 1)"
    rate_multiplier = F.expr(
        f"coalesce(route_factor, 1) * {date_factor} * coalesce(journeys, usual_journeys, 1)"
    )
    return (
        routes.join(
            journeys.selectExpr("route_id", "true AS has_offers").distinct(),
            "route_id",
            "left",
        )
        .fillna(False, ["has_offers"])
        .withColumn("plan_date", plan_date)
        .where("plan_date IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, {HORIZON_DAYS})) AS offset_days")
        .selectExpr(
            "*",
            "date_add(plan_date, offset_days) AS travel_date",
            "offset_days DIV 7 AS lead_week",
        )
        .join(base_rates, "lead_week", "left")
        .join(route_stats, "route_id", "left")
        .join(date_stats, SEARCH_TARGET_KEY, "left")
        .select(
            "plan_date",
            *routes.columns,
            "travel_date",
            "offset_days",
            "has_offers",
            (F.coalesce("base_rate", mean_rate) * rate_multiplier).alias(
                "changes_per_day"
            ),
        )
    )


def allocate_search_frequencies(
    rates: DataFrame, budget: RequestBudget = RequestBudget()
) -> DataFrame:
    """Allocate the daily budget as `searches_per_day`, in proportion to the square root of each change rate.

    This minimises the mean detection delay without starving any route or date. Routes without offers
    are capped at the budget's `exploration_share`.
    """
    rates = checkpoint(rates)
    weight = F.sqrt("changes_per_day")
    weight_totals = {False: 0.0, True: 0.0} | dict(
        rates.groupBy("has_offers").agg(F.sum(weight)).collect()
    )
    explore_share = (
        min(
            budget.exploration_share, weight_totals[False] / sum(weight_totals.values())
        )
        if weight_totals[True]
        else 1.0
    )
    exploit_scale = (1 - explore_share) / (weight_totals[True] or 1)
    explore_scale = explore_share / (weight_totals[False] or 1)
    scale = F.when(F.col("has_offers"), exploit_scale).otherwise(explore_scale)
    return rates.withColumn(
        "searches_per_day", weight * scale * budget.searches_per_day
    )


def backtest(
    offers: DataFrame,
    journeys: DataFrame,
    routes: DataFrame,
    cutoff: datetime,
    budget: RequestBudget,
) -> DataFrame:
    """Count each route's price changes from `cutoff` onward and how many each of two plans is expected to detect.

    The adaptive plan is fitted only on offers before the cutoff. The uniform baseline (`even`) spreads
    the same number of searches equally over all routes and dates, like a fixed grid. A change is detected
    if a search runs while the new price is known to have been in effect. The `days_late_*` columns sum
    the expected delay until the next search.
    """
    train_offers = offers.where(F.col("scrape_ts") < cutoff)
    train_journeys = journeys.join(
        train_offers.select("journey_id"), "journey_id", "left_semi"
    )
    adaptive_plan = allocate_search_frequencies(
        estimate_change_rates(train_offers, train_journeys, routes), budget
    )
    uniform_frequency = adaptive_plan.select(F.avg("searches_per_day")).scalar()

    previous_price = F.lag(F.struct("price")).over(journey_window())
    valid_until = F.coalesce(F.lead("scrape_ts").over(journey_window()), "departure")
    changes = (
        filter_within_horizon(build_offer_history(offers, with_travel_date(journeys)))
        .withColumn("changed", previous_price != F.struct("price"))
        .where(F.col("changed") & (F.col("scrape_ts") >= cutoff))
        .select(
            *SEARCH_TARGET_KEY,
            (seconds_between("scrape_ts", valid_until) / DAY_SECONDS).alias("days"),
        )
    )

    def expected_detections(frequency_col: str) -> Column:
        return F.sum(F.least(F.col("days") * F.col(frequency_col), F.lit(1.0)))

    return (
        changes.join(
            adaptive_plan.withColumn("even", uniform_frequency), SEARCH_TARGET_KEY
        )
        .groupBy("route_id")
        .agg(
            F.count("*").alias("changes"),
            expected_detections("searches_per_day").alias("caught_by_adaptive"),
            expected_detections("even").alias("caught_by_even"),
            F.expr("sum(0.5 / searches_per_day) AS days_late_adaptive"),
            F.expr("sum(0.5 / even) AS days_late_even"),
        )
    )


def build_search_schedule(
    frequencies: DataFrame, budget: RequestBudget = RequestBudget()
) -> DataFrame:
    """Schedule the searches due on `plan_date` (UTC), spaced to stay within the rate limit.

    Each route and date recurs at its own frequency with a hash-based phase offset, so one with 0.5
    searches per day is due about every other day.
    """
    phase = "unix_date(plan_date) * searches_per_day + pmod(xxhash64(route_id, travel_date), 1000000) / 1e6"
    due_searches = (
        frequencies.selectExpr("*", f"pmod(-({phase}), 1) AS wait")
        .where("wait < searches_per_day")
        .selectExpr(
            "*", "explode(sequence(0, ceil(searches_per_day - wait) - 1)) AS turn"
        )
        .selectExpr(*frequencies.columns, "(wait + turn) / searches_per_day AS due")
    )
    interval_seconds = budget.seconds_per_search
    search_at = f"timestamp_seconds(unix_date(plan_date) * {DAY_SECONDS}L + (search_no - 1) * {interval_seconds}D)"
    numbered = add_row_numbers(due_searches, ["due", *SEARCH_TARGET_KEY], "search_no")
    return numbered.selectExpr(
        "search_no", f"{search_at} AS search_at", *frequencies.columns
    ).drop("plan_date")
