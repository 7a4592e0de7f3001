"""Fare movement analytics: price jumps, transition probabilities, a network fare index and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join, top_n_per_key
from faretrail.algorithms.quantiles import exact_quantiles
from faretrail.functions.money import cents, is_fare
from faretrail.functions.times import local_date, week_start
from faretrail.operators.history import (
    journey_window,
    build_fare_history,
    build_priced_history,
    filter_within_horizon,
)
from faretrail.scratch import materialize


def fare_changes(offers: DataFrame) -> DataFrame:
    """Pair each fare with the previous fare of the same journey, ignoring offers that are not valid fares."""
    return (
        offers.where(is_fare())
        .withColumn("previous_price", F.lag("price").over(journey_window()))
        .where("previous_price IS NOT NULL")
        .withColumns(
            {"from_cents": cents("previous_price"), "to_cents": cents("price")}
        )
    )


def hidden_price_moves(offers: DataFrame, probes: DataFrame) -> DataFrame:
    """Measure, per route, the price changes that intraday probes capture but stored offers miss.

    A gap is a pair of consecutive fares of a journey with a probed fare strictly between them in time, and is
    attributed to the later fare's route. `stored_changes` compares the gap's endpoints, while `path_changes`
    compares all consecutive observations in it. A gap has a dip if a probe is cheaper than both endpoints;
    `mean_dip` is the mean relative discount of dips against the cheaper endpoint.

    Offers and probes are unioned into one timeline per journey to avoid a range join.
    """
    probe_fares = (
        probes.where(is_fare())
        .selectExpr("journey_id", "probe_ts AS at", "price")
        .distinct()
    )
    stored_fares = offers.where(is_fare()).selectExpr(
        "journey_id", "scrape_ts AS at", "price", "offer_id", "route_id"
    )
    window = Window.partitionBy("journey_id").orderBy(
        "at", F.asc_nulls_last("offer_id")
    )
    previous_offer = F.expr(
        "lag(IF(offer_id IS NULL, NULL, struct(at, offer_id, price))) IGNORE NULLS"
    ).over(window)
    gaps = (
        stored_fares.join(
            probe_fares.select("journey_id").distinct(), "journey_id", "left_semi"
        )
        .unionByName(probe_fares, allowMissingColumns=True)
        .withColumn("opening", previous_offer)
        .where("offer_id IS NOT NULL OR at > opening.at")
        .withColumn("has_moved", F.col("price") != F.lag("price").over(window))
        .groupBy("journey_id", "opening")
        .agg(
            F.max("route_id").alias("route_id"),
            F.expr("max(price) FILTER (WHERE offer_id IS NOT NULL) AS closing_price"),
            F.expr("min(price) FILTER (WHERE offer_id IS NULL) AS lowest_probe"),
            F.count_if("has_moved").alias("moves"),
        )
        .dropna(subset=["opening", "closing_price", "lowest_probe"])
        .withColumn("cheaper_end", F.least("opening.price", "closing_price"))
        .withColumn(
            "dip",
            F.expr(
                "IF(lowest_probe < cheaper_end, 1 - lowest_probe / cheaper_end, NULL)"
            ),
        )
    )
    return gaps.groupBy("route_id").agg(
        F.count("*").alias("gap_count"),
        F.expr("count_if(opening.price <> closing_price) AS stored_changes"),
        F.sum("moves").alias("path_changes"),
        F.count("dip").alias("dip_count"),
        F.avg("dip").alias("mean_dip"),
    )


def top_price_jumps(offers: DataFrame, n: int = 10) -> DataFrame:
    """Return each route's `n` largest rises and `n` largest drops between consecutive fares of a journey."""
    jumps = (
        fare_changes(offers)
        .where("to_cents <> from_cents")
        .selectExpr(
            "*",
            "to_cents - from_cents AS change_cents",
            "IF(to_cents > from_cents, 'rise', 'drop') AS direction",
        )
    )
    group_cols = ["route_id", "direction"]
    order_by = [F.abs("change_cents").desc(), "scrape_ts", "journey_id"]
    return top_n_per_key(jumps, group_cols, order_by, n, "jump_rank").select(
        *group_cols,
        "jump_rank",
        "journey_id",
        "scrape_ts",
        "previous_price",
        "price",
        "change_cents",
    )


def fare_transitions(offers: DataFrame) -> DataFrame:
    """Compute per-route transition counts and probabilities between fare levels, including self-transitions."""
    state_cols = ["route_id", "from_cents"]
    transitions = (
        fare_changes(offers)
        .groupBy(*state_cols, "to_cents")
        .agg(F.count("*").alias("move_count"))
    )
    outgoing_count = F.sum("move_count").over(Window.partitionBy(*state_cols))
    return transitions.withColumn("probability", F.col("move_count") / outgoing_count)


def fare_index(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Compute a weekly chain-linked fare index, matching consecutive weeks on route and lead week."""
    weekly_levels = (
        filter_within_horizon(build_fare_history(offers, journeys))
        .groupBy(
            "route_id",
            "lead_week",
            week_start(local_date("scrape_ts")).alias("week_start"),
        )
        .agg(F.expr("avg(ln(price)) AS log_level"))
    )
    window = Window.partitionBy("route_id", "lead_week").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(window)) == 7
    )
    log_ratio = F.when(
        is_consecutive_week, F.col("log_level") - F.lag("log_level").over(window)
    )
    weekly_links = (
        weekly_levels.withColumn("log_ratio", log_ratio)
        .groupBy("week_start")
        .agg(
            F.count("log_ratio").alias("matched_cells"),
            F.expr("exp(coalesce(avg(log_ratio), 0)) AS link"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar week.
    return weekly_links.withColumn(
        "index_value", F.product("link").over(Window.orderBy("week_start")) * 100
    )


def price_outliers(
    offers: DataFrame, journeys: DataFrame, factor: float = 4.0, min_offers: int = 10
) -> DataFrame:
    """Return prices more than `factor` times above or below the median for their route, currency and lead week."""
    group_cols = ["route_id", "currency", "lead_week"]
    history = filter_within_horizon(build_priced_history(offers, journeys))

    def classify_outlier(price_col: str) -> Column:
        median = F.col("median_price")
        return F.when(F.col(price_col) > median * factor, "high").when(
            F.col(price_col) < median / factor, "low"
        )

    # Few groups contain an outlier, so only those are joined back to the offers.
    stats = exact_quantiles(history, group_cols, "price", {"median_price": 0.5}).where(
        f"value_count >= {min_offers}"
    )
    outlier_groups = stats.where(
        classify_outlier("value_min").isNotNull()
        | classify_outlier("value_max").isNotNull()
    )
    return (
        null_safe_join(
            history,
            materialize(outlier_groups.select(*group_cols, "median_price"), "medians"),
            group_cols,
        )
        .select(
            "offer_id",
            *group_cols,
            "price",
            "median_price",
            classify_outlier("price").alias("side"),
        )
        .where("side IS NOT NULL")
    )
