"""Detect sales campaigns and permanent tariff changes.

Normal price increases towards departure affect a few journeys at a time, while a tariff change affects
nearly all of them on the same day. For each day, the pairs of observations that span it are counted,
and the share that moved in one direction is compared with the baseline share for their lead times.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.times import local_date
from faretrail.models.features import PRICE_OUTLIER_RATIO
from faretrail.operators.history import (
    journey_window,
    build_fare_history,
    filter_within_horizon,
)
from faretrail.scratch import checkpoint

MOVE_GROUP_COLUMNS = ["day", "gap_days", "lead_week"]
# The days a fare move spans: from its first observation (exclusive) to its second (inclusive).
SPANNED_DAYS_EXPR = (
    "explode(transform(sequence(0, gap_days - 1), back -> date_sub(day, back)))"
)


@dataclass(frozen=True)
class ShiftThresholds:
    """Thresholds for detecting a fare shift and for pairing two shifts into one temporary episode.

    `min_breadth` is the minimum share of journeys that moved among those expected not to.
    `min_evidence` is the minimum log-likelihood ratio against journeys moving independently at the baseline rate.
    """

    min_breadth: float = 0.5
    min_evidence: float = 20.0
    max_episode_days: int = 35
    same_shift_days: int = 3


def extract_fare_moves(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Return the moves between a journey's consecutive fares on different local days, excluding outliers."""
    fares = filter_within_horizon(build_fare_history(offers, journeys)).withColumn(
        "day", local_date("scrape_ts")
    )
    return fares.withColumns(
        {
            "gap_days": F.datediff("day", F.lag("day").over(journey_window())),
            "log_change": F.log(F.col("price") / F.lag("price").over(journey_window())),
        }
    ).where(f"gap_days > 0 AND abs(log_change) <= {PRICE_OUTLIER_RATIO}")


def count_moves(moves: DataFrame) -> DataFrame:
    """Aggregate rises, drops and total log change per route and move group. A null `route_id` is the network total."""
    return moves.groupingSets(
        [["route_id", *MOVE_GROUP_COLUMNS], MOVE_GROUP_COLUMNS],
        "route_id",
        *MOVE_GROUP_COLUMNS,
    ).agg(
        F.count("*").alias("moves"),
        F.expr("count_if(log_change > 0) AS rises"),
        F.expr("count_if(log_change < 0) AS drops"),
        F.sum("log_change").alias("climb"),
    )


def compute_baseline_movement(
    network_counts: DataFrame, shifts: DataFrame | None = None
) -> DataFrame:
    """Compute baseline movement rates per gap length and lead week, excluding moves that span a known shift."""
    weighted = network_counts.withColumn("weight", F.lit(1))
    if shifts is not None:
        spanned_days = network_counts.withColumn("shift_day", F.expr(SPANNED_DAYS_EXPR))
        affected = spanned_days.join(
            shifts.selectExpr("day AS shift_day"), "shift_day", "left_semi"
        )
        zero_weights = affected.selectExpr(
            *MOVE_GROUP_COLUMNS, "0 AS weight"
        ).distinct()
        weighted = network_counts.join(zero_weights, MOVE_GROUP_COLUMNS, "left").fillna(
            1, ["weight"]
        )
    return weighted.groupBy("gap_days", "lead_week").agg(
        F.expr("(sum(weight * rises) + 1) / (sum(weight * moves) + 3) AS rise_rate"),
        F.expr("(sum(weight * drops) + 1) / (sum(weight * moves) + 3) AS drop_rate"),
        F.expr("sum(weight * climb) / (sum(weight * moves) + 1) AS usual_climb"),
    )


def compute_daily_movement(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute observed and baseline movement per route and day, over the moves that span that day."""
    # Both join keys are bounded by the booking horizon, so the broadcast is only a few hundred rows.
    with_baseline = counts.join(F.broadcast(baseline), ["gap_days", "lead_week"])
    return (
        with_baseline.withColumn("day", F.expr(SPANNED_DAYS_EXPR))
        .groupBy("route_id", "day")
        .agg(
            F.sum("moves").alias("moves"),
            F.expr("sum(rises) / sum(moves) AS rise_share"),
            F.expr("sum(drops) / sum(moves) AS drop_share"),
            F.expr("sum(moves * rise_rate) / sum(moves) AS usual_rise_share"),
            F.expr("sum(moves * drop_rate) / sum(moves) AS usual_drop_share"),
            F.expr("sum(climb - moves * usual_climb) / sum(moves) AS log_shift"),
        )
    )


def find_shift_days(movement: DataFrame, thresholds: ShiftThresholds) -> DataFrame:
    """Return the days on which fares shifted together.

    A shift also leaves a weaker signal on adjacent days, so each streak is reduced to the day with the most evidence.
    """
    evidence_expr = """
        moves * (share * ln(share / usual) + IF(share < 1, (1 - share) * ln((1 - share) / (1 - usual)), 0))
    """
    unpivot_expr = (
        "stack(2, 1, rise_share, usual_rise_share, -1, drop_share, usual_drop_share)"
    )
    streak_expr = "date_sub(day, row_number() OVER (PARTITION BY route_id, direction ORDER BY day))"
    return (
        movement.selectExpr("*", f"{unpivot_expr} AS (direction, share, usual)")
        .where(f"(share - usual) / (1 - usual) >= {thresholds.min_breadth}")
        .withColumn("evidence", F.round(F.expr(evidence_expr), 6))
        .where(F.col("evidence") >= thresholds.min_evidence)
        .withColumn("streak", F.expr(streak_expr))
        .groupBy("route_id", "direction", "streak")
        .agg(F.expr("max(struct(evidence, day, share, moves, log_shift)) AS peak"))
        .select("route_id", "direction", "peak.*")
    )


def detect_shifts(moves: DataFrame, thresholds: ShiftThresholds) -> DataFrame:
    """Return network-wide shifts, plus route-level shifts that are not part of a network-wide one.

    Shifts bias the baseline, so a first pass finds the network-wide ones and excludes them from the final baseline.
    """
    counts = checkpoint(count_moves(moves))
    network_counts = counts.where("route_id IS NULL")
    initial_shifts = find_shift_days(
        compute_daily_movement(
            network_counts, compute_baseline_movement(network_counts)
        ),
        thresholds,
    )
    baseline = checkpoint(compute_baseline_movement(network_counts, initial_shifts))
    shifts = checkpoint(
        find_shift_days(compute_daily_movement(counts, baseline), thresholds)
    )

    tolerance_days = thresholds.same_shift_days
    network_days = shifts.where("route_id IS NULL").selectExpr(
        "direction",
        f"explode(sequence(date_sub(day, {tolerance_days}), date_add(day, {tolerance_days}))) AS day",
    )
    route_shifts = shifts.where("route_id IS NOT NULL").join(
        network_days, ["direction", "day"], "left_anti"
    )
    return shifts.where("route_id IS NULL").unionByName(route_shifts)


def detect_tariff_changes(
    offers: DataFrame,
    journeys: DataFrame,
    thresholds: ShiftThresholds = ShiftThresholds(),
) -> DataFrame:
    """Return one row per network-wide or route-level pricing episode.

    A drop that is soon reversed is a `campaign`, and such a rise is a `surcharge`; `ended_on` is their last
    day. Any other shift is a `tariff_change`, at least until later offers show a reversal.
    `price_factor` is the mean effect on the fares in scope, net of the baseline increase.
    """
    shifts = detect_shifts(extract_fare_moves(offers, journeys), thresholds)
    route_window = Window.partitionBy("route_id").orderBy("day", "direction")
    is_reversed_expr = f"""
        (next.direction <> direction
         AND datediff(next.day, day) <= {thresholds.max_episode_days}
         AND abs(next.log_shift + log_shift) <= abs(log_shift) / 2) IS TRUE
    """
    # In a chain of consecutive reversals, every second shift ends an episode instead of starting one.
    chained = (
        shifts.withColumn(
            "next", F.lead(F.struct("day", "direction", "log_shift")).over(route_window)
        )
        .withColumn("is_undone", F.expr(is_reversed_expr))
        .withColumn("undoes", F.lag("is_undone", default=False).over(route_window))
        .withColumn("shift_no", F.row_number().over(route_window))
        .withColumn(
            "chain_start", F.expr("max(IF(undoes, NULL, shift_no))").over(route_window)
        )
    )
    return chained.where("pmod(shift_no - chain_start, 2) = 0").selectExpr(
        "IF(route_id IS NULL, 'network', 'route') AS scope",
        "route_id",
        "CASE WHEN NOT is_undone THEN 'tariff_change' WHEN direction < 0 THEN 'campaign' ELSE 'surcharge' END AS kind",
        "day AS began_on",
        "IF(is_undone, date_sub(next.day, 1), NULL) AS ended_on",
        "exp(log_shift) AS price_factor",
        "share AS share_moved",
        "moves AS journey_count",
    )
