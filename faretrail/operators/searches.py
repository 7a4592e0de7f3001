"""Plan the searches for a run and check the landed pages against that plan."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.functions.columns import array_size_or_zero
from faretrail.functions.times import local_date, local_time_to_utc
from faretrail.operators.routes import select_routes
from faretrail.settings import DEFAULT_RULES, SearchRules
from faretrail.sources.schemas import PAGE_KEY, SEARCH_KEY

PAGE_FAILED = "(error_text IS NOT NULL OR journeys IS NULL)"


def select_run_routes(
    routes: DataFrame, debug: bool = False, rules: SearchRules = DEFAULT_RULES
) -> DataFrame:
    """Select all routes for a full run, or only the debug route for a debug run, and add `run_mode`."""
    run_routes = select_routes(routes, [rules.debug_route_id] if debug else None)
    return run_routes.select(F.lit("debug" if debug else "full").alias("run_mode"), "*")


def build_search_grid(
    routes: DataFrame,
    run_start: datetime,
    debug: bool = False,
    rules: SearchRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per route and travel date of a run. Offsets are relative to the run's local date."""
    if run_start.tzinfo is None:
        raise ValueError("The start of a run needs a UTC offset")
    offsets = [rules.debug_offset] if debug else list(rules.offsets)
    travel_date = F.date_add(
        local_date(F.lit(run_start), rules.zone), "offset_days"
    ).alias("travel_date")
    return (
        select_run_routes(routes, debug, rules)
        .withColumn("offset_days", F.explode(F.lit(offsets)))
        .select(
            "run_mode",
            "route_id",
            travel_date,
            "offset_days",
            "origin_id",
            "destination_id",
        )
    )


def with_search_windows(
    searches: DataFrame, rules: SearchRules = DEFAULT_RULES
) -> DataFrame:
    """Add the UTC timestamps of the earliest departure and latest arrival allowed on `travel_date`."""
    return searches.withColumns(
        {
            "first_departure": local_time_to_utc(
                "travel_date", rules.first_departure, rules.zone
            ),
            "last_arrival": local_time_to_utc(
                "travel_date", rules.last_arrival, rules.zone
            ),
        }
    )


def search_plan(
    routes: DataFrame,
    run_start: datetime,
    debug: bool = False,
    rules: SearchRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a run's searches with their request parameters: stations, time window and transfer limit."""
    searches = with_search_windows(
        build_search_grid(routes, run_start, debug, rules), rules
    )
    return searches.withColumn("max_transfers", F.lit(rules.max_transfers))


def offset_days(rules: SearchRules = DEFAULT_RULES) -> Column:
    """Return the number of calendar days from a search's local scrape date to its travel date."""
    return F.datediff("travel_date", local_date("scrape_ts", rules.zone))


def is_debug_search(rules: SearchRules = DEFAULT_RULES) -> Column:
    return (F.col("route_id") == rules.debug_route_id) & (
        offset_days(rules) == rules.debug_offset
    )


def find_coverage_gaps(
    pages: DataFrame, rules: SearchRules = DEFAULT_RULES
) -> DataFrame:
    """Return the planned searches without a successful first page, for each route that a run attempted."""
    planned_offsets = F.lit(list(rules.offsets))
    landed_pages = pages.withColumn("offset_days", offset_days(rules))
    coverage = (
        landed_pages.where(F.array_contains(planned_offsets, F.col("offset_days")))
        .groupBy("scrape_ts", "route_id")
        .agg(
            F.expr("collect_set(offset_days) AS landed"),
            F.expr("collect_set(IF(page_no = 0, offset_days, NULL)) AS started"),
            F.expr(
                f"collect_set(IF(page_no = 0 AND NOT {PAGE_FAILED}, offset_days, NULL)) AS good"
            ),
        )
    )
    reason = """
        CASE WHEN array_contains(started, offset_days) THEN 'first_page_failed'
             WHEN array_contains(landed, offset_days) THEN 'first_page_lost'
             ELSE 'not_landed' END
    """
    return coverage.withColumn(
        "offset_days", F.explode(F.array_except(planned_offsets, "good"))
    ).select(
        "scrape_ts",
        "route_id",
        F.date_add(local_date("scrape_ts", rules.zone), "offset_days").alias(
            "travel_date"
        ),
        "offset_days",
        F.expr(reason).alias("reason"),
    )


def summarize_run_health(pages: DataFrame) -> DataFrame:
    """Summarize data volume and failed searches per run. Duplicate deliveries of a page count as one page."""
    page_stats = pages.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("deliveries"),
        F.max(array_size_or_zero("journeys")).alias("results"),
        F.expr(f"bool_or({PAGE_FAILED}) AS failed"),
    )
    search_stats = page_stats.groupBy(*SEARCH_KEY).agg(
        F.count("*").alias("pages"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("results").alias("results"),
        F.bool_or("failed").alias("failed"),
    )
    status = "CASE WHEN bool_and(failed) THEN 'failed' WHEN bool_or(failed) THEN 'partial' ELSE 'ok' END"
    return search_stats.groupBy("scrape_ts").agg(
        F.count_distinct("route_id").alias("route_count"),
        F.count("*").alias("search_count"),
        F.sum("pages").alias("page_count"),
        F.expr("sum(deliveries - pages) AS repeated_rows"),
        F.sum("results").alias("result_count"),
        F.count_if("failed").alias("failed_searches"),
        F.expr(status).alias("status"),
    )
