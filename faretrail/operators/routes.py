"""Expand route rules into directed routes.

A rule specifies an origin and either a single destination or, for a hub rule, every other station
not on its exclusion list. Names missing from the station table produce no routes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join
from faretrail.algorithms.numbering import add_row_numbers
from faretrail.sources.schemas import ROUTE_KEY

FANOUT_SALT_BUCKETS = 256


def _with_origin(rules: DataFrame, stations: DataFrame) -> DataFrame:
    origins = stations.selectExpr(
        "station_name AS origin_name", "station_id AS origin_id"
    )
    return rules.join(origins, "origin_name")


def get_hubs(rules: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the id of each station that is the origin of at least one rule, as `hub_id`."""
    return stations.join(
        rules, F.expr("station_name = origin_name"), "left_semi"
    ).selectExpr("station_id AS hub_id")


def expand_pair_rules(rules: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the origin-destination pair of each rule with an explicit destination."""
    destinations = stations.selectExpr(
        "station_name AS destination_name", "station_id AS destination_id"
    )
    return (
        _with_origin(rules, stations)
        .join(destinations, "destination_name")
        .select("rule_no", *ROUTE_KEY)
    )


def expand_hub_rules(rules: DataFrame, stations: DataFrame) -> DataFrame:
    """Expand hub rules into origin-destination pairs, salting the join to spread each hub across many tasks."""
    hub_rules = _with_origin(
        rules.where("destination_name IS NULL"), stations
    ).selectExpr(
        "rule_no",
        "origin_id",
        "excluded_names",
        f"explode(sequence(0, {FANOUT_SALT_BUCKETS - 1})) AS lane",
    )
    destinations = stations.selectExpr(
        "station_id AS destination_id",
        "station_name",
        f"pmod(hash(station_id), {FANOUT_SALT_BUCKETS}) AS lane",
    )
    return (
        destinations.join(hub_rules, "lane")
        .where(
            "destination_id <> origin_id AND array_contains(excluded_names, station_name) IS NOT TRUE"
        )
        .select("rule_no", *ROUTE_KEY)
    )


def expand_rules(rules: DataFrame, stations: DataFrame) -> DataFrame:
    """Expand all rules into origin-destination pairs. A pair appears once for each rule that produces it."""
    return expand_pair_rules(rules, stations).unionByName(
        expand_hub_rules(rules, stations)
    )


def deduplicate_route_pairs(rule_pairs: DataFrame) -> DataFrame:
    """Deduplicate origin-destination pairs, keeping the lowest rule number for each."""
    return rule_pairs.groupBy(*ROUTE_KEY).agg(F.min("rule_no").alias("rule_no"))


def new_routes(pairs: DataFrame, routes: DataFrame, above: int) -> DataFrame:
    """Assign route ids in rule order to the pairs not yet stored. In an empty store, rule 1 gets route 1."""
    return add_row_numbers(
        pairs.join(routes, ROUTE_KEY, "left_anti"),
        ["rule_no", *ROUTE_KEY],
        "route_id",
        above,
    )


def count_pairs_by_rule(
    rules: DataFrame, stations: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count each rule's pairs that are already stored, covered by an earlier rule, or would be inserted."""
    rule_pairs = expand_rules(rules, stations)
    owners = (
        deduplicate_route_pairs(rule_pairs)
        .withColumnRenamed("rule_no", "owner")
        .join(routes, ROUTE_KEY, "left")
    )
    counts = (
        null_safe_join(rule_pairs, owners, ROUTE_KEY)
        .groupBy("rule_no")
        .agg(
            F.count("*").alias("pair_count"),
            F.count("route_id").alias("already_stored"),
            F.expr("count_if(route_id IS NULL AND owner < rule_no) AS earlier_rule"),
            F.expr("count_if(route_id IS NULL AND owner = rule_no) AS inserted"),
        )
    )
    return rules.select("rule_no").join(counts, "rule_no", "left").fillna(0)


def select_routes(df: DataFrame, route_ids: Sequence[int] | None = None) -> DataFrame:
    """Filter to the given route ids, or return all rows if `route_ids` is None."""
    return (
        df if route_ids is None else df.where(F.col("route_id").isin(list(route_ids)))
    )


def find_reverse_routes(routes: DataFrame) -> DataFrame:
    """Return each route whose reverse direction is also stored, with its `reverse_route_id`."""
    reversed_routes = routes.selectExpr(
        "route_id AS reverse_route_id",
        "destination_id AS origin_id",
        "origin_id AS destination_id",
    )
    return routes.join(reversed_routes, ROUTE_KEY).select(
        "route_id", "reverse_route_id"
    )


def with_station_names(
    routes: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `origin_name` and `destination_name`. Use `how="left"` to keep routes with a missing station."""
    for endpoint in ("origin", "destination"):
        names = stations.selectExpr(
            f"station_id AS {endpoint}_id", f"station_name AS {endpoint}_name"
        )
        routes = routes.join(names, f"{endpoint}_id", how)
    return routes


def get_route_labels(
    routes: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    return with_station_names(routes, stations, how).select(
        "route_id", "origin_name", "destination_name"
    )


def compute_station_degrees(routes: DataFrame) -> DataFrame:
    """Count the outgoing and incoming routes of each station that has at least one route."""
    return (
        routes.selectExpr(
            "stack(2, origin_id, true, destination_id, false) AS (station_id, starts)"
        )
        .groupBy("station_id")
        .agg(
            F.expr("count_if(starts) AS out_routes"),
            F.expr("count_if(NOT starts) AS in_routes"),
        )
    )
