"""Build the station table from requested names and the provider's lookup responses, using exact string matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join
from faretrail.functions.documents import truncate_text


def explode_location_candidates(lookups: DataFrame) -> DataFrame:
    """Return one row per location of each distinct lookup, ranked from 1. An empty response gets rank 0."""
    first_stop = "array_position(locations.kind, 'stop') AS first_stop"
    distinct_lookups = lookups.dropDuplicates(["lookup_id"]).selectExpr("*", first_stop)
    return distinct_lookups.selectExpr(
        "*", "posexplode_outer(locations) AS (place, location)"
    ).selectExpr(
        "lookup_id",
        "coalesce(place + 1, 0) AS candidate_rank",
        "search_term",
        "error_text",
        "location.id AS location_id",
        "location.name AS location_name",
        "location.kind AS kind",
        "coalesce(error_text IS NULL AND place + 1 = first_stop, false) AS is_top_stop",
    )


def get_top_location(lookups: DataFrame) -> DataFrame:
    """Return each search term's latest lookup with its top-ranked stop, ignoring addresses and points of interest."""
    top_stop = "IF(error_text IS NULL, get(filter(locations, location -> location.kind = 'stop'), 0), NULL)"
    latest_lookup = F.expr(
        f"max_by(struct(lookup_id, error_text, {top_stop} AS stop), lookup_id)"
    ).alias("answer")
    return (
        lookups.groupBy("search_term")
        .agg(latest_lookup)
        .selectExpr(
            "search_term",
            "answer.lookup_id",
            "answer.error_text",
            "answer.stop.id AS station_id",
            "answer.stop.name AS station_name",
        )
    )


def find_missing_stations(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the requests whose search term does not match a stored station name."""
    return requests.join(
        stations.selectExpr("station_name AS search_term"), "search_term", "left_anti"
    )


def join_lookup_results(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """Left join each request to its latest lookup result and classify the `outcome`."""
    outcome = """
        CASE WHEN lookup_id IS NULL THEN 'unanswered'
             WHEN error_text IS NOT NULL THEN 'failed'
             WHEN station_id IS NULL THEN 'not_found'
             WHEN station_name = search_term THEN 'exact'
             ELSE 'alias' END
    """
    return null_safe_join(
        requests, get_top_location(lookups), ["search_term"], "left"
    ).select(
        "seq",
        "search_term",
        F.expr(outcome).alias("outcome"),
        "station_id",
        F.expr("IF(station_id IS NULL, NULL, station_name) AS station_name"),
        "lookup_id",
        truncate_text("error_text").alias("detail"),
    )


def filter_resolved_stations(lookup_results: DataFrame) -> DataFrame:
    """Keep the results that resolved to a station. `is_alias` flags names that differ from the search term."""
    return lookup_results.where("station_id IS NOT NULL").selectExpr(
        "seq",
        "search_term",
        "station_id",
        "station_name",
        "outcome = 'alias' AS is_alias",
    )


def classify_lookup_outcomes(
    requests: DataFrame, lookups: DataFrame, stations: DataFrame
) -> DataFrame:
    """Classify the outcome of every request, including those for stored stations that need no lookup."""
    stored = requests.join(stations, F.expr("search_term = station_name")).withColumn(
        "outcome", F.lit("stored")
    )
    lookup_results = join_lookup_results(
        find_missing_stations(requests, stations), lookups
    )
    return lookup_results.drop("lookup_id", "detail").unionByName(stored)


def upsert_stations(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert new station ids and update the names of existing ones. The latest request takes precedence."""
    combined = stations.unionByName(updates, allowMissingColumns=True)
    # Stored rows have a null `seq`. Wrapping it in a struct makes them sort before every request.
    return combined.groupBy("station_id").agg(
        F.max_by("station_name", F.struct("seq")).alias("station_name")
    )


def classify_station_changes(after: DataFrame, before: DataFrame) -> DataFrame:
    """Label each station with the `action` an update applied to it: added, kept or renamed."""
    previous = before.withColumnRenamed("station_name", "former_name")
    action = """
        CASE WHEN former_name IS NULL THEN 'added'
             WHEN former_name = station_name THEN 'kept'
             ELSE 'renamed' END AS action
    """
    return after.join(previous, "station_id", "left").selectExpr(
        "station_id", "station_name", action
    )


def find_invalid_names(stations: DataFrame) -> DataFrame:
    """Return the station names that violate the not-null or uniqueness constraint."""
    counts = stations.groupBy("station_name").agg(F.count("*").alias("id_count"))
    return counts.where("station_name IS NULL OR id_count > 1")


def find_name_conflicts(stations: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return names with multiple ids across the store and the provider. These can cause an update to be rejected."""
    provider_stations = (
        lookups.where("error_text IS NULL")
        .selectExpr("inline(locations)")
        .where("kind = 'stop' AND id IS NOT NULL AND name IS NOT NULL")
        .selectExpr("id AS station_id", "name AS station_name")
    )
    stored_stations = stations.withColumn("stored_id", F.col("station_id"))
    return (
        stored_stations.unionByName(provider_stations, allowMissingColumns=True)
        .groupBy("station_name")
        .agg(
            F.count_distinct("station_id").alias("id_count"),
            F.min("station_id").alias("first_id"),
            F.max("station_id").alias("last_id"),
            F.max("stored_id").alias("stored_id"),
        )
        .where("id_count > 1")
    )
