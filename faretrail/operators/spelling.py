"""Fuzzy matching of misspelled station names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join
from faretrail.operators.stations import find_missing_stations

# Edit codes for how a station name differs from a search term. A positive code is the position of a substitution.
SAME, NAME_LONGER, NAME_SHORTER = 0, -1, -2


def _normalize_name(col_name: str) -> Column:
    return F.trim(F.regexp_replace(F.lower(col_name), " +", " ")).alias("folded")


def _generate_blocking_keys(
    df: DataFrame, deletion_edit_code: int, full_string_edit_code: int
) -> DataFrame:
    """Generate each string's distinct blocking keys (`edit`, `rest`) for the fuzzy join.

    Two strings are one edit apart if deleting a character from one gives the other, or if deleting
    the character at the same position from both gives the same remainder.
    """
    full_keys = df.selectExpr(
        "*",
        f"explode(array({SAME}, {full_string_edit_code})) AS edit",
        "folded AS rest",
    )
    is_repeated_char = (
        "place > 1 AND substr(folded, place, 1) = substr(folded, place - 1, 1)"
    )
    deletion_keys = (
        df.where("folded <> ''")
        .selectExpr("*", "explode(sequence(1, length(folded))) AS place")
        .selectExpr(
            *df.columns,
            f"explode(IF({is_repeated_char}, array(place), array(place, {deletion_edit_code}))) AS edit",
            "overlay(folded, '', place, 1) AS rest",
        )
    )
    return full_keys.unionByName(deletion_keys)


def suggest_station_names(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Suggest the closest station within edit distance 1 of each unknown term, ignoring case and extra spaces.

    Stations are pre-aggregated by blocking key before the join, so a term matches at most one row
    per key regardless of how many names are similar to it.
    """
    unknown_terms = find_missing_stations(
        requests.select("search_term").distinct(), stations
    )
    terms = unknown_terms.select("search_term", _normalize_name("search_term"))
    names = stations.select(
        "station_id", "station_name", _normalize_name("station_name")
    )
    name_keys = (
        _generate_blocking_keys(names, NAME_LONGER, NAME_SHORTER)
        .groupBy("edit", "rest")
        .agg(
            F.count("*").alias("stations"),
            F.expr("min(struct(station_id, station_name)) AS station"),
        )
    )
    term_keys = _generate_blocking_keys(
        terms.select("folded").distinct(), NAME_SHORTER, NAME_LONGER
    )
    # An exact match also joins on the substitution key at every position, so subtract those duplicates.
    match_count = (
        f"sum(stations) - length(folded) * sum(IF(edit = {SAME}, stations, 0))"
    )
    nearest = f"min(struct(IF(edit = {SAME}, 0, 1) AS distance, station))"
    # Spark's size estimates ignore the explode on both sides, so hint a sort-merge join to prevent a broadcast.
    matches = (
        term_keys.join(name_keys.hint("merge"), ["edit", "rest"])
        .groupBy("folded")
        .agg(F.expr(match_count).alias("match_count"), F.expr(nearest).alias("nearest"))
    )
    return null_safe_join(terms, matches, ["folded"], "left").selectExpr(
        "search_term",
        "coalesce(match_count, 0) AS match_count",
        "nearest.station.*",
        "nearest.distance",
    )
