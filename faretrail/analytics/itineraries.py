"""Queries on the stored JSON payloads: transfers, trains, segments, booking tokens and field profiling."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.graphs import connected_components
from faretrail.algorithms.keys import (
    first_per_key,
    null_safe_join,
    split_by_bloom_filter,
)
from faretrail.algorithms.quantiles import exact_quantiles
from faretrail.functions.columns import with_pushdown_barrier, bind_once
from faretrail.functions.documents import JOURNEY_FIELDS, parse_json_object, rides
from faretrail.functions.times import parse_timestamp, seconds_between
from faretrail.operators.history import build_fare_history
from faretrail.scratch import checkpoint
from faretrail.sources.schemas import OFFER_KEY


def transfer_premium(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Aggregate fares and travel times by route, number of transfers and combination of train products."""
    schema = "legs array<struct<walking boolean, line struct<product string>>>"
    train_legs = rides(parse_json_object("payload", schema)["legs"])
    products_sql = "transform(rides, ride -> coalesce(ride.line.product, 'unknown'))"
    # Parse payloads before the join to avoid shuffling them.
    parsed_offers = (
        offers.select(
            "journey_id",
            "scrape_ts",
            "price",
            "currency",
            with_pushdown_barrier(train_legs).alias("rides"),
        )
        .where("array_size(rides) > 0")
        .selectExpr(
            "* EXCEPT (rides)",
            "array_size(rides) - 1 AS transfers",
            f"array_join(sort_array(array_distinct({products_sql})), '+') AS products",
        )
    )
    return (
        build_fare_history(parsed_offers, journeys)
        .where("scrape_ts <= departure")
        .groupBy("route_id", "transfers", "products")
        .agg(
            F.count("*").alias("offer_count"),
            F.count_distinct("journey_id").alias("journey_count"),
            F.min("price").alias("min_price"),
            F.avg("price").alias("mean_price"),
            (F.avg(seconds_between("departure", "arrival")) / 60).alias("mean_minutes"),
        )
    )


def train_changes(offers: DataFrame) -> DataFrame:
    """Extract the transfers from each journey's latest payload, with `station_id` and `wait` in seconds."""
    offers_with_payload = offers.where("payload IS NOT NULL")
    latest_keys = offers_with_payload.groupBy("journey_id").agg(
        F.max("scrape_ts").alias("scrape_ts")
    )
    candidates, _ = split_by_bloom_filter(offers_with_payload, latest_keys, OFFER_KEY)

    def build_transfer(inbound: Column, outbound: Column) -> Column:
        wait = seconds_between(
            parse_timestamp(inbound.plannedArrival),
            parse_timestamp(outbound.plannedDeparture),
        )
        return F.struct(inbound.destination.id.alias("station_id"), wait.alias("wait"))

    def extract_transfers(train_legs: Column) -> Column:
        return F.zip_with(
            train_legs, F.slice(train_legs, 2, F.array_size(train_legs)), build_transfer
        )

    # The Bloom filter drops most older payloads before parsing, and only the extracted transfers are shuffled.
    transfers = bind_once(
        rides(parse_json_object("payload", JOURNEY_FIELDS)["legs"]), extract_transfers
    ).alias("changes")
    parsed_offers = candidates.select(*OFFER_KEY, "route_id", transfers)
    latest = first_per_key(parsed_offers, ["journey_id"], [F.desc("scrape_ts")])
    return latest.select("route_id", F.inline("changes")).dropna()


def transfer_station_waits(offers: DataFrame, tight_seconds: int = 300) -> DataFrame:
    """Compute transfer counts and wait time statistics per station."""
    transfers = checkpoint(train_changes(offers))
    wait_stats = transfers.groupBy("station_id").agg(
        F.count("*").alias("change_count"),
        F.count_distinct("route_id").alias("route_count"),
        F.count_if(F.col("wait") < tight_seconds).alias("tight_count"),
        F.min("wait").alias("min_wait"),
        F.max("wait").alias("max_wait"),
    )
    medians = exact_quantiles(transfers, ["station_id"], "wait", {"median_wait": 0.5})
    return wait_stats.join(medians.select("station_id", "median_wait"), "station_id")


def frequent_segments(offers: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the station-to-station segments that make up at least `min_share` of all rides in the payloads.

    Counts are exact: partial aggregation limits the shuffle to each partition's distinct segments,
    which is cheap compared with the JSON parsing.
    """
    schema = "legs array<struct<walking boolean, origin struct<id string>, destination struct<id string>>>"
    segments = (
        offers.select(F.inline(rides(parse_json_object("payload", schema)["legs"])))
        .selectExpr("origin.id AS origin_id", "destination.id AS destination_id")
        .dropna()
    )
    counts = checkpoint(
        segments.groupBy(*segments.columns).agg(F.count("*").alias("ride_estimate"))
    )
    total_rides = counts.select(F.sum("ride_estimate")).scalar()
    return counts.where(F.col("ride_estimate") >= total_rides * min_share)


def payload_field_census(offers: DataFrame) -> DataFrame:
    """Profile the top-level, price and leg fields of the payloads: occurrence counts and first and last seen times.

    Field names are not known in advance, so Spark's JSON parser cannot be given a schema. Each task
    parses its payloads once in Python and emits one row per field per Arrow batch.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def extract_fields(document: dict) -> frozenset[tuple[str, bool]]:
        """Return a (path, is non-null) pair for each field."""
        legs = document["legs"] if isinstance(document.get("legs"), list) else []
        objects = [
            ("", document),
            ("price.", document.get("price")),
            *(("legs.", leg) for leg in legs),
        ]
        return frozenset(
            (prefix + name, value is not None)
            for prefix, obj in objects
            if isinstance(obj, dict)
            for name, value in obj.items()
        )

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_json = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=reject_constant
        ).decode
        for batch in batches:
            runs_by_field_set = defaultdict(list)
            for payload, run in zip(
                batch["payload"].to_numpy(zero_copy_only=False), batch["run"].to_numpy()
            ):
                with suppress(ValueError, RecursionError):
                    if isinstance(
                        document := parse_json(payload.decode(errors="replace")), dict
                    ):
                        runs_by_field_set[extract_fields(document)].append(run)
            stats_by_path = defaultdict(list)
            for fields, runs in runs_by_field_set.items():
                run_range = min(runs), max(runs)
                for path in {path for path, _ in fields}:
                    stats_by_path[path].append(
                        (len(runs), len(runs) * ((path, True) in fields), *run_range)
                    )
            if stats_by_path:
                paths = pa.array(
                    [path.encode(errors="replace") for path in stats_by_path],
                    pa.string(),
                )
                stat_columns = zip(*(zip(*stats) for stats in stats_by_path.values()))
                totals = [
                    list(map(agg_fn, values))
                    for agg_fn, values in zip((sum, sum, min, max), stat_columns)
                ]
                yield pa.record_batch(
                    [paths, *totals],
                    names=["field_path", "offers", "filled", "first", "last"],
                )

    payloads = offers.where("payload IS NOT NULL").selectExpr(
        "binary(payload)", "unix_micros(scrape_ts) AS run"
    )
    return (
        payloads.mapInArrow(
            count_fields,
            "field_path string, offers long, filled long, first long, last long",
        )
        .groupBy("field_path")
        .agg(
            F.sum("offers").alias("offer_count"),
            F.sum("filled").alias("filled_count"),
            F.timestamp_micros(F.min("first")).alias("first_seen"),
            F.timestamp_micros(F.max("last")).alias("last_seen"),
        )
    )


def journey_lineage(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Group journeys on the same route that share booking tokens, such as versions of a rescheduled train."""
    token = parse_json_object("payload", "refreshToken string")["refreshToken"]
    offer_tokens = offers.select(
        "journey_id", with_pushdown_barrier(token).alias("token")
    )
    tokens = (
        offer_tokens.unionByName(journeys.select("journey_id", "token"))
        .where("token <> ''")
        .distinct()
    )
    tokens = checkpoint(
        tokens.join(journeys.select("journey_id", "route_id"), "journey_id")
    )

    # Link each journey to the lowest journey id with the same token, which connects them without all-pairs edges.
    token_groups = tokens.groupBy("route_id", "token").agg(
        F.min("journey_id").alias("first_holder"), F.count("*").alias("holders")
    )
    edges = null_safe_join(
        tokens, token_groups.where("holders > 1"), ["route_id", "token"]
    )
    components = connected_components(edges.select("journey_id", "first_holder")).toDF(
        "journey_id", "lineage_id"
    )

    sizes = components.groupBy("lineage_id").agg(
        (F.count("*") + 1).alias("lineage_size")
    )
    members = journeys.join(components, "journey_id", "left").selectExpr(
        "journey_id", "route_id", "coalesce(lineage_id, journey_id) AS lineage_id"
    )
    return null_safe_join(members, sizes, ["lineage_id"], "left").fillna(
        1, ["lineage_size"]
    )
