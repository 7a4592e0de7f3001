"""Derive journeys and offers from observations (accepted search results).

Itineraries with the same route, departure and arrival are one journey, and each run has one offer per
journey. Deduplication keeps the entire first observation, even if it has no price or a later one is cheaper.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.algorithms.keys import first_per_key, split_by_bloom_filter
from faretrail.algorithms.numbering import assign_ids
from faretrail.functions.columns import with_pushdown_barrier
from faretrail.functions.documents import (
    JOURNEY_FIELDS,
    lacks_station,
    parse_json_object,
    rides,
)
from faretrail.functions.slimming import payload_json
from faretrail.functions.times import truncate_to_seconds
from faretrail.metrics import ObservedMetrics
from faretrail.scratch import materialize
from faretrail.sources.schemas import JOURNEY_KEY, OFFER_KEY, PAGE_KEY, RESULT_KEY
from faretrail.sources.tables import mark_clustered, estimate_task_count

SIGHTING_ORDER = ("scrape_ts", "travel_date", "page_no", "pos")
SIGHTING_KEY = [*JOURNEY_KEY, "scrape_ts"]


def new_journeys(
    observations: DataFrame,
    journeys: DataFrame,
    above: int,
    order_by: Sequence[str] = SIGHTING_ORDER,
) -> DataFrame:
    """Return the journeys not yet stored, each with its first token and a new id greater than `above`."""
    first_seen = first_per_key(observations, JOURNEY_KEY, order_by).select(
        *JOURNEY_KEY, "token"
    )
    return assign_ids(
        first_seen.join(journeys, JOURNEY_KEY, "left_anti"),
        JOURNEY_KEY,
        "journey_id",
        above,
    )


def resolve_journey_ids(df: DataFrame, journeys: DataFrame) -> DataFrame:
    """Add the stored `journey_id` with an inner join on route, departure and arrival."""
    return df.join(journeys.select(*JOURNEY_KEY, "journey_id"), JOURNEY_KEY)


def get_first_offers(observations: DataFrame) -> DataFrame:
    """Return the first observation of each journey in each run.

    `scrape_ts` becomes the run's start time truncated to seconds, and `seen_at` holds the source result's key.
    """
    with_run = observations.withColumn("run", truncate_to_seconds("scrape_ts"))
    return first_per_key(with_run, [*JOURNEY_KEY, "run"], SIGHTING_ORDER).selectExpr(
        *JOURNEY_KEY,
        "run AS scrape_ts",
        "price",
        "currency",
        f"struct({', '.join(RESULT_KEY)}) AS seen_at",
    )


def deduplicate_journeys(journeys: DataFrame) -> DataFrame:
    """Keep the journey with the lowest id per route, departure and arrival. Imported history may have duplicates."""
    return first_per_key(journeys, JOURNEY_KEY, ["journey_id"])


def with_journey_keys(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Add the route, departure and arrival of each offer's journey."""
    return offers.drop("route_id").join(
        journeys.select("journey_id", *JOURNEY_KEY), "journey_id"
    )


def new_offers(
    candidates: DataFrame, journeys: DataFrame, offers: DataFrame, above: int
) -> DataFrame:
    """Return candidates with no stored offer for their journey and run, adding `journey_id` and `offer_id` > `above`."""
    possible_matches, _ = split_by_bloom_filter(
        offers,
        resolve_journey_ids(candidates.select(*SIGHTING_KEY), journeys),
        OFFER_KEY,
    )
    unmatched = candidates.join(
        with_journey_keys(possible_matches, journeys), SIGHTING_KEY, "left_anti"
    )
    return assign_ids(
        resolve_journey_ids(unmatched, deduplicate_journeys(journeys)),
        OFFER_KEY,
        "offer_id",
        above,
    )


def find_offer_revisions(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the stored offers superseded by a candidate seen earlier in the same run, with its price and `seen_at`.

    `offers` must be read in full. The previous values are returned as `former_price` and `former_currency`.
    Imported or merged offers have no `seen_at` and are never revised.
    """
    previous_cols = (
        f"{name} AS former_{name}" for name in ("price", "currency", "seen_at")
    )
    stored = offers.where("seen_at IS NOT NULL").selectExpr(
        *OFFER_KEY, "offer_id", "insert_no", *previous_cols
    )
    return (
        candidates.join(stored, OFFER_KEY)
        .where("seen_at < former_seen_at")
        .drop("former_seen_at", "departure")
    )


def with_revised_prices(offers: DataFrame, revisions: DataFrame) -> DataFrame:
    """Update each row with the price and currency of the earliest known observation of its `offer_id`.

    The update is idempotent and independent of the order in which the revisions were made.
    """
    earliest = revisions.groupBy("offer_id").agg(
        F.min_by(F.struct("price", "currency"), "seen_at").alias("revised")
    )
    price_cols = {
        name: F.expr(f"IF(revised IS NULL, {name}, revised.{name})")
        for name in ("price", "currency")
    }
    return (
        offers.join(earliest, "offer_id", "left")
        .withColumns(price_cols)
        .select(offers.columns)
    )


def with_payloads(offers: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each offer's compacted JSON document from its source page as `payload`.

    Running this last keeps the JSON out of earlier shuffles and compacts only the documents that are stored.
    Offers and documents are range-partitioned by time, so the result can be written by day without another shuffle.
    """
    metrics = ObservedMetrics(row_count=F.count("*"))
    offers = materialize(metrics.watch(offers), "offers")
    result_keys = offers.select("seen_at.*")
    documents, _ = split_by_bloom_filter(
        pages.select(*PAGE_KEY, F.posexplode("journeys").alias("pos", "payload")),
        result_keys,
        RESULT_KEY,
    )
    documents = documents.select(F.struct(*RESULT_KEY).alias("seen_at"), "payload")
    combined = offers.withColumn("is_offer", F.lit(True)).unionByName(
        documents, allowMissingColumns=True
    )
    combined = combined.repartitionByRange(
        estimate_task_count(offers.sparkSession, metrics["row_count"]), "seen_at"
    )
    payload = F.first("payload", ignorenulls=True).over(Window.partitionBy("seen_at"))
    enriched = (
        combined.withColumn("payload", payload).where("is_offer").drop("is_offer")
    )
    return mark_clustered(enriched.withColumn("payload", payload_json("payload")))


def compact_documents(documents: DataFrame) -> DataFrame:
    """Add the compacted payload, leg counts and stop ids. Drop documents with no legs or a ride missing a station."""
    legs = parse_json_object("document", JOURNEY_FIELDS)["legs"]
    parsed = documents.withColumn("legs", with_pushdown_barrier(legs)).withColumn(
        "rides", rides("legs")
    )
    stop_ids_expr = "ride -> concat(coalesce(ride.origin.id, '?'), ',', coalesce(ride.destination.id, '?'))"
    return parsed.where(
        (F.array_size("legs") > 0) & ~F.exists("rides", lacks_station)
    ).select(
        *documents.columns,
        payload_json("document").alias("payload"),
        F.expr("array_size(rides) AS ride_count"),
        F.expr("array_size(legs) - array_size(rides) AS walk_count"),
        F.expr(f"array_join(transform(rides, {stop_ids_expr}), ',') AS stop_ids"),
    )


def find_missed_lower_prices(observations: DataFrame) -> DataFrame:
    """Return the offers whose retained first price is null or higher than another price seen in the same run."""
    return (
        observations.groupBy(
            *JOURNEY_KEY, truncate_to_seconds("scrape_ts").alias("run")
        )
        .agg(
            F.min_by("price", F.struct(*SIGHTING_ORDER)).alias("kept_price"),
            F.min("price").alias("best_price"),
            F.count("*").alias("sightings"),
        )
        .where("best_price IS NOT NULL AND NOT kept_price <=> best_price")
        .withColumnRenamed("run", "scrape_ts")
    )
