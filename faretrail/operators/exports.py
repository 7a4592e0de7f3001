"""Map another collector's export to the store's keys.

An export shares route ids with the store, but has its own journey and offer ids and stores timestamps
as epoch seconds. Its contents have not been validated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.algorithms.keys import first_per_key, null_safe_join
from faretrail.functions.money import cents
from faretrail.functions.times import DAY_SECONDS
from faretrail.sources.schemas import JOURNEY_KEY

MAX_EPOCH_SECONDS = 9_999_999_999

AGREEMENT_CATEGORIES = (
    "unmatched",
    "both_unpriced",
    "one_unpriced",
    "other_currency",
    "cheaper",
    "dearer",
    "same_price",
)


def _epoch_to_timestamp(epoch_column: str) -> Column:
    """Convert epoch seconds to a timestamp; out-of-range values (milliseconds or negative) become null."""
    return F.expr(
        f"timestamp_seconds(IF({epoch_column} BETWEEN 0 AND {MAX_EPOCH_SECONDS}, {epoch_column}, NULL))"
    )


def prepare_exported_journeys(
    journey_exports: DataFrame, routes: DataFrame
) -> DataFrame:
    """Add `departure` and `arrival` to each exported journey, and a rejection `reason` if it is invalid."""
    reason_expr = """
        CASE WHEN source_journey_id IS NULL THEN 'no_id'
             WHEN known_route IS NULL THEN 'unknown_route'
             WHEN departure IS NULL OR arrival IS NULL THEN 'bad_time' END
    """
    return (
        journey_exports.join(
            routes.selectExpr("route_id", "true AS known_route"), "route_id", "left"
        )
        .withColumns(
            {
                "departure": _epoch_to_timestamp("departure_epoch"),
                "arrival": _epoch_to_timestamp("arrival_epoch"),
            }
        )
        .withColumn("reason", F.expr(reason_expr))
        .drop("known_route")
    )


def prepare_exported_offers(
    offer_exports: DataFrame, merged_journeys: DataFrame
) -> DataFrame:
    """Add the store's journey key and id and `scrape_ts` to each exported offer, or a rejection `reason`.

    A source id that maps to two different journeys is ambiguous and resolves to neither.
    """
    journey_columns = [*JOURNEY_KEY, "journey_id"]
    journey = F.struct(*journey_columns)
    journey_lookup = merged_journeys.groupBy("source_journey_id").agg(
        F.min(journey).alias("journey"),
        (F.min(journey) != F.max(journey)).alias("is_ambiguous"),
    )
    reason_expr = """
        CASE WHEN run IS NULL THEN 'bad_time'
             WHEN journey IS NULL THEN 'unknown_journey'
             WHEN is_ambiguous THEN 'ambiguous_journey' END
    """
    return (
        null_safe_join(offer_exports, journey_lookup, ["source_journey_id"], "left")
        .withColumn("run", _epoch_to_timestamp("scrape_epoch"))
        .withColumn("reason", F.expr(reason_expr))
        .selectExpr(
            *offer_exports.columns,
            "reason",
            *(
                f"IF(reason IS NULL, journey.{name}, NULL) AS {name}"
                for name in journey_columns
            ),
            "IF(reason IS NULL, run, NULL) AS scrape_ts",
        )
    )


def compute_price_agreement(
    offer_exports: DataFrame,
    journey_exports: DataFrame,
    routes: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Compare the offers a merge would accept with the nearest stored offers, and count the outcomes per route.

    `history` holds the stored offers joined to their journeys. Nothing is written, so this can be used
    as a dry run to decide whether to merge an export.
    """
    valid_journeys = prepare_exported_journeys(journey_exports, routes).where(
        "reason IS NULL"
    )
    valid_offers = prepare_exported_offers(
        offer_exports, valid_journeys.withColumn("journey_id", F.lit(0))
    ).where("reason IS NULL")
    agreement_expr = """
        CASE WHEN partner IS NULL THEN 'unmatched'
             WHEN own.cents IS NULL AND partner.cents IS NULL THEN 'both_unpriced'
             WHEN own.cents IS NULL OR partner.cents IS NULL THEN 'one_unpriced'
             WHEN NOT own.currency <=> partner.currency THEN 'other_currency'
             WHEN own.cents < partner.cents THEN 'cheaper'
             WHEN own.cents > partner.cents THEN 'dearer'
             ELSE 'same_price' END
    """
    classified = _join_nearest_stored_offer(
        valid_offers, history, DAY_SECONDS
    ).withColumn("agreement", F.expr(agreement_expr))
    return classified.groupBy("route_id").agg(
        *(
            F.count_if(F.col("agreement") == name).alias(name)
            for name in AGREEMENT_CATEGORIES
        )
    )


def _join_nearest_stored_offer(
    exported: DataFrame, history: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """As-of join each exported offer (`own`) to its journey's nearest stored offer (`partner`); ties go to the earlier.

    Both sides are unioned and sorted per journey and weekly bucket, so each offer is only compared with its
    two neighbours. A stored offer near a bucket boundary is replicated into the adjacent bucket.
    """
    tolerance_micros = tolerance_seconds * 1_000_000
    dedup_key = [*JOURNEY_KEY, "scrape_ts"]
    scrape_micros = F.unix_micros("scrape_ts").alias("at")
    offer = F.struct(scrape_micros, cents("price").alias("cents"), "currency")
    min_bucket, bucket, max_bucket = (
        F.floor((scrape_micros + offset) / (7 * tolerance_micros))
        for offset in (-tolerance_micros, 0, tolerance_micros)
    )
    exported_offers = first_per_key(exported, dedup_key, ["row_no"]).select(
        *JOURNEY_KEY, scrape_micros, bucket.alias("week"), offer.alias("own")
    )
    stored_offers = first_per_key(history, dedup_key, ["offer_id"]).select(
        *JOURNEY_KEY,
        scrape_micros,
        F.explode(F.sequence(min_bucket, max_bucket)).alias("week"),
        offer.alias("stored"),
    )
    bucket_window = Window.partitionBy(*JOURNEY_KEY, "week").orderBy(
        "at", F.isnull("stored")
    )
    nearest_expr = f"""
        CASE WHEN at - earlier.at <= least(later.at - at, {tolerance_micros}) THEN earlier
             WHEN later.at - at <= {tolerance_micros} THEN later END AS partner
    """
    return (
        exported_offers.unionByName(stored_offers, allowMissingColumns=True)
        .withColumn("earlier", F.expr("lag(stored) IGNORE NULLS").over(bucket_window))
        .withColumn("later", F.expr("lead(stored) IGNORE NULLS").over(bucket_window))
        .where("own IS NOT NULL")
        .selectExpr("route_id", "own", nearest_expr)
    )
