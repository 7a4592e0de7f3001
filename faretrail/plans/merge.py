"""Merge another collector's export into the store without modifying or duplicating stored or archived rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import first_per_key, null_safe_join
from faretrail.operators import exports
from faretrail.operators.sightings import (
    SIGHTING_KEY,
    deduplicate_journeys,
    with_journey_keys,
)
from faretrail.plans.ingest import Inserted, insert_journeys, insert_offers
from faretrail.scratch import checkpoint
from faretrail.sources.schemas import (
    JOURNEY_KEY,
    QUARANTINED_JOURNEYS,
    QUARANTINED_OFFERS,
    ROUTES,
)
from faretrail.sources.store import Store, collect_distinct_days


def merge_journeys(store: Store, journey_exports: DataFrame) -> DataFrame:
    """Insert the export's new journeys and quarantine its invalid rows.

    Returns the valid rows, each with the id and token now in the store.
    """
    return _merge_journeys(store, journey_exports)[0]


def _merge_journeys(
    store: Store, journey_exports: DataFrame
) -> tuple[DataFrame, Inserted]:
    store.require(ROUTES)
    prepared_journeys = checkpoint(
        exports.prepare_exported_journeys(journey_exports, store.read(ROUTES))
    )
    store.append_missing(
        QUARANTINED_JOURNEYS, prepared_journeys.where("reason IS NOT NULL")
    )

    valid_journeys = prepared_journeys.where("reason IS NULL")
    inserted = insert_journeys(store, valid_journeys, order=["row_no"])
    stored_id = F.when(~inserted.is_new, F.col("journey_id")).alias("stored_journey_id")
    journey_mapping = valid_journeys.drop("token").join(
        deduplicate_journeys(inserted.known), JOURNEY_KEY
    )
    return (
        journey_mapping.select(
            "row_no",
            "source_journey_id",
            *JOURNEY_KEY,
            "token",
            stored_id,
            "journey_id",
        ),
        inserted,
    )


def merge_export(
    store: Store, journey_exports: DataFrame, offer_exports: DataFrame
) -> DataFrame:
    """Merge the journeys and then the offers.

    Returns each exported offer with its `outcome` and the price now stored for its key.
    """
    journey_mapping, journeys = _merge_journeys(store, journey_exports)
    prepared_offers = checkpoint(
        exports.prepare_exported_offers(offer_exports, journey_mapping).drop(
            "journey_id"
        )
    )
    store.append_missing(
        QUARANTINED_OFFERS, prepared_offers.where("reason IS NOT NULL")
    )

    deduplicated_offers = first_per_key(
        prepared_offers.where("reason IS NULL"), SIGHTING_KEY, ["row_no"]
    )
    offers = insert_offers(
        store,
        deduplicated_offers,
        collect_distinct_days(prepared_offers, "scrape_ts"),
        journeys.known,
    )

    stored_offers = first_per_key(
        with_journey_keys(offers.known, journeys.known), SIGHTING_KEY, ["offer_id"]
    )
    matched_offers = deduplicated_offers.selectExpr(
        *SIGHTING_KEY, "row_no AS first_row"
    ).join(stored_offers, SIGHTING_KEY)
    outcome = f"""
        CASE WHEN reason IS NOT NULL THEN 'rejected'
             WHEN offer_id <= {offers.above} THEN 'known'
             WHEN row_no = first_row THEN 'inserted'
             ELSE 'repeat' END AS outcome
    """
    return null_safe_join(
        prepared_offers.drop("price", "currency"), matched_offers, SIGHTING_KEY, "left"
    ).selectExpr("row_no", outcome, *JOURNEY_KEY, "scrape_ts", "price", "currency")
