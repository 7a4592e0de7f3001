"""Archive past journeys and their offers to keep the live store small.

A journey's document rarely changes between runs. The archive deduplicates documents per journey, and
offers reference them by a SHA-256 digest, truncated where that is unambiguous. The live store keeps an
index of archived rows, partitioned by day and without documents, so that late runs and exports can be
checked against it without reading the archive.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join, split_by_bloom_filter
from faretrail.functions.times import utc_date
from faretrail.scratch import bucketed, materialize, tidying
from faretrail.sources.schemas import (
    ARCHIVED_JOURNEYS,
    ARCHIVED_OFFERS,
    JOURNEY_KEY,
    JOURNEYS,
    OFFERS,
    PAST_DOCUMENTS,
    PAST_JOURNEYS,
    PAST_OFFERS,
    Table,
)
from faretrail.sources.store import (
    PartitionRewrite,
    Store,
    StoreError,
    collect_distinct_days,
)
from faretrail.sources.tables import (
    COMPRESSION,
    mark_clustered,
    gathered_by_day,
    is_clustered_by_day,
    estimate_task_count,
)

_DOCUMENT_KEY = PAST_DOCUMENTS.key
_SHORT_DIGEST_BYTES = 4
_ID_BLOCK_BITS = 8


def _payload_sha256() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _with_id_block(rows: DataFrame) -> DataFrame:
    """Add the `block` shuffle key. It groups adjacent journey ids, whose rows tend to be similar and compress well."""
    return rows.withColumn("block", F.shiftright("journey_id", _ID_BLOCK_BITS))


@tidying()
def archive_past_journeys(store: Store, archive: Store, cutoff: datetime) -> None:
    """Archive journeys that arrive before `cutoff`, their offers, and late offers of already archived journeys.

    Orphaned offers stay in the live store. Affected day partitions are found from the key columns, and no other
    partition is rewritten or has its documents read. The live store is updated atomically at the end, and only
    if every row can be read back from the archive. An earlier interruption leaves it intact, and a rerun appends
    only the rows still missing from the archive.
    """
    store.require(JOURNEYS, OFFERS)
    for table in (JOURNEYS, OFFERS):
        store.settle_inserts(table)
    is_past = F.col("arrival") < cutoff
    live_offers = store.read(OFFERS.in_full)
    journey_days = collect_distinct_days(store.read(JOURNEYS).where(is_past), "arrival")
    journeys = store.read_days(JOURNEYS.in_full, journey_days)
    past_journeys = journeys.where(is_past)

    past_arrivals = past_journeys.unionByName(
        store.read_referred(ARCHIVED_JOURNEYS.in_full, live_offers)
    )
    past_arrivals = past_arrivals.groupBy("journey_id").agg(
        F.min("arrival").alias("arrival")
    )
    offer_stats = live_offers.groupBy("journey_id").agg(
        F.count("*").alias("offer_count"),
        F.collect_set(utc_date("scrape_ts")).alias("run_days"),
    )
    offer_stats = materialize(
        offer_stats.join(past_arrivals, "journey_id", "left"), "journeys"
    )
    expired_journeys = offer_stats.where("arrival IS NOT NULL")
    run_days = [
        day
        for (day,) in expired_journeys.select(F.explode("run_days"))
        .distinct()
        .collect()
    ]

    rewrites = []
    if run_days:
        offers = store.read_days(OFFERS.in_full, run_days)
        archived_offers = _archive_offers(archive, offers, expired_journeys)
        retained_offers = _get_retained_offers(
            offers, expired_journeys, offer_stats.where("arrival IS NULL")
        )
        rewrites += [
            PartitionRewrite(OFFERS, mark_clustered(retained_offers), run_days),
            PartitionRewrite(ARCHIVED_OFFERS, archived_offers),
        ]
    if journey_days:
        archive.append_missing(PAST_JOURNEYS, past_journeys)
        _verify_archived(
            PAST_JOURNEYS, past_journeys, archive.read_days(PAST_JOURNEYS, journey_days)
        )
        rewrites += [
            PartitionRewrite(JOURNEYS, journeys.where(~is_past), journey_days),
            PartitionRewrite(ARCHIVED_JOURNEYS, past_journeys),
        ]
    if rewrites:
        store.rewrite(*rewrites, archive=archive)


def _get_retained_offers(
    offers: DataFrame, expired_journeys: DataFrame, retained_journeys: DataFrame
) -> DataFrame:
    """Return the offers that remain live, clustered by day.

    Very few rows are shuffled if the input is already clustered by day in small tasks. A Bloom filter of the
    expired journeys rules out most retained offers. A second filter, built from the retained journeys that are
    false positives of the first, finds the rest. Only offers that match both need the exact anti join.
    """
    join_key = ["journey_id"]
    maybe_expired, definitely_retained = split_by_bloom_filter(
        offers, expired_journeys, join_key
    )
    false_positives, _ = split_by_bloom_filter(
        retained_journeys, expired_journeys, join_key
    )
    other_retained = split_by_bloom_filter(maybe_expired, false_positives, join_key)[
        0
    ].join(expired_journeys, join_key, "left_anti")
    if is_clustered_by_day(definitely_retained, OFFERS):
        return definitely_retained.unionByName(gathered_by_day(other_retained, OFFERS))
    return gathered_by_day(definitely_retained.unionByName(other_retained), OFFERS)


def _archive_offers(
    archive: Store, offers: DataFrame, expired_journeys: DataFrame
) -> DataFrame:
    """Write the expired journeys' offers and documents to the archive, verify them, and return those offers."""
    offer_count, days = expired_journeys.select(
        F.sum("offer_count"), F.collect_set(utc_date("arrival"))
    ).first()
    buckets = estimate_task_count(archive.spark, offer_count)
    candidates, _ = split_by_bloom_filter(
        offers.drop("arrival"), expired_journeys, ["journey_id"]
    )
    documents, _ = split_by_bloom_filter(
        archive.read_days(PAST_DOCUMENTS, days), expired_journeys, ["journey_id"]
    )
    staged_offers = _prepare_offers_for_archive(
        candidates, expired_journeys, documents, buckets
    )
    staged_offers = bucketed(
        staged_offers, "offers", "block", buckets, compression=COMPRESSION
    )

    for table, rows in (
        (PAST_DOCUMENTS, staged_offers.where("payload IS NOT NULL")),
        (PAST_OFFERS, staged_offers),
    ):
        has_existing_rows = any(archive.layout().locate(table, days))
        archive.append_missing(table, rows)
        archived_rows = archive.read_days(table, days)
        if has_existing_rows:
            archived_rows, _ = split_by_bloom_filter(archived_rows, rows, table.key)
        _verify_archived(table, rows, archived_rows, buckets)
    return staged_offers


def _prepare_offers_for_archive(
    offers: DataFrame, expired_journeys: DataFrame, documents: DataFrame, buckets: int
) -> DataFrame:
    """Return the expired journeys' offers with `arrival` and `digest`. Only a document's first offer keeps the payload.

    Full digests identify documents, but they do not compress and would be larger than the rest of an offer. Only
    a prefix is stored, unless two documents of a journey share it. Archived `documents` keep their existing digests.
    """
    # Stream offers into the shuffle. A sort would buffer a whole decoded input split, at many times its size on disk.
    rows = offers.withColumn("is_offer", F.lit(True))
    existing_digests = documents.select(
        "journey_id", "digest", _payload_sha256().alias("whole")
    )
    for lookup_rows in (
        existing_digests,
        expired_journeys.select("journey_id", "arrival"),
    ):
        rows = rows.unionByName(lookup_rows, allowMissingColumns=True)
    rows = (
        _with_id_block(rows)
        .repartition(buckets, "block")
        .withColumn("whole", F.coalesce("whole", _payload_sha256()))
    )
    rows = rows.withColumn(
        "short", F.substring(F.coalesce("digest", "whole"), 1, _SHORT_DIGEST_BYTES)
    )

    # All windows share one sort order. Each additional order would sort and buffer the task's documents again.
    order = ("whole", "is_offer", "offer_id")
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    journey_window = (
        Window.partitionBy("block", "journey_id")
        .orderBy("short", *order)
        .rowsBetween(*unbounded_frame)
    )
    prefix_window = Window.partitionBy("block", "journey_id", "short").orderBy(*order)
    running_prefix_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_prefix_window = prefix_window.rowsBetween(*unbounded_frame)
    rows = rows.withColumns(
        {
            "held": F.last(
                F.expr("IF(digest IS NULL, NULL, struct(whole, digest))"),
                ignorenulls=True,
            ).over(running_prefix_window),
            "is_ambiguous": F.min("whole").over(full_prefix_window)
            != F.max("whole").over(full_prefix_window),
            "is_repeat": F.lag(F.expr("IF(is_offer, whole, NULL)")).over(prefix_window)
            == F.col("whole"),
        }
    )
    rows = rows.withColumn("arrival", F.max("arrival").over(journey_window))
    return rows.where("is_offer AND arrival IS NOT NULL").selectExpr(
        *(*offers.drop("payload").columns, "block", "arrival"),
        "IF(is_repeat, NULL, payload) AS payload",
        "CASE WHEN held.whole = whole THEN held.digest WHEN is_ambiguous THEN whole ELSE short END AS digest",
    )


def _verify_archived(
    table: Table, rows: DataFrame, held: DataFrame, buckets: int | None = None
) -> None:
    columns = [
        _payload_sha256().alias(name) if name == "payload" else name
        for name in table.columns
    ]
    held = held.select(columns)
    if buckets:
        # Co-partition the archived rows with the bucketed staged rows, so that the staged rows need no shuffle.
        held = _with_id_block(held).repartition(buckets, "block")
        columns = [*columns, "block"]
    combined = held.withColumn("is_held", F.lit(True)).union(
        rows.select(*columns, F.lit(False))
    )
    if (
        not combined.groupBy(held.columns)
        .agg(F.bool_or("is_held").alias("is_held"))
        .where("NOT is_held")
        .isEmpty()
    ):
        raise StoreError(
            f"The archive does not give back all {table.name}; the live store is unchanged"
        )


def read_full_history(store: Store, archive: Store) -> tuple[DataFrame, DataFrame]:
    """Return live and archived journeys and offers with their `place`. Rows an interrupted job left in both count as live."""
    return _read_combined_history(store, archive, F.col("payload"))


def _read_combined_history(
    store: Store, archive: Store, payload: Column
) -> tuple[DataFrame, DataFrame]:
    """Like `read_full_history`, but project each document through `payload` first, so that only the result is shuffled."""
    documents = archive.read(PAST_DOCUMENTS).select(
        *_DOCUMENT_KEY, payload.alias("payload")
    )
    archived_offers = _read_archived_offers(store, archive).join(
        documents, _DOCUMENT_KEY, "left"
    )
    archived_journeys = archive.read(PAST_JOURNEYS).join(
        store.read(JOURNEYS), "journey_id", "left_anti"
    )
    live_offers = store.read(OFFERS).withColumn("payload", payload)
    return _union_live_and_archived(
        store.read(JOURNEYS), archived_journeys
    ), _union_live_and_archived(live_offers, archived_offers)


def _read_archived_offers(store: Store, archive: Store) -> DataFrame:
    """Return the archived offers listed in the store's index, which excludes those superseded by a revision.

    The index lists only rows that were verified in the archive. An id that occurs exactly once on each side is
    therefore the same offer in both, and only the remaining ids are compared on the full key.
    """
    past_offers = archive.read(PAST_OFFERS)
    index = store.read(ARCHIVED_OFFERS.in_full).select(*PAST_OFFERS.key)
    ids = past_offers.selectExpr("offer_id", "true AS is_past").union(
        index.selectExpr("offer_id", "false")
    )
    # Ids rarely repeat within a task, so partial aggregation before the shuffle would only widen the rows.
    id_matches = (
        ids.repartition("offer_id")
        .groupBy("offer_id")
        .agg(F.expr("count(*) = 2 AND count_if(is_past) = 1 AS ok"))
    )
    unmatched_ids = id_matches.where("NOT ok OR offer_id IS NULL")
    maybe_unmatched, matched = split_by_bloom_filter(
        past_offers, unmatched_ids, ["offer_id"]
    )
    return matched.union(
        null_safe_join(
            maybe_unmatched,
            split_by_bloom_filter(index, unmatched_ids, ["offer_id"])[0],
            PAST_OFFERS.key,
            "left_semi",
        )
    )


def _union_live_and_archived(live: DataFrame, archived: DataFrame) -> DataFrame:
    return live.selectExpr("*", "'live' AS place").union(
        archived.selectExpr(*live.columns, "'archive' AS place")
    )


def compute_connection_totals(store: Store, archive: Store) -> DataFrame:
    """Aggregate live and archived journeys and offers for each route, departure and arrival that has offers.

    `journey_rows` is always 1 in a consistent history, and `journey_id` is the lowest id in the group.
    """
    journeys, _ = read_full_history(store, archive)
    offers = _union_live_and_archived(
        store.read(OFFERS).drop("payload"), _read_archived_offers(store, archive)
    )
    offer_stats = offers.groupBy("journey_id").agg(
        F.count("*").alias("offer_count"),
        F.count("price").alias("priced_count"),
        F.min("price").alias("min_price"),
        F.max("scrape_ts").alias("last_seen"),
    )
    return (
        journeys.join(offer_stats, "journey_id", "left")
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.count("*").alias("journey_rows"),
            F.min("journey_id").alias("journey_id"),
            F.min("place").alias("place"),
            F.sum("offer_count").alias("offer_count"),
            F.sum("priced_count").alias("priced_count"),
            F.min("min_price").alias("min_price"),
            F.max("last_seen").alias("last_seen"),
        )
        .where("offer_count > 0")
    )


def summarize_journey_storage(store: Store, archive: Store) -> DataFrame:
    """Return each journey's storage location, offer totals, and the count and size of the documents actually stored."""
    journeys, offers = _read_combined_history(store, archive, F.octet_length("payload"))
    offer_stats = offers.groupBy("journey_id").agg(
        F.count("*").alias("offer_count"),
        F.count("price").alias("priced_count"),
        F.max("scrape_ts").alias("last_seen"),
        F.count("payload").alias("payloads"),
        F.sum("payload").alias("payload_bytes"),
    )
    total_bytes = F.sum(F.octet_length("payload"))
    document_stats = (
        archive.read(PAST_DOCUMENTS)
        .groupBy("journey_id")
        .agg(F.count("*").alias("documents"), total_bytes.alias("bytes"))
    )
    return (
        journeys.join(offer_stats, "journey_id", "left")
        .join(document_stats, "journey_id", "left")
        .fillna(
            0,
            [
                "offer_count",
                "priced_count",
                "payloads",
                "payload_bytes",
                "documents",
                "bytes",
            ],
        )
        .selectExpr(
            *(
                "journey_id",
                "route_id",
                "place",
                "offer_count",
                "priced_count",
                "last_seen",
                "payload_bytes",
            ),
            "IF(place = 'archive', documents, payloads) AS held_payloads",
            "IF(place = 'archive', bytes, payload_bytes) AS held_bytes",
        )
    )
