"""Tables of current fares and running aggregates, updated incrementally from a stream of offers.

Offers may arrive out of order. The running aggregates assume deduplicated offers, as in the store's table.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretrail.operators.history import filter_priced_offers, with_days_in_advance
from faretrail.operators.sightings import with_revised_prices
from faretrail.scratch import checkpoint
from faretrail.sources.batches import (
    AppendTable,
    UpsertTable,
    partition_by_id_range,
    partition_by_period,
)
from faretrail.sources.schemas import JOURNEYS, OFFER_REVISIONS, OFFERS, Table
from faretrail.streaming.files import (
    Source,
    StreamJob,
    process_available_batches,
    read_revision_stream,
    read_stream,
    resolve_store,
)

ROUTES_PER_PARTITION = 1 << 14

_PRICE_RANGE_COLUMNS = {
    "offer_count": "bigint",
    "min_price": "double",
    "max_price": "double",
}

LATEST_FARES = Table(
    "latest_fares",
    {
        "journey_id": "bigint",
        "offer_id": "bigint",
        "route_id": "bigint",
        "scrape_ts": "timestamp",
        "price": "double",
        "currency": "string",
        "offer_count": "bigint",
    },
    key=["journey_id"],
)
ROLLING_PRICES = Table(
    "rolling_prices",
    {
        "route_id": "bigint",
        "window_start": "timestamp",
        **_PRICE_RANGE_COLUMNS,
        "mean_price": "double",
    },
    key=["route_id", "window_start"],
)
_SESSION_STATS_COLUMNS = {
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "offer_count": "bigint",
    "priced_count": "bigint",
}
COLLECTION_SPELLS = Table(
    "collection_spells",
    {"route_id": "bigint", "slot": "timestamp", **_SESSION_STATS_COLUMNS},
    key=["route_id", "slot"],
)
# A row is added when a journey ID is first seen. Offers are buffered in `held` until the journey record arrives.
KNOWN_JOURNEYS = Table(
    "known_journeys",
    {
        "journey_id": "bigint",
        "route_id": "bigint",
        "departure": "timestamp",
        "held": "array<struct<scrape_ts: timestamp, price: double>>",
    },
    key=["journey_id"],
)
LEAD_TIME_TOTALS = Table(
    "lead_time_totals",
    {
        "route_id": "bigint",
        "days_in_advance": "int",
        **_PRICE_RANGE_COLUMNS,
        "price_sum": "double",
        "last_seen": "timestamp",
    },
    key=["route_id", "days_in_advance"],
)


class LatestFares(StreamJob):
    """The latest offer and the offer count per journey, regardless of arrival order.

    The state tracks each journey's scrape timestamps, so a redelivered offer is counted once. If the source
    is a store, its price revisions are consumed too, so fares match the prices in the store.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, LATEST_FARES)
        self._table = UpsertTable(
            spark, folder, LATEST_FARES, partition_by_id_range("journey_id")
        )
        self._revisions = AppendTable(
            spark, f"{folder}/{LATEST_FARES.name}", OFFER_REVISIONS
        )

    def update(self, offer_source: Source) -> None:
        latest_offer = F.max_by(
            F.struct("offer_id", "route_id", "scrape_ts", "price", "currency"),
            "scrape_ts",
        )
        updates_df = (
            read_stream(self.spark, offer_source, OFFERS)
            .groupBy("journey_id")
            .agg(
                latest_offer.alias("newest"),
                F.size(F.collect_set("scrape_ts")).cast("long").alias("offer_count"),
            )
            .select("journey_id", "newest.*", "offer_count")
        )
        process_available_batches(
            updates_df, self._table.upsert, self.progress, "update"
        )
        store = resolve_store(self.spark, offer_source, OFFERS)
        if store and (revisions_df := read_revision_stream(store)) is not None:
            process_available_batches(
                revisions_df, self._revisions.append, f"{self.progress}-of-revisions"
            )

    def read(self) -> DataFrame:
        return with_revised_prices(self._table.read(), self._revisions.read())


class RollingRoutePrices(StreamJob):
    """Price statistics per route over seven-day sliding windows that start at each UTC midnight.

    There is no watermark, because late data must always be counted. Like the table, the state has one row
    per route and window, and a batch updates only the windows its offers fall in.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, ROLLING_PRICES)
        self._table = UpsertTable(
            spark, folder, ROLLING_PRICES, partition_by_period("window_start", 64)
        )

    def update(self, offer_source: Source) -> None:
        updates_df = (
            filter_priced_offers(read_stream(self.spark, offer_source, OFFERS))
            .select("route_id", "scrape_ts", "price")
            .groupBy("route_id", F.window("scrape_ts", "7 days", "1 day"))
            .agg(
                F.count("*").alias("offer_count"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
                F.avg("price").alias("mean_price"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        process_available_batches(
            updates_df, self._table.upsert, self.progress, "update"
        )

    def read(self) -> DataFrame:
        return self._table.read()


class CollectionSpells(StreamJob):
    """Collection sessions per route, including open ones. A gap longer than `max_gap` starts a new session.

    The table has one row per route and time slot of length `max_gap`, so a slot never spans two sessions
    and a batch writes only its own slots. Adjacent slots are merged into sessions on read, so late data
    can still close a gap.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = timedelta(hours=84)
    ) -> None:
        super().__init__(spark, folder, COLLECTION_SPELLS)
        self._pause = max_gap // timedelta(microseconds=1)
        self._table = UpsertTable(
            spark, folder, COLLECTION_SPELLS, partition_by_period("slot", 64)
        )

    def update(self, offer_source: Source) -> None:
        slot = F.timestamp_micros(
            F.floor(F.unix_micros("scrape_ts") / self._pause) * self._pause
        ).alias("slot")
        aggregates = (
            F.min("scrape_ts"),
            F.max("scrape_ts"),
            F.count("*"),
            F.count("price"),
        )
        slots_df = (
            read_stream(self.spark, offer_source, OFFERS)
            .groupBy("route_id", slot)
            .agg(*self._named(aggregates))
        )
        process_available_batches(slots_df, self._table.upsert, self.progress, "update")

    def read(self) -> DataFrame:
        route_window = Window.partitionBy("route_id").orderBy("slot")
        gap_micros = F.unix_micros("first_seen") - F.unix_micros(
            F.lag("last_seen").over(route_window)
        )
        sessionized_df = self._table.read().withColumn(
            "spell", F.count_if(gap_micros > self._pause).over(route_window)
        )
        aggregates = (
            F.min("first_seen"),
            F.max("last_seen"),
            F.sum("offer_count"),
            F.sum("priced_count"),
        )
        return (
            sessionized_df.groupBy("route_id", "spell")
            .agg(*self._named(aggregates))
            .drop("spell")
        )

    @staticmethod
    def _named(aggregates: tuple[Column, ...]) -> list[Column]:
        return [
            aggregate.alias(name)
            for aggregate, name in zip(aggregates, _SESSION_STATS_COLUMNS, strict=True)
        ]


class LeadTimeSummary(StreamJob):
    """Price statistics per route and lead time in days, from independent streams of offers and journeys.

    A stream-stream join would keep every offer in state indefinitely. Instead, an offer is buffered only
    until its journey arrives, and is then aggregated into the totals. A batch reads only the partitions
    of both tables that contain its journeys and routes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, LEAD_TIME_TOTALS)
        self._journeys = UpsertTable(
            spark, folder, KNOWN_JOURNEYS, partition_by_id_range("journey_id")
        )
        self._totals = UpsertTable(
            spark,
            folder,
            LEAD_TIME_TOTALS,
            partition_by_id_range("route_id", ROUTES_PER_PARTITION),
        )

    def update(self, offer_source: Source, journey_source: Source) -> None:
        offers_df = filter_priced_offers(read_stream(self.spark, offer_source, OFFERS))
        offers_df = offers_df.select(
            "journey_id", F.array(F.struct("scrape_ts", "price")).alias("held")
        )
        journeys_df = read_stream(self.spark, journey_source, JOURNEYS).select(
            "journey_id", "route_id", "departure"
        )
        events_df = offers_df.unionByName(journeys_df, allowMissingColumns=True)
        process_available_batches(events_df, self._apply, self.progress)

    def read(self) -> DataFrame:
        return self._totals.read().selectExpr(
            *LEAD_TIME_TOTALS.key,
            *_PRICE_RANGE_COLUMNS,
            "price_sum / offer_count AS mean_price",
            "last_seen",
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self._journeys.lookup(
            batch_df.select("journey_id"), up_to=batch_id - 1
        )
        journeys_df = checkpoint(
            batch_df.unionByName(
                state_df.withColumn("was_known", F.isnotnull("route_id")),
                allowMissingColumns=True,
            )
            .groupBy("journey_id")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("route_id", "departure", "was_known")
                ),
                F.flatten(F.collect_list("held")).alias("held"),
            )
        )
        updates_df = journeys_df.where("was_known IS NOT TRUE").withColumn(
            "held", F.expr("IF(route_id IS NULL, held, NULL)")
        )
        self._journeys.upsert(updates_df, batch_id)

        matched_df = journeys_df.where("route_id IS NOT NULL").select(
            "route_id", "departure", F.inline("held")
        )
        increments_df = with_days_in_advance(matched_df).selectExpr(
            *LEAD_TIME_TOTALS.key,
            "1L AS offer_count",
            "price AS min_price",
            "price AS max_price",
            "price AS price_sum",
            "scrape_ts AS last_seen",
        )
        totals_df = (
            increments_df.unionByName(
                self._totals.lookup(
                    increments_df.select(*LEAD_TIME_TOTALS.key), up_to=batch_id - 1
                )
            )
            .groupBy(*LEAD_TIME_TOTALS.key)
            .agg(
                F.sum("offer_count").alias("offer_count"),
                F.min("min_price").alias("min_price"),
                F.max("max_price").alias("max_price"),
                F.sum("price_sum").alias("price_sum"),
                F.max("last_seen").alias("last_seen"),
            )
        )
        self._totals.upsert(totals_df, batch_id)
