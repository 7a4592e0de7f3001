"""Streaming alert jobs. Each alert is written to a table exactly once; delivery is handled downstream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join
from faretrail.functions.documents import truncate_text
from faretrail.functions.money import cents, is_fare
from faretrail.operators.pages import failures, classify_search_results
from faretrail.operators.searches import is_debug_search
from faretrail.scratch import checkpoint, tidying
from faretrail.settings import DEFAULT_RULES, SearchRules
from faretrail.sources.batches import (
    AppendTable,
    UpsertTable,
    partition_by_id_range,
    partition_by_period,
)
from faretrail.sources.schemas import (
    JOURNEY_PAGES,
    OFFER_KEY,
    OFFERS,
    PAGE_KEY,
    PAGE_KEY_COLUMNS,
    REJECTS,
    Table,
)
from faretrail.streaming.files import (
    Source,
    StreamJob,
    process_available_batches,
    read_stream,
)
from faretrail.streaming.searches import OpenSearchBuffer

FAILURE_OUTBOX = Table(
    "failure_outbox",
    {**PAGE_KEY_COLUMNS, "headline": "string", "detail": "string"},
    key=PAGE_KEY,
)
REJECT_OUTBOX = Table(
    "reject_outbox",
    {
        **PAGE_KEY_COLUMNS,
        "pos": "int",
        "scope": "string",
        "reason": "string",
        "arrival": "timestamp",
        "detail": "string",
    },
    key=REJECTS.key,
)
PRICE_DROPS = Table(
    "price_drops",
    {
        "journey_id": "bigint",
        "scrape_ts": "timestamp",
        "route_id": "bigint",
        "price_cents": "bigint",
        "previous_low_cents": "bigint",
    },
    key=OFFER_KEY,
)
LOWEST_FARES = Table(
    "lowest_fares",
    {"journey_id": "bigint", "scrape_ts": "timestamp", "price_cents": "bigint"},
    key=OFFER_KEY,
)


class FailureAlerts(StreamJob):
    """Emit one alert per failed request, even if its page is duplicated or arrives late.

    Debug searches are excluded. The streaming state holds only the keys of the failed pages.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: SearchRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, FAILURE_OUTBOX)
        self.rules = rules
        self._outbox = AppendTable(spark, folder, FAILURE_OUTBOX)

    def update(self, pages_path: str) -> None:
        alerts_df = (
            read_stream(self.spark, pages_path, JOURNEY_PAGES)
            .where(F.isnotnull("error_text") & ~is_debug_search(self.rules))
            .select(*PAGE_KEY, truncate_text("error_text").alias("detail"))
            .dropDuplicates(PAGE_KEY)
            .withColumn("headline", F.substring_index("detail", "\n", 1))
        )
        process_available_batches(alerts_df, self._outbox.append, self.progress)

    def read(self) -> DataFrame:
        return self._outbox.read()


class RejectAlerts(StreamJob):
    """Emit one alert per aborted search and per rejected result, regardless of page arrival order.

    A page is evaluated only once all preceding pages have arrived, so alerts are never retracted. Failed
    requests are handled by `FailureAlerts`, and debug searches are excluded.
    """

    reads_documents = True

    def __init__(
        self, spark: SparkSession, folder: str, rules: SearchRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, REJECT_OUTBOX)
        self.rules = rules
        self._outbox = UpsertTable(
            spark, folder, REJECT_OUTBOX, partition_by_period("scrape_ts", 64)
        )
        self._open = OpenSearchBuffer(spark, f"{folder}/{REJECT_OUTBOX.name}")

    def update(self, pages_path: str) -> None:
        pages_df = read_stream(self.spark, pages_path, JOURNEY_PAGES).where(
            ~is_debug_search(self.rules)
        )
        process_available_batches(pages_df, self._apply, self.progress)

    def read(self) -> DataFrame:
        return self._outbox.read()

    @tidying()
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pages_df = self._open.pages_to_read(batch_df, batch_id)
        classified_df = checkpoint(classify_search_results(pages_df, self.rules))
        rejects_df = failures(
            classified_df, "IF(verdict = 'bad_departure', arrival, NULL) AS arrival"
        )
        rejects_df = rejects_df.where("reason <> 'request_failed'")
        existing_alerts_df = self._outbox.lookup(
            rejects_df.select(*REJECT_OUTBOX.key), up_to=batch_id - 1
        )
        self._outbox.upsert(
            null_safe_join(
                rejects_df, existing_alerts_df, REJECT_OUTBOX.key, "left_anti"
            ),
            batch_id,
        )
        self._open.settle(pages_df, classified_df, batch_id)


class PriceDropAlerts(StreamJob):
    """Emit one alert per fare that is at least `percent` percent below its journey's previous lowest fare.

    The state holds each journey's record lows with their timestamps, so a late offer is compared only with
    offers scraped before it and a redelivered offer is deduplicated. Alerts are never retracted.
    """

    def __init__(self, spark: SparkSession, folder: str, percent: int = 10) -> None:
        super().__init__(spark, folder, PRICE_DROPS)
        self.percent = percent
        self._alerts = AppendTable(spark, folder, PRICE_DROPS)
        self._lows = UpsertTable(
            spark, folder, LOWEST_FARES, partition_by_id_range("journey_id")
        )

    def update(self, offer_source: Source) -> None:
        offers_df = read_stream(self.spark, offer_source, OFFERS)
        fares_df = offers_df.where(is_fare()).select(
            *OFFER_KEY, "route_id", cents("price").alias("price_cents")
        )
        process_available_batches(fares_df, self._apply, self.progress)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _apply(self, fares_df: DataFrame, batch_id: int) -> None:
        previous_lows_df = self._lows.lookup(
            fares_df.select("journey_id"), up_to=batch_id - 1
        ).withColumn("is_new", F.lit(False))
        journey_window = Window.partitionBy("journey_id").orderBy("scrape_ts", "is_new")
        preceding_window = journey_window.rowsBetween(Window.unboundedPreceding, -1)
        is_price_drop = (
            f"price_cents * 100 <= previous_low_cents * {100 - self.percent}"
        )
        new_lows_df = checkpoint(
            fares_df.withColumn("is_new", F.lit(True))
            .unionByName(previous_lows_df, allowMissingColumns=True)
            .withColumn(
                "previous_low_cents", F.min("price_cents").over(preceding_window)
            )
            .withColumn(
                "is_repeat",
                F.lag("scrape_ts").over(journey_window).eqNullSafe(F.col("scrape_ts")),
            )
            .where("is_new AND NOT is_repeat")
            .where(
                f"previous_low_cents IS NULL OR price_cents < previous_low_cents OR {is_price_drop}"
            )
        )
        self._alerts.append(new_lows_df.where(is_price_drop), batch_id)
        self._lows.upsert(new_lows_df, batch_id)
