"""An audit table of the offers delivered to a stream, for reconciling downstream jobs with the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.functions.times import utc_date
from faretrail.sources.batches import AppendTable
from faretrail.sources.filesystem import HadoopFileSystem
from faretrail.sources.notes import MetadataStore
from faretrail.sources.schemas import OFFERS, Table
from faretrail.streaming.files import (
    Source,
    StreamJob,
    process_available_batches,
    read_stream,
)

DELIVERED_OFFERS = Table(
    "delivered_offers",
    {
        "catch_up": "int",
        "route_id": "bigint",
        "scrape_date": "date",
        "offer_count": "bigint",
        "priced_count": "bigint",
        "min_price": "double",
        "max_price": "double",
    },
    key=["catch_up", "route_id", "scrape_date"],
)


class DeliveredOffers(StreamJob):
    """Offer statistics per catch-up run, route and UTC scrape date. The counts sum to all offers ever stored.

    Catch-up runs are numbered from 1. An interrupted run keeps its number until a later call completes it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, DELIVERED_OFFERS)
        self._ledger = AppendTable(spark, folder, DELIVERED_OFFERS)
        self._finished = MetadataStore(
            HadoopFileSystem(spark), f"{folder}/{DELIVERED_OFFERS.name}/catch_ups"
        )

    def update(self, offer_source: Source) -> None:
        run_number = self._finished.last_number() + 1

        def append_batch_stats(offers_df: DataFrame, batch_id: int) -> None:
            stats_df = offers_df.groupBy(
                "route_id", utc_date("scrape_ts").alias("scrape_date")
            ).agg(
                F.count("*").alias("offer_count"),
                F.count("price").alias("priced_count"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
            )
            self._ledger.append(
                stats_df.withColumn("catch_up", F.lit(run_number)), batch_id
            )

        process_available_batches(
            read_stream(self.spark, offer_source, OFFERS),
            append_batch_stats,
            self.progress,
        )
        self._finished.write(run_number, {})

    def read(self) -> DataFrame:
        return self._ledger.read()
