"""Bulk import of tables into a store, and summary statistics of a store's contents."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.times import utc_date
from faretrail.sources.schemas import (
    HISTORY_TABLES,
    JOURNEYS,
    LIVE_TABLES,
    OFFERS,
    Table,
)
from faretrail.sources.store import Store, StoreError
from faretrail.sources.tables import mark_clustered, read_table, estimate_task_count


def import_table(store: Store, table: Table, df: DataFrame) -> None:
    """Import a full table into a new store, preserving its ids. The import is idempotent."""
    if store.has_own_ids():
        raise StoreError(
            f"The store at {store.root} has given out ids of its own; merge an export instead"
        )
    if store.layout().archives:
        raise StoreError(
            f"The store at {store.root} has been archived; merge an export instead"
        )
    if table in LIVE_TABLES:
        journeys, offers = (
            df if live_table is table else store.read(live_table)
            for live_table in (JOURNEYS, OFFERS)
        )
        joined = (
            offers.selectExpr("journey_id", "route_id AS named_route")
            .distinct()
            .join(journeys, "journey_id")
        )
        if not joined.where("NOT named_route <=> route_id").isEmpty():
            store.note_stray_routes()
    if table is OFFERS:
        new_offers = store.missing(table, df.select(*table.columns))
        store.append(table, _cluster_offers_with_arrivals(new_offers, journeys))
    elif table.versioned:
        existing = store.read(table)
        store.replace(
            table, existing.unionByName(df.join(existing, table.key, "left_anti"))
        )
    else:
        store.append_missing(table, df)


def _cluster_offers_with_arrivals(offers: DataFrame, journeys: DataFrame) -> DataFrame:
    """Cluster offers by day and add their journeys' arrival times, which let reports prune all other days.

    Only the offer keys are joined to the journeys. The arrivals are then attached to the offers during the
    repartition by day, so that the payloads are shuffled only once.
    """
    day_col = OFFERS.day_partition
    cluster_cols = [day_col, "route_id", "journey_id"]
    dated_offers = offers.withColumns(
        {day_col: utc_date("scrape_ts"), "is_offer": F.lit(True)}
    )
    arrival = F.expr("IF(min(arrival) = max(arrival), min(arrival), NULL) AS arrival")
    arrivals = dated_offers.select(*cluster_cols).join(
        journeys.groupBy("journey_id").agg(arrival), "journey_id"
    )
    combined = dated_offers.unionByName(arrivals, allowMissingColumns=True)
    combined = combined.repartitionByRange(
        estimate_task_count(offers.sparkSession, offers.count()), *cluster_cols
    )
    combined = combined.withColumn(
        "arrival", F.max("arrival").over(Window.partitionBy(*cluster_cols))
    )
    return mark_clustered(combined.where("is_offer").drop("is_offer", day_col))


def import_tables(
    store: Store, folder: str, tables: tuple[Table, ...] = HISTORY_TABLES
) -> None:
    for table in tables:
        import_table(store, table, read_table(store.spark, folder, table))


def _table_inventory(store: Store, table: Table) -> DataFrame:
    null_count_sql = " + ".join(f"count_if({name} IS NULL)" for name in table.columns)
    string_cols = [name for name, dtype in table.columns.items() if dtype == "string"]
    text_bytes_sql = " + ".join(
        f"coalesce(sum(octet_length({name})), 0)" for name in string_cols
    )
    metrics = [
        F.count("*").alias("row_count"),
        F.expr(null_count_sql).alias("null_count"),
        F.expr(text_bytes_sql).alias("text_bytes"),
    ]
    df = store.read(table)
    if table is OFFERS:
        stats = df.groupBy(utc_date("scrape_ts").alias("slice")).agg(*metrics)
    else:
        stats = df.agg(F.lit("all").alias("slice"), *metrics)
    return stats.selectExpr(
        f"'{table.name}' AS table_name",
        "CAST(slice AS string)",
        "row_count",
        "null_count",
        "text_bytes",
    )


def build_inventory(store: Store) -> DataFrame:
    """Return the row count, null count and text size in bytes of each table, broken down by day for offers."""
    return reduce(
        DataFrame.unionByName,
        (_table_inventory(store, table) for table in HISTORY_TABLES),
    )
