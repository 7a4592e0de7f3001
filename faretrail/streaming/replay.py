"""Replay stored rows through a streaming job to backfill its tables or test it on historical data."""

import time
from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.times import epoch_seconds
from faretrail.sources import filesystem

DeliverySplitter = Callable[[DataFrame], list[DataFrame]]

NUM_DELIVERIES = 3


def in_run_order(rows: DataFrame, count: int = NUM_DELIVERIES) -> list[DataFrame]:
    """Split rows into chronological deliveries with roughly equal numbers of scrape runs, keeping each run intact."""
    run_seconds = epoch_seconds("scrape_ts")
    quantiles = [i / count for i in range(1, count)]
    runs = rows.select(run_seconds.alias("run")).distinct()
    boundaries = (
        runs.agg(F.percentile_approx("run", quantiles)).first()[0]
        if quantiles
        else None
    )
    deliveries = []
    for last_run in boundaries or []:
        in_delivery = F.col("scrape_ts") < F.timestamp_seconds(F.lit(last_run + 1))
        deliveries.append(rows.where(in_delivery))
        rows = rows.where(~in_delivery)
    return [*deliveries, rows]


def in_any_order(rows: DataFrame, count: int = NUM_DELIVERIES) -> list[DataFrame]:
    """Split rows by hash into deliveries of roughly equal size, ignoring event-time order."""
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(count))
    return [rows.where(bucket == i) for i in range(count)]


def replay(
    deliveries: Mapping[str, Sequence[DataFrame]], job: Callable[[], None]
) -> None:
    """Append the next delivery to each source folder and run the job, repeating until all are processed."""
    for batch_dfs in zip(*deliveries.values(), strict=True):
        for path, df in zip(deliveries, batch_dfs, strict=True):
            df.write.mode("append").parquet(path)
        job()


def write_landing_files(lines: DataFrame, folder: str) -> None:
    """Write stored lines as text files ordered by `line_id`, replacing embedded line breaks with spaces."""
    spark = lines.sparkSession
    name = f"delivery-{time.time_ns()}-{uuid4().hex[:8]}"
    staging_path = f"{folder}/_{name}"
    lines.orderBy("line_id").select(F.translate("line_text", "\r\n", "  ")).write.text(
        staging_path
    )
    fs, delivery_path = filesystem.resolve(spark, f"{folder}/{name}")
    # Tasks finish in arbitrary order. Give all files the same modification time so they are ordered by name.
    now_ms = time.time_ns() // 1_000_000
    for file_name in filesystem.list_directory(spark, staging_path):
        fs.setTimes(
            filesystem.resolve(spark, f"{staging_path}/{file_name}")[1], now_ms, -1
        )
    if not fs.rename(filesystem.resolve(spark, staging_path)[1], delivery_path):
        raise OSError(f"The delivery {staging_path} could not be put in place")
