"""Range-minimum join over time, without a per-key cross join of probes and candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_min_join(
    probes: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    width: int,
    block: int,
    barred: str | None = None,
) -> DataFrame:
    """Add `least` to each probe: the minimum `value` for its key with `at` between `start` and `start + width`.

    `probes` are distinct rows with the key and `start`; `candidates` have the key, `at` and `value`.
    Unmatched probes are dropped. If values are distinct, `barred` can name a probe column
    holding one value to exclude for that probe.

    Time is bucketed into blocks no longer than the range, so a range covers a suffix of its first block
    and a prefix, or all, of each later one. Probes are exploded to one row per block, and prefix and
    suffix minima resolve all of them in two sorts. Partitioning by block also spreads out a hot key.
    """
    if not 0 < block <= width:
        raise ValueError("A block must be positive and no longer than the range")

    block_ids = F.sequence(
        F.floor(F.col("start") / block), F.floor((F.col("start") + width) / block)
    )
    probe_blocks = probes.select("*", F.posexplode(block_ids).alias("_visit", "_block"))
    probe_blocks = probe_blocks.withColumn(
        "at", F.expr(f"IF(_visit = 0, start, start + {width})")
    )
    candidate_blocks = candidates.select(
        *key, "at", "value", F.floor(F.col("at") / block).alias("_block")
    )

    def running_min(sort_order: Column) -> Column:
        # Candidates have a null `_visit`, so they sort before probes with the same timestamp.
        window = Window.partitionBy(*key, "_block").orderBy(
            sort_order, F.asc_nulls_first("_visit"), "value"
        )
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        current_min = F.min("value").over(running_window)
        if barred is None:
            return current_min
        previous_min = F.min("value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        runner_up = F.when(
            F.isnotnull("value") & previous_min.isNotNull(),
            F.greatest("value", previous_min),
        )
        return F.when(
            current_min == F.col(barred), F.min(runner_up).over(running_window)
        ).otherwise(current_min)

    block_min = F.when(F.col("_visit") == 0, running_min(F.desc("at"))).otherwise(
        running_min(F.asc("at"))
    )
    return (
        probe_blocks.unionByName(candidate_blocks, allowMissingColumns=True)
        .withColumn("least", block_min)
        .where("_visit IS NOT NULL AND least IS NOT NULL")
        .groupBy(*probes.columns)
        .agg(F.min("least").alias("least"))
    )
