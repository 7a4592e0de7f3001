"""Surrogate ids and row numbers without shuffling all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.scratch import checkpoint

MAX_ID_PARTITIONS = 65536

# `monotonically_increasing_id` stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_BITS = 33


def assign_ids(
    df: DataFrame, key: Sequence[str], output_col: str, above: int
) -> DataFrame:
    """Assign unique, non-consecutive ids greater than `above` to rows with distinct keys.

    Keys are hashed into buckets, and the buckets' row numbers are interleaved. Ids depend only on
    the set of keys, so they are deterministic across task retries.
    """
    bucketed = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*key), F.lit(MAX_ID_PARTITIONS))
    )
    offset = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*key)).cast("long") - 1
    )
    return bucketed.withColumn(
        output_col, offset * MAX_ID_PARTITIONS + F.col("_lane") + (above + 1)
    ).drop("_lane")


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, above: int = 0
) -> DataFrame:
    """Sort by `order`, which must have no ties, and number the rows consecutively from `above + 1`.

    After a range-partitioned sort, a row's number is its offset within its partition plus the sizes of
    all preceding partitions. Only the partition sizes are collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=above + 1,
    )
    partition_start = F.from_json(F.lit(json.dumps(list(starts))), "array<bigint>")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col, partition_start + F.col("_slot") % (1 << _ROW_OFFSET_BITS)
    ).drop("_slot")
