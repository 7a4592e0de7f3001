"""Top-N selection per key, null-safe joins to group aggregates, and Bloom filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.columns import ColumnOrName

# Number of 64-bit words, one per row, in the bitmap that `split_by_bloom_filter` broadcasts.
BITMAP_WORDS = 1 << 20


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `count` rows per key, with a 1-based row number in `rank_col`.

    Spark applies the row number limit both before and after the shuffle, so a hot key
    shuffles at most `count` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(f"{rank_col} <= {count}")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in `order`, including its null values."""
    return top_n_per_key(rows, key, order, 1, "_rank").drop("_rank")


def null_safe_join(
    rows: DataFrame, groups: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a DataFrame with one row per group, treating null join keys as equal.

    Use this instead of a window function when groups may be skewed. A plain join to an aggregate reuses
    the aggregate's partitioning, which stops adaptive query execution (AQE) from splitting skewed
    partitions. The null-safe comparison forces a separate shuffle on each side, which AQE can split.
    """
    aliases = {name: f"_group_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return rows.join(groups.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible key matches in `wanted` and definite non-matches.

    The filter is a fixed-size bitmap of the key hashes in `wanted`. Its false positive rate grows as it
    fills, so callers must follow it with an exact check.
    """
    key_hash = F.xxhash64(*key)
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    bit = key_hash.bitwiseAND(63).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bitmap = wanted.groupBy(word.alias("_word")).agg(mask.alias("_mask"))
    joined = rows.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    might_match = F.getbit(F.coalesce("_mask", F.lit(0)), bit) == 1
    return joined.where(might_match).select(rows.columns), joined.where(
        ~might_match
    ).select(rows.columns)
