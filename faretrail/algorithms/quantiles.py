"""Exact quantiles per group, without holding a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame, key: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles per group, plus `value_count`, `value_min`, `value_max` and `value_mean`.

    Quantile p lies at position p * (n - 1) of the sorted values and is interpolated linearly. Rows are
    pre-aggregated to counts per distinct value, reducing a skewed group to a histogram before the shuffle.
    """
    window = Window.partitionBy(*key).orderBy(value_col)
    histogram = df.groupBy(*key, value_col).agg(F.count("*").alias("weight"))
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("weight").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum("weight").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )

    def interpolate_quantile(fraction: float) -> Column:
        position = f"(total - 1) * CAST({fraction!r} AS double)"
        lower = f"min(IF(reached > floor({position}), {value_col}, NULL))"
        upper = f"min(IF(reached > ceil({position}), {value_col}, NULL))"
        return F.expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
        )

    return cumulative.groupBy(*key).agg(
        F.sum("weight").alias("value_count"),
        F.min(value_col).alias("value_min"),
        F.max(value_col).alias("value_max"),
        F.expr(f"sum(CAST({value_col} AS double) * weight) / sum(weight)").alias(
            "value_mean"
        ),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
    )
