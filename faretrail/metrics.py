"""Metrics collected with Spark's Observation API during a write, without running an extra job."""

from collections.abc import Mapping
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


class ObservedMetrics:
    """Named aggregates observed at one point in a query plan, available after an action has run."""

    def __init__(self, **metrics: Column) -> None:
        self._figures = [metric.alias(name) for name, metric in metrics.items()]
        self._observation = Observation()
        self._rows: DataFrame | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the metrics to `df`. Call this after the last shuffle, or stage retries will double-count rows."""
        self._rows = df
        return df.observe(self._observation, *self._figures)

    def __getitem__(self, name: str) -> Any:
        return self._values[name]

    @cached_property
    def _values(self) -> dict[str, Any]:
        # Spark reports no metrics for a subplan that it has pruned as empty.
        if self._observation._jo.getRow().size() == 0:
            return self._rows.limit(0).select(self._figures).first().asDict()
        return self._observation.get


def counts_to_df(
    spark: SparkSession, counts: Mapping[str, int], key_col: str
) -> DataFrame:
    """Convert `counts` to a DataFrame with its keys in `key_col` and its values in `row_count`."""
    values = ", ".join(f"('{name}', {count}L)" for name, count in counts.items())
    return spark.sql(f"VALUES {values} AS counts({key_col}, row_count)")
