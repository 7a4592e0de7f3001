"""Reader for a single-machine collector's SQLite history database, used to migrate it into a store.

The file must be available at the same path on every node, for example on a shared mount. It is opened
read-only by parallel tasks, each of which scans one range of row ids.
"""

import math
import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.scratch import materialize
from faretrail.sources.schemas import HISTORY_TABLES, ROUTE_KEY, Table

# The SQLite columns of each table, in the same order as the store's columns.
SQLITE_COLUMNS = {
    "stations": ["id", "name"],
    "routes": ["id", "origin", "destination"],
    "journeys": ["id", "route", "departure", "arrival", "token"],
    "offers": ["id", "journey", "date", "price", "currency", "raw_response"],
}
# Maps each store type to the SQLite, Arrow and Spark types used to read it. Timestamps are epoch seconds.
SQLITE_TYPES = {
    "string": ("TEXT", pa.string(), "string"),
    "bigint": ("INTEGER", pa.int64(), "bigint"),
    "double": ("REAL", pa.float64(), "double"),
    "timestamp": ("INTEGER", pa.int64(), "bigint"),
}
ROWS_PER_TASK = 500_000
ROWS_PER_BATCH = 2_000


def _scan(
    spark: SparkSession, db_path: Path, table: Table, rows_per_task: int
) -> DataFrame:
    """Read a SQLite table using the store's column names. Offers are returned without `route_id`."""
    columns = {
        name: dtype
        for name, dtype in table.columns.items()
        if (table.name, name) != ("offers", "route_id")
    }
    sqlite_types, arrow_types, spark_types = zip(
        *(SQLITE_TYPES[dtype] for dtype in columns.values()), strict=True
    )
    casts = map("CAST({} AS {})".format, SQLITE_COLUMNS[table.name], sqlite_types)
    range_query = (
        f"SELECT {', '.join(casts)} FROM {table.name} WHERE rowid BETWEEN ? AND ?"
    )
    schema = pa.schema(zip(columns, arrow_types, strict=True))
    uri = f"{db_path.resolve().as_uri()}?mode=ro"
    batch_size = ROWS_PER_BATCH

    with closing(sqlite3.connect(uri, uri=True)) as connection:
        min_rowid, max_rowid = (
            connection.execute(
                f"SELECT coalesce({agg_func}(rowid), 0) FROM {table.name}"
            ).fetchone()[0]
            for agg_func in ("min", "max")
        )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                cursor = connection.execute(
                    range_query, (start, start + rows_per_task - 1)
                )
                while rows := cursor.fetchmany(batch_size):
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema)

    starts = spark.range(
        min_rowid,
        max_rowid + 1,
        rows_per_task,
        math.ceil((max_rowid + 1 - min_rowid) / rows_per_task),
    )
    df = starts.mapInArrow(
        read_ranges, ", ".join(map("{} {}".format, columns, spark_types))
    )
    timestamp_cols = {
        name: F.timestamp_seconds(name)
        for name, dtype in columns.items()
        if dtype == "timestamp"
    }
    # Materialize, or Spark would estimate the table's size from the few range starts and broadcast it.
    return materialize(df.withColumns(timestamp_cols), table.name)


def _restore_leading_zeros(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Restore the routes' original station ids from the stations table, since the database stores them as integers."""
    id_lookup = stations.groupBy(
        F.expr("string(try_cast(station_id AS bigint)) AS number")
    ).agg(F.expr("min_by(station_id, length(station_id)) AS spelt"))
    for station_col in ROUTE_KEY:
        joined = routes.join(id_lookup.toDF(station_col, "spelt"), station_col, "left")
        routes = joined.withColumn(station_col, F.coalesce("spelt", station_col)).drop(
            "spelt"
        )
    return routes


def read_history(
    spark: SparkSession, path: str, rows_per_task: int = ROWS_PER_TASK
) -> dict[str, DataFrame]:
    """Return the four history tables by name, with the store's columns and their original ids.

    An offer's `route_id` comes from its journey, which the database guarantees to exist.
    """
    if not Path(path).is_file():
        raise ValueError(f"No SQLite file at {path}")
    stations, routes, journeys, offers = (
        _scan(spark, Path(path), table, rows_per_task) for table in HISTORY_TABLES
    )
    return {
        "stations": stations,
        "routes": _restore_leading_zeros(routes, stations),
        "journeys": journeys,
        "offers": offers.join(
            journeys.select("journey_id", "route_id"), "journey_id", "left"
        ),
    }
