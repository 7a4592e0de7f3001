"""A copy of the live journeys and offers, both bucketed by `journey_id`.

The store is partitioned by day, which suits ingest. Most analyses instead join offers to journeys and
then window over each journey, which shuffles all offers every time. The copy pays for that shuffle
once, and an incremental refresh shuffles only the rows inserted since the last one. Payloads are excluded.
"""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame

from faretrail.sources import filesystem
from faretrail.sources.schemas import JOURNEYS, LIVE_TABLES, OFFERS, Table
from faretrail.sources.store import Store, StoreError

MAX_LOADS = 64


class BucketedHistory:
    """Incrementally refreshed bucketed copy of the journey and offer tables.

    Each refresh adds a `load` partition to the current `edition` (table version). The load becomes visible
    once it is committed to the metadata. Spark keeps bucketing information in its catalog, so both tables
    are registered there as external tables on demand.
    """

    def __init__(self, store: Store) -> None:
        self._store = store
        self._notes = store.notes("bucketed")

    def is_current(self) -> bool:
        """Return whether a copy exists and nothing has been inserted, revised or archived since its last refresh."""
        state = self._notes.latest()
        return (
            state is not None
            and state["rewrites"] == self._store.layout().rewrites
            and all(
                state["inserts"][table.name] == self._store.journal(table).last_begun()
                for table in LIVE_TABLES
            )
        )

    def refresh(self, buckets: int | None = None, max_loads: int = MAX_LOADS) -> None:
        """Atomically bring the copy up to date. Each bucket becomes one task in downstream queries.

        For the first copy, `buckets` defaults to `spark.sql.shuffle.partitions`. The copy is fully rebuilt
        when the bucket count changes, after rows are archived or revised, and after `max_loads` loads.
        """
        store = self._store
        store.require(*LIVE_TABLES)
        last_inserts = {
            table.name: store.settle_inserts(table) for table in LIVE_TABLES
        }
        state = self._notes.latest() or {}
        rewrites = store.layout().rewrites
        buckets = (
            buckets
            or state.get("buckets")
            or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        is_compatible = (state.get("buckets"), state.get("rewrites")) == (
            buckets,
            rewrites,
        )
        if is_compatible and state["inserts"] == last_inserts:
            return
        if not is_compatible or len(state["loads"]) >= max_loads:
            state = {
                "edition": uuid4().hex[:12],
                "loads": [],
                "inserts": dict.fromkeys(last_inserts, -1),
            }
        state = state | {"buckets": buckets, "rewrites": rewrites}
        load_id = f"load-{uuid4().hex[:12]}"
        for table in LIVE_TABLES:
            new_rows = store.read_inserts(
                table, state["inserts"][table.name], last_inserts[table.name]
            ).drop("payload")
            load_df = new_rows.repartition(buckets, "journey_id").selectExpr(
                "*", f"'{load_id}'"
            )
            load_df.write.insertInto(self._declare(table, state))
        self._notes.write_next(
            state | {"inserts": last_inserts, "loads": [*state["loads"], load_id]}
        )

    def read(self, table: Table) -> DataFrame:
        """Read the journeys or offers as of the last refresh."""
        state = self._notes.latest()
        if state is None:
            raise StoreError(f"The store at {self._store.root} has no bucketed copy")
        spark = self._store.spark
        table_name = self._declare(table, state)
        partition_specs = " ".join(
            f"PARTITION (load = '{load_id}')" for load_id in state["loads"]
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        df = spark.table(table_name)
        return df.where(df.load.isin(state["loads"])).drop("load")

    def _declare(self, table: Table, state: dict) -> str:
        spark = self._store.spark
        path = filesystem.qualify_path(
            spark, f"{self._store.root}/bucketed/{state['edition']}/{table.name}"
        )
        table_name = f"faretrail_{table.name}_{sha256(path.encode()).hexdigest()[:16]}"
        columns_ddl = ", ".join(
            f"{column} {data_type}"
            for column, data_type in table.columns.items()
            if column != "payload"
        )
        sort_columns = "journey_id, scrape_ts" if table == OFFERS else "journey_id"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}, load string) USING parquet PARTITIONED BY (load)
            CLUSTERED BY (journey_id) SORTED BY ({sort_columns}) INTO {state["buckets"]} BUCKETS LOCATION '{location}'
        """)
        return table_name


def read_history(store: Store) -> tuple[DataFrame, DataFrame]:
    """Return the live offers (without payloads) and journeys, using the bucketed copy if it is up to date."""
    store.require(OFFERS, JOURNEYS)
    bucketed_history = BucketedHistory(store)
    source = bucketed_history if bucketed_history.is_current() else store
    return source.read(OFFERS).drop("payload"), source.read(JOURNEYS)
