"""Scan and sink queries over a directory of tables. All writes go to the shared scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.operators.routes import get_route_labels
from faretrail.operators.stations import explode_location_candidates
from faretrail.scratch import new_scratch_path
from faretrail.sources import inventory, landing
from faretrail.sources.schemas import (
    JOURNEYS,
    LOCATION_LOOKUPS,
    OFFERS,
    PAGE_LINES,
    ROUTES,
    STATIONS,
)
from faretrail.sources.store import Store
from faretrail.sources.tables import read_table


def _read_parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landing.parse_page_lines(read_table(spark, folder, PAGE_LINES))


def scan_page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw line with its status and page header, quarantining bad lines as a side effect."""
    return landing.quarantine_bad_lines(
        Store.scratch(spark), _read_parsed_lines(spark, folder).drop("journeys")
    )


def scan_journey_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the deduplicated pages into one row per journey document. An empty page gets `pos` -1."""
    pages = landing.extract_unique_pages(_read_parsed_lines(spark, folder))
    return pages.selectExpr(
        "* EXCEPT (journeys)", "posexplode_outer(journeys) AS (pos, journey)"
    ).fillna(-1, ["pos"])


def scan_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranked candidates of all lookups, after a round trip through their JSON Lines landing format."""
    path = new_scratch_path(spark, "lookups")
    read_table(spark, folder, LOCATION_LOOKUPS).write.json(path)
    return explode_location_candidates(
        landing.read_json_lines(Store.scratch(spark), path, LOCATION_LOOKUPS)
    )


def table_io(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the four history tables through a new store and return all offers and journeys with station names."""
    store = Store.scratch(spark)
    inventory.import_tables(store, folder)
    labels = get_route_labels(store.read(ROUTES), store.read(STATIONS), "left")
    # Checksums do not compress, so pass them through the join as binary, which is half the size of hex.
    offers = store.read(OFFERS).selectExpr(
        "* EXCEPT (route_id, payload)", "unhex(md5(payload)) AS payload_md5"
    )
    joined = (
        store.read(JOURNEYS)
        .join(labels, "route_id", "left")
        .join(offers, "journey_id", "full")
    )
    return joined.withColumn("payload_md5", F.lower(F.hex("payload_md5")))


def store_history(spark: SparkSession, folder: str) -> DataFrame:
    """Import the four history tables into a new store and return its inventory."""
    store = Store.scratch(spark)
    inventory.import_tables(store, folder)
    return inventory.build_inventory(store)
