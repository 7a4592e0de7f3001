"""Build the monitored network: resolve requested names to stations and expand rules into routes."""

import logging
from dataclasses import dataclass
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.metrics import ObservedMetrics, counts_to_df
from faretrail.operators import routes, stations
from faretrail.scratch import checkpoint, new_scratch_path
from faretrail.sources import filesystem
from faretrail.sources.landing import read_json_lines
from faretrail.sources.schemas import (
    JOURNEYS,
    LOCATION_LOOKUPS,
    ROUTE_RULES,
    ROUTES,
    STATION_REQUESTS,
    STATIONS,
    UNRESOLVED_REQUESTS,
)
from faretrail.sources.store import Store, StoreError

log = logging.getLogger(__name__)

MAX_NAMES_IN_MESSAGE = 5

# Seed data: eight German main stations, and eight rules that generate 42 routes between them.
STARTER_DATA_DIR = resources.files("faretrail") / "starter"


class StationUpdateError(StoreError):
    """Raised when an update would leave a null or duplicate station name. No part of the update is written."""


class LoadResult(NamedTuple):
    """The rows a job stored, and their count, collected during the write."""

    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class NetworkBuildResult:
    """The lookup hits that were saved and the routes that were inserted."""

    hits: DataFrame
    new_routes: DataFrame
    counts: dict[str, int]

    def load_counts(self) -> DataFrame:
        """Return the counts of saved stations (including renames and duplicates) and newly inserted routes."""
        return counts_to_df(self.hits.sparkSession, self.counts, "table_name")


def sync_stations(store: Store, requests: DataFrame, lookups: DataFrame) -> LoadResult:
    """Resolve the names that are not yet stored and upsert the hits atomically. Returns the hits.

    Requests without a hit are recorded in the store's `unresolved_requests` and do not block the update.
    """
    store.create_missing(STATIONS)
    stored_stations = store.read(STATIONS)
    metrics = ObservedMetrics(
        saved=F.count("station_id"),
        aliases=F.expr("count_if(outcome = 'alias')"),
        asked=F.count("*"),
    )
    lookup_results = checkpoint(
        metrics.watch(
            stations.join_lookup_results(
                stations.find_missing_stations(requests, stored_stations), lookups
            )
        )
    )
    store.append_missing(
        UNRESOLVED_REQUESTS, lookup_results.where("station_id IS NULL")
    )

    hits = stations.filter_resolved_stations(lookup_results)
    updated_stations = checkpoint(stations.upsert_stations(stored_stations, hits))
    if invalid_rows := stations.find_invalid_names(updated_stations).take(
        MAX_NAMES_IN_MESSAGE
    ):
        names = [row.station_name for row in invalid_rows]
        raise StationUpdateError(
            f"Station names would be missing or repeated, among them {names}"
        )
    store.replace(STATIONS, updated_stations)

    counts = metrics["saved"], metrics["aliases"], metrics["asked"] - metrics["saved"]
    log.info(
        "Saved %d stations, %d of them named unlike their search term; %d names had no hit",
        *counts,
    )
    return LoadResult(hits, metrics["saved"])


def build_routes(store: Store, rules: DataFrame) -> LoadResult:
    """Expand the rules into routes and insert those not yet stored. Returns the new routes with their `rule_no`."""
    store.create_missing(ROUTES)
    pairs = routes.deduplicate_route_pairs(
        routes.expand_rules(rules, store.read(STATIONS))
    )
    new_routes = routes.new_routes(
        pairs, store.read(ROUTES), store.highest_id(ROUTES, JOURNEYS)
    )
    count = store.append(ROUTES, new_routes)
    log.info("Inserted %d routes", count)
    return LoadResult(new_routes, count)


def build_network(
    store: Store, requests: DataFrame, lookups: DataFrame, rules: DataFrame
) -> NetworkBuildResult:
    """Update the stations and then, unless that update is rejected, the routes."""
    store.create_missing(STATIONS, ROUTES)
    saved = sync_stations(store, requests, lookups)
    inserted = build_routes(store, rules)
    return NetworkBuildResult(
        saved.rows,
        inserted.rows,
        {"stations": saved.row_count, "routes": inserted.row_count},
    )


def load_network(
    store: Store, names_path: str, lookups_path: str, rules_path: str
) -> NetworkBuildResult:
    """Build the network from JSON Lines files. Malformed lines are quarantined once and do not block the load."""
    files = (
        (names_path, STATION_REQUESTS),
        (lookups_path, LOCATION_LOOKUPS),
        (rules_path, ROUTE_RULES),
    )
    return build_network(
        store, *(read_json_lines(store, path, table) for path, table in files)
    )


def bootstrap_network(store: Store, lookups_path: str) -> NetworkBuildResult:
    """Load the bundled names and rules, copying them to scratch storage so that every executor can read them."""
    folder = new_scratch_path(store.spark, "starter")
    for name in ("names.jsonl", "rules.jsonl"):
        filesystem.create_file(
            store.spark, f"{folder}/{name}", (STARTER_DATA_DIR / name).read_bytes()
        )
    return load_network(
        store, f"{folder}/names.jsonl", lookups_path, f"{folder}/rules.jsonl"
    )
