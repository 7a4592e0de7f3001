"""Explicit schemas and keys for every table. Schemas are never inferred."""

from dataclasses import dataclass, field, replace

SEARCH_KEY = ["scrape_ts", "route_id", "travel_date"]
PAGE_KEY = [*SEARCH_KEY, "page_no"]
RESULT_KEY = [*PAGE_KEY, "pos"]
ROUTE_KEY = ["origin_id", "destination_id"]
JOURNEY_KEY = ["route_id", "departure", "arrival"]
OFFER_KEY = ["journey_id", "scrape_ts"]


@dataclass(frozen=True)
class Table:
    """A table definition: its name, its columns with their SQL types, and its natural key.

    If `by_day_of` is set, the table is partitioned by the UTC date of that column. A `versioned` table is
    overwritten in full; all others are append-only. The `bookkeeping` columns hold internal metadata that
    the store keeps alongside the data columns; they are null for rows written without them.
    """

    name: str
    columns: dict[str, str]
    key: list[str]
    id_column: str | None = None
    by_day_of: str | None = None
    versioned: bool = False
    bookkeeping: dict[str, str] = field(default_factory=dict)

    @property
    def in_full(self) -> "Table":
        """The table definition extended with its bookkeeping columns, for reads that need them."""
        return replace(self, columns=self.columns | self.bookkeeping)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def day_partition(self) -> str:
        return f"{self.by_day_of.removesuffix('_ts')}_date"


STATIONS = Table(
    "stations",
    {"station_id": "string", "station_name": "string"},
    key=["station_id"],
    versioned=True,
)
ROUTES = Table(
    "routes",
    {"route_id": "bigint", "origin_id": "string", "destination_id": "string"},
    key=ROUTE_KEY,
    id_column="route_id",
)
JOURNEYS = Table(
    "journeys",
    {
        "journey_id": "bigint",
        "route_id": "bigint",
        "departure": "timestamp",
        "arrival": "timestamp",
        "token": "string",
    },
    key=JOURNEY_KEY,
    id_column="journey_id",
    by_day_of="arrival",
    bookkeeping={"insert_no": "bigint"},
)
OFFERS = Table(
    "offers",
    {
        "offer_id": "bigint",
        "journey_id": "bigint",
        "route_id": "bigint",
        "scrape_ts": "timestamp",
        "price": "double",
        "currency": "string",
        "payload": "string",
    },
    key=OFFER_KEY,
    id_column="offer_id",
    by_day_of="scrape_ts",
    # The offer's insert number, its journey's arrival time, and the key of its source search result.
    bookkeeping={
        "insert_no": "bigint",
        "arrival": "timestamp",
        "seen_at": "struct<scrape_ts: timestamp, route_id: bigint, travel_date: date, page_no: int, pos: int>",
    },
)
HISTORY_TABLES = (STATIONS, ROUTES, JOURNEYS, OFFERS)
LIVE_TABLES = (JOURNEYS, OFFERS)

# The store's index of archived rows, partitioned the same way as the live tables.
_OFFER_FACT_COLUMNS = {
    name: dtype for name, dtype in OFFERS.columns.items() if name != "payload"
}
ARCHIVED_JOURNEYS = replace(JOURNEYS, name="archived_journeys")
ARCHIVED_OFFERS = replace(
    OFFERS,
    name="archived_offers",
    columns=_OFFER_FACT_COLUMNS,
    bookkeeping={**OFFERS.bookkeeping, "digest": "binary"},
)
ARCHIVE_INDEX = {JOURNEYS.name: ARCHIVED_JOURNEYS, OFFERS.name: ARCHIVED_OFFERS}

# Price revisions to stored offers from earlier observations. Per offer, the row with the lowest `seen_at` is current.
OFFER_REVISIONS = Table(
    "offer_revisions",
    {
        **_OFFER_FACT_COLUMNS,
        "former_price": "double",
        "former_currency": "string",
        "seen_at": OFFERS.bookkeeping["seen_at"],
    },
    key=["offer_id", "seen_at"],
    by_day_of="scrape_ts",
)

# Archive tables. All three are partitioned by journey arrival date, so each archive run adds new partitions.
PAST_JOURNEYS = Table(
    "past_journeys", JOURNEYS.columns, ["journey_id"], by_day_of="arrival"
)
# An offer revised after being written to the archive appears twice. The store's index identifies the current version.
PAST_OFFERS = Table(
    "past_offers",
    {**_OFFER_FACT_COLUMNS, "digest": "binary", "arrival": "timestamp"},
    ["offer_id", "price", "currency", "digest"],
    by_day_of="arrival",
)
PAST_DOCUMENTS = Table(
    "past_documents",
    {
        "journey_id": "bigint",
        "route_id": "bigint",
        "arrival": "timestamp",
        "digest": "binary",
        "payload": "string",
    },
    ["journey_id", "digest"],
    by_day_of="arrival",
)

# Fares sampled every few hours for a subset of journeys. Not part of the store.
FARE_PROBES = Table(
    "fare_probes",
    {
        "probe_ts": "timestamp",
        "route_id": "bigint",
        "travel_date": "date",
        "journey_id": "bigint",
        "price": "double",
        "currency": "string",
    },
    key=["journey_id", "probe_ts"],
)

PAGE_KEY_COLUMNS = {
    "scrape_ts": "timestamp",
    "route_id": "bigint",
    "travel_date": "date",
    "page_no": "int",
}

JOURNEY_PAGES = Table(
    "journey_pages",
    {
        **PAGE_KEY_COLUMNS,
        "later_than": "string",
        "later_ref": "string",
        "error_text": "string",
        "journeys": "array<string>",
    },
    key=PAGE_KEY,
)
PAGE_LINES = Table(
    "page_lines",
    {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    key=["line_id"],
)
STATION_REQUESTS = Table(
    "station_requests", {"seq": "bigint", "search_term": "string"}, key=["seq"]
)
LOCATION_LOOKUPS = Table(
    "location_lookups",
    {
        "lookup_id": "bigint",
        "search_term": "string",
        "error_text": "string",
        "locations": "array<struct<id: string, name: string, kind: string>>",
    },
    key=["lookup_id"],
)
ROUTE_RULES = Table(
    "route_rules",
    {
        "rule_no": "bigint",
        "origin_name": "string",
        "destination_name": "string",
        "excluded_names": "array<string>",
    },
    key=["rule_no"],
)
JOURNEY_EXPORTS = Table(
    "journey_exports",
    {
        "row_no": "bigint",
        "source_journey_id": "bigint",
        "route_id": "bigint",
        "departure_epoch": "bigint",
        "arrival_epoch": "bigint",
        "token": "string",
    },
    key=["row_no"],
)
OFFER_EXPORTS = Table(
    "offer_exports",
    {
        "row_no": "bigint",
        "source_offer_id": "bigint",
        "source_journey_id": "bigint",
        "scrape_epoch": "bigint",
        "price": "double",
        "currency": "string",
    },
    key=["row_no"],
)

REJECTS = Table(
    "rejects",
    {
        **PAGE_KEY_COLUMNS,
        "pos": "int",
        "scope": "string",
        "reason": "string",
        "detail": "string",
    },
    key=RESULT_KEY,
    by_day_of="scrape_ts",
)
UNRESOLVED_REQUESTS = Table(
    "unresolved_requests",
    {
        **STATION_REQUESTS.columns,
        "lookup_id": "bigint",
        "outcome": "string",
        "detail": "string",
    },
    key=["seq", "search_term", "lookup_id"],
)
# Line ids are not stable as a landing directory grows, so quarantined lines are keyed by file name and text.
QUARANTINED_LINES = Table(
    "quarantined_lines",
    {
        "line_id": "string",
        "file_name": "string",
        "line_text": "string",
        "status": "string",
    },
    key=["file_name", "line_text"],
)
# Row numbers restart in every export, so quarantined rows are keyed by all their source columns.
QUARANTINED_JOURNEYS = Table(
    "quarantined_journeys",
    {**JOURNEY_EXPORTS.columns, "reason": "string"},
    key=[*JOURNEY_EXPORTS.columns],
)
QUARANTINED_OFFERS = Table(
    "quarantined_offers",
    {**OFFER_EXPORTS.columns, "reason": "string"},
    key=[*OFFER_EXPORTS.columns],
)
