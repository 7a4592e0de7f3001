"""Check not-null, unique and foreign-key constraints, which Parquet does not enforce, and report violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join
from faretrail.sources.schemas import JOURNEY_KEY, OFFER_KEY, ROUTE_KEY

NULLABLE_COLUMNS = {"token", "price", "currency", "payload"}


@dataclass(frozen=True)
class TableConstraints:
    """A table with its unique id, its unique natural key, and the allowed values for each foreign key."""

    table_name: str
    rows: DataFrame
    id_column: str
    key: Sequence[str]
    parents: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def unique(self) -> dict[str, Sequence[str]]:
        return {"repeated_id": [self.id_column], "repeated_key": self.key}

    @property
    def is_incomplete(self) -> Column:
        return F.expr(
            " OR ".join(
                f"{name} IS NULL"
                for name in self.rows.columns
                if name not in NULLABLE_COLUMNS
            )
        )

    def incomplete(self) -> DataFrame:
        return self.rows.where(self.is_incomplete)

    def orphans(self, column: str) -> DataFrame:
        parent_keys = self.parents[column].toDF(column).distinct()
        return null_safe_join(
            self.rows.dropna(subset=[column]), parent_keys, [column], "left_anti"
        )


def _union_violations(
    table_name: str, violations: list[tuple[str, DataFrame]], column: str
) -> DataFrame:
    labelled_dfs = (
        df.selectExpr(
            f"'{table_name}' AS table_name", column, f"'{violation}' AS violation"
        )
        for violation, df in violations
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def breaches(table: TableConstraints) -> DataFrame:
    """Return one row per `row_no` and violated constraint. The first of a set of duplicates is not reported."""

    def find_duplicates(key: Sequence[str]) -> DataFrame:
        non_null_rows = table.rows.dropna(subset=list(key))
        key_counts = non_null_rows.groupBy(*key).agg(
            F.min("row_no").alias("first_row"), F.count("*").alias("copies")
        )
        return null_safe_join(non_null_rows, key_counts.where("copies > 1"), key).where(
            "row_no > first_row"
        )

    violations = [
        ("null_field", table.incomplete()),
        *((violation, find_duplicates(key)) for violation, key in table.unique.items()),
        *(("unknown_parent", table.orphans(column)) for column in table.parents),
    ]
    return _union_violations(table.table_name, violations, "row_no")


def breach_counts(table: TableConstraints) -> DataFrame:
    """Return one row per constraint with the number of violating rows, including zero counts."""

    def count_rows(df: DataFrame) -> DataFrame:
        return df.selectExpr("count(*) AS breaches")

    def count_duplicates(key: Sequence[str]) -> DataFrame:
        key_counts = (
            table.rows.dropna(subset=list(key))
            .groupBy(*key)
            .agg(F.count("*").alias("copies"))
        )
        return key_counts.selectExpr("coalesce(sum(copies - 1), 0) AS breaches")

    violations = [
        ("null_field", count_rows(table.incomplete())),
        *(
            (violation, count_duplicates(key))
            for violation, key in table.unique.items()
        ),
        *(
            (f"unknown_{column}", count_rows(table.orphans(column)))
            for column in table.parents
        ),
    ]
    return _union_violations(table.table_name, violations, "breaches").select(
        "table_name", "violation", "breaches"
    )


def validate_export(
    journey_exports: DataFrame, offer_exports: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return every violation of the store's constraints in another collector's export."""
    journey_constraints = TableConstraints(
        "journey_exports",
        journey_exports,
        "source_journey_id",
        ["route_id", "departure_epoch", "arrival_epoch"],
        {"route_id": routes.select("route_id")},
    )
    offer_constraints = TableConstraints(
        "offer_exports",
        offer_exports,
        "source_offer_id",
        ["source_journey_id", "scrape_epoch"],
        {"source_journey_id": journey_exports.select("source_journey_id")},
    )
    return breaches(journey_constraints).unionByName(breaches(offer_constraints))


def audit_network(stations: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the stations and routes that violate each constraint."""
    tables = [
        TableConstraints("stations", stations, "station_id", ["station_name"]),
        TableConstraints(
            "routes",
            routes,
            "route_id",
            ROUTE_KEY,
            dict.fromkeys(ROUTE_KEY, stations.select("station_id")),
        ),
    ]
    return reduce(DataFrame.unionByName, map(breach_counts, tables))


def audit_store(
    stations: DataFrame,
    routes: DataFrame,
    journeys: DataFrame,
    offers: DataFrame,
    archived: DataFrame | None = None,
) -> DataFrame:
    """Count violations per constraint; all zero in a consistent store. Offers may reference `archived` journeys."""
    all_journeys = journeys if archived is None else journeys.unionByName(archived)
    tables = [
        TableConstraints(
            "journeys",
            journeys,
            "journey_id",
            JOURNEY_KEY,
            {"route_id": routes.select("route_id")},
        ),
        TableConstraints(
            "offers",
            offers,
            "offer_id",
            OFFER_KEY,
            {"journey_id": all_journeys.select("journey_id")},
        ),
    ]
    return reduce(
        DataFrame.unionByName,
        map(breach_counts, tables),
        audit_network(stations, routes),
    )
