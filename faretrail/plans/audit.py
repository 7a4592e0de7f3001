"""Audit a store incrementally, at a cost proportional to the day partitions that changed.

Constraint violations in journeys and offers are counted per day and persisted in the store. Files are immutable,
so a day with unchanged files keeps its null and duplicate key counts. The other two constraints span days, and
are rechecked on their single column, only where the result may have changed:

- A duplicate id is attributed to the latest day that contains it. Ids are recounted in the ranges a changed day uses.
- Orphans are recounted on days that had orphans if parent files were added, and on all days if any were removed.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.operators.constraints import TableConstraints, audit_network
from faretrail.sources.batches import MAX_PARTITIONS, partition_by_id_range
from faretrail.sources.layout import NULL_PARTITION, parse_partition_day
from faretrail.sources.schemas import JOURNEYS, OFFERS, ROUTES, STATIONS, Table
from faretrail.sources.store import Store
from faretrail.sources.tables import day_partition_value

_DAILY_VIOLATIONS_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "day": pa.string(),
        "violation": pa.string(),
        "breaches": pa.int64(),
    }
)


@dataclass(frozen=True)
class AuditResult:
    """Violation `totals` per constraint, journey and offer violations `by_day`, and the days `scanned` in full."""

    totals: DataFrame
    by_day: DataFrame
    scanned: dict[str, list[str]]


def audit_incrementally(store: Store) -> AuditResult:
    """Compute the same counts as `audit_store`, using the previous audit state and the changes since."""
    audit_log = store.notes("audits")
    previous_state = audit_log.latest() or {}
    routes = store.read(ROUTES)
    journeys = store.read_known(JOURNEYS)
    audits = [
        _TableAudit(
            store,
            JOURNEYS,
            routes.select("route_id"),
            previous_state.get(JOURNEYS.name),
        ),
        _TableAudit(
            store,
            OFFERS,
            journeys.select("journey_id"),
            previous_state.get(OFFERS.name),
        ),
    ]
    scanned = {audit.table.name: audit.update() for audit in audits}
    if (
        state := {audit.table.name: audit.state() for audit in audits}
    ) != previous_state:
        audit_log.write_next(state)

    counts = [
        dict(zip(_DAILY_VIOLATIONS_SCHEMA.names, count, strict=True))
        for audit in audits
        for count in audit.counts()
    ]
    by_day = store.spark.createDataFrame(
        pa.Table.from_pylist(counts, _DAILY_VIOLATIONS_SCHEMA)
    )
    totals = by_day.groupBy("table_name", "violation").agg(
        F.sum("breaches").alias("breaches")
    )
    daily_violations = by_day.where("breaches > 0").withColumn(
        "day", F.col("day").try_cast("date")
    )
    return AuditResult(
        audit_network(store.read(STATIONS), routes).unionByName(totals),
        daily_violations,
        scanned,
    )


@dataclass
class _DayAuditState:
    """One day's violation counts, with a hash of its file paths and the id ranges found in those files."""

    files: str
    null_field: int
    repeated_key: int
    id_parts: list[int]
    orphans: int = 0
    repeated_ids: dict[str, int] = field(default_factory=dict)


def _hash_paths(paths: Iterable[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


class _TableAudit:
    """Violation counts for one table. Data collected to the driver is bounded by the number of days and `MAX_PARTITIONS`."""

    def __init__(
        self,
        store: Store,
        table: Table,
        parents: DataFrame,
        previous_state: dict | None,
    ) -> None:
        self.table = table
        self._store = store
        self._parents = parents
        self._parent_files = {_hash_paths([path]) for path in parents.inputFiles()}
        self._plain = store.layout().locate(table).plain
        self._files = defaultdict(list)
        for path in store.read(table).inputFiles():
            folder = path.split("/")[-2]
            self._files[
                (
                    parse_partition_day(folder)
                    if folder.startswith(f"{table.day_partition}=")
                    else None
                )
            ].append(path)
        # Unpartitioned files may contain any day, so any change to them invalidates all counts.
        self._plain_files = _hash_paths(self._files.pop(None, []))
        self._is_first = (
            previous_state is None or previous_state["plain_files"] != self._plain_files
        )
        self._days = (
            {}
            if self._is_first
            else {
                day: _DayAuditState(**counts)
                for day, counts in previous_state["days"].items()
            }
        )
        self._earlier_parent_files = (
            set() if self._is_first else set(previous_state["parent_files"])
        )

    def update(self) -> list[str]:
        """Update the counts and return the days that required a full scan."""
        unchanged = {
            day: counts
            for day, counts in self._days.items()
            if counts.files == self._files_of(day)
        }
        changed = (self._days.keys() | self._files.keys()) - unchanged.keys()
        scanned = (
            self._scan(None if self._is_first else changed)
            if self._is_first or changed
            else {}
        )
        outdated = (self._days[day] for day in changed & self._days.keys())
        id_partitions = {
            partition
            for counts in (*outdated, *scanned.values())
            for partition in counts.id_parts
        }
        self._days = unchanged | scanned
        if id_partitions:
            self._recount_ids(id_partitions)

        removed_parent_files = self._earlier_parent_files - self._parent_files
        added_parent_files = self._parent_files - self._earlier_parent_files
        days_to_recheck = {
            day
            for day, counts in unchanged.items()
            if removed_parent_files or (added_parent_files and counts.orphans)
        }
        if scanned or days_to_recheck:
            self._recount_orphans(scanned.keys() | days_to_recheck)
        return sorted(scanned)

    def state(self) -> dict:
        days = {day: asdict(counts) for day, counts in self._days.items()}
        return {
            "plain_files": self._plain_files,
            "parent_files": sorted(self._parent_files),
            "days": days,
        }

    def counts(self) -> list[tuple[str, str, str, int]]:
        """Return (table, day, violation, count) tuples. Every constraint is listed, even for an empty table."""
        return [
            (self.table.name, day, violation, violation_count)
            for day, counts in (
                self._days or {NULL_PARTITION: _DayAuditState("", 0, 0, [])}
            ).items()
            for violation, violation_count in {
                "null_field": counts.null_field,
                "repeated_id": sum(counts.repeated_ids.values()),
                "repeated_key": counts.repeated_key,
                f"unknown_{self._parents.columns[0]}": counts.orphans,
            }.items()
        ]

    def _files_of(self, day: str) -> str:
        unpartitioned_files = (
            path
            for path, replaced_days in self._plain.items()
            if day not in replaced_days
        )
        return _hash_paths([*self._files.get(day, []), *unpartitioned_files])

    def _rules(self, days: Iterable[str] | None) -> TableConstraints:
        table, (foreign_key,) = self.table, self._parents.columns
        rows = self._store.read_days(table, days)
        return TableConstraints(
            table.name, rows, table.id_column, table.key, {foreign_key: self._parents}
        )

    def _id_part(self) -> Column:
        return F.pmod(
            partition_by_id_range(self.table.id_column), F.lit(MAX_PARTITIONS)
        )

    def _scan(self, days: set[str] | None) -> dict[str, _DayAuditState]:
        constraints = self._rules(days)
        key = self.table.key
        day = day_partition_value(self.table).alias("day")
        duplicate_count = F.expr(f"count({', '.join(key)})") - F.count_distinct(*key)
        counts = constraints.rows.groupBy(day).agg(
            F.count_if(constraints.is_incomplete), duplicate_count
        )
        id_partitions = constraints.rows.groupBy(day).agg(
            F.sort_array(F.collect_set(self._id_part()))
        )
        return {
            day: _DayAuditState(self._files_of(day), *stats)
            for day, *stats in counts.join(id_partitions, "day").collect()
        }

    def _recount_ids(self, id_partitions: set[int]) -> None:
        days = {
            day: counts
            for day, counts in self._days.items()
            if id_partitions.intersection(counts.id_parts)
        }
        for counts in days.values():
            counts.repeated_ids = {
                partition: count
                for partition, count in counts.repeated_ids.items()
                if int(partition) not in id_partitions
            }
        grouped_by_id = (
            self._rules(days)
            .rows.where(self._id_part().isin(id_partitions))
            .groupBy(self.table.id_column)
        )
        duplicates_per_id = grouped_by_id.agg(
            F.max(day_partition_value(self.table)).alias("day"),
            (F.count("*") - 1).alias("surplus"),
        )
        totals = (
            duplicates_per_id.where("surplus > 0")
            .groupBy("day", self._id_part())
            .sum("surplus")
        )
        for day, partition, duplicate_count in totals.collect():
            days[day].repeated_ids[str(partition)] = duplicate_count

    def _recount_orphans(self, days: set[str]) -> None:
        orphans = self._rules(days).orphans(self._parents.columns[0])
        orphan_counts = dict(
            orphans.groupBy(day_partition_value(self.table)).count().collect()
        )
        for day in days:
            self._days[day].orphans = orphan_counts.get(day, 0)
