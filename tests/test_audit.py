"""Test the incremental per-day audit against a full audit of the store."""

from datetime import date

import pyarrow.parquet as pq

from faretrail.operators.constraints import audit_store
from faretrail.plans.archive import archive_past_journeys
from faretrail.plans.audit import audit_incrementally
from faretrail.sources.layout import NULL_PARTITION
from faretrail.sources.schemas import (
    ARCHIVED_JOURNEYS,
    HISTORY_TABLES,
    JOURNEYS,
    OFFERS,
    ROUTES,
)
from faretrail.sources.store import ID_BLOCK_SIZE, PartitionRewrite, Store
from tests.building import make_arrow_table, make_df, corrupt_parquet_files, tuples, utc


def june_noon(day):
    return utc(f"2026-06-{day:02d} 12:00")


def append(store, table, *rows):
    store.append(table, make_df(store.spark, table, rows))


def run_and_verify_audit(store):
    """Assert that incremental and full audits agree; return violation counts and scanned journey and offer days."""
    audit = audit_incrementally(store)
    totals = tuples(audit.totals)
    assert totals == tuples(
        audit_store(*map(store.read, (*HISTORY_TABLES, ARCHIVED_JOURNEYS)))
    )
    violations = {
        f"{table}.{rule}": count
        for table, rule, count in totals
        if count and table != ROUTES.name
    }
    return violations, *(
        [day.removeprefix("2026-06-") for day in days]
        for days in audit.scanned.values()
    )


def test_violation_counts_reflect_cross_partition_changes(spark, store):
    append(
        store,
        JOURNEYS,
        (1, 1, june_noon(1), june_noon(20)),
        (2, 1, june_noon(1), june_noon(21)),
    )
    append(
        store,
        OFFERS,
        (1, 1, 1, june_noon(1)),
        (2, 1, 1, june_noon(1)),
        (3, 7, 1, june_noon(2)),
    )
    append(store, OFFERS, (4, 2, 1, None), (4, 2, 1, june_noon(3)))
    common_violations = {"offers.null_field": 1, "offers.repeated_key": 1}
    initial_violations = common_violations | {
        "offers.repeated_id": 1,
        "offers.unknown_journey_id": 1,
        "journeys.unknown_route_id": 2,
    }
    assert run_and_verify_audit(store) == (
        initial_violations,
        ["20", "21"],
        ["01", "02", "03", NULL_PARTITION],
    )

    append(store, ROUTES, (1, "1", "2"))
    append(store, JOURNEYS, (7, 1, june_noon(1), june_noon(22)))
    append(store, OFFERS, (1, 1, 1, june_noon(4)))
    assert run_and_verify_audit(store) == (
        common_violations | {"offers.repeated_id": 2},
        ["22"],
        ["04"],
    )

    partitions_to_clear = {"2026-06-21": JOURNEYS, "2026-06-01": OFFERS}
    store.rewrite(
        *(
            PartitionRewrite(table, make_df(spark, table, []), [day])
            for day, table in partitions_to_clear.items()
        )
    )
    assert run_and_verify_audit(store) == (
        {
            "offers.null_field": 1,
            "offers.repeated_id": 1,
            "offers.unknown_journey_id": 2,
        },
        [],
        [],
    )
    orphan_counts_df = audit_incrementally(store).by_day.where(
        "violation = 'unknown_journey_id'"
    )
    assert tuples(orphan_counts_df, "day", "breaches") == [
        (None, 1),
        (date(2026, 6, 3), 1),
    ]


def test_new_partition_is_audited_without_reading_earlier_offers(store):
    append(store, JOURNEYS, (1, 1, june_noon(1), june_noon(20)))
    append(store, OFFERS, (1, 1, 1, june_noon(1)), (1, 1, 1, june_noon(2)))
    totals_before = tuples(audit_incrementally(store).totals)
    corrupt_parquet_files(store.path(OFFERS))
    append(store, OFFERS, (ID_BLOCK_SIZE + 1, 1, 1, june_noon(3)))
    assert (
        tuples(audit_incrementally(store).totals) == totals_before
        and ("offers", "repeated_id", 1) in totals_before
    )


def test_exported_days_are_recounted_after_archiving_and_late_offers_are_not_orphans(
    spark, tmp_path
):
    journeys = [
        (1, 1, june_noon(1), june_noon(10)),
        (2, 1, june_noon(1), june_noon(25)),
    ]
    offers = [(1, 1, 1, june_noon(1)), (2, 1, 1, june_noon(1)), (3, 2, 1, june_noon(2))]
    for table, rows in (
        (ROUTES, [(1, "1", "2")]),
        (JOURNEYS, journeys),
        (OFFERS, offers),
    ):
        pq.write_table(
            make_arrow_table(table, rows), tmp_path / f"{table.name}.parquet"
        )
    store = Store.scratch(spark, str(tmp_path))
    assert run_and_verify_audit(store) == (
        {"offers.repeated_key": 1},
        ["10", "25"],
        ["01", "02"],
    )

    archive_past_journeys(store, Store.scratch(spark), june_noon(15))
    append(store, OFFERS, (4, 1, 1, june_noon(3)))
    assert run_and_verify_audit(store) == ({}, [], ["03"])
