"""Run a collector's daily pipeline on one store: update the network, ingest, audit and report."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.plans import ingest, network, report
from faretrail.plans.audit import audit_incrementally
from faretrail.settings import Period
from faretrail.sources.store import Store
from faretrail.sources.versions import publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunResult:
    """The ingest result, post-ingest audit and report summary of a daily run."""

    ingested: ingest.Ingested
    audit: DataFrame
    summary: DataFrame

    def by_route(self, routes: DataFrame) -> DataFrame:
        """Return the inserted and rejected row counts and the report metrics for each given route."""
        rows_by_metric = {
            "new_journeys": self.ingested.journeys.rows,
            "new_offers": self.ingested.offers.rows,
            "reject_count": self.ingested.rejects,
        }
        route_counts = routes.select("route_id")
        for name, rows in rows_by_metric.items():
            route_counts = route_counts.join(
                rows.groupBy("route_id").agg(F.count("*").alias(name)),
                "route_id",
                "left",
            )
        report_metrics = self.summary.select(
            "route_id",
            "caption",
            "offer_count",
            "journey_count",
            "min_price",
            "max_price",
        )
        return route_counts.fillna(0, list(rows_by_metric)).join(
            report_metrics, "route_id", "left"
        )


def run_day(
    store: Store,
    requests: DataFrame,
    lookups: DataFrame,
    rules: DataFrame,
    pages: DataFrame,
    output: str,
    period: Period,
) -> DailyRunResult:
    """Run all stages in order, each reading what the previous ones wrote. Write the audit and report to `output`.

    A rejected station update leaves the network unchanged, and the run continues. Every stage skips
    data that is already stored, so a rerun completes an interrupted run.
    """
    try:
        network.build_network(store, requests, lookups, rules)
    except network.StationUpdateError as error:
        log.warning("%s", error)
    ingested = ingest.ingest_pages(store, pages)
    audit = publish(audit_incrementally(store).totals, f"{output}/audit")
    return DailyRunResult(
        ingested, audit, report.write_price_report(store, output, period)
    )
