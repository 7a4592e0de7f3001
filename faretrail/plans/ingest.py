"""The daily job: landed search pages become journeys, offers and rejects in the store.

Journeys are written before their offers, and each write first leaves out what the store holds or has
archived. A rerun therefore completes a job that stopped halfway, and a replay adds nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.functions.times import utc_date
from faretrail.metrics import ObservedMetrics
from faretrail.operators.pages import (
    IS_FAILURE,
    accepted_results,
    failures,
    classify_search_results,
)
from faretrail.operators.sightings import (
    SIGHTING_ORDER,
    find_offer_revisions,
    get_first_offers,
    new_journeys,
    new_offers,
    resolve_journey_ids,
    with_payloads,
)
from faretrail.scratch import checkpoint, materialize, tidying
from faretrail.settings import DEFAULT_RULES, SearchRules
from faretrail.sources import landing
from faretrail.sources.schemas import (
    ARCHIVED_OFFERS,
    JOURNEYS,
    OFFER_REVISIONS,
    OFFERS,
    REJECTS,
    Table,
)
from faretrail.sources.store import (
    ID_BLOCK_SIZE,
    PartitionRewrite,
    Store,
    collect_distinct_days,
)


@dataclass(frozen=True)
class Inserted:
    """An insert of `count` rows into some days of a table. They got the ids greater than `above`."""

    store: Store
    table: Table
    days: list[date]
    above: int
    count: int

    @property
    def is_new(self) -> Column:
        return F.col(self.table.id_column) > self.above

    @cached_property
    def known(self) -> DataFrame:
        """All rows of those days, live or archived, as read back."""
        return self.store.read_known(self.table, self.days)

    @cached_property
    def rows(self) -> DataFrame:
        """The rows that this insert added."""
        is_own = F.col(self.table.id_column).between(
            self.above + 1, self.above + ID_BLOCK_SIZE
        )
        return self.store.read_days(self.table, self.days).where(is_own)


@dataclass(frozen=True)
class Ingested:
    """What an ingest read and wrote. Its counts were taken on the way, so asking for them starts no job."""

    readings: DataFrame
    journeys: Inserted
    offers: Inserted
    accepted_count: int
    failure_count: int

    @property
    def rejects(self) -> DataFrame:
        return failures(self.readings)

    @property
    def counts(self) -> dict[str, int]:
        return {
            "accepted_results": self.accepted_count,
            "new_journeys": self.journeys.count,
            "new_offers": self.offers.count,
            "failures": self.failure_count,
        }


def insert_journeys(
    store: Store,
    sightings: DataFrame,
    order: Sequence[str] = SIGHTING_ORDER,
    days: list[date] | None = None,
) -> Inserted:
    """Append the sighted journeys that are new. Stored and archived ones keep their id and token.

    A caller that knows the `days` on which they arrive saves a pass over them.
    """
    above = store.reserve_ids(JOURNEYS, OFFERS)
    days = collect_distinct_days(sightings, "arrival") if days is None else days
    count = store.append(
        JOURNEYS,
        new_journeys(sightings, store.read_known(JOURNEYS, days), above, order),
    )
    return Inserted(store, JOURNEYS, days, above, count)


@tidying()
def insert_offers(
    store: Store,
    candidates: DataFrame,
    days: list[date],
    journeys: DataFrame,
    pages: DataFrame | None = None,
) -> Inserted:
    """Append the candidates, seen on these days, whose journey has no stored or archived offer for their run.

    Their documents come from `pages`. A late offer for an archived journey gets that journey's id, and
    waits in the live store for the next archiving.
    """
    above = store.reserve_ids(OFFERS)
    new = new_offers(candidates, journeys, store.read_known(OFFERS, days), above)
    whole = (
        new.withColumn("payload", F.lit(None))
        if pages is None
        else with_payloads(new, pages)
    )
    return Inserted(store, OFFERS, days, above, store.append(OFFERS, whole))


def revise_offers(
    store: Store, candidates: DataFrame, days: list[date], pages: DataFrame
) -> None:
    """Let an offer take the price and document of a sighting that its run made earlier, but that landed later.

    The offer keeps its id, and the change is logged in `OFFER_REVISIONS`. One that was archived comes back
    to the live store until the next archiving. Only a day on which this happens is written anew.
    """
    layout = store.layout()
    places = (OFFERS, ARCHIVED_OFFERS)
    if not any(layout.locate(table, days).day_folders for table in places):
        return
    live, archived = (store.read_days(table.in_full, days) for table in places)
    earlier = materialize(
        find_offer_revisions(
            candidates, live.unionByName(archived, allowMissingColumns=True)
        ),
        "revisions",
    )
    revised_days = collect_distinct_days(earlier, "scrape_ts")
    if not revised_days:
        return

    def unrevised(table: Table, of_days: list[date]) -> DataFrame:
        return store.read_days(table.in_full, of_days).join(
            earlier, "offer_id", "left_anti"
        )

    revised = with_payloads(earlier, pages).select(*OFFERS.in_full.columns)
    rewrites = [
        PartitionRewrite(
            OFFERS, unrevised(OFFERS, revised_days).unionByName(revised), revised_days
        )
    ]
    if recalled_days := collect_distinct_days(
        archived.join(earlier, "offer_id", "left_semi"), "scrape_ts"
    ):
        rewrites.append(
            PartitionRewrite(
                ARCHIVED_OFFERS,
                unrevised(ARCHIVED_OFFERS, recalled_days),
                recalled_days,
            )
        )
    # The log comes first: once the days are rewritten, a rerun finds nothing left to revise.
    store.append_missing(OFFER_REVISIONS, earlier)
    store.rewrite(*rewrites)


def ingest_pages(
    store: Store,
    pages: DataFrame,
    rules: SearchRules = DEFAULT_RULES,
    revise: bool = False,
) -> Ingested:
    """Take in each search as far as the given pages reach. Failed searches and results are logged, not raised.

    Of the store, only the days on which these pages were seen and their journeys arrive are opened.
    What is stored wins, unless `revise` says that a run is being taken in piecemeal.
    """
    store.create_missing(JOURNEYS, OFFERS, REJECTS)
    is_accepted = F.col("verdict") == "accepted"
    tally = ObservedMetrics(
        accepted=F.count_if(is_accepted),
        failures=F.count_if(F.expr(IS_FAILURE)),
        arrival_days=F.collect_set(F.when(is_accepted, utc_date("arrival"))),
        run_days=F.collect_set(F.when(is_accepted, utc_date("scrape_ts"))),
    )
    readings = checkpoint(
        tally.watch(classify_search_results(pages, rules, by_search=True))
    )
    sightings = accepted_results(readings)

    journeys = insert_journeys(store, sightings, days=sorted(tally["arrival_days"]))
    candidates = get_first_offers(sightings)
    run_days = sorted(tally["run_days"])
    if revise:
        revise_offers(
            store, resolve_journey_ids(candidates, journeys.known), run_days, pages
        )
    offers = insert_offers(store, candidates, run_days, journeys.known, pages)
    if tally["failures"]:
        store.append_missing(REJECTS, failures(readings))
    return Ingested(readings, journeys, offers, tally["accepted"], tally["failures"])


def ingest_lines(
    store: Store, lines: DataFrame, rules: SearchRules = DEFAULT_RULES
) -> Ingested:
    """Take in pages that are still JSON Lines text. A page whose line is broken counts as lost."""
    return ingest_pages(store, landing.extract_valid_pages(store, lines), rules)
