"""Streaming state for searches whose pages arrive in different micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join
from faretrail.operators.pages import search_outcomes
from faretrail.scratch import materialize
from faretrail.sources.batches import UpsertTable, partition_by_period
from faretrail.sources.schemas import JOURNEY_PAGES, PAGE_KEY, SEARCH_KEY, Table

HELD_PAGES = Table("held_pages", JOURNEY_PAGES.columns, key=PAGE_KEY)
ENDED_SEARCHES = Table(
    "ended_searches",
    {name: JOURNEY_PAGES.columns[name] for name in SEARCH_KEY},
    key=SEARCH_KEY,
)


class OpenSearchBuffer:
    """Buffers the pages of each open search until it ends, with no timeout.

    A page's outcome depends only on the preceding pages, so its documents are retained only while one of
    those is missing. Once processed, the page is reduced to its cursors. For an ended search only the key is
    retained, to filter out duplicate and late-arriving pages.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._held = UpsertTable(
            spark, folder, HELD_PAGES, partition_by_period("scrape_ts", 7)
        )
        self._ended = UpsertTable(
            spark, folder, ENDED_SEARCHES, partition_by_period("scrape_ts", 7)
        )

    def held_pages(self) -> DataFrame:
        return self._held.read()

    def pages_to_read(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's new pages for open searches, plus the pages already buffered for the batch's searches."""
        search_keys = materialize(batch_df.select(*SEARCH_KEY).distinct(), "searches")
        buffered, ended = (
            table.lookup(search_keys, up_to=batch_id - 1)
            for table in (self._held, self._ended)
        )
        # Materialize the state so Spark knows it is small and can join without shuffling the incoming documents.
        state = materialize(
            buffered.unionByName(ended, allowMissingColumns=True), "known"
        )
        buffered = state.where("page_no IS NOT NULL")
        ended = state.where("page_no IS NULL")
        new_pages = null_safe_join(
            batch_df.select(*HELD_PAGES.columns),
            ended.select(*SEARCH_KEY),
            SEARCH_KEY,
            "left_anti",
        )
        new_pages = null_safe_join(
            new_pages, buffered.select(*PAGE_KEY), PAGE_KEY, "left_anti"
        )
        return new_pages.withColumn("was_held", F.lit(False)).unionByName(
            buffered.withColumn("was_held", F.lit(True))
        )

    def settle(self, pages: DataFrame, page_results: DataFrame, batch_id: int) -> None:
        """Evict the pages of ended searches and buffer the rest. Call after processing the output of `pages_to_read`."""
        # If the page after the last processed one has arrived, it must have a mismatched cursor.
        end_condition = "outcome <> 'truncated' OR page_no = pages_read OR (page_no = pages_read - 1 AND later_ref IS NULL)"
        cursors = pages.select(*PAGE_KEY, "later_ref").distinct()
        searches = null_safe_join(
            cursors, search_outcomes(page_results), SEARCH_KEY
        ).groupBy(*SEARCH_KEY, "pages_read")
        searches = materialize(
            searches.agg(F.bool_or(F.expr(end_condition)).alias("has_ended")),
            "searches",
        )
        ended = searches.where("has_ended")

        open_pages = null_safe_join(pages, searches.where("NOT has_ended"), SEARCH_KEY)
        buffered = open_pages.withColumn(
            "journeys", F.expr("IF(page_no < pages_read, array(), journeys)")
        )
        evicted = null_safe_join(
            pages.where("was_held"), ended, SEARCH_KEY, "left_semi"
        )
        self._held.upsert(buffered.dropDuplicates(PAGE_KEY), batch_id, deleted=evicted)
        self._ended.upsert(ended, batch_id)
