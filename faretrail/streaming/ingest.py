"""Streaming ingestion of each run's pages into the store, from Parquet or the provider's raw JSON Lines.

Runs may arrive out of order, duplicated or arbitrarily late, and a search may span multiple files. Replaying
a batch is idempotent. Stored prices do not depend on batch boundaries: each offer records its position
within its run, and is superseded if an observation from an earlier position arrives later.
"""

import logging

from pyspark.sql import DataFrame

from faretrail.plans.ingest import ingest_pages
from faretrail.scratch import materialize, tidying
from faretrail.settings import DEFAULT_RULES, SearchRules
from faretrail.sources.landing import extract_valid_pages
from faretrail.sources.schemas import JOURNEY_PAGES
from faretrail.sources.store import Store
from faretrail.streaming.files import (
    process_available_batches,
    add_line_ids,
    read_line_stream,
    read_stream,
)
from faretrail.streaming.searches import OpenSearchBuffer

log = logging.getLogger(__name__)


def ingest_landed_runs(
    store: Store,
    landing: str,
    progress: str,
    rules: SearchRules = DEFAULT_RULES,
    max_files: int | None = None,
) -> None:
    """Ingest the Parquet pages that have landed since the last call. `max_files` limits the files per batch."""

    @tidying()
    def process_batch(pages_df: DataFrame, batch_id: int) -> None:
        _ingest_batch(store, pages_df, progress, rules, batch_id)

    process_available_batches(
        read_stream(store.spark, landing, JOURNEY_PAGES, max_files),
        process_batch,
        progress,
    )


def ingest_landed_lines(
    store: Store,
    landing: str,
    progress: str,
    rules: SearchRules = DEFAULT_RULES,
    max_files: int | None = None,
) -> None:
    """Ingest the JSON Lines files that have landed since the last call. `max_files` limits the files per batch.

    If a page has several valid lines, the first to arrive is kept. Malformed lines are quarantined in full,
    and their page is treated as missing until a valid line for it arrives.
    """

    @tidying()
    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        pages_df = materialize(
            extract_valid_pages(store, add_line_ids(lines_df)), "pages"
        )
        _ingest_batch(store, pages_df, progress, rules, batch_id)

    process_available_batches(
        read_line_stream(store.spark, landing, max_files), process_batch, progress
    )


def _ingest_batch(
    store: Store, batch_df: DataFrame, progress: str, rules: SearchRules, batch_id: int
) -> None:
    search_buffer = OpenSearchBuffer(store.spark, progress)
    pages_df = search_buffer.pages_to_read(batch_df, batch_id)
    result = ingest_pages(store, pages_df, rules, revise=True)
    search_buffer.settle(pages_df, result.readings, batch_id)
    log.info("Batch %d: %s", batch_id, result.counts)
