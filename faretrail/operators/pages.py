"""Classify the results on landed search pages to determine which belong in the history.

A search is read page by page, following its pagination cursors. It stops at a failed page, after the first
page with a late arrival, or immediately at a result with a fatal defect. Each rule is a running window over
one search. The windows share a single shuffle, which carries compact digests rather than full documents.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faretrail.functions.documents import digest_journey, truncate_text
from faretrail.operators.searches import with_search_windows
from faretrail.settings import DEFAULT_RULES, SearchRules
from faretrail.sources.schemas import PAGE_KEY, RESULT_KEY, SEARCH_KEY

PAGE_FAILURES = ("request_failed", "no_journeys")
FATAL_DEFECTS = ("invalid_document", "no_legs", "no_arrival", "no_station")
IS_FAILURE = "verdict NOT IN ('accepted', 'late')"


def _preceding_results_window() -> WindowSpec:
    search_window = Window.partitionBy(*SEARCH_KEY).orderBy("page_no", "pos")
    return search_window.rowsBetween(Window.unboundedPreceding, -1)


def parse_distinct_pages(pages: DataFrame, by_search: bool = False) -> DataFrame:
    """Deduplicate pages, counting their `deliveries` and parsing their documents into `results`.

    Duplicates are identical, and partial aggregation collapses any number of them before the shuffle. With
    `by_search` they are collapsed after it instead, and windows over a search need no further shuffle.
    """
    parsed = pages.withColumn("results", F.transform("journeys", digest_journey))
    parsed = parsed.withColumn("has_journeys", F.isnotnull("journeys")).drop("journeys")
    if by_search:
        parsed = parsed.repartition(*SEARCH_KEY)
    value_columns = ("has_journeys", "later_than", "later_ref", "error_text", "results")
    first_aggs = [F.first(name).alias(name) for name in value_columns]
    return parsed.groupBy(*PAGE_KEY).agg(F.count("*").alias("deliveries"), *first_aggs)


def explode_journeys(pages: DataFrame) -> DataFrame:
    """Return one typed row per result of each distinct page, regardless of the search outcome."""
    results = parse_distinct_pages(pages).select(
        *PAGE_KEY, F.posexplode("results").alias("pos", "result")
    )
    return results.select(*RESULT_KEY, "result.*")


def explode_journey_documents(pages: DataFrame) -> DataFrame:
    """Return one row per result of each distinct page, with its raw text as `document`."""
    distinct_pages = pages.select(*PAGE_KEY, "journeys").dropDuplicates(PAGE_KEY)
    return distinct_pages.select(
        *PAGE_KEY, F.posexplode("journeys").alias("pos", "document")
    )


def filter_arrival_cutoff(
    results: DataFrame, rules: SearchRules = DEFAULT_RULES
) -> DataFrame:
    """Keep results that arrive strictly before the evening cutoff of their travel date."""
    return with_search_windows(results, rules).where("arrival < last_arrival")


def filter_search_options(
    results: DataFrame, rules: SearchRules = DEFAULT_RULES
) -> DataFrame:
    """Keep results that satisfy all their search options, which the provider does not always enforce."""
    return (
        filter_arrival_cutoff(results, rules)
        .withColumn("transfers", F.expr("greatest(ride_count - 1, 0)"))
        .where(f"departure >= first_departure AND transfers <= {rules.max_transfers}")
    )


def mark_page_chain(parsed_pages: DataFrame) -> DataFrame:
    """Add each page's `fault` and an `in_chain` flag for the unbroken sequence of valid pages from page 0.

    The first page with a fault is not in the chain, but is still marked as `reached`.
    """
    search_window = Window.partitionBy(*SEARCH_KEY).orderBy("page_no")
    fault_expr = """
        CASE WHEN page_no > 0 AND NOT previous.page_no <=> page_no - 1 THEN 'gap'
             WHEN page_no > 0 AND (later_than = previous.later_ref) IS NOT TRUE THEN 'cursor'
             WHEN error_text IS NOT NULL THEN 'error'
             WHEN NOT has_journeys THEN 'no_journeys' END
    """
    prior_fault_count = F.count("fault").over(
        search_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parsed_pages.withColumn(
            "previous", F.lag(F.struct("page_no", "later_ref")).over(search_window)
        )
        .withColumn("fault", F.expr(fault_expr))
        .withColumn("reached", prior_fault_count == 0)
        .withColumn("in_chain", F.expr("reached AND fault IS NULL"))
        .drop("previous")
    )


def classify_chain_results(
    marked_pages: DataFrame, rules: SearchRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per result in a page chain, with the `verdict` that applies unless the search stops earlier.

    Every other page yields one row with `pos` -1, which has a verdict if the page failed. An unparseable
    arrival counts as late, and the stations of late results are not validated.
    """
    exploded = marked_pages.selectExpr(
        "*", "posexplode_outer(IF(in_chain, results, NULL)) AS (pos, result)"
    )
    verdict_expr = """
        CASE WHEN reached AND fault = 'error' THEN 'request_failed'
             WHEN reached AND fault = 'no_journeys' THEN 'no_journeys'
             WHEN pos IS NULL THEN NULL
             WHEN result.defect <> 'no_station' THEN result.defect
             WHEN (result.arrival < last_arrival) IS NOT TRUE THEN 'late'
             WHEN result.defect IS NOT NULL THEN result.defect
             WHEN result.departure IS NULL THEN 'bad_departure'
             ELSE 'accepted' END
    """
    return with_search_windows(exploded, rules).select(
        *PAGE_KEY,
        F.expr("coalesce(pos, -1) AS pos"),
        "in_chain",
        *(
            f"result.{name}"
            for name in ("departure", "arrival", "token", "price", "currency")
        ),
        F.coalesce(truncate_text("error_text"), "result.detail").alias("detail"),
        F.expr(verdict_expr).alias("verdict"),
    )


def mark_past_cutoff(results: DataFrame) -> DataFrame:
    """Flag pages after the first one with a late arrival as `past_cutoff`; that page is still read in full."""
    first_late_page = F.min(F.expr("IF(verdict = 'late', page_no, NULL)")).over(
        _preceding_results_window()
    )
    return results.withColumn(
        "past_cutoff", (F.col("page_no") > first_late_page).eqNullSafe(True)
    )


def mark_past_abort(results: DataFrame) -> DataFrame:
    """Flag all rows after a search's first result with a fatal defect as `past_abort`."""
    prior_defect_count = F.count_if(F.col("verdict").isin(*FATAL_DEFECTS)).over(
        _preceding_results_window()
    )
    return results.withColumn("past_abort", prior_defect_count > 0)


def classify_search_results(
    pages: DataFrame, rules: SearchRules = DEFAULT_RULES, by_search: bool = False
) -> DataFrame:
    """Return every result and failed page with its `verdict`, which is null after the search has stopped."""
    marked = mark_past_abort(
        mark_past_cutoff(
            classify_chain_results(
                mark_page_chain(parse_distinct_pages(pages, by_search)), rules
            )
        )
    )
    return marked.withColumns(
        {
            "verdict": F.expr("IF(past_cutoff OR past_abort, NULL, verdict)"),
            "is_read": F.expr("in_chain AND NOT (past_cutoff OR past_abort)"),
        }
    ).drop("in_chain", "past_cutoff", "past_abort")


def accepted_results(classified_results: DataFrame) -> DataFrame:
    """Return the journey observations accepted into the history, before deduplication."""
    return classified_results.where("verdict = 'accepted'").drop(
        "verdict", "detail", "is_read"
    )


def failures(classified_results: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the failures encountered. `scope` indicates whether the rest of the search or a single row was dropped."""
    scope_expr = "IF(verdict = 'bad_departure', 'row', 'search') AS scope"
    failed = classified_results.where(IS_FAILURE)
    return failed.selectExpr(
        *RESULT_KEY, scope_expr, "verdict AS reason", "detail", *extra_columns
    )


def search_outcomes(classified_results: DataFrame) -> DataFrame:
    """Summarize each search with its outcome, page counts and result counts."""
    outcome = (
        F.when(F.bool_or(F.col("verdict").isin(*FATAL_DEFECTS)), "aborted")
        .when(F.bool_or(F.col("verdict") == "late"), "complete")
        .when(F.bool_or(F.col("verdict").isin(*PAGE_FAILURES)), "failed")
        .otherwise("truncated")
    )
    return classified_results.groupBy(*SEARCH_KEY).agg(
        outcome.alias("outcome"),
        F.expr("count_if(pos <= 0) AS pages_landed"),
        F.expr("count_if(pos <= 0 AND is_read) AS pages_read"),
        F.expr("count_if(verdict = 'accepted') AS accepted"),
        F.expr("count_if(verdict = 'late') AS late"),
    )
