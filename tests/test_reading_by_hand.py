"""Compare window-based search result classification against a sequential reference implementation."""

import json
import re
from collections import defaultdict
from datetime import datetime

import pytest

from faretrail.operators import pages
from faretrail.sources.schemas import JOURNEY_PAGES, RESULT_KEY, SEARCH_KEY
from tests import odd_tables
from tests.building import berlin, make_df, tuples


def parse_timestamp(text):
    try:
        is_valid_format = (
            re.fullmatch(r"[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)", text or "")
            and text[11:13] < "24"
        )
        return datetime.fromisoformat(text) if is_valid_format else None
    except ValueError:
        return None


def verdict(payload, cutoff):
    try:
        legs = [leg or {} for leg in json.loads(payload).get("legs") or []]
    except (TypeError, ValueError, AttributeError):
        return "invalid_document"
    if not legs:
        return "no_legs"
    if legs[-1].get("plannedArrival") is None:
        return "no_arrival"
    if (parse_timestamp(legs[-1]["plannedArrival"]) or cutoff) >= cutoff:
        return "late"
    if any(
        None in (leg.get("origin"), leg.get("destination"))
        for leg in legs
        if not leg.get("walking")
    ):
        return "no_station"
    return (
        "accepted"
        if parse_timestamp(legs[0].get("plannedDeparture"))
        else "bad_departure"
    )


def reference_verdicts(pages_by_number, cutoff):
    """Yield (page_no, pos, verdict) for each result or page-level failure reached while paginating a search."""
    page = pages_by_number.get(0)
    while page:
        page_no = page["page_no"]
        if page["error_text"] is not None or page["journeys"] is None:
            yield page_no, -1, (
                "no_journeys" if page["error_text"] is None else "request_failed"
            )
            return
        verdicts = [verdict(payload, cutoff) for payload in page["journeys"]]
        for pos, result_verdict in enumerate(verdicts):
            yield page_no, pos, result_verdict
            if result_verdict not in ("accepted", "late", "bad_departure"):
                return
        next_page = pages_by_number.get(page_no + 1)
        cursor_matches = (
            next_page
            and page["later_ref"] is not None
            and next_page["later_than"] == page["later_ref"]
        )
        page = next_page if cursor_matches and "late" not in verdicts else None


@pytest.mark.parametrize("seed", range(2, 6))
def test_verdicts_match_reference_implementation(spark, seed):
    landed_pages = odd_tables.build_tables(seed)["journey_pages"]
    searches = defaultdict(dict)
    for page in landed_pages:
        searches[tuple(page[name] for name in SEARCH_KEY)][page["page_no"]] = page
    expected = [
        (*key, *result)
        for key, search in searches.items()
        for result in reference_verdicts(search, berlin(f"{key[2]} 20:15"))
    ]

    classified_df = pages.classify_search_results(
        make_df(spark, JOURNEY_PAGES, landed_pages).repartition(5)
    )
    assert len({row[-1] for row in expected}) >= 8
    assert tuples(
        classified_df.dropna(subset="verdict"), *RESULT_KEY, "verdict"
    ) == sorted(expected)
