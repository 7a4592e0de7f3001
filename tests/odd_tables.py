"""Small synthetic tables dominated by edge cases.

All data, including the corrupted documents, tokens and error messages, is made up for the tests. Keys
are unique and required columns are populated, but nothing else is guaranteed: there are orphaned rows,
self-loop routes, arrivals before departures, and many exact boundary values.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from faretrail.sources import schemas
from tests.building import BERLIN, make_arrow_table, berlin, utc

TABLES = (
    *schemas.HISTORY_TABLES,
    schemas.JOURNEY_PAGES,
    schemas.PAGE_LINES,
    schemas.STATION_REQUESTS,
    schemas.LOCATION_LOOKUPS,
    schemas.ROUTE_RULES,
    schemas.JOURNEY_EXPORTS,
    schemas.OFFER_EXPORTS,
    schemas.FARE_PROBES,
)

STATIONS = {
    "1": "Alpha",
    "01": "alpha",
    "2": "Beta",
    "3": "Betta",
    "4": 'Gämma,  "Süd"',
    "5": "Delta 🚆",
    "6": "A",
    "7": "Island",
    "ALL": "Far End",
    "9": "Lonely",
}
ROUTES = [
    "1>2",
    "2>1",
    "1>3",
    "3>2",
    "1>01",
    "01>2",
    "2>2",
    "2>4",
    "4>5",
    "5>404",
    "404>6",
    "ALL>7",
]
RULES = [
    (1, "Alpha", "Beta", ["Beta"]),
    (2, "Beta", None, [None, "Alpha"]),
    (3, "Beta", None, []),
    (5, "Island", "Island", []),
    (8, "ALPHA", None, []),
    (9, "Alpha", "Nowhere", []),
    (10, "Newtown", None, ["A", "A"]),
    (11, "Lonely", None, []),
]
SEARCH_TERMS = [
    *(
        "Alpha",
        "Newtown",
        "Newtown",
        "Newton",
        "Solo",
        "Broken",
        "Empty",
        "Null",
        "No id",
        "Unasked",
    ),
    *(
        "ALPHA",
        " beta ",
        "Bettta",
        "Bet",
        "Btea",
        'gämma, "süd"',
        'Gämma, "Süd"',
        "Delta 🚇",
        "",
        "B",
    ),
]
LOOKUPS = [
    (1, "Newtown", None, [("12", "Oldtown", "stop")]),
    (
        2,
        "Newtown",
        None,
        [
            ("13", "Newtown", "poi"),
            None,
            ("10", "Newtown", "stop"),
            ("14", "Beta", "stop"),
        ],
    ),
    (
        2,
        "Newtown",
        None,
        [
            ("13", "Newtown", "poi"),
            None,
            ("10", "Newtown", "stop"),
            ("14", "Beta", "stop"),
        ],
    ),
    (3, "Newton", None, [(None, None, None), ("11", "Newton Halt", "stop")]),
    (4, "Solo", None, [("9", "Solo Junction", "stop")]),
    (5, "Broken", None, [("15", "Broken", "stop")]),
    (6, "Broken", "timed out", [("16", "Alpha", "stop")]),
    (7, "Empty", None, []),
    (8, "Null", None, None),
    (
        9,
        "No id",
        None,
        [(None, "No id", "stop"), ("17", "No id", "stop"), ("017", "No id", "stop")],
    ),
    (10, "Alpha", None, [("18", None, "stop"), ("19", "Alpha", "STOP")]),
]

TRAVEL_DAYS = [
    "2026-03-29",
    "2026-06-05",
    "2026-06-12",
    "2026-07-20",
    "2026-07-31",
    "2026-08-01",
    "2026-10-25",
]
CLOCK_TIMES = [
    "00:30",
    "07:59:59",
    "08:00",
    "09:05",
    "10:05",
    "11:00",
    "11:00:01",
    "12:00",
    "18:15",
    "19:15",
]
PRICES = [
    None,
    None,
    0.0,
    -5.0,
    0.004,
    9.0,
    10.0,
    10.0,
    10.005,
    19.99,
    19.99,
    20.0,
    45.5,
    199.9,
]
CURRENCIES = ["EUR"] * 12 + ["eur", "CHF", None]
# Covers the report period boundaries, two runs on one day, and gaps of exactly and just over 84 hours.
SCRAPE_TIMES = [
    *map(
        berlin,
        [
            "2026-03-28 23:30",
            "2026-06-03 23:59:59",
            "2026-06-04 00:00",
            "2026-06-04 05:00",
        ],
    ),
    *map(
        berlin,
        [
            "2026-06-05 08:00",
            "2026-06-08 20:00",
            "2026-06-12 08:00:01",
            "2026-07-05 23:59:59",
        ],
    ),
    *(berlin("2026-07-06 00:00") + timedelta(days=3 * step) for step in range(-7, 9)),
]
INVALID_JSON_OBJECTS = [
    "",
    "null",
    "7",
    "[{}]",
    '"{}"',
    "{'legs': []}",
    '{"legs":[',
    "{}{}",
    "{} x",
    "{},{}",
    "{}]",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2026-06-05",
    "2026-06-05T09:00:00",
    "2026-02-30T09:00:00Z",
    "2026-06-05T24:00:00Z",
]
LONG_ERROR = "Gateway 🚧 timed out\n" + "  at step 🚧\n" * 300


def _random_timestamp_string(rng: Random, timestamp: datetime) -> str | None:
    return rng.choices(
        [
            timestamp.astimezone(BERLIN).isoformat(),
            f"{timestamp:%Y-%m-%dT%H:%M:%S}.999Z",
            rng.choice(INVALID_TIMESTAMPS),
        ],
        weights=[20, 4, 1],
    )[0]


def _generate_leg(rng: Random, departure: datetime, arrival: datetime) -> dict:
    def generate_station() -> dict | None:
        valid_station = {
            "id": rng.choice(list(STATIONS)),
            "name": "Somewhere",
            "location": {"id": "x"},
        }
        return rng.choices(
            [valid_station, {"name": "No id"}, {"id": None}, None],
            weights=[60, 2, 2, 1],
        )[0]

    leg = {
        "origin": generate_station(),
        "destination": generate_station(),
        "plannedDeparture": _random_timestamp_string(rng, departure),
        "plannedArrival": _random_timestamp_string(rng, arrival),
        "line": rng.choice(
            [
                None,
                {},
                {"product": "express"},
                {"product": "Regional", "stops": [1.5, None]},
            ]
        ),
    }
    return leg | rng.choice(
        [{}, {}, {}, {"walking": False}, {"walking": None}, {"walking": True}]
    )


def _generate_document(
    rng: Random, departure: datetime, arrival: datetime, price: float | None
) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(
            [
                None,
                "{}",
                '{"legs":[]}',
                '{"legs":null}',
                '{"legs":[null]}',
                *INVALID_JSON_OBJECTS,
            ]
        )
    num_legs = rng.choice([1, 1, 2, 3, 5])
    stop_times = [
        departure + (arrival - departure) * i // num_legs for i in range(num_legs + 1)
    ]
    layovers = [
        timedelta(0),
        *(timedelta(seconds=rng.choice([-60, 0, 299, 300])) for _ in stop_times),
    ]
    journey = {
        "legs": [
            _generate_leg(rng, stop_times[i] + layovers[i], stop_times[i + 1])
            for i in range(num_legs)
        ],
        "refreshToken": rng.choice(
            [None, "", f"t{rng.randrange(2000)}", f"t{rng.randrange(2000)}"]
        ),
        "price": (
            rng.choice([None, {}])
            if price is None
            else {"amount": price, "currency": "EUR", "hint": None}
        ),
    }
    extra_fields = rng.choice(
        [
            {},
            {"remarks": [{"text": 'é\n"', "origin": {"a": 1}}]},
            {"Legs": None, "a.b": 0},
        ]
    )
    return json.dumps(journey | extra_fields, ensure_ascii=False)


def _generate_journey_times(rng: Random, day: str) -> tuple[datetime, datetime]:
    departure = berlin(f"{day} {rng.choice(CLOCK_TIMES)}")
    return departure, departure + timedelta(
        hours=rng.choice([1] * 12 + [2, 2, 2, 0, -3, 24, 25])
    )


def _journeys(rng: Random) -> list[dict]:
    keys = {
        (route_id, *_generate_journey_times(rng, day))
        for route_id in [*range(1, len(ROUTES) + 1), 99]
        for day in TRAVEL_DAYS
        for _ in range(4)
    }
    keys |= {
        (1, utc("1970-01-01"), berlin(f"2026-06-05 {hour}:00")) for hour in (10, 11)
    }
    ids = rng.sample(range(1, 1000), len(keys))
    return [
        dict(zip(schemas.JOURNEYS.columns, (journey_id, *key, token), strict=True))
        for journey_id, key in zip(ids, sorted(keys), strict=True)
        for token in [rng.choice([None, "", f"t{rng.randrange(40)}"])]
    ]


def _generate_offers(rng: Random, journeys: list[dict]) -> list[dict]:
    unknown_journey = journeys[0] | {"journey_id": 5000}
    offers = []
    for journey in [*journeys, unknown_journey]:
        sample_rate, price = rng.choice([0, 0.1, 0.5, 1, 1]), rng.choice(PRICES)
        for scrape_ts in (ts for ts in SCRAPE_TIMES if rng.random() < sample_rate):
            price = rng.choice([price, rng.choice(PRICES)])
            offers.append(
                {
                    "journey_id": journey["journey_id"],
                    "route_id": rng.choices([journey["route_id"], 3], weights=[30, 1])[
                        0
                    ],
                    "scrape_ts": scrape_ts,
                    "price": price,
                    "currency": rng.choice(CURRENCIES),
                    "payload": _generate_document(
                        rng, journey["departure"], journey["arrival"], price
                    ),
                }
            )
    rng.shuffle(offers)
    return [offer | {"offer_id": 2 * i + 1} for i, offer in enumerate(offers)]


def _generate_search_pages(
    rng: Random, scrape_ts: datetime, route_id: int, day: str
) -> list[dict]:
    pages = []
    for page_no in range(rng.choice([1, 2, 4])):
        page_size = rng.choice([0, 1, 2, 3, 5])
        page = {
            "scrape_ts": scrape_ts,
            "route_id": route_id,
            "travel_date": date.fromisoformat(day),
            "page_no": page_no,
            "later_than": f"c{page_no}" if page_no else None,
            "later_ref": f"c{page_no + 1}",
            "error_text": None,
            "journeys": [
                _generate_document(
                    rng, *_generate_journey_times(rng, day), rng.choice(PRICES)
                )
                for _ in range(page_size)
            ],
        }
        faults = [
            {"later_than": f"C{page_no}"},
            {"later_than": None, "later_ref": None},
            {"error_text": LONG_ERROR, "journeys": None},
            {"error_text": ""},
            {"journeys": None},
        ]
        page |= rng.choice(faults) if rng.random() < 0.15 else {}
        pages += [page] * rng.choices([0, 1, 3], weights=[1, 16, 2])[0]
    return pages


def _generate_pages(rng: Random) -> list[dict]:
    # Two runs start in the same second, one is already stored, and one is 60 days before a travel date.
    run_starts = [
        "2026-06-04 05:00:00.100",
        "2026-06-04 05:00:00.900",
        "2026-06-02 00:30:00.5",
        "2026-03-25 05:00",
    ]
    pages = [
        page
        for run_start in run_starts
        for route_id in (1, 2, 3, 77)
        for day in TRAVEL_DAYS
        for page in _generate_search_pages(rng, berlin(run_start), route_id, day)
    ]
    debug_search = {
        "scrape_ts": berlin(run_starts[2]),
        "route_id": 1,
        "travel_date": date(2026, 8, 1),
    }
    pages.append(pages[0] | debug_search | {"page_no": 9, "error_text": "refused"})
    rng.shuffle(pages)
    return pages


def _generate_line(rng: Random, page: dict) -> str:
    def try_parse_json(text: str | None) -> object:
        try:
            return json.loads(text or "null")
        except ValueError:
            return text

    fields = {
        "scrape_ts": page["scrape_ts"]
        .astimezone(rng.choice([BERLIN, page["scrape_ts"].tzinfo]))
        .isoformat(),
        "route_id": page["route_id"],
        "travel_date": str(page["travel_date"]),
        "page_no": page["page_no"],
        "laterThan": page["later_than"],
        "laterRef": page["later_ref"],
        "error": page["error_text"],
        "journeys": page["journeys"]
        and [try_parse_json(text) for text in page["journeys"]],
    }
    edge_cases = [
        *({"route_id": value} for value in ("1", 1.0, 2**63, -(2**63), True, None)),
        *({"page_no": value} for value in (-1, 2**31, 2**31 - 1, "0")),
        *(
            {"travel_date": value}
            for value in ("2026-6-5", "2026-02-30", "2026-06-05\n", 20260605)
        ),
        *({"scrape_ts": value} for value in ("2026-06-04 05:00:00Z", 1780542000)),
        *({"journeys": value} for value in ({}, "[]", [], 3)),
        {"laterRef": 1, "laterThan": ["c1"], "error": {"code": 500}},
        {"Route_id": "ignored"},
    ]
    return json.dumps(fields | (rng.choice(edge_cases) if rng.random() < 0.25 else {}))


def _generate_lines(rng: Random, pages: list[dict]) -> list[tuple]:
    lines = [_generate_line(rng, page) for page in pages]
    lines += [
        "   ",
        "\t",
        lines[0] + lines[1],
        lines[2][:-1],
        f" {lines[3]} ",
        *INVALID_JSON_OBJECTS,
    ]
    rng.shuffle(lines)
    return [(3 * i, f"part-{i % 4}.jsonl", line) for i, line in enumerate(lines)]


def _generate_exports(
    rng: Random, journeys: list[dict]
) -> tuple[list[tuple], list[tuple]]:
    def maybe_corrupt(value: int) -> int | None:
        return rng.choices(
            [value, None, -1, 10**10, 2**62], weights=[80, 2, 1, 1, 1]
        )[0]

    journey_exports = []
    for row_no in range(150):
        journey = rng.choice(journeys[:60])
        offset_seconds = rng.choice([0, 0, 60])
        times = [
            maybe_corrupt(int(journey[column].timestamp()) + offset_seconds)
            for column in ("departure", "arrival")
        ]
        token = rng.choice([None, f"x{row_no}"])
        journey_exports.append(
            (
                row_no,
                maybe_corrupt(rng.randrange(300)),
                maybe_corrupt(journey["route_id"]),
                *times,
                token,
            )
        )
    offer_exports = [
        (
            row_no,
            maybe_corrupt(rng.randrange(2000)),
            maybe_corrupt(rng.choice(journey_exports)[1]),
            maybe_corrupt(int(rng.choice(SCRAPE_TIMES[:5]).timestamp())),
            rng.choice(PRICES),
            rng.choice(CURRENCIES),
        )
        for row_no in range(600)
    ]
    return journey_exports, offer_exports


def _generate_probes(rng: Random, journeys: list[dict]) -> list[tuple]:
    """Generate fare probes before the first run and at, just after and long after each run, with some duplicates."""
    probe_times = {
        ts + timedelta(seconds=delay)
        for ts in SCRAPE_TIMES
        for delay in (0, 1, 14_400, 90_000)
    } | {utc("2026-01-01")}
    probes = [
        (
            probe_ts,
            4,
            probe_ts.date(),
            journey["journey_id"],
            rng.choice(PRICES),
            rng.choice(CURRENCIES),
        )
        for journey in rng.sample(journeys, 120)
        for probe_ts in sorted(probe_times)
        if rng.random() < 0.3
    ]
    return probes + probes[::7]


def build_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows for every table, keyed by table name."""
    rng = Random(seed)
    journeys = _journeys(rng)
    pages = _generate_pages(rng)
    journey_exports, offer_exports = _generate_exports(rng, journeys)
    rows_by_table = {
        "stations": STATIONS.items(),
        "routes": [
            (route_id, *route.split(">")) for route_id, route in enumerate(ROUTES, 1)
        ],
        "journeys": journeys,
        "offers": _generate_offers(rng, journeys),
        "journey_pages": pages,
        "page_lines": _generate_lines(rng, pages),
        "station_requests": enumerate(SEARCH_TERMS),
        "location_lookups": LOOKUPS,
        "route_rules": RULES,
        "journey_exports": journey_exports,
        "offer_exports": offer_exports,
        "fare_probes": _generate_probes(rng, journeys),
    }
    return {
        table.name: make_arrow_table(table, rows_by_table[table.name]).to_pylist()
        for table in TABLES
    }


def write(rows_by_table: dict[str, list[dict]], output_dir: Path) -> str:
    """Write each table to a Parquet file, including tables with no rows."""
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)
