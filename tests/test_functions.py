"""Unit tests for the time, price and JSON document column functions."""

import json
from datetime import date, time

import pytest
from pyspark.sql import functions as F

from faretrail.functions import documents, slimming, money, times
from faretrail.settings import REPORT_PERIOD, Period
from tests.building import berlin, make_df, records, ride, utc
from tests.odd_tables import INVALID_JSON_OBJECTS


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, {"value": data_type}, [(value,) for value in values])
    return [row["result"] for row in records(df.select(expression.alias("result")))]


def test_lead_time_is_rounded_down(spark):
    departure = berlin("2026-06-05 06:00")
    scrape_times = map(
        berlin,
        [
            "2026-06-04 21:00",
            "2026-06-05 07:00",
            "2026-06-04 06:00",
            "2026-06-04 06:00:01",
        ],
    )
    assert evaluate(
        spark, "timestamp", scrape_times, times.days_between("value", F.lit(departure))
    ) == [0, -1, 1, 0]


def test_local_time_to_utc_handles_both_dst_transitions(spark):
    days = [
        date(2026, 3, 28),
        date(2026, 3, 29),
        date(2026, 10, 24),
        date(2026, 10, 25),
    ]
    expected = [
        "2026-03-28 07:00",
        "2026-03-29 06:00",
        "2026-10-24 06:00",
        "2026-10-25 07:00",
    ]
    assert evaluate(
        spark, "date", days, times.local_time_to_utc("value", time(8))
    ) == list(map(utc, expected))


def test_local_date_differs_from_utc_date_near_midnight(spark):
    date_parts = F.struct(
        times.utc_date("value").alias("utc"),
        times.local_date("value").alias("local"),
        times.local_hour("value").alias("hour"),
        times.local_weekday("value").alias("weekday"),
    )
    assert evaluate(spark, "timestamp", [utc("2026-06-07 22:30")], date_parts) == [
        {"utc": date(2026, 6, 7), "local": date(2026, 6, 8), "hour": 0, "weekday": 1}
    ]


def test_truncate_to_seconds_rounds_down_before_and_after_epoch(spark):
    timestamps = [utc("2026-06-04 03:00:00.999"), utc("1969-12-31 23:59:59.5")]
    expected = [utc("2026-06-04 03:00:00"), utc("1969-12-31 23:59:59")]
    assert (
        evaluate(spark, "timestamp", timestamps, times.truncate_to_seconds("value"))
        == expected
    )


def test_parse_timestamp_requires_full_iso_format_with_offset(spark):
    valid = [
        "2026-06-05T10:00:00+02:00",
        "2026-06-05T08:00:00Z",
        "2026-06-05T04:30:00.000-03:30",
    ]
    invalid = [
        "2026-06-05T08:00:00",
        "2026-06-05 08:00:00Z",
        "2026-06-05T08:00Z",
        "2026-06-31T08:00:00Z",
        "now",
    ]
    invalid += [
        "2026-06-05T08:00:00Z\n",
        " 2026-06-05T08:00:00Z",
        "2026-06-05T08:00:00+0200",
        None,
    ]
    expected = [utc("2026-06-05 08:00")] * len(valid) + [None] * len(invalid)
    assert (
        evaluate(spark, "string", valid + invalid, times.parse_timestamp("value"))
        == expected
    )


def test_cents_round_half_up(spark):
    assert evaluate(
        spark, "double", [19.99, 0.125, 0.004, 1.1], money.cents("value")
    ) == [1999, 13, 0, 110]


@pytest.mark.parametrize(
    "parse",
    [
        lambda text: documents.parse_json_object(text, "legs array<string>"),
        slimming.payload_json,
    ],
)
def test_parser_accepts_only_a_single_complete_json_object(spark, parse):
    # Synthetic, deliberately malformed JSON; the last value mimics the parser's internal wrapper.
    malformed = [None, *INVALID_JSON_OBJECTS, '{"a":NaN}', '{},{"_seal":0}]']
    valid = ["{}", ' {"legs": 3} ', '{"a":1,"a":2}']
    is_parsed = parse("value").isNotNull()
    assert evaluate(spark, "string", malformed + valid, is_parsed) == [False] * len(
        malformed
    ) + [True] * len(valid)


def test_walking_legs_affect_journey_times_but_are_dropped_from_payload(spark):
    def to_iso_timestamp(local_time):
        return f"2026-06-05T{local_time}:00+02:00"

    train = ride(
        to_iso_timestamp("08:10"),
        to_iso_timestamp("10:00"),
        line={"name": "XP 1", "origin": {"name": "kept"}},
        platform=None,
    )
    legs = [
        ride(to_iso_timestamp("08:00"), to_iso_timestamp("08:05"), walking=True),
        train,
        ride(to_iso_timestamp("10:00"), to_iso_timestamp("10:07"), walking=True),
    ]
    raw_json = json.dumps(
        {"legs": legs, "remarks": [None, {"text": "é"}], "price": None}
    )

    (digest,) = evaluate(
        spark, "string", [raw_json], documents.digest_journey(F.col("value"))
    )
    assert (digest["departure"], digest["arrival"]) == (
        berlin("2026-06-05 08:00"),
        berlin("2026-06-05 10:07"),
    )
    assert (
        digest["leg_count"],
        digest["ride_count"],
        digest["defect"],
        digest["detail"],
    ) == (3, 1, None, None)

    (payload,) = evaluate(spark, "string", [raw_json], slimming.payload_json("value"))
    slim_train = train | {"origin": {"id": "1"}, "destination": {"id": "2"}}
    assert json.loads(payload) == {
        "legs": [slim_train],
        "remarks": [None, {"text": "é"}],
        "price": None,
    }


def test_walking_only_journey_has_no_legs_in_payload(spark):
    raw_json = json.dumps({"legs": [ride(None, None, walking=True, origin=None)]})
    assert evaluate(spark, "string", [raw_json], slimming.payload_json("value")) == [
        '{"legs":[]}'
    ]


def test_period_covers_full_local_days():
    assert (REPORT_PERIOD.start.timestamp(), REPORT_PERIOD.end.timestamp()) == (
        1780524000,
        1783288799,
    )
    assert (REPORT_PERIOD.utc_days[0], REPORT_PERIOD.utc_days[-1]) == (
        date(2026, 6, 3),
        date(2026, 7, 5),
    )
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2026, 6, 2), date(2026, 6, 1))
