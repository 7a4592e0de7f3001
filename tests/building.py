"""Helpers for building small test tables and inspecting results."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from faretrail.sources.schemas import Table

BERLIN = ZoneInfo("Europe/Berlin")

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<struct<id: string, name: string, kind: string>>": pa.list_(
        pa.struct(dict.fromkeys(["id", "name", "kind"], pa.string()))
    ),
}


def berlin(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=BERLIN).astimezone(UTC)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


SCRAPE_TS = berlin("2026-06-04 05:00:00.250")


def make_arrow_table(
    columns: Table | dict[str, str], rows: Iterable[dict | tuple]
) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing fields default to null."""
    columns = columns.columns if isinstance(columns, Table) else columns
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(
    spark: SparkSession, columns: Table | dict[str, str], rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only the given columns."""
    collected = [
        tuple(row.values())
        for row in records(rows.select(*columns) if columns else rows)
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def ride(
    planned_departure: str | None, planned_arrival: str | None, **overrides: object
) -> dict:
    stations = {
        "origin": {"id": "1", "name": "Alpha"},
        "destination": {"id": "2", "name": "Beta"},
    }
    return {
        **stations,
        "plannedDeparture": planned_departure,
        "plannedArrival": planned_arrival,
        **overrides,
    }


def document(
    token: str,
    day: str,
    departure: str | None,
    arrival: str | None,
    price: float | None,
) -> str:
    """Build the JSON for a single-leg journey. Times given as hh:mm are Berlin summer time on `day`."""
    times = [
        f"{day}T{time}:00+02:00" if time and time[0].isdigit() else time
        for time in (departure, arrival)
    ]
    price_fields = (
        {} if price is None else {"price": {"amount": price, "currency": "EUR"}}
    )
    return json.dumps({"refreshToken": token, "legs": [ride(*times)], **price_fields})


def page(
    day: str, page_no: int, journeys: list[str] | None, **overrides: object
) -> dict:
    """Build a page for route 1 whose pagination cursors continue from the previous page."""
    return {
        "scrape_ts": SCRAPE_TS,
        "route_id": 1,
        "travel_date": date.fromisoformat(day),
        "page_no": page_no,
        "later_than": f"c{page_no}" if page_no else None,
        "later_ref": f"c{page_no + 1}",
        "journeys": journeys,
        **overrides,
    }


def search(day: str, price: float | None, days_later: int = 0) -> dict:
    """Build a single-page search with one journey on `day`, scraped `days_later` days after `SCRAPE_TS`."""
    return page(
        day,
        0,
        [document("t", day, "08:00", "09:00", price)],
        scrape_ts=SCRAPE_TS + timedelta(days=days_later),
    )


def corrupt_parquet_files(*folders: str | Path) -> None:
    """Corrupt the Parquet files in these folders on purpose, so that a job fails if it opens one."""
    files = [
        file for folder in folders for file in Path(folder).rglob("part-*.parquet")
    ]
    assert files
    for file in files:
        file.write_text("not parquet")


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
