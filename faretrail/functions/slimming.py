"""Prune journey documents for storage by dropping walking legs and reducing stations to their IDs.

This runs in a Python Arrow UDF because Spark's JSON types cannot represent every valid document:
variants support neither duplicate keys nor numbers with more than 38 digits.
"""

import json
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from faretrail.functions.columns import ColumnOrName, as_column


def payload_json(text: ColumnOrName) -> Column:
    """Return the pruned document for storage, or null if the input is not a JSON object.

    All other fields are preserved at every nesting level, including explicit nulls, and numbers keep their
    exact digits. For duplicate keys within an object, the last value is kept, as in most JSON parsers.
    """
    return _slim_json(text, as_rides=False)


def slim_rides(text: ColumnOrName) -> Column:
    """Return an array with the pruned JSON of each ride in a document."""
    return _slim_json(text, as_rides=True)


def _slim_json(text: ColumnOrName, as_rides: bool) -> Column:
    # The helpers are nested so they are pickled with the UDF and executors do not need the package installed.
    def prune_station(station: object) -> object:
        return (
            {key: station[key] for key in station.keys() & {"id"}}
            if isinstance(station, dict)
            else station
        )

    def prune_ride(ride: object) -> object:
        if not isinstance(ride, dict):
            return ride
        return ride | {
            field: prune_station(ride[field])
            for field in ("origin", "destination")
            if field in ride
        }

    def is_walk(leg: object) -> bool:
        return isinstance(leg, dict) and leg.get("walking") is True

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    @F.arrow_udf("array<string>" if as_rides else "string")
    def prune_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # To preserve digits, parse numbers as sentinel-wrapped strings, then strip the sentinels and quotes on output.
        sentinel = uuid4().hex
        wrap_number = f"{sentinel}{{}}{sentinel}".format
        decode = json.JSONDecoder(
            parse_float=wrap_number,
            parse_int=wrap_number,
            parse_constant=reject_constant,
        ).decode
        encode = json.JSONEncoder(
            ensure_ascii=False, check_circular=False, separators=(",", ":")
        ).encode

        def serialize(value: object) -> bytes:
            return (
                encode(value)
                .replace(f'"{sentinel}', "")
                .replace(f'{sentinel}"', "")
                .encode(errors="backslashreplace")
            )

        def prune_document(raw: bytes | None) -> bytes | list[bytes] | None:
            try:
                document = decode((raw or b"").decode(errors="replace"))
            except (ValueError, RecursionError):
                return None
            if not isinstance(document, dict):
                return None
            if not isinstance(document.get("legs"), list):
                return None if as_rides else serialize(document)
            rides = [prune_ride(leg) for leg in document["legs"] if not is_walk(leg)]
            return (
                list(map(serialize, rides))
                if as_rides
                else serialize(document | {"legs": rides})
            )

        for batch in batches:
            pruned = list(map(prune_document, batch.to_numpy(zero_copy_only=False)))
            yield pa.array(pruned, pa.list_(pa.string()) if as_rides else pa.string())

    return prune_udf(as_column(text).cast("binary"))
