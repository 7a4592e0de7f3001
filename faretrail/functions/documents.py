"""Column expressions for parsing the provider's journey documents.

A document is a JSON object with a `refreshToken`, a `price` and `legs` in travel order. Any field
may be missing, and extra fields vary between documents. A ride is a leg that is not marked as walking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faretrail.functions.columns import (
    ColumnOrName,
    as_column,
    array_size_or_zero,
    bind_once,
)
from faretrail.functions.times import parse_timestamp, truncate_to_seconds
from faretrail.settings import MAX_DETAIL_LENGTH

JOURNEY_FIELDS = """
    refreshToken string,
    price struct<amount double, currency string>,
    legs array<struct<
        plannedDeparture string, plannedArrival string, walking boolean,
        origin struct<id string>, destination struct<id string>>>
"""

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def parse_json_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse exactly one JSON object into a struct with the given DDL fields; return null for any other input.

    Spark's JSON functions stop at the end of the first object and ignore trailing content. To detect
    that, the text is wrapped in a two-element array whose second element is a sentinel holding the
    text's hash. The sentinel parses intact only if the text is a single complete value.
    """
    text = as_column(text)
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (F.array_size(parsed) == 2) & (
            F.get(parsed, 1)[_SENTINEL_FIELD] == checksum
        )
        return F.when(is_valid, F.get(parsed, 0))

    return bind_once(
        F.from_json(
            wrapped_json,
            f"array<struct<{fields_ddl}, {_SENTINEL_FIELD} bigint>>",
            _STRICT_JSON,
        ),
        unwrap_if_valid,
    )


def json_element_texts(texts: Column, variants: Column) -> Column:
    """Return the JSON text of each element of an array that was parsed both as strings and as variants.

    Parsing twice is several times faster than serializing the variants, and handles duplicate keys,
    which yield null variants. Only non-object elements are serialized, so that strings keep their quotes.
    """

    def to_json_text(text: Column, index: Column) -> Column:
        element = F.get(variants, index)
        is_object = element.try_cast("struct<any_field int>").isNotNull()
        return F.when(is_object | text.isNull() | element.isNull(), text).otherwise(
            F.to_json(element)
        )

    return F.transform(texts, to_json_text)


def json_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string; a plain cast would also stringify numbers and objects."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_integer(variant: Column) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def truncate_text(text: ColumnOrName) -> Column:
    """Truncate an error message or document to the maximum length shown in logs and alerts."""
    return F.substring(text, 1, MAX_DETAIL_LENGTH)


def rides(legs: ColumnOrName) -> Column:
    return F.filter(legs, lambda leg: ~leg["walking"].eqNullSafe(True))


def lacks_station(ride: Column) -> Column:
    return ride["origin"].isNull() | ride["destination"].isNull()


def final_arrival_text(journey: Column) -> Column:
    return F.try_element_at(journey["legs"], F.lit(-1))["plannedArrival"]


def journey_endpoints(journey: Column) -> list[Column]:
    """Return the first leg's `departure` and the last leg's `arrival`, including walks, truncated to seconds."""
    return [
        truncate_to_seconds(
            parse_timestamp(F.get(journey["legs"], 0)["plannedDeparture"])
        ).alias("departure"),
        truncate_to_seconds(parse_timestamp(final_arrival_text(journey))).alias(
            "arrival"
        ),
    ]


def extract_price(journey: Column) -> list[Column]:
    """Extract the offer's `token`, `price` and `currency`. An amount of 0 is a valid price."""
    return [
        journey["refreshToken"].alias("token"),
        journey["price"]["amount"].alias("price"),
        journey["price"]["currency"].alias("currency"),
    ]


def digest_journey(text: Column) -> Column:
    """Parse a document into a compact struct with only the fields needed for ingestion.

    `defect` holds the reason the document failed validation, if any. `detail` holds an excerpt of
    the raw text and is set only for documents that might be rejected.
    """

    def build_digest(journey: Column) -> Column:
        legs = journey["legs"]
        ride_legs = rides(legs)
        defect = (
            F.when(journey.isNull(), "invalid_document")
            .when(array_size_or_zero(legs) == 0, "no_legs")
            .when(final_arrival_text(journey).isNull(), "no_arrival")
            .when(F.exists(ride_legs, lacks_station), "no_station")
        )
        return F.struct(
            *journey_endpoints(journey),
            *extract_price(journey),
            array_size_or_zero(legs).alias("leg_count"),
            array_size_or_zero(ride_legs).alias("ride_count"),
            defect.alias("defect"),
        )

    def with_detail(digest: Column) -> Column:
        may_be_rejected = digest["defect"].isNotNull() | digest["departure"].isNull()
        return digest.withField("detail", F.when(may_be_rejected, truncate_text(text)))

    return bind_once(
        bind_once(parse_json_object(text, JOURNEY_FIELDS), build_digest), with_detail
    )
