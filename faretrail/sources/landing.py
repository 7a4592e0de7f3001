"""Readers for the collector's landing data: search pages and station lookups, in Parquet or JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.algorithms.keys import first_per_key
from faretrail.functions.columns import with_pushdown_barrier, bind_once
from faretrail.functions.documents import (
    json_element_texts,
    json_integer,
    json_string,
    parse_json_object,
)
from faretrail.functions.times import parse_date, parse_timestamp
from faretrail.scratch import materialize
from faretrail.sources.schemas import PAGE_KEY, PAGE_LINES, QUARANTINED_LINES, Table
from faretrail.sources.store import Store

# Variants preserve the JSON type of each value, so that "7" is not mistaken for 7.
PAGE_LINE_FIELDS = """
    scrape_ts variant, route_id variant, travel_date variant, page_no variant,
    laterThan variant, laterRef variant, error variant, journeys variant
"""


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet files with the table's declared schema."""
    return spark.read.schema(table.ddl).parquet(path)


def read_json_lines(store: Store, path: str, table: Table) -> DataFrame:
    """Read JSON Lines files with the table's declared schema. A bad line does not affect other lines.

    A line is `corrupt` if it is not a single complete JSON object, and `invalid` if it lacks the
    table's key. Both kinds are quarantined in the store and excluded from the result.
    """
    lines = read_lines(store.spark, path)
    parsed = lines.withColumn(
        "record", with_pushdown_barrier(parse_json_object("line_text", table.ddl))
    )
    validated = quarantine_bad_lines(
        store, parsed.withColumn("status", _line_status("record", table.key))
    )
    return validated.where("status = 'ok'").select(
        *(f"record.{name}" for name in table.columns)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under a directory, one row per line.

    `line_id` orders lines by file path and then by position in the file. It is a struct because
    assigning a single sequence number would require a global sort of the text.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    line_id_sql = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS place)"
    return lines.selectExpr(
        f"{line_id_sql} AS line_id", "_metadata.file_name", "value AS line_text"
    )


def _line_status(parsed_col: str, key_cols: list[str]) -> Column:
    has_null_key = " OR ".join(f"{parsed_col}.{name} IS NULL" for name in key_cols)
    return (
        F.when(F.trim("line_text") == "", "blank")
        .when(F.isnull(parsed_col), "corrupt")
        .when(F.expr(has_null_key), "invalid")
        .otherwise("ok")
    )


def _cast_page_fields(line: Column) -> Column:
    page_no = json_integer(line["page_no"]).try_cast("int")
    page = F.struct(
        parse_timestamp(json_string(line["scrape_ts"])).alias("scrape_ts"),
        json_integer(line["route_id"]).alias("route_id"),
        parse_date(json_string(line["travel_date"])).alias("travel_date"),
        F.when(page_no >= 0, page_no).alias("page_no"),
        json_string(line["laterThan"]).alias("later_than"),
        json_string(line["laterRef"]).alias("later_ref"),
        json_string(line["error"]).alias("error_text"),
        line["journeys"].try_cast("array<variant>").alias("journeys"),
    )
    return F.when(line.isNotNull(), page)


def parse_page_lines(lines: DataFrame) -> DataFrame:
    """Add a `status` to each line, and the parsed page columns where the status is `ok`.

    The other statuses are `blank`, `corrupt` (not a single JSON object) and `invalid` (part of the
    page key is missing or malformed).
    """
    page = bind_once(
        parse_json_object("line_text", PAGE_LINE_FIELDS), _cast_page_fields
    )
    parsed = lines.withColumn("page", with_pushdown_barrier(page)).withColumn(
        "status", _line_status("page", PAGE_KEY)
    )
    validated = parsed.withColumn("page", F.expr("IF(status = 'ok', page, NULL)"))
    raw_journeys = F.from_json(
        F.expr("IF(status = 'ok', line_text, NULL)"), "journeys array<string>"
    )["journeys"]
    return validated.select(*lines.columns, "status", "page.*").withColumns(
        {
            "journeys": json_element_texts(raw_journeys, F.col("journeys")),
            "journey_count": F.coalesce(
                F.array_size("journeys"), F.array_size(raw_journeys)
            ),
        }
    )


def quarantine_bad_lines(store: Store, parsed: DataFrame) -> DataFrame:
    """Quarantine corrupt and invalid lines verbatim, and return all parsed lines without their raw text."""
    is_bad_line = "status IN ('corrupt', 'invalid')"
    staged = materialize(
        parsed.withColumn("line_text", F.expr(f"IF({is_bad_line}, line_text, NULL)")),
        "lines",
    )
    store.append_missing(QUARANTINED_LINES, staged.where(is_bad_line))
    return staged.drop("file_name", "line_text")


def extract_unique_pages(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid lines by page key, keeping the first by `line_id`."""
    deduplicated = first_per_key(parsed.where("status = 'ok'"), PAGE_KEY, ["line_id"])
    return deduplicated.drop(*PAGE_LINES.columns, "status")


def extract_valid_pages(store: Store, lines: DataFrame) -> DataFrame:
    """Parse raw lines, quarantine the bad ones and return the deduplicated pages."""
    return extract_unique_pages(quarantine_bad_lines(store, parse_page_lines(lines)))
