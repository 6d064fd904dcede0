"""Record schema: the four raw string columns written by the camera and the typed fields parsed from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from lakeward.functions.days import PARTITION_COLUMNS
from lakeward.functions.json_fields import (
    ARRAY_LENGTH,
    NUMBER,
    STRING,
    Field,
    parse_fields_sql,
)
from lakeward.session import configure

RECORD_COLUMNS = ("record_id", "timestamp", "intrinsics", "results")
CONTENT_COLUMNS = RECORD_COLUMNS[1:]
LAKE_COLUMNS = RECORD_COLUMNS + PARTITION_COLUMNS
LAKE_SCHEMA = "record_id string, timestamp string, intrinsics string, results string, year int, month int, day int"
CALIBRATION_FIELDS = ("fx", "fy", "cx", "cy")

# Typed fields in each JSON column, keyed by output column name.
JSON_COLUMNS = {
    "intrinsics": {
        "device": Field("device", STRING),
        **{name: Field(name, NUMBER) for name in CALIBRATION_FIELDS},
    },
    "results": {
        "status": Field("status", STRING),
        "model": Field("model", STRING),
        "value": Field("value", NUMBER),
        "confidence": Field("confidence", NUMBER),
        "point_count": Field("points", ARRAY_LENGTH),
    },
}
# Maps each field name to its source JSON column.
FIELDS = {name: column for column, fields in JSON_COLUMNS.items() for name in fields}


def parse_iso_time_sql(expr: str) -> str:
    """Build SQL that parses an ISO timestamp, assuming UTC if it has no offset. Invalid input yields null."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    return rf"""CASE
        WHEN {expr} RLIKE r'{pattern}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z' THEN try_cast({expr} AS TIMESTAMP_LTZ)
        WHEN {expr} RLIKE r'{pattern}\z' THEN try_cast(concat({expr}, 'Z') AS TIMESTAMP_LTZ) END"""


def record_time_sql(expr: str) -> str:
    """Build SQL that parses the capture time from ten-digit epoch seconds or an ISO timestamp."""
    return rf"""CASE WHEN {expr} RLIKE r'\A[0-9]{{10}}\z' THEN timestamp_seconds(try_cast({expr} AS BIGINT))
        ELSE {parse_iso_time_sql(expr)} END"""


def record_time() -> Column:
    """Parse the capture time from the ``timestamp`` column. Unsupported formats yield null."""
    return F.expr(record_time_sql("`timestamp`"))


def with_parsed_fields(df: DataFrame, *names: str) -> DataFrame:
    """Add ``record_time`` or any of ``FIELDS``, parsing each JSON column once per row."""
    configure(df.sparkSession)
    parse_exprs, field_paths = {}, {}
    if "record_time" in names:
        parse_exprs["record_time"], field_paths["record_time"] = (
            record_time(),
            "record_time",
        )
    for column, fields in JSON_COLUMNS.items():
        if requested_fields := {
            name: field for name, field in fields.items() if name in names
        }:
            parse_exprs[f"_{column}"] = F.expr(
                parse_fields_sql(column, requested_fields)
            )
            field_paths |= {name: f"_{column}.{name}" for name in requested_fields}
    return with_columns_evaluated_once(df, parse_exprs).select(
        *df.columns, *[field_paths[name] for name in names]
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that they are evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter that references it. Wrapping the
    expressions in a generator prevents this.
    """
    computed_df = df.withColumns(
        {f"_computed_{i}": expr for i, expr in enumerate(columns.values())}
    )
    fields = struct(
        *[col(f"_computed_{i}").alias(name) for i, name in enumerate(columns)]
    )
    return computed_df.select(*df.columns, inline(array(fields)))


def fingerprint(columns: Sequence[str] = RECORD_COLUMNS) -> Column:
    """Return a null-safe SHA-256 hash of the raw column values, for equality comparisons.

    Shuffling the 32-byte hash is much cheaper than shuffling values that can be many kilobytes each.
    """
    lengths = [coalesce(octet_length(name), lit(-1)).cast("string") for name in columns]
    return unhex(sha2(concat_ws(":", *lengths, *columns), 256))


def text_bytes() -> Column:
    """Return the total size in UTF-8 bytes of the four record columns, counting nulls as zero."""
    return sum(zeroifnull(octet_length(name)).cast("long") for name in RECORD_COLUMNS)


def is_error() -> Column:
    """Return whether the camera marked the measurement as failed."""
    return col("status") == "error"


def measured_value() -> Column:
    """Return the measurement value if its status is ``ok``, otherwise null."""
    return when(col("status") == "ok", col("value"))
