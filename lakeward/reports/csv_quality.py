"""Data quality checks of producer CSV files against the four-column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    struct,
    transform,
)

from lakeward.functions.csv_text import (
    DECIMAL,
    EMPTY,
    INTEGER,
    TEXT,
    split_cells,
    null_if_missing,
    unquote,
    infer_value_kind,
)
from lakeward.functions.records import CONTENT_COLUMNS, RECORD_COLUMNS
from lakeward.sources.bronze_csv import BronzeCsv


def file_audit(csv: BronzeCsv) -> DataFrame:
    """Report each data file's read status, missing columns and ragged row counts."""
    blocks = csv.blocks.select(
        "object_key",
        "bronze_day",
        "status",
        array_size("header").alias("header_cells"),
        array_join(array_except(lit(list(RECORD_COLUMNS)), "header"), ",").alias(
            "missing_columns"
        ),
        transform("rows", lambda row: array_size(split_cells(row))).alias("widths"),
    )
    return blocks.groupBy(blocks.drop("widths").columns).agg(
        F.sum(array_size("widths")).alias("records"),
        F.sum(
            array_size(F.filter("widths", lambda width: width < col("header_cells")))
        ).alias("short_rows"),
        F.sum(
            array_size(F.filter("widths", lambda width: width > col("header_cells")))
        ).alias("long_rows"),
    )


def header_drift(csv: BronzeCsv) -> DataFrame:
    """Count files and non-missing values per day and header column, and flag columns that are in the schema."""
    # If a header name is duplicated, use only its first occurrence.
    columns = transform(
        array_distinct("header"),
        lambda name: struct(
            name.alias("column_name"),
            (array_position("header", name) - 1).alias("place"),
        ),
    )
    cells = csv.cells(columns=columns).select(
        "bronze_day", "row_no", "cells", inline("columns")
    )
    values = cells.withColumn(
        "cell", get("cells", col("place").cast("int"))
    ).withColumn("text", unquote("cell"))
    daily_counts = values.groupBy("bronze_day", "column_name").agg(
        count_if(coalesce("row_no", lit(1)) == 1).alias("files"),
        count(null_if_missing("text")).alias("filled_cells"),
    )
    first_seen = F.min("bronze_day").over(Window.partitionBy("column_name"))
    return daily_counts.withColumns(
        {"kept": col("column_name").isin(*RECORD_COLUMNS), "first_seen": first_seen}
    )


def type_drift(csv: BronzeCsv) -> DataFrame:
    """Count files by inferred type per day and column, and flag conflicts between numeric and text types."""
    by_file = csv.records(CONTENT_COLUMNS).groupBy("bronze_day", "object_key")
    inferred_types = by_file.agg(
        *[F.max(infer_value_kind(name)).alias(name) for name in CONTENT_COLUMNS]
    )
    kind_by_metric = {
        "empty_files": EMPTY,
        "integer_files": INTEGER,
        "decimal_files": DECIMAL,
        "text_files": TEXT,
    }
    daily_counts = (
        inferred_types.unpivot(
            "bronze_day", list(CONTENT_COLUMNS), "column_name", "kind"
        )
        .groupBy("bronze_day", "column_name")
        .agg(
            *[
                count_if(col("kind") == kind).alias(name)
                for name, kind in kind_by_metric.items()
            ]
        )
    )
    numeric_files = col("integer_files") + col("decimal_files")
    return daily_counts.withColumn(
        "conflict", (col("text_files") > 0) & (numeric_files > 0)
    )
