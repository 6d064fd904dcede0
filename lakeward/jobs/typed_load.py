"""Load with schema inference, for tables whose consumers expect numeric columns rather than strings.

Each column is inferred per file as the narrowest type that fits its values, then widened across the
day's files. The first day loaded defines the table schema. A later day that needs a wider type is
rejected entirely, since the cast would lose data. ``record_id`` is always a string.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lakeward.functions.csv_text import DECIMAL, EMPTY, INTEGER, TEXT, infer_value_kind
from lakeward.functions.days import to_partition_columns
from lakeward.functions.records import CONTENT_COLUMNS
from lakeward.jobs.bronze_load import BronzeLoad
from lakeward.lakehouse import Lakehouse
from lakeward.scratch import local_table, materialize
from lakeward.session import run_concurrently

# Empty columns default to string, which can hold any value loaded later.
TYPE_OF_KIND = {EMPTY: "string", INTEGER: "bigint", DECIMAL: "double", TEXT: "string"}
KIND_OF_TYPE = {"bigint": INTEGER, "double": DECIMAL, "string": TEXT}

ColumnKinds = dict[str, int]


def load_with_inferred_types(
    lake: Lakehouse, days: Collection[date] | None = None
) -> DataFrame:
    """Overwrite the given days (default: all) from bronze. Returns the types and outcome per day and column."""
    load = BronzeLoad(lake, lake.bronze_files(days), by_day=False)
    grouped_by_file = load.records(load.days).groupBy("object_key", "bronze_day")
    file_kinds_df = materialize(
        grouped_by_file.agg(
            *[
                F.max(_infer_storage_kind(name)).alias(f"{name}_kind")
                for name in CONTENT_COLUMNS
            ]
        )
    )
    day_kinds_df = file_kinds_df.groupBy("bronze_day").max(
        *[f"{name}_kind" for name in CONTENT_COLUMNS]
    )
    day_kinds = {
        day: dict(zip(CONTENT_COLUMNS, kinds, strict=True))
        for day, *kinds in sorted(day_kinds_df.collect())
    }

    table_types = _get_table_types(
        lake, next(iter(day_kinds.values()), dict.fromkeys(CONTENT_COLUMNS, EMPTY))
    )
    compatible_days = [
        day
        for day, kinds in day_kinds.items()
        if all(kinds[name] <= KIND_OF_TYPE[table_types[name]] for name in kinds)
    ]

    def apply_table_schema(records_df: DataFrame) -> DataFrame:
        joined_df = records_df.join(file_kinds_df, ["object_key", "bronze_day"]).hint(
            "rebalance", "bronze_day"
        )
        typed_columns = [
            _cast_to_table_type(name, table_types[name]) for name in CONTENT_COLUMNS
        ]
        return joined_df.select(
            "record_id", *typed_columns, *to_partition_columns("bronze_day")
        )

    overwrite_df = apply_table_schema(load.records(load.whole(compatible_days)))
    run_concurrently(
        lake.spark, load.report, lambda: lake.table.replace_days(overwrite_df)
    )
    load.add_late_records(compatible_days, table=apply_table_schema)

    report_df = local_table(
        lake.spark,
        [
            (
                day,
                name,
                TYPE_OF_KIND[kind],
                table_types[name],
                "loaded" if day in compatible_days else "refused",
            )
            for day, kinds in day_kinds.items()
            for name, kind in kinds.items()
        ],
        "bronze_day date, column_name string, day_type string, table_type string, outcome string",
    )
    return lake.table.with_row_counts(report_df, compatible_days, "rows_loaded")


def _infer_storage_kind(name: str) -> Column:
    """Infer each value's kind, treating integers that overflow bigint as text to avoid precision loss."""
    kind = infer_value_kind(name)
    return when(
        (kind == INTEGER) & col(name).try_cast("bigint").isNull(), TEXT
    ).otherwise(kind)


def _get_table_types(lake: Lakehouse, first_day_kinds: ColumnKinds) -> dict[str, str]:
    inferred_schema = ", ".join(
        f"{name} {TYPE_OF_KIND[kind]}" for name, kind in first_day_kinds.items()
    )
    lake.table.create(
        f"record_id string, {inferred_schema}, year int, month int, day int"
    )
    return dict(lake.table.read().dtypes)


def _cast_to_table_type(name: str, table_type: str) -> Column:
    """Cast a column to the type inferred for its file, then widen it to the table's type."""
    value, kind = col(name), col(f"{name}_kind")
    return (
        when(kind == INTEGER, value.try_cast("bigint").cast(table_type))
        .when(kind == DECIMAL, value.try_cast("double").try_cast(table_type))
        .otherwise(value.try_cast(table_type))
        .alias(name)
    )
