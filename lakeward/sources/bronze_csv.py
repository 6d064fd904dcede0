"""Read bronze zone CSV files in one distributed scan, resolving columns from each file's own header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, array_size, col, get, posexplode_outer

from lakeward.functions.csv_text import (
    split_cells,
    null_if_missing,
    unquote,
    unquote_all,
)
from lakeward.functions.keys import is_data_file_name, parse_bronze_day
from lakeward.functions.records import RECORD_COLUMNS, with_columns_evaluated_once
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.csv_blocks import files_to_blocks, blocks_of_pieces
from lakeward.sources.object_store import FileSet

# Files up to this size are parsed by a single task. Larger files are split into chunks and parsed in parallel.
MAX_UNSPLIT_BYTES = 16 << 20
CHUNK_BYTES = 4 << 20


def is_data_file(settings: Settings = DEFAULTS) -> Column:
    """Match files named ``data.csv`` (case-insensitive) at any depth under a bronze day folder."""
    in_zone = col("object_key").startswith(settings.bronze_prefix)
    return (
        in_zone
        & is_data_file_name()
        & parse_bronze_day(settings.bronze_prefix).isNotNull()
    )


def data_files(listing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter the listing to data files and add their ``bronze_day``."""
    return listing.where(is_data_file(settings)).withColumn(
        "bronze_day", parse_bronze_day(settings.bronze_prefix)
    )


class BronzeCsv:
    """Reader that parses the data files in ``files`` into records or raw cells.

    A file is unreadable if it has invalid UTF-8, an unclosed quote or no header. It yields no
    records, and its ``status`` gives the reason.
    """

    def __init__(
        self,
        files: FileSet,
        settings: Settings = DEFAULTS,
        whole_bytes: int = MAX_UNSPLIT_BYTES,
        piece_bytes: int = CHUNK_BYTES,
    ):
        blocks = _read_blocks(
            files.where(is_data_file(settings)), whole_bytes, piece_bytes
        )
        self.blocks = blocks.withColumn("header", split_cells("header_row")).select(
            "object_key",
            parse_bronze_day(settings.bronze_prefix).alias("bronze_day"),
            "status",
            unquote_all("header").alias("header"),
            "rows_before",
            "rows",
        )

    def rows(self, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
        """Return one row per record, plus a row with a null ``row_no`` for each file without records.

        Each of ``columns`` is read from the first exactly matching header column, and is null if the
        cell is absent or holds a missing-value token. ``row_no`` is 1-based within each file. Compare
        ``header_cells`` and ``row_cells`` to detect ragged rows.
        """
        indices = {
            f"_place_{i}": array_position("header", name).cast("int") - 1
            for i, name in enumerate(columns)
        }
        cells_df = self.cells(**indices, header_cells=array_size("header"))
        selected = cells_df.withColumns(
            {temp_col: get("cells", temp_col) for temp_col in indices}
        )
        unquoted = selected.withColumns(
            {temp_col: unquote(temp_col) for temp_col in indices}
        )
        values = {
            name: null_if_missing(temp_col)
            for name, temp_col in zip(columns, indices, strict=True)
        }
        return with_columns_evaluated_once(
            unquoted, {**values, "row_cells": array_size("cells")}
        ).select(
            "object_key",
            "row_no",
            "bronze_day",
            *columns,
            "status",
            "header_cells",
            "row_cells",
        )

    def records(self, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
        """Return ``(object_key, row_no, bronze_day, *columns)`` for every record."""
        return extract_records(self.rows(columns))

    def cells(self, **file_columns: Column) -> DataFrame:
        """Like :meth:`rows`, but return each row's raw ``cells`` without unquoting them.

        ``file_columns`` are extra columns computed from the ``header`` array once rather than per row.
        """
        exploded = self.blocks.withColumns(file_columns).select(
            "*", posexplode_outer("rows").alias("place", "row")
        )
        row_no = col("rows_before") + col("place") + 1
        return exploded.select(
            "object_key",
            row_no.alias("row_no"),
            "bronze_day",
            "status",
            *file_columns,
            split_cells("row").alias("cells"),
        )


def extract_records(df: DataFrame) -> DataFrame:
    """Drop placeholder rows and diagnostic columns from the output of :meth:`BronzeCsv.rows`."""
    return df.where(col("row_no").isNotNull()).drop(
        "status", "header_cells", "row_cells"
    )


def _read_blocks(files: FileSet, whole_bytes: int, piece_bytes: int) -> DataFrame:
    total_bytes, max_file_bytes = (
        files.listing().agg(F.sum("size"), F.max("size")).first()
    )
    contents = files.where(col("size") <= whole_bytes).contents()
    cores = contents.sparkSession.sparkContext.defaultParallelism
    if (total_bytes or 0) < cores * MAX_UNSPLIT_BYTES:
        # Small inputs are packed into one or two scan tasks, which would leave the other cores idle.
        contents = contents.repartition(cores, "object_key")
    blocks = files_to_blocks(contents)
    if (max_file_bytes or 0) > whole_bytes:
        blocks = blocks.unionByName(
            blocks_of_pieces(files.where(col("size") > whole_bytes).pieces(piece_bytes))
        )
    return blocks
