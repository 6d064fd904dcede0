"""Read and write each bronze day's consolidated CSV, provided for tools that cannot read Parquet."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    raise_error,
    regexp_extract,
    translate,
    try_validate_utf8,
    when,
)

from lakeward.filesystem import ManagedFolder
from lakeward.functions.csv_text import split_cells, unquote
from lakeward.functions.keys import CONSOLIDATED_CSV, CONSOLIDATED_FOLDER, bronze_folder
from lakeward.functions.records import RECORD_COLUMNS, with_columns_evaluated_once
from lakeward.functions.sql_text import in_values
from lakeward.scratch import materialize
from lakeward.sources.bronze_csv import CHUNK_BYTES, MAX_UNSPLIT_BYTES
from lakeward.sources.csv_blocks import READABLE, blocks_of_pieces
from lakeward.sources.object_store import ObjectStore

# Approximate amount of CSV text that each task sorts and formats.
PARTITION_BYTES = 128 << 20
FILE_ORDER = ("object_key", "row_no")

_HEADER = ",".join(RECORD_COLUMNS) + "\n"
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class DailyCsv:
    """``<bronze>/YYYY/MM/DD/_consolidated/data_consolidated.csv``: one file with the whole day, at any size."""

    def __init__(
        self, store: ObjectStore, bronze_prefix: str, part_bytes: int = PARTITION_BYTES
    ):
        self._store = store
        self._bronze_prefix = bronze_prefix
        self._part_bytes = part_bytes

    def key(self, day: date) -> str:
        return self._folder(day) + CONSOLIDATED_CSV

    def write(
        self,
        records: DataFrame,
        days: Collection[date],
        total_bytes: int,
        sort_cols: Sequence[str] = FILE_ORDER,
    ) -> None:
        """Overwrite the CSV files for ``days``, whose combined size is roughly ``total_bytes``.

        Records are range-partitioned, sorted and written in parallel, then the part files are concatenated.
        """
        if not days:
            return
        staging = ManagedFolder(self._store.state, "csv")
        cores = self._store.spark.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(total_bytes / self._part_bytes), min(len(days), cores)
        )
        sorted_df = records.repartitionByRange(
            num_partitions, "bronze_day", *sort_cols
        ).sortWithinPartitions("bronze_day", *sort_cols)
        try:
            sorted_df.select("bronze_day", *RECORD_COLUMNS).write.partitionBy(
                "bronze_day"
            ).csv(staging.uri, **_DIALECT)
            self._store.publish(
                {self.key(day): staging / f"bronze_day={day}" for day in days},
                _HEADER.encode(),
            )
        finally:
            staging.remove()

    def existing(self, days: Collection[date]) -> list[date]:
        """Return the subset of ``days`` whose CSV exists in the store."""
        files = (
            self._store.files(*map(self._folder, days))
            if days
            else self._store.no_files()
        )
        matching_files = files.listing().where(
            in_values("object_key", [self.key(day) for day in days])
        )
        existing_keys = {row.object_key for row in matching_files.collect()}
        return [day for day in days if self.key(day) in existing_keys]

    def read(
        self,
        days: Collection[date],
        whole_bytes: int = MAX_UNSPLIT_BYTES,
        piece_bytes: int = CHUNK_BYTES,
    ) -> DataFrame:
        """Read the CSV files for ``days`` as ``(bronze_day, row_no, *record)``.

        Files larger than ``whole_bytes`` are split into chunks that are fetched and parsed in parallel.
        """
        sizes = self._store.published_sizes([self.key(day) for day in days])
        large_files = {key: size for key, size in sizes.items() if size > whole_bytes}
        df = self._read_whole([key for key in sizes if key not in large_files])
        return (
            df.unionByName(self._read_pieces(large_files, piece_bytes))
            if large_files
            else df
        )

    def _read_pieces(self, sizes: Mapping[str, int], piece_bytes: int) -> DataFrame:
        chunks = self._store.published_pieces(sizes, piece_bytes)
        # Rows were written with LF line endings, so any CRLF is part of a value.
        blocks = blocks_of_pieces(
            chunks, lambda body: try_validate_utf8(body.cast("string"))
        )
        unreadable_error = raise_error(
            concat_ws(" is unreadable: ", "object_key", "status")
        )
        lines = when(col("status") == READABLE, col("rows")).otherwise(unreadable_error)
        df = blocks.select(
            _day_from_path("object_key"), "rows_before", lines.alias("rows")
        )
        df = df.select(
            "bronze_day", "rows_before", posexplode("rows").alias("place", "row")
        )
        cells_df = with_columns_evaluated_once(df, {"cells": split_cells("row")})
        quoted = cells_df.withColumns(
            {name: get("cells", i) for i, name in enumerate(RECORD_COLUMNS)}
        )
        unquoted = quoted.withColumns({name: unquote(name) for name in RECORD_COLUMNS})
        row_no = (col("rows_before") + col("place") + 1).alias("row_no")
        return unquoted.select(
            "bronze_day",
            row_no,
            *[nullif(name, lit("")).alias(name) for name in RECORD_COLUMNS],
        )

    def _read_whole(self, keys: Sequence[str]) -> DataFrame:
        reader = self._store.spark.read.schema(
            ", ".join(f"{name} string" for name in RECORD_COLUMNS)
        )
        paths = [(self._store.root / key).uri for key in keys]
        csv_df = reader.csv(paths, header=True, multiLine=True, **_DIALECT)
        day = _day_from_path("_metadata.file_path")
        # Each file is read by one task, so its positions are consecutive and give row numbers without a sort.
        df = materialize(
            csv_df.select("*", day, monotonically_increasing_id().alias("position"))
        )
        # Safe to broadcast: there is only one row per day.
        start_positions = broadcast(
            df.groupBy("bronze_day").agg(F.min("position").alias("start"))
        )
        row_no = (col("position") - col("start") + 1).alias("row_no")
        return df.join(start_positions, "bronze_day").select(
            "bronze_day", row_no, *RECORD_COLUMNS
        )

    def _folder(self, day: date) -> str:
        return bronze_folder(self._bronze_prefix, day) + CONSOLIDATED_FOLDER


def _day_from_path(path_col: str) -> Column:
    day_text = regexp_extract(
        path_col, r"([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+/[^/]+\z", 1
    )
    return translate(day_text, "/", "-").cast("date").alias("bronze_day")
