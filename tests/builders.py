"""Shared test data builders and helpers."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakeward import Lakehouse
from lakeward.functions.records import LAKE_SCHEMA
from lakeward.scratch import local_table
from lakeward.sources.snapshot import SCHEMAS

# Maps an object key to its body or to a (body, modification time) tuple.
Files = Mapping[str, str | bytes | tuple[str | bytes, datetime]]

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)
HEADER = "record_id,timestamp,intrinsics,results\n"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def stop(*_: object, **__: object) -> None:
    raise SimulatedCrash


def crash_after(
    monkeypatch, target, method_name: str, should_crash=lambda *_: True
) -> None:
    original = getattr(target, method_name)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        if should_crash(*args):
            raise SimulatedCrash

    monkeypatch.setattr(target, method_name, call_then_crash)


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def march(day: int) -> date:
    return date(2025, 3, day)


def make_csv(*record_ids: str) -> str:
    return HEADER + "".join(f"{record_id},t,i,r\n" for record_id in record_ids)


def record(record_id: str | None, day: int, intrinsics: str | None = "i") -> tuple:
    """Return the lake row for a :func:`make_csv` line on the given day of March 2025."""
    return (record_id, "t", intrinsics, "r", 2025, 3, day)


def lake_rows(spark: SparkSession, *rows: tuple) -> DataFrame:
    return local_table(spark, rows, LAKE_SCHEMA)


def fill_table(lake: Lakehouse, *rows: tuple) -> None:
    lake.table.create()
    lake.table.append(lake_rows(lake.spark, *rows))


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, for comparisons that ignore order but not duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_stored_files(lake: Lakehouse, *prefixes: str) -> dict[str, bytes]:
    return {
        key: bytes(body)
        for key, body in lake.store.files(*prefixes).contents().collect()
    }


def keys_on_disk(lake: Lakehouse) -> list[str]:
    """Read the object keys directly from a working copy's Parquet files, bypassing the library."""
    part_files = Path(lake.store.root.uri).glob("_lakeward/objects-*/*.parquet")
    return sorted(
        key
        for part_file in part_files
        for key in pq.read_table(part_file)["object_key"].to_pylist()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def object_rows(files: Files) -> list[tuple]:
    rows = []
    for key, content in files.items():
        body, modified_at = content if isinstance(content, tuple) else (content, NOON)
        body = body.encode() if isinstance(body, str) else body
        rows.append((key, len(body), modified_at, body))
    return rows


def write_files(root: Path, files: Files) -> None:
    root.mkdir(exist_ok=True)
    for key, _, modified_at, body in object_rows(files):
        (root / key.rpartition("/")[0]).mkdir(parents=True, exist_ok=True)
        if not key.endswith("/"):
            (root / key).write_bytes(body)
            os.utime(root / key, (modified_at.timestamp(), modified_at.timestamp()))


def arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_snapshot(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every snapshot table as Parquet. Tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
