"""Expressions for object keys and the path layout of the bronze and silver zones."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat,
    date_format,
    endswith,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    sequence,
    startswith,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

# Names that producers and downstream readers rely on.
MARKER_NAME = "intrinsics.json"
DATA_NAME = "data.csv"
RUN_KEY_PREFIX = "ingest_"
CONSOLIDATED_FOLDER = "_consolidated/"
CONSOLIDATED_CSV = "data_consolidated.csv"
CONSOLIDATED_PARQUET = "data_consolidated.parquet"
UID_DIGITS = 6

Key = Column | str


def is_file(key: Key = "object_key") -> Column:
    """Check that the key is not a trailing-slash placeholder, which object stores use for empty folders."""
    return ~endswith(key, lit("/"))


def file_name(key: Key = "object_key") -> Column:
    """Return the part of the key after the last slash."""
    return substring_index(key, "/", -1)


def parent_folder(key: Key = "object_key") -> Column:
    """Return the key up to and including its last slash."""
    return left(key, length(key) - length(file_name(key)))


def folder_name(folder: Key) -> Column:
    """Return the last segment of a folder path, without slashes."""
    return file_name(btrim(folder, lit("/")))


def relative_to(prefix: Key, key: Key = "object_key") -> Column:
    """Return the key relative to ``prefix``, assuming it starts with that prefix."""
    return substr(key, length(prefix) + 1)


def path_depth(key: Key) -> Column:
    """Count the slashes in the key."""
    return length(key) - length(replace(key, lit("/"), lit("")))


def child_folder(prefix: str, key: Key = "object_key") -> Column:
    """Return the immediate subfolder of ``prefix`` that contains the key; null if the key is not that deep."""
    depth = prefix.count("/") + 1
    return when(
        path_depth(key) >= depth, concat(substring_index(key, "/", depth), lit("/"))
    )


def ancestor_folders(key: str, below: str = "") -> Column:
    """Return all folder prefixes of column ``key`` that are deeper than ``below``, or null if there are none.

    A folder counts as its own ancestor. Exploding the result turns a prefix match
    into an equi-join.
    """
    min_depth = below.count("/") + 1
    depths = when(
        path_depth(key) >= min_depth, sequence(lit(min_depth), path_depth(key))
    )
    slash = lit("/")
    return transform(
        depths, lambda n: concat(call_function("substring_index", key, slash, n), slash)
    )


def is_marker(key: Key = "object_key") -> Column:
    """Whether the file is named ``intrinsics.json``, in any letter case."""
    return _has_file_name(key, MARKER_NAME)


def is_data_file_name(key: Key = "object_key") -> Column:
    """Check whether the file is named ``data.csv`` (case-insensitive)."""
    return _has_file_name(key, DATA_NAME)


def _has_file_name(key: Key, name: str) -> Column:
    return file_name(key).rlike(rf"(?i)\A{re.escape(name)}\z")


def in_subfolder(prefix: str, key: Key = "object_key") -> Column:
    """Check whether the key is in a subfolder of ``prefix`` rather than directly in it."""
    return startswith(key, lit(prefix)) & (path_depth(key) > prefix.count("/"))


def run_key(folder: Key) -> Column:
    """Build the idempotency key used to launch at most one run per folder."""
    return concat(lit(RUN_KEY_PREFIX), folder)


def parse_bronze_day(bronze_prefix: str, key: Key = "object_key") -> Column:
    """Parse the date from ``<bronze>/YYYY/MM/DD/``; null unless it is valid and zero-padded."""
    pattern = (
        rf"\A{re.escape(bronze_prefix)}(?!0000)([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/"
    )
    return translate(regexp_extract(key, pattern, 1), "/", "-").try_cast("date")


def bronze_folder(bronze_prefix: str, day: date) -> str:
    """Build the ``<bronze>/YYYY/MM/DD/`` path for a single date."""
    return f"{bronze_prefix}{day.isoformat().replace('-', '/')}/"


def bronze_folder_col(bronze_prefix: str, day: Key) -> Column:
    """Build the ``<bronze>/YYYY/MM/DD/`` path from a date column."""
    return concat(lit(bronze_prefix), date_format(day, "yyyy/MM/dd/"))


def bronze_batch_folder(bronze_prefix: str, key: Key = "object_key") -> Column:
    """Return the key's batch folder, one level below its bronze date folder."""
    return child_folder(f"{bronze_prefix}YYYY/MM/DD/", key)


def silver_folder_col(silver_prefix: str, day: Key) -> Column:
    """Build the ``<silver>/year=YYYY/month=MM/day=DD/`` path from a date column."""
    return concat(
        lit(silver_prefix), date_format(day, "'year='yyyy/'month='MM/'day='dd/")
    )
