"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_format,
    dayofmonth,
    expr,
    format_string,
    hour,
    lit,
    make_date,
    minute,
    month,
    pmod,
    second,
    struct,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

from lakeward.functions.sql_text import in_values

PARTITION_COLUMNS = ("year", "month", "day")
PERIOD_FORMATS = {
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "year": "yyyy",
    "all": "'all'",
}


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def local_day_sql(timestamp: str, time_zone: str) -> str:
    """Build the SQL for :func:`local_day`, for use in stored functions."""
    local_timestamp = f"from_utc_timestamp({timestamp}, '{ZoneInfo(time_zone).key}')"
    return f"date_from_unix_date(CAST(floor(unix_seconds({local_timestamp}) / 86400) AS INT))"


def local_day(timestamp: str, time_zone: str) -> Column:
    """Return the date of the column ``timestamp`` in ``time_zone``, accounting for daylight saving time."""
    return expr(local_day_sql(timestamp, time_zone))


def target_day(run_time: datetime | None, day_offset: int, time_zone: str) -> date:
    """Return the date a run processes: its local date plus ``day_offset``. Naive datetimes are treated as UTC."""
    timestamp = run_time or datetime.now(UTC)
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=UTC)
    return timestamp.astimezone(ZoneInfo(time_zone)).date() + timedelta(days=day_offset)


def day_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its fixed-width UTC time bucket."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def format_iso_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO 8601 in UTC, omitting microseconds when they are zero."""
    epoch_micros = unix_micros(timestamp)
    utc_ntz = timestamp_add(
        "MICROSECOND", epoch_micros, expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    date_part = date_format(utc_ntz.cast("date"), "yyyy-MM-dd'T'")
    time_part = format_string(
        "%02d:%02d:%02d", hour(utc_ntz), minute(utc_ntz), second(utc_ntz)
    )
    micros = pmod(epoch_micros, lit(1_000_000))
    fraction_part = when(micros != 0, format_string(".%06d", micros)).otherwise("")
    return concat(date_part, time_part, fraction_part, lit("+00:00"))


def lake_day() -> Column:
    """Combine the partition columns into a date."""
    return make_date(*PARTITION_COLUMNS)


def to_partition_columns(day: Column | str) -> list[Column]:
    """Split a date into the partition columns."""
    return [
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
    ]


def on_days(days: Collection[date]) -> Column:
    """Build a partition filter for ``days``. Per-column predicates enable metastore pruning and data skipping."""
    condition = in_values("make_date(year, month, day)", days)
    for col_name in PARTITION_COLUMNS:
        condition &= in_values(col_name, [getattr(day, col_name) for day in days])
    return condition


def between_days(start: date, end: date) -> Column:
    """Build a partition filter for the dates from ``start`` to ``end``, inclusive."""
    return col("year").between(start.year, end.year) & lake_day().between(start, end)


def collect_distinct_days(df: DataFrame, day: Column | str) -> list[date]:
    """Collect the sorted distinct dates in ``df``. The result is bounded by the date range, not the row count."""
    return sorted(row[0] for row in df.select(day).distinct().collect())


def rollup_periods(day: Column | str, levels: Sequence[str]) -> Column:
    """Return the ``(level, period)`` pairs that a date rolls up to, such as ``(month, 2025-03)``."""
    return array(
        *[
            struct(
                lit(level).alias("level"),
                date_format(day, PERIOD_FORMATS[level]).alias("period"),
            )
            for level in levels
        ]
    )
