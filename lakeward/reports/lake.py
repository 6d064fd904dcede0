"""Health checks and profiles of the lake table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    date_add,
    date_sub,
    datediff,
    equal_null,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lakeward.functions.days import (
    PARTITION_COLUMNS,
    PERIOD_FORMATS,
    lake_day,
    local_day,
    rollup_periods,
)
from lakeward.functions.json_fields import (
    parse_json_members,
    normalize_json_values,
    json_type,
)
from lakeward.functions.records import (
    CONTENT_COLUMNS,
    RECORD_COLUMNS,
    fingerprint,
    is_error,
    measured_value,
    text_bytes,
    with_parsed_fields,
)
from lakeward.operators.partitioning import split_hot_keys
from lakeward.session import configure
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.bronze_csv import data_files
from lakeward.sources.day_store import count_by_day
from lakeward.sources.run_history import successful_loads, with_target_day

# Euclid's algorithm needs at most this many steps for 64-bit numbers.
_MAX_GCD_STEPS = 92


def copies_per_day(df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row per day, as ``(lake_day, copies)``."""
    row_counts = df.groupBy(*PARTITION_COLUMNS, fingerprint()).agg(
        count("*").alias("copies")
    )
    return row_counts.select(lake_day().alias("lake_day"), "copies")


def daily_volumes(df: DataFrame) -> DataFrame:
    """Count total and distinct rows per day, as ``(lake_day, row_count, distinct_rows)``."""
    by_day = copies_per_day(df).groupBy("lake_day")
    return by_day.agg(
        F.sum("copies").alias("row_count"), count("*").alias("distinct_rows")
    )


def partition_stats(df: DataFrame) -> DataFrame:
    """Count rows, distinct rows and text bytes per partition. Rewriting a partition must preserve these counts."""
    digests = df.select(
        "record_id",
        *PARTITION_COLUMNS,
        fingerprint().alias("digest"),
        text_bytes().alias("bytes"),
    )
    regular_counts, hot_counts = (
        subset.groupBy(subset.columns).count()
        for subset in split_hot_keys(digests, "record_id")
    )
    by_partition = regular_counts.unionByName(hot_counts).groupBy(*PARTITION_COLUMNS)
    return by_partition.agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        F.sum(col("count") * col("bytes")).alias("text_bytes"),
    )


def double_loads(
    df: DataFrame, runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each day's duplication factor (the GCD of its row occurrence counts) and successful load count.

    A second load doubles every row, whereas isolated duplicates leave the GCD at 1.
    """
    # n rows have fewer than sqrt(2n) distinct occurrence counts, which bounds the collect_list below.
    histogram = copies_per_day(df).groupBy("lake_day", "copies").count()
    daily_stats = histogram.groupBy("lake_day").agg(
        F.sum(col("copies") * col("count")).alias("row_count"),
        F.sum("count").alias("distinct_rows"),
        aggregate(collect_list("copies"), lit(0).cast("long"), _gcd).alias(
            "load_factor"
        ),
    )
    load_counts = (
        successful_loads(runs, settings)
        .groupBy(col("target_day").alias("lake_day"))
        .count()
    )
    return daily_stats.join(load_counts, "lake_day", "left").select(
        *daily_stats.columns,
        F.expr("row_count - row_count DIV load_factor").alias("excess_rows"),
        zeroifnull("count").alias("successful_runs"),
        (greatest("load_factor", "count") > 1).alias("suspect"),
    )


def _gcd(a: Column, b: Column) -> Column:
    def step(pair: Column, _: Column) -> Column:
        return when(pair[1] == 0, pair).otherwise(array(pair[1], pair[0] % pair[1]))

    return aggregate(sequence(lit(1), lit(_MAX_GCD_STEPS)), array(a, b), step)[0]


def missing_days(
    df: DataFrame,
    runs: DataFrame,
    silver_df: DataFrame,
    bronze_listing: DataFrame,
    through: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find dates missing since the table's first day, with their run history and the data available for backfill."""
    existing_days = (
        df.select(*PARTITION_COLUMNS)
        .distinct()
        .agg(sort_array(collect_list(lake_day())).alias("days"))
    )
    gaps = existing_days.select(
        "days", posexplode("days").alias("place", "day")
    ).select(
        date_add("day", 1).alias("gap_start"),
        least(date_sub(get("days", col("place") + 1), 1), lit(through)).alias(
            "gap_end"
        ),
    )
    missing = gaps.where(col("gap_start") <= col("gap_end")).select(
        explode(sequence("gap_start", "gap_end")).alias("missing_day"),
        "gap_start",
        (datediff("gap_end", "gap_start") + 1).alias("gap_days"),
    )
    runs_by_day = with_target_day(runs, settings).groupBy(
        col("target_day").alias("missing_day")
    )
    files_by_day = data_files(bronze_listing, settings).groupBy(
        col("bronze_day").alias("missing_day")
    )
    for daily_stats in (
        runs_by_day.agg(
            count("*").alias("runs"),
            max_by("status", struct("started_at", "run_id")).alias("last_status"),
        ),
        count_by_day(silver_df, "missing_day", "silver_rows"),
        files_by_day.agg(count("*").alias("data_files")),
    ):
        missing = missing.join(daily_stats, "missing_day", "left")
    return missing.fillna(0)


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each text column by month: null count, distinct count, lengths and most frequent value."""
    group_cols = ["year", "month", "column_name"]
    unpivoted = df.unpivot(
        ["year", "month"], list(RECORD_COLUMNS), "column_name", "value"
    )
    value_counts = unpivoted.groupBy(*group_cols, "value").count()
    is_not_null = col("value").isNotNull()
    frequency = col("count")
    length = F.length("value")
    return value_counts.groupBy(group_cols).agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(is_not_null, 0).otherwise(frequency)).alias("null_count"),
        count("value").alias("distinct_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        try_divide(
            F.sum(length * frequency), F.sum(when(is_not_null, frequency))
        ).alias("mean_length"),
        F.min(when(is_not_null, struct(-frequency, "value")))["value"].alias(
            "top_value"
        ),
        F.max(when(is_not_null, frequency).otherwise(0)).alias("top_count"),
    )


def duplicate_ids(df: DataFrame) -> DataFrame:
    """Find duplicate record IDs and classify each as ``repeat`` (identical content) or ``conflict``."""
    records_with_id = df.where(col("record_id").isNotNull())
    content_hash = fingerprint(CONTENT_COLUMNS).alias("content")
    regular_df, hot_df = _flag_first_occurrences(
        records_with_id.select("record_id", content_hash, lake_day().alias("lake_day"))
    )
    # An earlier union would reshuffle the regular IDs from size-bounded partitions into a fixed number of partitions.
    summary = _summarise_ids(regular_df).unionByName(_summarise_ids(hot_df))
    kind = when(col("variants") == 1, "repeat").otherwise("conflict")
    return summary.where(col("row_count") > 1).withColumn("kind", kind)


def _summarise_ids(occurrences: DataFrame) -> DataFrame:
    by_id_and_day = occurrences.groupBy("record_id", "lake_day")
    by_id = by_id_and_day.agg(
        F.sum("count").alias("copies"), count_if("is_first").alias("new_contents")
    ).groupBy("record_id")
    return by_id.agg(
        F.sum("copies").alias("row_count"),
        F.sum("new_contents").alias("variants"),
        count("lake_day").alias("day_count"),
        F.min("lake_day").alias("first_day"),
        F.max("lake_day").alias("last_day"),
    )


def _flag_first_occurrences(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split regular and hot IDs, and flag one row per ID and content hash as ``is_first``.

    Each output row represents ``count`` occurrences. Counting the flags avoids a second distinct count,
    which would triple the rows. Regular IDs that occur once are dropped right after the sort to keep
    them out of the aggregation state.
    """
    regular_df, hot_df = split_hot_keys(occurrences, "record_id")
    id_window = Window.partitionBy("record_id").orderBy("content")
    lag_lead_cols = {
        "before": F.lag("content").over(id_window),
        "after": lead("content").over(id_window),
    }
    duplicates = regular_df.withColumns(lag_lead_cols).where(
        coalesce("before", "after").isNotNull()
    )
    regular_flagged = duplicates.withColumns(
        {"count": lit(1), "is_first": ~equal_null("content", "before")}
    )

    content_window = Window.partitionBy("record_id", "content").orderBy("lake_day")
    hot_flagged = (
        hot_df.groupBy(hot_df.columns)
        .count()
        .withColumn("is_first", row_number().over(content_window) == 1)
    )
    return regular_flagged.drop(*lag_lead_cols), hot_flagged


def arrival_lag(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report each day's distribution of lag from capture date to partition date, to help size a lookback window."""
    days_late = datediff(lake_day(), local_day("record_time", settings.time_zone))
    histogram = (
        with_parsed_fields(df, "record_time")
        .groupBy(lake_day().alias("lake_day"), days_late.alias("lag"))
        .count()
    )

    # Each window partition has one row per lag value, so its size is bounded by the date range.
    lag = col("lag")
    day_window = Window.partitionBy("lake_day")
    non_null_count = F.sum(when(lag.isNotNull(), col("count")))
    ranked = histogram.withColumn(
        "reaches_p95",
        non_null_count.over(day_window.orderBy(lag)) * 100
        >= non_null_count.over(day_window) * 95,
    )
    lag_buckets = {
        "no_time": lag.isNull(),
        "ahead": lag < 0,
        "same_day": lag == 0,
        "one_day": lag == 1,
        "within_week": lag.between(2, 7),
        "older": lag > 7,
    }
    return ranked.groupBy("lake_day").agg(
        *[
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in lag_buckets.items()
        ],
        F.min(when(col("reaches_p95"), lag)).alias("p95_lag"),
    )


def json_key_profile(df: DataFrame) -> DataFrame:
    """Profile the top-level keys and value types of both JSON columns, with first-seen and last-seen dates."""
    configure(df.sparkSession)
    agg_exprs = [
        F.sum("row_count").alias("row_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    # A camera repeats its calibration on every row, and measurements differ mostly in their numeric values.
    # Normalizing and grouping identical strings first leaves few rows to parse.
    json_by_column = create_map(
        lit("intrinsics"),
        "intrinsics",
        lit("results"),
        normalize_json_values("results"),
    )
    unpivoted = df.select(
        explode(json_by_column).alias("column_name", "text"),
        lit(1).alias("row_count"),
        lake_day().alias("first_day"),
        lake_day().alias("last_day"),
    )
    distinct_json = unpivoted.groupBy("column_name", "text").agg(*agg_exprs)
    members = distinct_json.select(
        "*", explode(parse_json_members("text")).alias("member", "value")
    )
    return members.groupBy(
        "column_name", "member", json_type("value").alias("json_type")
    ).agg(*agg_exprs)


def period_totals(df: DataFrame) -> DataFrame:
    """Roll up row counts, distinct IDs and cameras, and measurement quality by day, month, year and overall.

    Each of the three branches reads only the column it needs and pre-aggregates by day before
    expanding to periods. A rollup with two distinct counts would shuffle every row twelve times.
    """
    agg_exprs = {
        "row_count": count("*"),
        "errors": count_if(is_error()),
        "statuses": count("status"),
        "value_sum": F.sum(measured_value()),
        "values": count(measured_value()),
    }
    daily = with_parsed_fields(df, "status", "value").groupBy(*PARTITION_COLUMNS)
    daily = daily.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    totals = daily.select(
        *agg_exprs, inline(rollup_periods(lake_day(), PERIOD_FORMATS))
    ).groupBy("level", "period")
    totals = totals.agg(*[F.sum(name).alias(name) for name in agg_exprs])

    cameras = with_parsed_fields(
        df.select("intrinsics", *PARTITION_COLUMNS).distinct(), "device"
    )
    for counts in (
        _distinct_per_period(df, "record_id"),
        _distinct_per_period(cameras, "device"),
    ):
        totals = totals.join(counts, ["level", "period"], "left")
    return totals.select(
        "level",
        "period",
        "row_count",
        zeroifnull("record_id").alias("record_ids"),
        zeroifnull("device").alias("devices"),
        try_divide("errors", "statuses").alias("error_share"),
        try_divide("value_sum", "values").alias("mean_value"),
    )


def _distinct_per_period(df: DataFrame, key: str) -> DataFrame:
    """Count distinct ``key`` values per period by counting each only on its first day in that period."""
    key_days = (
        df.where(col(key).isNotNull()).select(key, lake_day().alias("day")).distinct()
    )
    lagged = key_days.select(
        "day",
        F.lag("day").over(Window.partitionBy(key).orderBy("day")).alias("previous"),
    )
    current = rollup_periods("day", PERIOD_FORMATS)
    previous = rollup_periods("previous", PERIOD_FORMATS)
    new_periods = when(col("previous").isNull(), current).otherwise(
        array_except(current, previous)
    )
    new_key_counts = (
        lagged.groupBy("day", "previous").count().select("count", inline(new_periods))
    )
    return new_key_counts.groupBy("level", "period").agg(F.sum("count").alias(key))
