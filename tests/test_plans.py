"""Tests for the physical plan properties that keep queries efficient on a large lake."""

import re

import pytest

from lakeward.plans import analytics, zones
from lakeward.reports.lake import duplicate_ids
from tests.builders import (
    row_multiset,
    fill_table,
    lake_rows,
    march,
    get_executed_plan,
    record,
)


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.fixture(autouse=True)
def whole_plans(spark_options):
    spark_options({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize(
    "query",
    [
        zones.list_objects,
        zones.storage_rollup,
        zones.discover_batches,
        zones.nested_batches,
        zones.orphan_uploads,
        zones.stuck_batches,
        zones.bronze_day_manifest,
    ],
)
def test_folder_reports_prune_body_column_and_avoid_cross_joins(spark, sample, query):
    plan = get_executed_plan(query(spark, sample))
    assert "object_key" in get_scanned_columns(
        plan
    ) and "body" not in get_scanned_columns(plan)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_single_field_reports_prune_unused_columns(spark, sample):
    assert get_scanned_columns(
        get_executed_plan(analytics.record_arrival_lag(spark, sample))
    ) == {"timestamp", "year", "month", "day"}
    assert get_scanned_columns(
        get_executed_plan(analytics.approx_value_quantiles(spark, sample))
    ) == {"results", "year", "month"}


def test_duplicate_ids_scales_partitions_with_row_count_and_avoids_expand(
    spark, monkeypatch
):
    monkeypatch.setattr("lakeward.operators.partitioning.ROWS_PER_TASK", 100)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    rows = [("hot", str(n % 5), None, None, 2025, 3, 1 + n % 3) for n in range(98)] + [
        record("a", 1),
        record("a", 4),
    ]
    rows += [record(str(n), 1) for n in range(100 * (num_partitions - 1))]
    report = duplicate_ids(lake_rows(spark, *rows, record(None, 1), record(None, 1)))
    assert re.search(
        rf"hashpartitioning\(record_id#\d+, {num_partitions}\)",
        get_executed_plan(report),
    )
    assert "Expand" not in get_executed_plan(report)
    expected = [
        ("hot", 98, 5, 3, march(1), march(3), "conflict"),
        ("a", 2, 1, 2, march(1), march(4), "repeat"),
    ]
    assert row_multiset(report) == row_multiset(expected)


def test_duplicate_ids_bounds_partition_size_when_all_ids_are_duplicated(
    spark, monkeypatch
):
    monkeypatch.setattr("lakeward.operators.partitioning.ROWS_PER_TASK", 100)
    report = duplicate_ids(
        lake_rows(spark, *[record(str(n), day) for n in range(1000) for day in (1, 2)])
    )
    assert max(row_multiset(report.selectExpr("spark_partition_id()")).values()) <= 100
    assert row_multiset(report) == row_multiset(
        (str(n), 2, 1, 2, march(1), march(2), "repeat") for n in range(1000)
    )


def test_zone_prefix_filter_is_pushed_down(spark, sample):
    assert "StringStartsWith(object_key,uploads/)" in get_executed_plan(
        zones.discover_batches(spark, sample)
    )


def test_date_range_uses_only_partition_filters(new_lake):
    lake = new_lake()
    fill_table(lake, record("a", 1))
    plan = get_executed_plan(lake.table.read_range(march(1), march(2)))
    assert "DataFilters: []" in plan and "PartitionFilters: []" not in plan
