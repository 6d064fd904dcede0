"""Tests for SQL projects and materialized models."""

from graphlib import CycleError

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, length, lit, sha2

from lakeward.functions.days import collect_distinct_days, lake_day
from lakeward.models.current_records import CurrentRecords
from lakeward.models.data_tests import run_data_tests
from lakeward.models.device_days import DeviceDailyStats
from lakeward.models.history import History
from lakeward.models.project import Project, run_sql
from lakeward.plans import sql
from lakeward.plans.modelling import models_build
from lakeward.scratch import local_table
from lakeward.sources.keyed_table import KeyedTable
from lakeward.sources.snapshot import SCHEMAS, Snapshot
from tests.builders import (
    NOON,
    row_multiset,
    fill_table,
    lake_rows,
    march,
    record,
    write_files,
)
from tests.comparison import assert_same_table, expected_table


def test_view_is_not_materialized_and_reflects_later_loads(spark, new_lake):
    lake = new_lake()
    fill_table(lake, record("a", 1))
    Project(lake).view("daily_counts")
    fill_table(lake, record("a", 1), record(None, 1))
    view_name = lake.table.sibling("daily_counts")
    assert spark.catalog.getTable(view_name).tableType == "VIEW"
    assert row_multiset(spark.table(view_name)) == row_multiset(
        [(2025, 3, 1, 3, 2, 1, 3)]
    )


def test_bound_parameters_prevent_sql_injection(new_lake):
    lake = new_lake()
    fill_table(lake, record("a", 1), record("' OR '' = '", 1))
    result = run_sql(
        lake,
        "SELECT record_id FROM {{ ref('lake') }} WHERE record_id = :id",
        {"id": "' OR '' = '"},
    )
    assert row_multiset(result) == row_multiset([("' OR '' = '",)])


def test_project_builds_in_dependency_order_and_isolates_errors(new_lake, tmp_path):
    write_files(
        tmp_path / "project",
        {
            "views/a_top.sql": "SELECT * FROM {{ ref('z_base') }} WHERE record_id IS NOT NULL",
            "views/z_base.sql": 'SELECT *, make_date(year, month, day) AS lake_day FROM {{ref("lake")}};\n',
            "views/broken.sql": "SELECT no_such_column FROM {{ ref('lake') }}",
            "views/on_broken.sql": "SELECT * FROM {{ ref('broken') }}",
            "tests/no_nulls.sql": "SELECT * FROM {{ ref('z_base') }} WHERE record_id IS NULL",
            "tests/top_is_clean.sql": "SELECT * FROM {{ ref('a_top') }} WHERE record_id IS NULL",
            "tests/unreachable.sql": "SELECT * FROM {{ ref('on_broken') }}",
            "snapshots/states.sql": "SELECT record_id, intrinsics, lake_day FROM {{ ref('a_top') }}",
        },
    )
    lake = new_lake()
    fill_table(lake, record("a", 1, "first"), record(None, 1))
    project = Project(lake, tmp_path / "project")
    outcomes = {outcome.name: outcome[2:] for outcome in project.build()}
    assert list(outcomes).index("z_base") < list(outcomes).index("a_top")
    assert outcomes == {
        "z_base": ("ok", None),
        "a_top": ("ok", None),
        "broken": ("error", None),
        "on_broken": ("skipped", None),
        "no_nulls": ("failed", 1),
        "top_is_clean": ("ok", 0),
        "unreachable": ("skipped", None),
        "states": ("ok", 1),
    }

    fill_table(lake, record("a", 2, "second"))
    project.build()
    assert row_multiset(project.history("states").read()) == row_multiset(
        [
            ("a", 1, "first", march(1), march(2), False),
            ("a", 2, "second", march(2), None, True),
        ]
    )


def test_circular_view_dependencies_are_rejected(new_lake, tmp_path):
    views = {
        "views/a.sql": "SELECT * FROM {{ ref('b') }}",
        "views/b.sql": "SELECT * FROM {{ ref('a') }}",
    }
    write_files(tmp_path / "project", views)
    with pytest.raises(CycleError):
        Project(new_lake(), tmp_path / "project").build()


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_standard_project_builds_with_expected_row_counts(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    steps = models_build(spark, snapshot_dir).collect()
    assert {row.status for row in steps if row.kind != "test"} == {"ok"}
    counts = {row.name: row.row_count for row in steps if row.kind != "view"}
    assert [counts] == expected_table(
        sql.load_fragment("standard_project_counts"), snapshot_dir
    ).to_pylist()


def test_data_tests_report_overall_status(spark):
    runs = local_table(
        spark,
        [(1, "schedule", 0, "SUCCESS", NOON, NOON, NOON)],
        SCHEMAS["consolidation_runs"],
    )
    valid_row = ("1", "1741600000", "", '{"status":"low"}', 2025, 3, 10)
    assert run_data_tests(lake_rows(spark, valid_row), runs).passed
    assert not run_data_tests(lake_rows(spark, valid_row, valid_row), runs).passed


def test_incremental_history_matches_full_build(spark, awkward, folder):
    df = (
        Snapshot(spark, awkward)
        .table("lake_records")
        .withColumn("lake_day", lake_day())
    )
    for day in collect_distinct_days(df, "lake_day"):
        History(folder).merge(df.where(col("lake_day") == day))
    History(folder).merge(df)
    expected = expected_table(sql.statement("model_snapshot_history"), awkward)
    assert_same_table(History(folder).read().toArrow(), expected)


def test_history_merges_late_arriving_partitions_and_rows(spark, folder):
    def merge_and_read(*states):
        rows = [(key, state, march(day)) for key, state, day in states]
        history = History(folder, "key string, state string")
        history.merge(
            local_table(spark, rows, "key string, state string, lake_day date")
        )
        return row_multiset(
            history.read().select(
                "key", "version", "state", F.day("valid_from"), F.day("valid_to")
            )
        )

    initial_states = [("a", "y", 1), ("a", "y", 3)]
    assert merge_and_read(*initial_states) == row_multiset([("a", 1, "y", 1, None)])
    new_key_versions = [("b", 1, "x", 2, None), ("c", 1, "x", 3, None)]
    split_versions = [("a", 1, "y", 1, 2), ("a", 2, "x", 2, 3), ("a", 3, "y", 3, None)]
    assert merge_and_read(
        *initial_states, ("a", "x", 2), ("b", "x", 2), ("c", "x", 3)
    ) == row_multiset(split_versions + new_key_versions)
    assert merge_and_read(("a", "y", 2)) == row_multiset(
        [("a", 1, "y", 1, None), *new_key_versions]
    )


def test_history_stores_one_state_per_key_and_day(spark, folder, tmp_path):
    rows = [("hot", f"{n:02}", march(1 + n % 2)) for n in range(100)]
    rows += [
        (f"key-{n}", state, march(day))
        for n in range(50)
        for day, state in enumerate("xxy", 1)
    ]
    history = History(folder, "key string, state string")
    history.merge(local_table(spark, rows, "key string, state string, lake_day date"))
    assert (
        sum(pq.read_metadata(part).num_rows for part in tmp_path.rglob("*.parquet"))
        == 2 + 50 * 3
    )

    versions = [("hot", 1, "98", 1, 2), ("hot", 2, "99", 2, None)]
    versions += [
        (f"key-{n}", *version)
        for n in range(50)
        for version in [(1, "x", 1, 3), (2, "y", 3, None)]
    ]
    periods = history.read().select(
        "key", "version", "state", F.day("valid_from"), F.day("valid_to")
    )
    assert row_multiset(periods) == row_multiset(versions)


def test_non_broadcast_merge_does_not_shuffle_unaffected_states(
    spark, folder, spark_options
):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def build_states(keys_df, day):
        payload = concat(
            *[sha2(concat_ws("-", "id", lit(day), lit(n)), 512) for n in range(8)]
        )
        return keys_df.select(
            col("id").alias("key"),
            payload.alias("state"),
            lit(march(day)).alias("lake_day"),
        )

    spark_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history = History(folder, "key bigint, state string")
    num_keys = 120_000
    state_bytes = 1024
    history.merge(build_states(spark.range(num_keys), 1))
    baseline_bytes = get_shuffle_write_bytes()
    history.merge(build_states(spark.range(0, num_keys, 10), 2))
    periods = (
        history.read().groupBy("version", F.day("valid_to"), length("state")).count()
    )
    expected = [
        (1, None, state_bytes, 108_000),
        (1, 2, state_bytes, 12_000),
        (2, None, state_bytes, 12_000),
    ]
    assert row_multiset(periods) == row_multiset(expected)
    assert get_shuffle_write_bytes() - baseline_bytes < num_keys * state_bytes / 2


def test_merge_and_refresh_are_idempotent(spark, awkward, folder):
    snapshot = Snapshot(spark, awkward)
    existing_df = snapshot.table("lake_records")
    incoming_df = snapshot.table("silver_records")
    current = CurrentRecords(folder / "current")
    summary = DeviceDailyStats(folder / "days")
    current.build(existing_df)
    summary.build(existing_df)
    for _ in range(2):
        current.merge(incoming_df)
        summary.refresh(existing_df.union(incoming_df), incoming_df)
    for model, query in (
        (current, "current_records_upsert"),
        (summary, "model_incremental_device_days"),
    ):
        assert_same_table(
            model.read().toArrow(), expected_table(sql.statement(query), awkward)
        )


def test_refresh_scans_only_partitions_with_affected_readings(
    spark, new_lake, folder, tmp_path
):
    def make_reading(record_id, capture_day, load_day):
        return (
            record_id,
            f"2025-03-0{capture_day} 12:00:00",
            '{"device":"cam"}',
            None,
            2025,
            3,
            load_day,
        )

    lake = new_lake()
    summary = DeviceDailyStats(folder)
    late_rows = [make_reading("a", 1, 9), make_reading("late", 1, 9)]
    fill_table(
        lake, make_reading("a", 1, 1), make_reading("b", 1, 2), make_reading("c", 3, 3)
    )
    summary.build(lake.table.read())
    fill_table(lake, *late_rows)
    for file in tmp_path.rglob("day=3/*.parquet"):
        file.write_bytes(b"made-up bytes that no reader would accept")
    summary.refresh(lake.table.read(), lake_rows(spark, *late_rows))
    assert row_multiset(summary.read().select("local_day", "readings")) == row_multiset(
        [(march(1), 3), (march(3), 1)]
    )


def test_refresh_upserts_only_affected_device_days(spark, folder, monkeypatch):
    def make_reading(device, day):
        return (
            "id",
            f"2025-03-0{day} 12:00:00",
            f'{{"device":"{device}"}}',
            None,
            2025,
            3,
            9,
        )

    upserted_keys = []
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda _, df: upserted_keys.extend(row[:2] for row in df.collect()),
    )
    readings_df = lake_rows(
        spark, make_reading("a", 1), make_reading("a", 2), make_reading("b", 1)
    )
    DeviceDailyStats(folder).refresh(
        readings_df, lake_rows(spark, make_reading("a", 1))
    )
    assert upserted_keys == [("a", march(1))]
