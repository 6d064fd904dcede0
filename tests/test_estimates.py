"""Tests for sketch accuracy against exact counts, and for ML models against held-out data."""

import bisect
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from lakeward.functions.days import lake_day
from lakeward.learning.daily_volume import forecast_volume
from lakeward.plans import analytics, sql
from lakeward.reports.sketches import DistinctIds, hot_keys
from lakeward.sources.snapshot import Snapshot
from tests.builders import lake_rows, march, record, utc
from tests.comparison import assert_same_table, expected_table


@pytest.fixture(scope="module", params=["sample", "awkward"])
def snapshot(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def typed(snapshot) -> list[dict]:
    return expected_table(sql.load_fragment("typed_rows"), snapshot).to_pylist()


def test_approx_distinct_counts_are_within_five_percent(spark, snapshot, typed):
    ids_by_period = defaultdict(list)
    for row in typed:
        for period in (
            ("day", str(row["lake_day"])),
            ("month", str(row["lake_day"])[:7]),
            ("all", "all"),
        ):
            ids_by_period[period].append(row["record_id"])
    result = analytics.approx_distinct_records(spark, snapshot).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*period, len(ids)) for period, ids in ids_by_period.items()
    )
    for level, period, _, estimate in result:
        exact = len(set(ids_by_period[level, period]) - {None})
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_persisted_daily_sketches_support_range_queries_and_reflect_reloads(
    spark, folder
):
    DistinctIds(folder).update(
        lake_rows(spark, record("a", 1), record("", 1), record("x", 2), record(None, 3))
    )
    DistinctIds(folder).update(lake_rows(spark, record("a", 2)))
    assert tuple(DistinctIds(folder).between(march(1), march(2)).first()) == (3, 2)
    assert tuple(DistinctIds(folder).between(march(3), march(3)).first()) == (1, 0)


def test_approx_quantiles_are_within_rank_tolerance(spark, snapshot, typed):
    groups = defaultdict(list)
    for row in typed:
        if row["status"] == "ok" and None not in (row["value"], row["model"]):
            bisect.insort(groups[row["year"], row["month"], row["model"]], row["value"])
    result = analytics.approx_value_quantiles(spark, snapshot).collect()
    assert sorted(row[:4] for row in result) == sorted(
        (*group, p) for group in groups for p in (1, 25, 50, 75, 99)
    )
    for row in result:
        values = groups[row[:3]]
        target_rank = len(values) * row.percentile / 100
        tolerance = 0.002 * len(values) + 1
        assert row.value_count == len(values) and row.estimate in values
        assert bisect.bisect_left(values, row.estimate) + 1 - tolerance <= target_rank
        assert target_rank <= bisect.bisect_right(values, row.estimate) + tolerance


def test_hot_keys_include_all_frequent_keys_and_exclude_rare_keys(
    spark, snapshot, typed
):
    result = analytics.approx_hot_keys(spark, snapshot).collect()
    for kind in ("record_id", "device"):
        counts = Counter(row[kind] for row in typed if row[kind] is not None)
        total, reported = counts.total(), {
            row.key_value: row for row in result if row.key_kind == kind
        }
        assert {
            key for key, count in counts.items() if count >= 0.01 * total
        } <= reported.keys()
        for key, row in reported.items():
            assert row.total_rows == total and counts[key] >= 0.005 * total
            assert abs(row.estimated_rows - counts[key]) <= 0.005 * total


def test_hot_key_at_threshold_is_detected_in_high_cardinality_data(spark):
    key = expr(
        "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'tepid' ELSE string(id) END"
    )
    df = spark.range(400_000, numPartitions=40).select(
        key.alias("record_id"), lit("").alias("intrinsics")
    )
    (hot_key,) = hot_keys(df).collect()
    assert hot_key.key_value == "hot" and hot_key.estimated_rows == pytest.approx(
        4000, abs=400
    )


def test_already_loaded_check_has_no_false_negatives(spark, snapshot, typed):
    loaded_ids = {row["record_id"] for row in typed}
    result = analytics.approx_already_loaded(spark, snapshot).toArrow()
    assert_same_table(
        result.drop("maybe_loaded"),
        expected_table(sql.load_fragment("silver_rows_per_id"), snapshot),
    )
    confusion_matrix = Counter(
        (row["record_id"] in loaded_ids, row["maybe_loaded"])
        for row in result.to_pylist()
    )
    assert confusion_matrix[True, False] == 0
    assert (
        confusion_matrix[False, True]
        <= 0.02 * (confusion_matrix[False, True] + confusion_matrix[False, False]) + 5
    )


def test_calibration_clustering_cost_is_close_to_best_kmeans_restart(
    spark, snapshot, typed
):
    result = analytics.calibration_clusters(spark, snapshot).collect()
    calibrations = {
        tuple(row[name] for name in ("device", "fx", "fy", "cx", "cy")) for row in typed
    }
    assert sorted(row[:5] for row in result) == sorted(
        row for row in calibrations if None not in row
    )

    points = np.array([row[1:5] for row in result])
    labels = np.array([row.cluster for row in result])
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert centroids.tolist() == sorted(centroids.tolist())
    assert np.allclose(
        [row.distance for row in result], distances[np.arange(len(points)), labels]
    )
    assert np.allclose([row.distance for row in result], distances.min(axis=1))

    rng, costs = np.random.default_rng(0), []
    for _ in range(200):
        trial_centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(20):
            sq_dists = ((points[:, None] - trial_centroids) ** 2).sum(axis=2)
            trial_centroids = np.array(
                [
                    points[sq_dists.argmin(axis=1) == n].mean(axis=0)
                    for n in set(sq_dists.argmin(axis=1))
                ]
            )
        costs.append(sq_dists.min(axis=1).sum())
    assert sum(row.distance**2 for row in result) <= 1.05 * min(costs)


def test_move_duration_model_error_on_held_out_runs(spark, snapshot):
    moves = expected_table(sql.load_fragment("measured_moves"), snapshot)
    test_mask = np.array(
        [
            created_at >= utc("2025-03-26")
            for created_at in moves["created_at"].to_pylist()
        ]
    )
    result = analytics.ingest_duration_model(spark, snapshot).toArrow()
    assert_same_table(
        result.drop("predicted_seconds"), moves.filter(test_mask).drop("created_at")
    )

    train_pdf = moves.filter(~test_mask).to_pandas()
    test_pdf = result.to_pandas()
    if train_pdf.empty:
        assert test_pdf.predicted_seconds.isna().all()
    else:
        linear_baseline = np.polyval(
            np.polyfit(train_pdf.files, train_pdf.actual_seconds, 1), test_pdf.files
        )
        mae = (test_pdf.predicted_seconds - test_pdf.actual_seconds).abs().mean()
        assert mae <= 1.1 * (linear_baseline - test_pdf.actual_seconds).abs().mean()


def test_forecast_beats_weekday_median_baseline_without_data_leakage(spark, sample):
    cutoff = date(2025, 2, 5)
    volumes = {
        row["lake_day"]: row["volume"]
        for row in expected_table(sql.load_fragment("day_volumes"), sample).to_pylist()
    }
    result = sorted(analytics.daily_volume_forecast(spark, sample).collect())
    assert [row[:2] for row in result] == [
        (day, volumes.get(day)) for day in (cutoff + timedelta(n) for n in range(28))
    ]

    def get_median_volume(weekday):
        return statistics.median(
            n for day, n in volumes.items() if day < cutoff and day.weekday() == weekday
        )

    observed_rows = [row for row in result if row.actual_rows]
    error = sum(abs(row.predicted_rows - row.actual_rows) for row in observed_rows)
    assert error <= sum(
        abs(get_median_volume(row.forecast_day.weekday()) - row.actual_rows)
        for row in observed_rows
    )

    history_only_forecast = forecast_volume(
        Snapshot(spark, sample).table("lake_records").where(lake_day() < cutoff), cutoff
    )
    assert [row.predicted_rows for row in sorted(history_only_forecast.collect())] == [
        row.predicted_rows for row in result
    ]


def test_forecast_with_single_day_or_empty_history(spark):
    df = lake_rows(spark, record("a", 3), record("a", 3), record("b", 3))
    assert {row.predicted_rows for row in forecast_volume(df, march(4)).collect()} == {
        2.0
    }
    assert {row.predicted_rows for row in forecast_volume(df, march(3)).collect()} == {
        None
    }
