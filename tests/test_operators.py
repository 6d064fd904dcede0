"""Test generic operators against brute-force results, including skewed keys and large-input code paths."""

import statistics
from datetime import timedelta
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, xxhash64

from lakeward.operators.bloom import build_filter, probe_filter
from lakeward.operators.components import connected_components
from lakeward.operators.joins import lookup_join
from lakeward.operators.kmeans import fit_centres
from lakeward.operators.multiset import count_occurrences, repeat_rows
from lakeward.operators.regression import fit_linear_model
from lakeward.operators.running import (
    median,
    percentile,
    ranked_values,
    with_running_aggregates,
)
from lakeward.operators.sessions import merge_sessions
from lakeward.scratch import local_table, materialize
from tests.builders import NOON, row_multiset, get_executed_plan

parametrize_task_rows = pytest.mark.parametrize("task_rows", [1_000_000, 37])


@parametrize_task_rows
def test_running_aggregates(spark, task_rows):
    rng = Random(1)
    sizes = {"hot": 700, "warm": 50, **{f"cold{n}": n % 4 + 1 for n in range(40)}}
    groups = {
        key: [rng.choice([None, *range(-5, 9)]) for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [
        (key, -index, value)
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]

    def compute_aggregates(values):
        non_null = [value for value in values if value is not None]
        return [
            aggregate(non_null) if non_null else None for aggregate in (sum, min, max)
        ]

    expected = [
        (
            key,
            -index,
            *compute_aggregates(values[: index + 1]),
            *compute_aggregates(values[:index]),
            *compute_aggregates(values),
        )
        for key, values in groups.items()
        for index in range(len(values))
    ]
    agg_names = ["sum", "min", "max"]
    df = local_table(spark, rows, "key string, place int, value bigint")
    result = with_running_aggregates(
        df,
        ["key"],
        [desc("place")],
        {name: (name, "value") for name in agg_names},
        task_rows,
    )
    columns = [
        name + suffix for suffix in ("", "_before", "_total") for name in agg_names
    ]
    assert row_multiset(result.select("key", "place", *columns)) == row_multiset(
        expected
    )
    assert ("_range" in get_executed_plan(result)) == (task_rows == 37)


@parametrize_task_rows
def test_running_sum_without_partition_keys(spark, task_rows):
    result = with_running_aggregates(
        spark.range(300), [], ["id"], {"total": ("sum", "id")}, task_rows
    )
    assert row_multiset(result.select("id", "total")) == row_multiset(
        enumerate(accumulate(range(300)))
    )


@parametrize_task_rows
def test_exact_medians_and_percentiles(spark, task_rows):
    rng = Random(2)
    groups = {
        size: sorted(rng.randrange(200) / 4 for _ in range(size))
        for size in (1, 2, 3, 20, 21, 100, 1000)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    ranked = ranked_values(
        local_table(spark, rows, "key int, x double"), ["key"], "x", task_rows
    )
    expected = [
        (n, statistics.median(values), values[-(-n * 95 // 100) - 1])
        for n, values in groups.items()
    ]
    assert row_multiset(
        ranked.groupBy("key").agg(median(), percentile(95))
    ) == row_multiset(expected)


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark, spark_options):
    spark_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(90_000).select(
        expr("if(id % 3 = 0, 0, id) AS key"), xxhash64("id").alias("payload")
    )
    joined = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("payload"), F.max("count"))
    )
    assert len(joined.collect()) == 60_001
    assert "skew=true" in get_executed_plan(joined)


def test_sessions_merge_at_exact_gap_and_include_nested_intervals(spark):
    minutes = [(0, 0), (5, 5), (10.01, 60), (20, 21), (40, 41), (65, 65), (71, 71)]
    rows = [
        ("k", NOON + timedelta(minutes=start), NOON + timedelta(minutes=end), 1)
        for start, end in minutes
    ]
    intervals = local_table(
        spark, rows, "key string, start timestamp_ltz, end timestamp_ltz, events int"
    )
    sessions = merge_sessions(
        intervals, "key", "start", "end", timedelta(minutes=5), ["events"]
    )
    assert [row.events for row in sessions.orderBy("start").collect()] == [2, 4, 1]


def test_count_occurrences_and_repeat_rows_are_null_safe(spark):
    def make_df(*values):
        return local_table(spark, [(value,) for value in values], "value string")

    counts = count_occurrences(
        left=make_df(*[None] * 25, "a"), right=make_df(None, "b")
    )
    assert row_multiset(counts) == row_multiset(
        [(None, 25, 1), ("a", 1, 0), ("b", 0, 1)]
    )
    assert row_multiset(
        repeat_rows(counts.drop("right"), "left", task_rows=10)
    ) == row_multiset(make_df(*[None] * 25, "a"))


def test_connected_components_on_chains_stars_and_random_graph(spark):
    rng = Random(4)
    shuffled = rng.sample(range(300), 300)
    edges = list(zip(shuffled, shuffled[1:], strict=False)) + [
        (n, n + 1) for n in range(300, 500)
    ]
    edges += [(n, 999) for n in range(600, 900)] + [(5000, 5000)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert row_multiset(
        connected_components(local_table(spark, edges, "a int, b int"))
    ) == row_multiset(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids = spark.range(200_000).selectExpr(
        "format_string('%011d', id) AS key", "id % 2 = 0 AS known"
    )
    bloom = materialize(build_filter(ids.where("known").select("key")))
    hit_rates = dict(
        probe_filter(ids, "key", bloom, "hit")
        .groupBy("known")
        .agg(avg(col("hit").cast("int")))
        .collect()
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.01
    assert bloom.agg(F.sum(F.size("words") * 8)).first()[0] < 2 * 100_000


def test_empty_bloom_filter_matches_no_keys(spark):
    ids = spark.range(5)
    assert (
        probe_filter(ids, "id", build_filter(ids.limit(0)), "hit")
        .where("hit")
        .isEmpty()
    )


def test_kmeans_finds_small_and_distant_clusters(spark):
    rng = np.random.default_rng(1)
    blobs = [
        rng.normal(centre, 1, (size, 2))
        for centre, size in [(0, 3000), (40, 3000), (400, 5), (1e9, 1)]
    ]
    points = materialize(
        local_table(spark, np.concatenate(blobs).tolist(), "x double, y double")
    )
    assert np.allclose(fit_centres(points, 4), [blob.mean(axis=0) for blob in blobs])


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    assert fit_centres(
        local_table(spark, [(2.0,), (0.1,), (0.1,), (0.1,)], "x double"), 4
    ) == [(0.1,), (2.0,)]


def test_linear_model_is_robust_to_outliers(spark):
    rows = [
        (n % 17, n * 1e6, 2 + 0.5 * (n % 17) + n * 1e-2 + (500 if n % 40 == 0 else 0))
        for n in range(400)
    ]
    coefficients = fit_linear_model(
        local_table(spark, rows, "a int, b double, y double"), ["a", "b"], "y"
    )
    assert coefficients == pytest.approx([2, 0.5, 1e-8], rel=0.02)


def test_linear_model_handles_degenerate_and_empty_input(spark):
    df = local_table(spark, [(0, 3, 4.0), (0, 3, 4.0)], "a int, b int, y double")
    intercept, _, slope = fit_linear_model(df, ["a", "b"], "y")
    assert intercept + 3 * slope == pytest.approx(4)
    assert fit_linear_model(df.limit(0), ["a", "b"], "y") is None
