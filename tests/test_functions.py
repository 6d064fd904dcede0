"""Tests for column expressions, using Python's JSON, date and path handling as the reference."""

import json
import math
from datetime import date, timedelta
from random import Random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import count_distinct

from lakeward.functions import days, keys
from lakeward.functions.json_fields import is_json_object, normalize_json_values
from lakeward.functions.records import FIELDS, fingerprint, with_parsed_fields
from lakeward.functions.sql_text import in_values
from lakeward.scratch import local_table, materialize
from tests.awkward import JSON_TEXTS
from tests.builders import row_multiset, get_executed_plan, utc


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def generate_malformed_texts():
    # Synthetic test data, intentionally malformed.
    rng, texts = Random(3), set(JSON_TEXTS)
    seed_texts = [text for text in JSON_TEXTS if text] + [
        '{"status":"ok","value":-1.5e3,"points":[[1,2],[3,4]]}'
    ] * 20
    for _ in range(20_000):
        text = rng.choice(seed_texts)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",: \n\t\\0e.-+x'])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    return texts


def test_json_fields_match_strict_parser_on_malformed_input(spark):
    texts = generate_malformed_texts()

    def build_expected_row(text):
        fields = parse_strict_json_object(text)
        status, value, points = (
            (fields or {}).get(name) for name in ("status", "value", "points")
        )
        return (
            text,
            status if isinstance(status, str) else None,
            value if isinstance(value, float) and math.isfinite(value) else None,
            len(points) if isinstance(points, list) else None,
            fields is not None,
        )

    df = materialize(local_table(spark, [(text,) for text in texts], "results string"))
    parsed_df = with_parsed_fields(df, "status", "value", "point_count").withColumn(
        "is_object", is_json_object("results")
    )
    assert row_multiset(parsed_df) == row_multiset(map(build_expected_row, texts))


def test_json_strings_are_distinguished_from_unquoted_literals(spark):
    literals = ["12", "-1.5", "true", "false", "null", "[1]", "{}", "NaN", "Infinity"]
    quoted = {
        f'{{"_unread":1,"status":"{text}","value":"{text}"}}': (text, None)
        for text in literals
    }
    status_only = {f'{{"status":"{text}"}}': (text, None) for text in literals}
    unquoted = {f'{{"status":{text},"value":1}}': (None, 1.0) for text in literals[:-2]}
    expected = quoted | status_only | unquoted
    df = materialize(
        local_table(spark, [(text,) for text in expected], "results string")
    )
    assert {
        row.results: row[1:]
        for row in with_parsed_fields(df, "status", "value").collect()
    } == expected


def test_json_normalization_preserves_field_names_and_types(spark):
    def get_field_types(text):
        fields = parse_strict_json_object(text)
        return fields and {name: type(value) for name, value in fields.items()}

    same_schema_texts = [
        '{"a":-1.5,"b":":[1] \\":2","c":[[1, 2]]}',
        '{"a": 7,"b":":[3] \\":4","c":[5]}',
    ]
    df = materialize(
        local_table(
            spark,
            [(text,) for text in [*generate_malformed_texts(), *same_schema_texts]],
            "text string",
        )
    )
    normalized_by_text = dict(
        df.select("text", normalize_json_values("text")).collect()
    )
    assert [
        text
        for text, normalized in normalized_by_text.items()
        if get_field_types(text) != get_field_types(normalized)
    ] == []
    assert (
        normalized_by_text[same_schema_texts[0]]
        == normalized_by_text[same_schema_texts[1]]
    )


@pytest.mark.parametrize(
    ("member", "within", "beyond"),
    [
        (lambda n: f'"digits": {"1" * n}', 300, 1_200),
        (lambda n: f'"nesting": {"[" * n}{"]" * n}', 900, 1_100),
        (lambda n: f'"{"n" * n}": 1', 40_000, 60_000),
    ],
)
def test_json_exceeding_spark_parser_limits_yields_null_fields(
    spark, member, within, beyond
):
    texts = [(size, f'{{"status": "ok", {member(size)}}}') for size in (within, beyond)]
    df = with_parsed_fields(
        materialize(local_table(spark, texts, "size int, results string")), "status"
    )
    assert dict(df.select("size", "status").collect()) == {within: "ok", beyond: None}


def test_filter_on_parsed_fields_does_not_reparse_json(spark):
    df = materialize(
        local_table(spark, [("{}", "{}")], "intrinsics string, results string")
    )
    parsed_df = with_parsed_fields(df, *FIELDS)
    assert get_executed_plan(parsed_df.dropna()).count("RLIKE") == get_executed_plan(
        parsed_df
    ).count("RLIKE")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("1743291000", "2025-03-29T23:30:00"),
        ("2025-03-30 01:00:00", "2025-03-30T01:00:00"),
        ("2025-03-30T01:00:00.25+02:00", "2025-03-29T23:00:00.25"),
        ("2025-03-30T00:00:00-18:00", "2025-03-30T18:00:00"),
        ("2025-03-30T00:00:00+18:01", None),
        ("2025-02-29T00:00:00Z", None),
        ("2025-03-30T24:00:00", None),
        ("2025-03-30", None),
        ("1743291000\n", None),
    ],
)
def test_record_time(spark, spark_options, text, expected):
    spark_options({"spark.sql.session.timeZone": "Asia/Kolkata"})
    df = with_parsed_fields(
        local_table(spark, [(text,)], "timestamp string"), "record_time"
    )
    assert df.toArrow()["record_time"].to_pylist() == [expected and utc(expected)]


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Madrid", "Pacific/Auckland"])
def test_local_day_and_iso_format_around_dst_transitions(
    spark, spark_options, session_zone
):
    spark_options({"spark.sql.session.timeZone": session_zone})
    timestamps = [
        utc(start) + timedelta(minutes=30 * step, microseconds=offset)
        for start in (
            "2024-03-30T20:00",
            "2024-10-26T20:00",
            "2024-12-31T20:00",
            "1969-12-31T20:00",
        )
        for step in range(60)
        for offset in (0, -1)
    ]
    df = local_table(spark, [(ts,) for ts in timestamps], "at timestamp_ltz")
    expected = [
        (ts.astimezone(ZoneInfo("Europe/Madrid")).date(), ts.isoformat())
        for ts in timestamps
    ]
    assert row_multiset(
        df.select(days.local_day("at", "Europe/Madrid"), days.format_iso_utc("at"))
    ) == row_multiset(expected)


def test_target_day_is_local_date_plus_offset():
    assert days.target_day(utc("2025-03-30T21:59"), 0, "Europe/Madrid") == date(
        2025, 3, 30
    )
    assert days.target_day(utc("2025-03-30T22:00"), 0, "Europe/Madrid") == date(
        2025, 3, 31
    )
    assert days.target_day(utc("2024-12-31T23:00"), -1, "Europe/Madrid") == date(
        2024, 12, 31
    )


def test_object_key_components(spark):
    df = local_table(
        spark, [("a/b c//d.txt",), ("lone",), ("a/b/",)], "object_key string"
    )
    components_df = df.select(
        keys.parent_folder(),
        keys.file_name(),
        keys.ancestor_folders("object_key", below="a/"),
    )
    assert [tuple(row) for row in components_df.collect()] == [
        ("a/b c//", "d.txt", ["a/b c/", "a/b c//"]),
        ("", "lone", None),
        ("a/b/", "", ["a/b/"]),
    ]


def test_fingerprint_distinguishes_rows_with_identical_concatenation(spark):
    texts = [None, "", ":", "1", "1:", "-1", "0:"]
    df = local_table(
        spark, [(a, b) for a in texts for b in texts], "a string, b string"
    )
    assert df.agg(count_distinct(fingerprint(["a", "b"]))).first()[0] == len(texts) ** 2


def test_in_values_escapes_sql_literals(spark):
    texts = ["it's", "back\\slash", "line\nbreak", "${spark.app.name}", "%_"]
    df = local_table(spark, [(text,) for text in [*texts, "other"]], "text string")
    assert row_multiset(df.where(in_values("text", texts))) == row_multiset(
        (text,) for text in texts
    )
    assert df.where(in_values("text", [])).isEmpty()
