"""Tests for the CSV reader against a character-level reference parser, and for lossless daily CSV round trips."""

from pathlib import Path
from random import Random

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from lakeward.functions.csv_text import NULL_TOKENS
from lakeward.functions.records import RECORD_COLUMNS
from lakeward.jobs.bronze_load import BronzeLoad
from lakeward.sources import csv_blocks
from lakeward.sources.bronze_csv import BronzeCsv
from lakeward.sources.daily_csv import DailyCsv
from tests.awkward import CSV_BODIES
from tests.builders import HEADER, row_multiset, make_csv, march, get_executed_plan


def parse_csv_by_character(body: bytes) -> tuple[str, list[list[str]]]:
    try:
        text = body.decode("utf-8-sig").replace("\r\n", "\n") + "\n"
    except UnicodeDecodeError:
        return "not_utf8", []
    rows, row, cell, state = [], [], "", "start"
    for character in text:
        if state == "quoted":
            state, cell = (
                ("closed", cell) if character == '"' else (state, cell + character)
            )
        elif character == '"' and state != "plain":
            state, cell = "quoted", cell + ('"' if state == "closed" else "")
        elif character == ",":
            row, cell, state = [*row, cell], "", "start"
        elif character == "\n":
            if row or state != "start":
                rows.append([*row, cell])
            row, cell, state = [], "", "start"
        else:
            state, cell = "plain", cell + character
    if state == "quoted":
        return "open_quote", []
    return ("ok", rows) if rows else ("no_header", [])


def build_expected_records(key: str, body: bytes) -> list[tuple]:
    header, *rows = parse_csv_by_character(body)[1] or [[]]
    row_dicts = [dict(reversed(list(zip(header, row, strict=False)))) for row in rows]
    non_null_cells = [
        {name: cell for name, cell in cells.items() if cell not in NULL_TOKENS}
        for cells in row_dicts
    ]
    return [
        (key, row_no, march(1), *map(cells.get, RECORD_COLUMNS))
        for row_no, cells in enumerate(non_null_cells, 1)
    ]


def generate_fuzzed_files(count: int) -> dict[str, bytes]:
    # Synthetic test data, intentionally malformed.
    rng = Random(5)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        " ",
        "NA",
        "\\",
        "\ufeff",
    ]
    headers = [
        HEADER,
        "\n\n\ufeff",
        '\ufeff\n\n"res\nults",record_id\n',
        "results,record_id\r\n",
    ]
    bodies = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(90)))
        for _ in range(count)
    ]
    bodies = [body.encode() for body in bodies] + CSV_BODIES[:-1]
    return {f"data/2025/03/01/f{n}/data.csv": body for n, body in enumerate(bodies)}


@pytest.mark.parametrize(
    ("on_disk", "piece_bytes"),
    [(False, 1 << 20), (False, 1), (False, 23), (True, 7), (True, 90)],
)
def test_reader_matches_reference_parser_for_any_chunk_size(
    new_lake, on_disk, piece_bytes
):
    files = generate_fuzzed_files(600)
    reader = BronzeCsv(
        new_lake(files, on_disk).store.files(),
        whole_bytes=piece_bytes,
        piece_bytes=piece_bytes,
    )
    assert row_multiset(reader.records()) == row_multiset(
        row for key, body in files.items() for row in build_expected_records(key, body)
    )
    expected_statuses = row_multiset(
        (key, parse_csv_by_character(body)[0]) for key, body in files.items()
    )
    assert (
        row_multiset(reader.rows().select("object_key", "status").distinct())
        == expected_statuses
    )


def test_cell_can_span_multiple_chunks(new_lake):
    key = "data/2025/03/01/f/data.csv"
    body = CSV_BODIES[-1] + b"after,,,\n"
    reader = BronzeCsv(
        new_lake({key: body}).store.files(), whole_bytes=1000, piece_bytes=1000
    )
    assert row_multiset(reader.records()) == row_multiset(
        build_expected_records(key, body)
    )


def test_null_tokens_match_pandas(tmp_path):
    path = tmp_path / "tokens.csv"
    path.write_text(
        "a,b\n" + "".join(f"{token},x\n" for token in [*NULL_TOKENS, "none", "Null"])
    )
    assert pd.read_csv(path, dtype=str).a.dropna().tolist() == ["none", "Null"]


def test_parsing_needs_no_python_worker(new_lake):
    records_df = BronzeCsv(
        new_lake({"data/2025/03/01/f/data.csv": make_csv("1")}).store.files()
    ).records()
    assert "Python" not in get_executed_plan(
        records_df
    ) and "Arrow" not in get_executed_plan(records_df)


def test_writes_one_ordered_file_per_day_with_fixed_name(new_lake):
    lake = new_lake(
        {
            "data/2025/03/01/b/data.csv": 'results,record_id\n" a,""b"" ",007\n,\n',
            "data/2025/03/01/a/data.csv": make_csv("2", "1"),
            "data/2025/03/02/a/data.csv": HEADER,
        }
    )
    load = BronzeLoad(lake, lake.bronze_files())
    load.write_csv(load.days)
    load.write_csv(load.days)
    root = Path(lake.store.root.uri)
    assert {
        str(path.relative_to(root)): path.read_text() for path in root.rglob("*.csv")
    } == {
        "data/2025/03/01/_consolidated/data_consolidated.csv": make_csv("2", "1")
        + '007,,," a,""b"" "\n,,,\n',
        "data/2025/03/02/_consolidated/data_consolidated.csv": HEADER,
    }


@pytest.mark.parametrize(
    ("part_bytes", "on_disk"), [(1 << 20, False), (4000, False), (4000, True)]
)
def test_daily_csv_round_trip_preserves_values_and_order(new_lake, part_bytes, on_disk):
    files = generate_fuzzed_files(600)
    lake = new_lake(files | {"data/2025/03/02/a/data.csv": make_csv("small")}, on_disk)
    load = BronzeLoad(lake, lake.bronze_files())
    daily_csv = DailyCsv(lake.store, "data/", part_bytes)
    daily_csv.write(
        load.records(load.days),
        load.days,
        sum(day_stats.text_bytes for day_stats in load.days.values()),
    )

    ordered_rows = [
        row[3:]
        for key in sorted(files)
        for row in build_expected_records(key, files[key])
    ]
    expected = [(march(1), n, *row) for n, row in enumerate(ordered_rows, 1)] + [
        (march(2), 1, "small", "t", "i", "r")
    ]
    assert row_multiset(daily_csv.read(load.days)) == row_multiset(expected)


@pytest.mark.parametrize("on_disk", [False, True])
def test_chunked_daily_csv_read_preserves_values_and_row_numbers(
    spark, new_lake, monkeypatch, on_disk
):
    values = [
        None,
        "NA",
        " a ",
        '"',
        'a,"b"',
        "\\",
        "é\r\nz",
        "z\r",
        "\n\n",
        '",\n' * 300,
    ]
    rows = [
        (march(1), n + 1, *(values[n // 3**col_index % 10] for col_index in range(4)))
        for n in range(200)
    ]
    rows.append((march(2), 1, "small", "t", "i", "r"))
    schema = "bronze_day date, row_no long, record_id string, timestamp string, intrinsics string, results string"
    store = new_lake({}, on_disk).store
    chunk_sizes = []
    daily_csv = DailyCsv(store, "data/")
    daily_csv.write(
        spark.createDataFrame(rows, schema), [march(1), march(2)], 1, ["row_no"]
    )

    def spy_on_chunk_sizes(pieces, decode):
        chunk_sizes.extend(len(chunk.body) for chunk in pieces.collect())
        return csv_blocks.blocks_of_pieces(pieces, decode)

    monkeypatch.setattr(
        "lakeward.sources.daily_csv.blocks_of_pieces", spy_on_chunk_sizes
    )
    assert row_multiset(
        daily_csv.read([march(1), march(2)], whole_bytes=5000, piece_bytes=5000)
    ) == row_multiset(rows)
    assert len(chunk_sizes) > 10 and max(chunk_sizes) < 5100

    # Simulate corruption by ending the file with an unterminated quote.
    file = Path(store.root.uri, daily_csv.key(march(1)))
    file.write_bytes(file.read_bytes() + b'"')
    with pytest.raises(SparkRuntimeException, match="open_quote"):
        daily_csv.read([march(1)], whole_bytes=5000).count()


@pytest.mark.parametrize(
    ("on_disk", "buckets"), [(False, ()), (True, ()), (True, ("local",))]
)
def test_multipart_write_overwrites_stale_daily_csv(
    new_lake, monkeypatch, on_disk, buckets
):
    monkeypatch.setattr("lakeward.sources.file_tasks._BUCKETS", buckets)
    content = make_csv(*map(str, range(100)))
    key = "data/2025/03/01/_consolidated/data_consolidated.csv"
    lake = new_lake(
        {"data/2025/03/01/a/data.csv": content, key: make_csv("stale")}, on_disk
    )
    load = BronzeLoad(lake, lake.bronze_files())
    DailyCsv(lake.store, "data/", part_bytes=100).write(
        load.records(load.days), load.days, 900
    )
    assert row_multiset(
        lake.store.files("data/2025/03/01/_consolidated/").contents()
    ) == row_multiset([(key, content.encode())])


def test_block_size_stays_bounded_for_large_file_with_unterminated_quote(
    new_lake, monkeypatch
):
    original_align = csv_blocks._align_to_rows
    max_block_lengths = []

    def spy_on_block_lengths(pieces):
        max_block_lengths.append(
            original_align(pieces).selectExpr("max(length(text))").first()[0]
        )
        return original_align(pieces)

    monkeypatch.setattr(csv_blocks, "_align_to_rows", spy_on_block_lengths)
    content = make_csv(*map(str, range(2000)))
    lake = new_lake(
        {
            "data/2025/03/01/a/data.csv": f'"{content}',
            "data/2025/03/01/b/data.csv": content,
        }
    )
    parsed_df = BronzeCsv(
        lake.bronze_files(), whole_bytes=1000, piece_bytes=1000
    ).rows()
    assert dict(parsed_df.groupBy("status").count().collect()) == {
        "open_quote": 1,
        "ok": 2000,
    }
    assert max_block_lengths[0] < 1100
