"""End-to-end CLI tests covering the data lake lifecycle on real files."""

import uuid

import pyarrow.parquet as pq
import pytest

from lakeward.cli import main
from lakeward.cli.reports import REPORTS, ReportInputs
from tests.builders import HEADER, NOON, arrow_table, write_files

CSV_ROW = '1,1741600000,"{""device"":""cam-1""}","{""value"":2.5}"\n'


@pytest.fixture
def run(spark, tmp_path, capsys):
    write_files(
        tmp_path / "store",
        {"uploads/a/intrinsics.json": "{}", "uploads/a/data.csv": HEADER + CSV_ROW},
    )
    common_args = ["--root", f"{tmp_path}/store", "--database", f"d{uuid.uuid4().hex}"]

    def run_command(*args: str, exit_code: int = 0) -> str:
        assert main([*common_args, *args]) == exit_code
        return capsys.readouterr().out

    return run_command


def test_lifecycle_from_upload_to_purge_list(run, tmp_path):
    def query_row_count() -> str:
        return run(
            "sql", "SELECT 'rows=' || count(value) FROM {{ ref('typed_records') }}"
        )

    assert "data/2025/03/10/" in run("ingest", "--dry-run")
    assert "data/2025/03/10/a_" in run("ingest")
    run("consolidate", "--run-time", "2025-03-11T01:00+01:00", "--day-offset", "-1")
    run("load-silver", "append")
    assert "rows=2" in query_row_count()
    assert "test day_is_not_doubled failed 1" in run("models", exit_code=1)

    run("dedupe")
    run("compact")
    run("models")
    assert "|expire" in run("expire-bronze", "--today", "2025-04-01")
    run("withdraw", "cam-1")
    assert "rows=0" in query_row_count()

    run("purge-list", f"{tmp_path}/purge")
    assert "uploads/a/data.csv" in "".join(
        file.read_text() for file in (tmp_path / "purge").glob("*.csv")
    )


def test_alternative_load_commands(run):
    run("watch", "--drain")
    run("run")
    assert "first_load" in run("catch-up")
    assert "no_files" in run(
        "backfill", "--strict", "--first", "2025-03-09", "--last", "2025-03-10"
    )
    assert "accepted" in run("load-valid", "--day", "2025-03-10")
    assert "bigint" in run("--table", "typed", "load-typed")
    run("register-silver", "silver")
    assert "data.csv" not in run("bad-files")


def test_run_loads_remaining_folders_and_exits_nonzero_when_a_copy_fails(run, tmp_path):
    write_files(tmp_path / "store", {f"uploads/{'n' * 252}/intrinsics.json": "{}"})
    run("run", exit_code=1)
    assert "too long" in run("failed-folders")
    assert "|2025-03-10|1|1|1|1|1|" in run("holdings").replace(" ", "")


def test_retry_report_and_test_commands_use_run_history(run, tmp_path):
    failed_ingest_run = (
        7,
        None,
        "uploads/a/",
        NOON.isoformat(),
        "FAILURE",
        NOON,
        NOON,
        NOON,
    )
    pq.write_table(
        arrow_table("ingest_runs", [failed_ingest_run]),
        ingest_runs_path := f"{tmp_path}/moves.parquet",
    )
    consolidation_run = (1, "manual", 0, "SUCCESS", NOON, NOON, NOON)
    pq.write_table(
        arrow_table("consolidation_runs", [consolidation_run]),
        consolidation_runs_path := f"{tmp_path}/loads.parquet",
    )

    assert "|moved" in run("retry", ingest_runs_path)
    run("add-column", "operator")
    assert "day_has_run ok 0" in run("test", consolidation_runs_path)
    run(
        "--save",
        f"{tmp_path}/report",
        "report",
        "double-loads",
        "--runs",
        consolidation_runs_path,
    )
    (report_row,) = pq.read_table(tmp_path / "report").to_pylist()
    assert (
        report_row["lake_day"],
        report_row["row_count"],
        report_row["successful_runs"],
    ) == (NOON.date(), 1, 1)
    assert list((tmp_path / "store/warehouse").rglob("day=10/*.parquet"))


def test_upload_event_stream_resumes_from_checkpoint(run, tmp_path):
    (events_dir := tmp_path / "notices").mkdir()
    for event_id, event_type in enumerate(["created", "removed"]):
        event = (event_id, event_type, "uploads/b/data.csv", 5, NOON, NOON)
        pq.write_table(
            arrow_table("upload_events", [event]), events_dir / f"{event_id}.parquet"
        )
        assert (
            "uploads/b/data.csv"
            in run("follow", "inventory", str(events_dir), "--drain")
        ) == (event_type == "created")


def test_ingested_files_stream_through_table_into_camera_status(run, tmp_path):
    assert "cam-1" not in run("follow-cameras", "--drain")
    run("ingest")
    run("--save", f"{tmp_path}/landed", "report", "files")
    for _ in range(2):
        run("follow-bronze", f"{tmp_path}/landed", "--drain")
        assert "|cam-1|1|0|2025-03-10|" in run("follow-cameras", "--drain").replace(
            " ", ""
        )


def test_reads_settings_from_environment_variables(run, monkeypatch):
    monkeypatch.setenv("LAKEWARD_BRONZE_PREFIX", "raw")
    assert "raw/2025/03/10/" in run("ingest", "--dry-run")


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_handles_an_empty_lake(new_lake, name):
    assert REPORTS[name](ReportInputs(new_lake())).count() == (
        28 if name == "forecast" else 0
    )


def test_expected_failures_return_nonzero_exit_code(run):
    run("consolidate", "--run-time", "2025-01-01T12:00Z", exit_code=1)
    run("--landing-prefix", "", "ingest", exit_code=1)
