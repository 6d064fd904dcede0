from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakeward import Lakehouse, Settings, start_session
from lakeward.filesystem import Location, ManagedFolder
from lakeward.scratch import local_table
from lakeward.sources.object_store import OBJECT_SCHEMA, TableStore
from tests.awkward import generate_edge_case_tables
from tests.builders import Files, object_rows, write_files, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = start_session(
        overrides={
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a snapshot with realistic volume and data quality issues."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the snapshot sf0.01",
            pytrace=False,
        )
    return str(Path(data_dir, "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small snapshot that consists mostly of edge cases."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def new_lake(spark: SparkSession, tmp_path: Path) -> Callable[..., Lakehouse]:
    """Return a factory that builds a lake from ``{key: body}``, backed by a table or, with ``on_disk``, by files."""

    def build_lake(
        files: Files | None = None, on_disk: bool = False, **overrides: object
    ) -> Lakehouse:
        settings = Settings(
            database=f"test_{uuid.uuid4().hex}",
            warehouse=str(tmp_path / "warehouse"),
            **overrides,
        )
        root = tmp_path / "store"
        if on_disk:
            write_files(root, files or {})
            return Lakehouse.at(spark, str(root), settings)
        objects_df = local_table(spark, object_rows(files or {}), OBJECT_SCHEMA)
        return Lakehouse(
            TableStore(objects_df, ManagedFolder(Location(spark, str(root)), "copy")),
            settings,
        )

    return build_lake


@pytest.fixture
def spark_options(spark: SparkSession):
    """Override Spark session config for the duration of one test."""
    original_values = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_values.items():
        spark.conf.set(name, value)
