"""Isolated, writable lakehouses initialised from a snapshot."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from lakeward.functions.records import LAKE_SCHEMA
from lakeward.functions.sql_text import sql_literal
from lakeward.lakehouse import Lakehouse
from lakeward.scratch import new_folder
from lakeward.session import run_concurrently
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.day_store import cluster_by_day
from lakeward.sources.object_store import TableStore
from lakeward.sources.snapshot import Snapshot

# The default value of "now" for queries.
SNAPSHOT_TIME = datetime(2025, 4, 7, tzinfo=UTC)


def create_working_copy(
    snapshot: Snapshot,
    objects: DataFrame | str = "bronze_objects",
    table: bool = False,
    silver: bool = False,
) -> Lakehouse:
    """Create a lakehouse whose object store contains ``objects``, optionally populating its table and silver zone."""
    root = new_folder(snapshot.spark, "copy")
    settings = Settings(
        database=root.name.replace("-", "_"), warehouse=(root / "warehouse").uri
    )
    lake = Lakehouse(
        TableStore(
            snapshot.table(objects) if isinstance(objects, str) else objects, root
        ),
        settings,
    )

    def load_table() -> None:
        lake.table.create()
        lake.table.append(cluster_by_day(snapshot.table("lake_records")))

    def load_silver() -> None:
        lake.silver.replace_days(cluster_by_day(snapshot.table("silver_records")))

    run_concurrently(
        snapshot.spark,
        *[
            loader
            for loader, enabled in ((load_table, table), (load_silver, silver))
            if enabled
        ],
    )
    return lake


def create_copy_with_both_zones(snapshot: Snapshot) -> Lakehouse:
    """Create a working copy whose object store contains both the landing and bronze zones."""
    landing_df = snapshot.files("upload_objects", DEFAULTS.landing_prefix).rows
    return create_working_copy(
        snapshot,
        landing_df.unionByName(
            snapshot.files("bronze_objects", DEFAULTS.bronze_prefix).rows
        ),
    )


def create_read_only_copy(snapshot: Snapshot) -> Lakehouse:
    """Create a working copy with an external table over the snapshot's files, for jobs that only read the table."""
    lake = create_working_copy(snapshot)
    lake.table.create_database()
    location = sql_literal(snapshot.path("lake_records"))
    snapshot.spark.sql(
        f"CREATE TABLE {lake.table.name} ({LAKE_SCHEMA}) USING parquet LOCATION {location}"
    )
    return lake
