"""Reader for lake snapshots, exported as one Parquet table per zone, event feed and run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeward.filesystem import Location
from lakeward.functions.keys import is_file
from lakeward.functions.records import LAKE_SCHEMA
from lakeward.session import configure
from lakeward.sources.notices import NOTICE_SCHEMA
from lakeward.sources.object_store import OBJECT_SCHEMA, FileSet, TableFiles
from lakeward.sources.run_history import CONSOLIDATION_RUN_SCHEMA, INGEST_RUN_SCHEMA

SCHEMAS = {
    "upload_objects": OBJECT_SCHEMA,
    "bronze_objects": OBJECT_SCHEMA,
    "lake_records": LAKE_SCHEMA,
    "silver_records": LAKE_SCHEMA,
    "upload_events": NOTICE_SCHEMA,
    "ingest_runs": INGEST_RUN_SCHEMA,
    "consolidation_runs": CONSOLIDATION_RUN_SCHEMA,
}


class Snapshot:
    """Read-only access to ``<folder>/<table>.parquet``, where each table is a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self._folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """Read a table using its declared schema from ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def files(self, table: str, prefix: str = "") -> FileSet:
        """Return the files in an object table, optionally filtered by key ``prefix``."""
        return TableFiles(
            self.table(table).where(is_file() & col("object_key").startswith(prefix))
        )

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream. If it is a folder, files added later arrive as new micro-batches."""
        # Spark can only stream a single file if its path is a glob pattern.
        return Location(self.spark, self.path(f"{{{table}}}")).stream_rows(
            SCHEMAS[table]
        )
