"""An object store backed by a filesystem: a bucket, an HDFS folder or a shared disk."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, posexplode, sequence
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from lakeward.filesystem import Location, ManagedFolder
from lakeward.functions.keys import is_file
from lakeward.scratch import materialize
from lakeward.settings import ConfigurationError
from lakeward.sources import file_tasks
from lakeward.sources.commit_log import CommitLog
from lakeward.sources.object_store import (
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    STATE_FOLDER,
    FileSet,
    ObjectStore,
    is_under_any_prefix,
)

log = logging.getLogger(__name__)

# Compact periodically: every delete writes tombstones that all later listings would have to read.
DELETES_BETWEEN_TIDYING = 100

# Target bytes to read or copy per task, and the estimated cost in bytes of opening a file.
TASK_BYTES = 128 << 20
OPEN_COST_BYTES = 64 << 10


@dataclass(frozen=True)
class StoredFiles(FileSet):
    """A file listing whose contents are read from ``system`` on the executors."""

    system: fs.FileSystem

    def checksums(self) -> DataFrame:
        return _map_files(
            self.system,
            self.listing(),
            file_tasks.checksum,
            pa.field("sha256", pa.string()),
        )

    def contents(self) -> DataFrame:
        files = self.rows.select("object_key", "size")
        return _map_files(
            self.system, files, file_tasks.read, pa.field("body", pa.binary())
        ).drop("size")

    def pieces(self, split_bytes: int) -> DataFrame:
        offsets = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(split_bytes))
        ranges = self.rows.select(
            "object_key",
            posexplode(offsets).alias("piece", "start"),
            lit(split_bytes).alias("size"),
        )
        splits = _map_files(
            self.system, ranges, file_tasks.read_lines, pa.field("body", pa.binary())
        )
        return splits.drop("start", "size")


class FileStore(ObjectStore):
    """A store of the files under ``root``. Unlike Spark's file sources, it includes empty and hidden files.

    Other programs wrote these files, so the library only soft-deletes them. A delete writes a tombstone
    for one version of a key, which excludes that version from later listings; a new upload to the key
    is visible again. The data remains until the store's owner removes the files listed by :meth:`purgeable`.
    """

    erases = False

    def __init__(
        self, spark: SparkSession, root: str, options: Mapping[str, str] | None = None
    ):
        if not root:
            raise ConfigurationError("the store's root is not set")
        super().__init__(Location(spark, root), options)
        self._deletes = CommitLog(self.state / "deleted" / "log")

    def announced(self, arrivals: DataFrame) -> FileSet:
        return StoredFiles(arrivals.where(is_file()), self._system)

    def taken(self, folders: DataFrame, prefixes: Sequence[str]) -> DataFrame:
        candidates = folders.withColumn("size", lit(0))
        exists_field = pa.field("taken", pa.bool_())
        return (
            _map_files(self._system, candidates, file_tasks.exists, exists_field)
            .where("taken")
            .select("folder")
        )

    def copy(self, moves: DataFrame, prefix: str = "") -> DataFrame:
        key_pairs = moves.select("old_key", "new_key", "size")
        staging_folder = ManagedFolder(self.state, "copies")
        copy_file = partial(
            file_tasks.copy, drafts=f"{STATE_FOLDER}/{staging_folder.name}"
        )
        results = materialize(
            _map_files(
                self._system, key_pairs, copy_file, pa.field("error", pa.string())
            )
        )
        staging_folder.remove()
        return results.select("old_key", "error")

    def delete(self, files: DataFrame, prefix: str = "") -> None:
        self._marker_folder().append_rows(files.select(*LISTING_COLUMNS))
        log.warning(
            "files below %s are hidden, not removed; they take up space until purged",
            self.root / prefix,
        )
        latest = self._deletes.latest()
        if (
            self._deletes.append(latest, untidied=latest.get("untidied", 0) + 1)[
                "untidied"
            ]
            >= DELETES_BETWEEN_TIDYING
        ):
            self._forget_purged(prefix)

    def purgeable(self) -> DataFrame:
        """List soft-deleted files that are still in storage. Newer uploads to the same key are never included."""
        return self._walk([""]).join(
            self._markers(), list(LISTING_COLUMNS), "left_semi"
        )

    def _forget_purged(self, prefix: str) -> None:
        """Drop the tombstones of purged files under ``prefix`` and compact the remaining tombstones."""
        tombstones = self._markers()
        has_prefix = col("object_key").startswith(prefix)
        unpurged = tombstones.where(has_prefix).join(
            self._walk([prefix]), list(LISTING_COLUMNS), "left_semi"
        )
        folder = ManagedFolder(self.state / "deleted", "markers")
        folder.append_rows(
            unpurged.unionByName(tombstones.where(~has_prefix)).hint("rebalance")
        )
        self._deletes.append(self._deletes.latest(), folder=folder.name, untidied=0)

    def _markers(self) -> DataFrame:
        return self._marker_folder().read_rows(LISTING_SCHEMA)

    def _marker_folder(self) -> Location:
        return self.state / "deleted" / self._deletes.latest().get("folder", "markers")

    def _list(self, prefixes: Sequence[str]) -> FileSet:
        tombstones = self._markers().where(is_under_any_prefix(prefixes))
        return StoredFiles(
            self._walk(prefixes).join(tombstones, list(LISTING_COLUMNS), "left_anti"),
            self._system,
        )

    def _walk(self, prefixes: Sequence[str]) -> DataFrame:
        """List files recursively in multiple passes. Unlisted folders are repartitioned after each
        pass, so that a skewed subtree is distributed across all tasks."""
        parallelism = self.spark.sparkContext.defaultParallelism
        folders = self.spark.range(1).select(
            explode(lit(list(prefixes))).alias("object_key")
        )
        pending_count = len(prefixes)
        budget = 64
        entries = None
        while pending_count:
            walk = partial(
                file_tasks.walk, self._system, budget=budget, skipped=STATE_FOLDER
            )
            new_entries = materialize(
                folders.repartition(min(pending_count, parallelism)).mapInArrow(
                    walk, LISTING_SCHEMA
                )
            )
            entries = (
                new_entries if entries is None else entries.unionByName(new_entries)
            )
            folders = new_entries.where(~is_file()).select("object_key")
            pending_count = folders.count()
            budget = min(budget * 16, 4096)
        return entries.where(is_file())


def _map_files(
    system: fs.FileSystem, files: DataFrame, action: Callable, result: pa.Field
) -> DataFrame:
    """Repartition ``files`` evenly, scaling the task count to their total ``size``, and apply ``action`` to each."""
    cost_bytes = files.agg(F.sum(col("size") + OPEN_COST_BYTES)).first()[0] or 0
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism, cost_bytes // TASK_BYTES
    )
    schema = StructType(
        [*files.schema, StructField(result.name, from_arrow_type(result.type))]
    )
    process_partition = partial(
        file_tasks.for_each_file, system, action=action, result=result
    )
    return files.repartition(num_partitions).mapInArrow(process_partition, schema)
