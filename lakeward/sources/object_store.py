"""The object store for the landing and bronze zones, and its table-backed implementation."""

from __future__ import annotations

import operator
import os
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import ClassVar, Self

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    greatest,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    substr,
    substring_index,
    when,
)

from lakeward.filesystem import Location, ManagedFolder, read_parquet
from lakeward.functions.keys import ancestor_folders, is_file
from lakeward.functions.sql_text import in_values
from lakeward.scratch import local_table
from lakeward.session import run_concurrently
from lakeward.sources import file_tasks
from lakeward.sources.store_access import open_task_filesystem

cloudpickle.register_pickle_by_value(file_tasks)

STATE_FOLDER = "_lakeward"
LISTING_COLUMNS = ("object_key", "size", "last_modified")
LISTING_SCHEMA = "object_key string, size bigint, last_modified timestamp_ltz"
OBJECT_SCHEMA = f"{LISTING_SCHEMA}, body binary"
# Sentinel step for rows that are not removed by any move.
_NEVER = -1


@dataclass(frozen=True)
class FileSet(ABC):
    """A point-in-time file listing. File contents are read lazily."""

    rows: DataFrame

    def where(self, condition: Column) -> Self:
        """Return the files whose listing row matches ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def listing(self) -> DataFrame:
        """Return ``(object_key, size, last_modified)``, including empty and hidden files."""
        return self.rows.select(*LISTING_COLUMNS)

    @abstractmethod
    def checksums(self) -> DataFrame:
        """Return the listing with a ``sha256`` column holding the hex digest of each file's contents."""

    @abstractmethod
    def contents(self) -> DataFrame:
        """Return ``(object_key, body)`` with one row per file."""

    @abstractmethod
    def pieces(self, chunk_bytes: int) -> DataFrame:
        """Split each file into line-aligned chunks, returned as ``(object_key, piece, body)`` and indexed from 0."""


class ObjectStore(ABC):
    """A store of files addressed by key. Listing, copying and writing run on the executors."""

    # True if deletes physically remove files, False if they only hide them from jobs (soft delete).
    erases: ClassVar[bool]

    def __init__(self, root: Location, options: Mapping[str, str] | None = None):
        self.spark = root.spark
        self.root = root
        self.state = root / STATE_FOLDER
        self._options = options

    def files(self, *prefixes: str) -> FileSet:
        """List the files under ``prefixes`` (each ending in a slash), or the whole store if none are given."""
        return self._list(prefixes or [""])

    def no_files(self) -> FileSet:
        """Return an empty file set, for jobs with no input."""
        return TableFiles(local_table(self.spark, [], OBJECT_SCHEMA))

    def publish(self, part_folders: Mapping[str, Location], header: bytes) -> None:
        """Write one file per key: ``header`` followed by the Spark part files in the key's folder, in order.

        A task streams the bytes to a staging file, so a partial write is never visible under the key.
        """
        folders = [
            (key, folder.uri.removeprefix(f"{self.root}/"))
            for key, folder in part_folders.items()
        ]
        tasks = local_table(self.spark, folders, "object_key string, parts string")
        merged = tasks.mapInArrow(
            partial(file_tasks.join_parts, self._system, header=header), tasks.schema
        )
        renames = [
            partial((self.root / staged).rename, self.root / key, True)
            for key, staged in merged.collect()
        ]
        run_concurrently(self.spark, *renames)

    def published_sizes(self, keys: Sequence[str]) -> dict[str, int]:
        """Return the size in bytes of the file :meth:`publish` wrote for each key, or 0 if it is missing."""
        return {
            key: file.size or 0
            for key, file in zip(keys, self._system.get_file_info(keys), strict=True)
        }

    def published_pieces(self, sizes: Mapping[str, int], chunk_bytes: int) -> DataFrame:
        """Chunk the published files in ``sizes`` like :meth:`FileSet.pieces`. Each task reads only its byte ranges."""
        ranges = [
            (key, chunk_index, start, chunk_bytes)
            for key, size in sizes.items()
            for chunk_index, start in enumerate(range(0, size, chunk_bytes))
        ]
        schema = "object_key string, piece int, start bigint, size bigint"
        body_field = pa.field("body", pa.binary())
        read_chunks = partial(
            file_tasks.for_each_file,
            self._system,
            action=file_tasks.read_lines,
            result=body_field,
        )
        tasks = local_table(self.spark, ranges, schema).repartitionByRange(
            len(ranges), "object_key", "piece"
        )
        return tasks.mapInArrow(read_chunks, f"{schema}, body binary").drop(
            "start", "size"
        )

    def arrange(self, moves: DataFrame, prefix: str = "") -> None:
        """Prepare for many small moves without changing the file listing.

        ``moves`` has the columns :meth:`copy` expects, plus each file's ``size`` and ``last_modified`` and
        its zero-based move ``group``. This is a no-op for stores that access files directly by key.
        """

    def confined_to(self, group: int | None) -> AbstractContextManager[None]:
        """Scope a block to copy, then delete, exactly the files of ``group`` in the last :meth:`arrange`, if given."""
        return nullcontext()

    @abstractmethod
    def announced(self, new_objects: DataFrame) -> FileSet:
        """Return the files referenced by one micro-batch of this store's new-object stream."""

    @abstractmethod
    def taken(self, folders: DataFrame, prefixes: Sequence[str]) -> DataFrame:
        """Filter ``folders`` (a single ``folder`` column) to those that exist. All must be under ``prefixes``."""

    @abstractmethod
    def copy(self, moves: DataFrame, prefix: str = "") -> DataFrame | None:
        """Copy each ``old_key`` to its ``new_key``. Every ``old_key`` must be under ``prefix``.

        Returns ``(old_key, error)``, where the error is null if the copy succeeded or the source no longer exists.
        Returns ``None`` for a staged group that is committed atomically, as it has no per-file results.
        """

    @abstractmethod
    def delete(self, files: DataFrame, prefix: str = "") -> None:
        """Delete the listed files under ``prefix``, skipping any modified since the listing. Idempotent."""

    @abstractmethod
    def _list(self, prefixes: Sequence[str]) -> FileSet:
        """List the files under ``prefixes``."""

    @cached_property
    def _system(self) -> fs.SubTreeFileSystem:
        return open_task_filesystem(self.root, self._options)


class TableFiles(FileSet):
    """A file set backed by ``OBJECT_SCHEMA`` rows."""

    def checksums(self) -> DataFrame:
        return self.rows.select(*LISTING_COLUMNS, sha2("body", 256).alias("sha256"))

    def contents(self) -> DataFrame:
        return self.rows.select("object_key", "body")

    def pieces(self, chunk_bytes: int) -> DataFrame:
        offsets = sequence(
            lit(0), greatest(col("size").cast("int") - 1, lit(0)), lit(chunk_bytes)
        )
        ranges = self.rows.select(
            "object_key", "body", posexplode(offsets).alias("piece", "start")
        )
        chunk_start = when(col("piece") > 0, _next_line_start(col("start"))).otherwise(
            0
        )
        lines = substr(
            "body",
            chunk_start + 1,
            _next_line_start(col("start") + chunk_bytes) - chunk_start,
        )
        return ranges.select("object_key", "piece", lines.alias("body")).hint(
            "rebalance"
        )


def _next_line_start(offset: Column) -> Column:
    """Return the first zero-based position in ``body``, at or after ``offset``, that follows a newline."""
    lookahead = substr("body", offset, lit(1 << 16)).cast("string")
    search_text = when(lookahead.contains("\n"), lookahead).otherwise(
        substr("body", offset).cast("string")
    )
    return offset + octet_length(substring_index(search_text, "\n", 1))


class TableStore(ObjectStore):
    """A private copy-on-write view of an object table. Supports keys that are not valid file system paths.

    The source table is never modified. It is read in place until the first delete, which writes the
    remaining rows as Parquet under ``root``. Later deletes rewrite only the affected Parquet files, but
    finding them requires a full key scan. Before many small moves, the rows and their staged copies are
    therefore written partitioned by move. Each move then commits its staged copies and drops its source rows.
    """

    erases = True

    def __init__(self, objects: DataFrame, root: ManagedFolder):
        super().__init__(root)
        self._given: DataFrame | None = objects
        self._stored = ManagedFolder(self.state, "objects")
        # Rows partitioned by the step that removes them: 2 * group is a move's copy, 2 * group + 1 its delete.
        self._steps: dict[int, ManagedFolder] = {}
        # Staged copies for each pending move group. Any change outside a group invalidates them.
        self._drafts: dict[int, ManagedFolder] = {}
        self._adopted: list[ManagedFolder] = []
        self._group: int | None = None
        # Published files may not fit in a row, so they are stored as files under their keys. False means deleted.
        self._published: dict[str, bool] = {}

    def put(self, objects: DataFrame) -> None:
        """Upsert ``OBJECT_SCHEMA`` rows by key. The keys must not exist in the source table."""
        existing_parts = self._parts()
        self._stored.append_rows(objects)
        self._erase(existing_parts, objects.select("object_key"))

    def arrange(self, moves: DataFrame, prefix: str = "") -> None:
        self._discard_drafts()
        objects = self._rows()
        join_keys = list(LISTING_COLUMNS)
        copies = _copied_objects(self._files(objects, [prefix]), moves, "group")
        replace_steps = copies.groupBy("object_key").agg(
            (2 * F.min("group")).alias("replaced")
        )
        sources = moves.withColumnRenamed("old_key", "object_key")
        delete_steps = sources.groupBy(join_keys).agg(
            (2 * F.min("group") + 1).alias("deleted")
        )
        with_steps = objects.join(replace_steps, "object_key", "left").join(
            delete_steps, join_keys, "left"
        )
        step = coalesce("replaced", "deleted", lit(_NEVER)).alias("group")
        staged = self._write_groups(copies)
        steps = self._write_groups(with_steps.select(*objects.columns, step))
        superseded = self._folders()
        self._given, self._stored = None, ManagedFolder(self.state, "objects")
        self._drafts, self._steps, self._adopted = staged, steps, []
        for folder in superseded:
            folder.remove()

    @contextmanager
    def confined_to(self, group: int | None) -> Iterator[None]:
        self._group = group if group in self._drafts else None
        try:
            yield
        finally:
            self._group = None

    def publish(self, part_folders: Mapping[str, Location], header: bytes) -> None:
        super().publish(part_folders, header)
        self._discard_drafts()
        self._published = self._published | dict.fromkeys(part_folders, True)

    def announced(self, new_objects: DataFrame) -> FileSet:
        return TableFiles(new_objects.where(is_file()))

    def taken(self, folders: DataFrame, prefixes: Sequence[str]) -> DataFrame:
        existing = self._list(prefixes).rows.select(
            explode(ancestor_folders("object_key")).alias("folder")
        )
        return folders.join(existing.distinct(), "folder", "left_semi")

    def copy(self, moves: DataFrame, prefix: str = "") -> DataFrame | None:
        if self._group is not None:
            self._adopted.append(self._drafts.pop(self._group))
            self._drop_step(2 * self._group)
            return None
        self.put(_copied_objects(self.files(prefix), moves))
        return moves.select("old_key", lit(None).cast("string").alias("error"))

    def delete(self, files: DataFrame, prefix: str = "") -> None:
        to_delete = files.select(*LISTING_COLUMNS)
        published_keys = []
        if self._published:
            published = self._published_files([prefix]).join(
                to_delete, to_delete.columns, "left_semi"
            )
            published_keys = [
                row.object_key for row in published.select("object_key").collect()
            ]
        if self._group is None:
            existing_parts = self._parts()
            if self._given is not None:
                self._store_without(self._given, to_delete)
                self._given = None
            self._erase(existing_parts, to_delete)
        else:
            self._drop_step(2 * self._group + 1)
        for key in published_keys:
            self.root.remove_file(key)
        self._published = self._published | dict.fromkeys(published_keys, False)

    def _list(self, prefixes: Sequence[str]) -> FileSet:
        return self._files(self._rows(), prefixes)

    def _files(self, df: DataFrame, prefixes: Sequence[str]) -> FileSet:
        current = df.where(
            is_file()
            & is_under_any_prefix(prefixes)
            & ~in_values("object_key", self._published)
        )
        return TableFiles(
            current.union(self._published_files(prefixes))
            if self._published
            else current
        )

    def _folders(self) -> list[ManagedFolder]:
        return [
            folder
            for folder in (self._stored, *self._steps.values(), *self._adopted)
            if folder.exists()
        ]

    def _parts(self) -> dict[Location, ManagedFolder]:
        """Map each Parquet file in the working copy to its parent folder."""
        return {
            part: folder for folder in self._folders() for part in folder.children()
        }

    def _rows(self) -> DataFrame:
        df = read_parquet(self.spark, OBJECT_SCHEMA, self._folders())
        return df if self._given is None else df.unionByName(self._given)

    def _write_groups(self, df: DataFrame) -> dict[int, ManagedFolder]:
        """Write each ``group`` in ``df`` to its own folder so it can be removed independently."""
        staging_folder = ManagedFolder(self.state, "groups")
        group_folders = {}
        for group, folder in staging_folder.write_groups(df).items():
            group_folders[group] = ManagedFolder(self.state, "objects")
            folder.rename(group_folders[group])
        staging_folder.remove()
        return group_folders

    def _drop_step(self, step: int) -> None:
        if step in self._steps:
            self._steps.pop(step).remove()

    def _discard_drafts(self) -> None:
        while self._drafts:
            self._drafts.popitem()[1].remove()

    def _published_files(self, prefixes: Sequence[str]) -> DataFrame:
        keys = [
            key
            for key, exists in self._published.items()
            if exists and key.startswith(tuple(prefixes))
        ]
        if not keys:
            return read_parquet(self.spark, OBJECT_SCHEMA, [])
        files = self.spark.read.load(
            [(self.root / key).uri for key in keys], "binaryFile"
        )
        key = substring_index("path", f"/{self.root.name}/", -1)
        return files.select(key, "length", "modificationTime", "content").toDF(
            *LISTING_COLUMNS, "body"
        )

    def _erase(
        self, parts: Mapping[Location, ManagedFolder], to_delete: DataFrame
    ) -> None:
        """Remove the rows matching ``to_delete`` by rewriting the working copy's affected Parquet ``parts``."""
        self._discard_drafts()
        if not parts:
            return
        part_path = substring_index("_metadata.file_path", "/", -2).alias("part")
        index = read_parquet(self.spark, OBJECT_SCHEMA, list(parts)).select(
            *to_delete.columns, part_path
        )
        matched_paths = {
            row[0]
            for row in index.join(to_delete, to_delete.columns)
            .select("part")
            .distinct()
            .collect()
        }
        if affected_parts := [
            part
            for part, folder in parts.items()
            if f"{folder.name}/{part.name}" in matched_paths
        ]:
            self._store_without(
                read_parquet(self.spark, OBJECT_SCHEMA, affected_parts), to_delete
            )
        for part in affected_parts:
            parts[part].remove_file(part.name)

    def _store_without(self, df: DataFrame, to_delete: DataFrame) -> None:
        current = df.where(~in_values("object_key", self._published))
        self._stored.append_rows(
            current.join(to_delete, to_delete.columns, "left_anti")
        )


def _copied_objects(files: FileSet, moves: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the copies of ``files`` that ``moves`` would create, including ``extra_columns`` from ``moves``."""
    key_mapping = moves.select(
        col("old_key").alias("object_key"), "new_key", *extra_columns
    )
    key = col("new_key").alias("object_key")
    now = current_timestamp().alias("last_modified")
    return files.rows.join(key_mapping, "object_key").select(
        key, "size", now, "body", *extra_columns
    )


def is_under_any_prefix(folders: Sequence[str]) -> Column:
    """Match keys under any of ``folders``: a common-prefix filter for Parquet pushdown, then a set lookup per depth."""
    common_prefix = os.path.commonprefix(list(folders))
    if common_prefix in folders:
        return col("object_key").startswith(common_prefix)
    depths = sorted({folder.count("/") for folder in folders})
    lookups = [
        in_values(
            f"left(object_key, length(substring_index(object_key, '/', {n})) + 1)",
            folders,
        )
        for n in depths
    ]
    return col("object_key").startswith(common_prefix) & reduce(operator.or_, lookups)
