"""Executor-side file operations, applied to each partition of a store's files.

This module is pickled by value for the executors, so it imports nothing from the rest of the library.
"""

from __future__ import annotations

import hashlib
import io
import os
import posixpath
import shutil
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs

Batches = Iterable[pa.RecordBatch]

# Object stores have high latency but handle concurrency well: each task keeps this many requests in flight.
_MAX_CONCURRENT_REQUESTS = 8
_BATCH_BYTES = 32 << 20
_BATCH_FILES = 1000
_BUCKETS = ("s3", "gcs")
_LISTING_SCHEMA = pa.schema(
    [
        ("object_key", pa.string()),
        ("size", pa.int64()),
        ("last_modified", pa.timestamp("us", "UTC")),
    ]
)


def walk(
    system: fs.SubTreeFileSystem, batches: Batches, budget: int, skipped: str
) -> Iterator[pa.RecordBatch]:
    """List the given folders and up to ``budget`` subfolders concurrently.

    Folders that were discovered but not listed are returned as keys with a trailing slash.
    """
    pending_folders = deque(
        folder for batch in batches for folder in batch["object_key"].to_pylist()
    )
    list_entries = partial(
        (
            _list_local_entries
            if system.base_fs.type_name == "local"
            else _list_remote_entries
        ),
        system,
    )
    entries = []
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        while pending_folders:
            folders = [
                pending_folders.popleft()
                for _ in range(min(len(pending_folders), _MAX_CONCURRENT_REQUESTS))
            ]
            for entry in chain.from_iterable(pool.map(list_entries, folders)):
                if (key := entry["object_key"]) == f"{skipped}/":
                    continue
                if key.endswith("/") and budget:
                    pending_folders.append(key)
                    budget -= 1
                else:
                    entries.append(entry)
                if len(entries) >= _BATCH_FILES:
                    yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)
                    entries = []
    yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _list_local_entries(system: fs.SubTreeFileSystem, folder: str) -> Iterator[dict]:
    """Yield a folder's entries lazily to bound memory use. Entries deleted during the listing are skipped."""
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
        system.base_path + folder
    ) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                if entry.is_dir():
                    yield {"object_key": f"{folder}{entry.name}/"}
                elif entry.is_file():
                    yield _file_entry(
                        folder + entry.name,
                        entry.stat().st_size,
                        entry.stat().st_mtime_ns,
                    )


def _list_remote_entries(system: fs.FileSystem, folder: str) -> list[dict]:
    return [
        (
            _file_entry(entry.path, entry.size, entry.mtime_ns)
            if entry.is_file
            else {"object_key": f"{entry.path}/"}
        )
        for entry in system.get_file_info(
            fs.FileSelector(folder.rstrip("/"), allow_not_found=True)
        )
    ]


def _file_entry(key: str, size: int, modified_ns: int) -> dict:
    return {"object_key": key, "size": size, "last_modified": modified_ns // 1000}


def for_each_file(
    system: fs.FileSystem,
    batches: Batches,
    action: Callable[[fs.FileSystem, dict], object],
    result: pa.Field,
) -> Iterator[pa.RecordBatch]:
    """Apply ``action`` to each row and append the ``result`` column, splitting batches to bound memory use."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        for batch in batches:
            for chunk in _split_batch(batch):
                values = list(
                    pool.map(lambda row: action(system, row), chunk.to_pylist())
                )
                yield chunk.append_column(result, pa.array(values, result.type))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = chunk_bytes = 0
    for end, size in enumerate(batch["size"].to_pylist(), 1):
        chunk_bytes += size
        if (
            chunk_bytes >= _BATCH_BYTES
            or end - start >= _BATCH_FILES
            or end == batch.num_rows
        ):
            yield batch.slice(start, end - start)
            start, chunk_bytes = end, 0


def read(system: fs.FileSystem, row: dict) -> bytes:
    """Read the entire file as bytes."""
    with system.open_input_file(row["object_key"]) as source:
        return source.read()


def read_lines(system: fs.FileSystem, row: dict) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, start + size)``."""
    with io.BufferedReader(
        system.open_input_file(row["object_key"]), 1 << 16
    ) as source:
        if row["start"]:
            source.seek(row["start"] - 1)
            source.readline()
        body = source.read(max(0, row["start"] + row["size"] - source.tell()))
        return body + source.readline() if body and not body.endswith(b"\n") else body


def checksum(system: fs.FileSystem, row: dict) -> str:
    """Compute the file's SHA-256 hex digest without loading the whole file into memory."""
    with system.open_input_file(row["object_key"]) as source:
        return hashlib.file_digest(source, "sha256").hexdigest()


def exists(system: fs.FileSystem, row: dict) -> bool:
    """Return whether ``folder`` exists. An invalid path counts as missing; copying to it will report the error."""
    with suppress(OSError, ValueError):
        return not _is_absent(system, row["folder"].rstrip("/"))
    return False


def copy(system: fs.SubTreeFileSystem, row: dict, drafts: str) -> str | None:
    """Copy ``old_key`` to ``new_key``, overwriting it, and return the error, if any. Buckets use a server-side copy.

    Other filesystems stage the copy in the ``drafts`` folder first, so that loads never see a partial file.
    """
    try:
        if system.base_fs.type_name in _BUCKETS:
            system.copy_file(row["old_key"], row["new_key"])
        else:
            system.create_dir(drafts)
            system.copy_file(
                row["old_key"], staging_key := f"{drafts}/{uuid.uuid4().hex}"
            )
            _rename(system, staging_key, row["new_key"])
    except (OSError, ValueError) as error:
        with suppress(OSError, ValueError):
            if _is_absent(system, row["old_key"]):
                return None
        return f"{type(error).__name__}: {error}"
    return None


def join_parts(
    system: fs.SubTreeFileSystem, batches: Batches, header: bytes
) -> Iterator[pa.RecordBatch]:
    """Concatenate ``header`` and the part files in the ``parts`` folder into a single file at ``object_key``.

    Arrow cannot rename bucket objects over 5 GB, so for buckets this yields each key with its staging key instead.
    """
    for batch in batches:
        for key, folder in zip(*batch.to_pydict().values(), strict=True):
            files = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
            # Spark pads task numbers to only five digits, so sort by length first to preserve numeric order.
            parts = sorted(
                (len(file.path), file.path)
                for file in files
                if file.base_name.startswith("part-")
            )
            staging_key = f"{folder}.{uuid.uuid4().hex}.draft"
            with system.open_output_stream(staging_key, compression=None) as target:
                target.write(header)
                for _, part in parts:
                    with system.open_input_file(part) as source:
                        shutil.copyfileobj(source, target, _BATCH_BYTES)
            if system.base_fs.type_name in _BUCKETS:
                yield pa.record_batch([[key], [staging_key]], batch.schema)
            else:
                _rename(system, staging_key, key)


def _is_absent(system: fs.FileSystem, key: str) -> bool:
    return system.get_file_info(key).type == fs.FileType.NotFound


def _rename(system: fs.FileSystem, staging_key: str, key: str) -> None:
    system.create_dir(posixpath.dirname(key))
    system.move(staging_key, key)
