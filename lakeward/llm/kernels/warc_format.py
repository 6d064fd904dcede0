"""Reads and writes WARC 1.1 records in the IIPC Zstandard layout.

Each file starts with a skippable frame containing the compression dictionary, and each record is a
separate frame, so a reader can seek to any record after reading only the start of the file.
"""

from __future__ import annotations

import base64
import io
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext

SUFFIX = ".warc.zst"
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_READ_BYTES = 32 << 10
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 10_000


def record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic id for a capture, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the page's payload, or a revisit record if the page has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % page["bytes"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(fields, http + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": record_id(
            original["page_id"], original["url"], page["digest"]
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(fields | revisit_fields, http)


def write_archive(
    batches: Iterable[pa.RecordBatch],
    system: fs.FileSystem,
    dictionary: bytes,
    level: int,
    date: str,
    index: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Write this partition's pages to one file and yield an index entry with each record's offset and length.

    The file is named after the partition and moved into place only when complete, so a retry overwrites it.
    """
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
    temp_name = f".{name}.{uuid.uuid4().hex}.draft"
    zdict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(level, zdict, write_checksum=True).compress
    with system.open_output_stream(
        temp_name, compression=None, buffer_size=1 << 20
    ) as archive:
        offset = (
            archive.write(
                DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(dictionary)) + dictionary
            )
            if zdict
            else 0
        )
        offset += archive.write(compress(_build_warcinfo_record(name, date)))
        for batch in chain([first_batch], batches):
            entries = batch.to_pylist()
            for page in entries:
                page.update(
                    file=name,
                    offset=offset,
                    length=archive.write(compress(build_page_record(page, date))),
                )
                offset += page["length"]
            yield pa.RecordBatch.from_pylist(entries, index)
    system.move(temp_name, name)


def read_archives(
    batches: Iterable[pa.RecordBatch], system: fs.FileSystem, out: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Stream response and revisit records from the archives named in the ``file`` column, using bounded memory."""
    records, buffered_bytes = [], 0
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        with io.BufferedReader(system.open_input_file(name), _BATCH_BYTES) as archive:
            for fields, block in map(_parse_record, _read_frames(archive)):
                if fields["warc-type"] in ("response", "revisit"):
                    records.append(_parse_capture(fields, block))
                    buffered_bytes += len(block)
                if buffered_bytes >= _BATCH_BYTES or len(records) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(records, out)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, out)


def _encode_target_uri(url: str | None) -> str:
    return quote(url, _URL_SAFE_CHARS) if url else "about:blank"


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(None, filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: lakeward\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _read_frames(archive: BinaryIO) -> Iterator[bytes]:
    dictionary = None
    if archive.read(4) == DICTIONARY_FRAME_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(
            archive.read(*struct.unpack("<I", archive.read(4)))
        )
    else:
        archive.seek(0)
    decompressor = zstandard.ZstdDecompressor(dictionary)
    buffer = b""
    while buffer := buffer or archive.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(buffer)]
        while not frame.eof:
            if not (buffer := archive.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            chunks.append(frame.decompress(buffer))
        buffer = frame.unused_data
        yield b"".join(chunks)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, block = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    if not record.startswith(b"WARC/") or fields.get("content-length") != str(
        len(block) - 4
    ):
        raise ValueError("a frame does not hold exactly one WARC record")
    return fields, block[:-4]


def _parse_capture(fields: Mapping[str, str], block: bytes) -> dict:
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "payload": (
            block.partition(b"\r\n\r\n")[2]
            if fields["warc-type"] == "response"
            else None
        ),
    }
