"""Tests for WARC archives: lossless round trips and byte-level compatibility with other readers."""

import struct
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark.errors import PythonException

from lakeward.llm.warc import Compression, read_archives, write_archives
from tests.builders import NOON, row_multiset
from tests.llm.corpus import build_edge_case_documents, generate_prose, table

PAGES_SCHEMA = "page_id long, url string, html string"


def generate_site_pages(count: int) -> list[tuple]:
    random = Random(1)
    menu = generate_prose(random, 20)
    return [
        (
            n,
            f"https://a.example.org/{n}",
            f"<nav>{menu}</nav>\r\n\r\n<p>{generate_prose(random, 3)}",
        )
        for n in range(count)
    ]


def test_payloads_round_trip_and_large_duplicates_become_revisit_records_of_last_page(
    spark, folder
):
    large_payload = "é" * 500
    small_payload = "x" * 999
    pages = generate_site_pages(30) + [
        (100 + n, f"http://b.example.org/{n}", (large_payload, small_payload)[n % 2])
        for n in range(6)
    ]
    pages += [
        (doc_id, "http://c.example.org/é\r\nWARC-Type: x", text)
        for doc_id, text in build_edge_case_documents()
    ]
    pages += [
        (None, None, large_payload),
        (104, "http://b.example.org/4", large_payload),
    ]
    write_archives(table(spark, pages, PAGES_SCHEMA), folder.uri)

    records = read_archives(spark, folder.uri).collect()
    records_by_id = {record.record_id: record for record in records}
    restored = [
        (
            record.page_id,
            records_by_id[record.refers_to or record.record_id].payload.decode(),
        )
        for record in records
    ]
    assert row_multiset(restored) == row_multiset(
        (page_id, html or "") for page_id, _, html in pages
    )
    revisits = [
        (record.page_id, records_by_id[record.refers_to].page_id)
        for record in records
        if record.payload is None
    ]
    assert row_multiset(revisits) == row_multiset([(100, 104), (102, 104), (None, 104)])
    assert {"about:blank", "http://c.example.org/%C3%A9%0D%0AWARC-Type:%20x"} <= {
        record.url for record in records
    }


def test_each_record_decompresses_independently_with_dictionary_from_first_frame(
    spark, folder
):
    pages = generate_site_pages(200)
    index = write_archives(
        table(spark, pages, PAGES_SCHEMA), folder.uri, NOON
    ).collect()
    assert len(index) == 200
    for page_id, url, file, offset, length in index:
        archive = Path(folder.uri, file).read_bytes()
        magic, dictionary_size = struct.unpack("<II", archive[:8])
        dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + dictionary_size])
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            archive[offset : offset + length]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ") for line in header.decode().split("\r\n")[1:])
        assert magic == 0x184D2A5D and record.startswith(b"WARC/1.1\r\n")
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            url,
            "2025-03-10T12:00:00Z",
        )
        assert int(fields["Content-Length"]) == len(block) - 4 and block[:-4].endswith(
            pages[page_id][2].encode()
        )
        assert length < len(zstandard.compress(record)) / 2


def test_dictionary_is_trained_on_whole_pages_within_byte_limit(
    spark, folder, monkeypatch
):
    original_train_dictionary = zstandard.train_dictionary
    samples = []

    def train_dictionary_spy(size, records, **options):
        samples.extend(record.split(b"\r\n\r\n")[2].decode() for record in records)
        return original_train_dictionary(size, records, **options)

    monkeypatch.setattr(zstandard, "train_dictionary", train_dictionary_spy)
    random = Random(2)
    pages = [
        (
            n,
            f"https://a.example.org/{n}",
            f"{generate_prose(random, 600)}<footer>{n}</footer>",
        )
        for n in range(30)
    ]
    write_archives(table(spark, pages, PAGES_SCHEMA), (folder / "all").uri)
    assert sorted(samples) == sorted(html for _, _, html in pages)

    samples.clear()
    with_oversized_page = table(
        spark, [*pages, (30, None, "x" * 390_000)], PAGES_SCHEMA
    )
    index = write_archives(
        with_oversized_page,
        (folder / "some").uri,
        compression=Compression(training_bytes=400_000),
    )
    assert index.count() == 31 and set(samples) < {html for _, _, html in pages}
    assert 350_000 < len("".join(samples).encode()) <= 400_000


@pytest.mark.parametrize("count", [0, 1, 7, 8])
def test_archives_small_inputs_with_null_pages(spark, folder, count):
    assert (
        write_archives(
            table(spark, [(None, None, None)] * count, PAGES_SCHEMA), folder.uri
        ).count()
        == count
    )
    assert [
        record.payload for record in read_archives(spark, folder.uri).collect()
    ] == [b""] * count


def test_rejects_overwrite_and_detects_truncated_archive(spark, folder):
    pages = table(spark, generate_site_pages(20), PAGES_SCHEMA)
    entry = write_archives(pages, folder.uri).first()
    with pytest.raises(FileExistsError):
        write_archives(pages, folder.uri)
    archive = Path(folder.uri, entry.file)
    archive.write_bytes(archive.read_bytes()[: entry.offset + entry.length // 2])
    with pytest.raises(PythonException):
        read_archives(spark, folder.uri).collect()
