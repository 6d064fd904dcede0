"""Archive pages as WARC files with per-record compression and a shared Zstandard dictionary.

Per-record compression lets a reader seek to any record. The dictionary recovers most of the lost
compression ratio, because headers and page templates repeat across records.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import zstandard
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha1,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeward.filesystem import Location
from lakeward.llm.corpus import text_or_empty
from lakeward.llm.kernels import warc_format
from lakeward.operators.joins import lookup_join
from lakeward.scratch import scope, materialize
from lakeward.sources.store_access import open_task_filesystem

INDEX_SCHEMA = "page_id long, url string, file string, offset long, length long"
RECORD_SCHEMA = "page_id long, url string, record_type string, record_id string, refers_to string, payload binary"

# Zstandard dictionary training fails with fewer samples.
_MIN_TRAINING_SAMPLES = 8


@dataclass(frozen=True)
class Compression:
    """Zstandard settings. The dictionary trains on up to ``samples`` hash-sampled pages within ``training_bytes``.

    Records are used whole. Pages over one eighth of that budget are skipped to leave room for enough samples.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    samples: int = 2_000
    training_bytes: int = 32 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1_000,
    compression: Compression = Compression(),
) -> DataFrame:
    """Write one record per row to ``folder``, which must be new or empty, and return the index.

    The payload is the UTF-8 encoded HTML. Among pages with identical payloads of at least ``min_revisit_bytes``,
    the one with the largest ``page_id`` (then ``url``) becomes a response record and the others become revisit
    records. Duplicate rows produce duplicate records. A missing URL is written as ``about:blank``. With fewer
    than eight pages, no dictionary is used. The index, also stored in ``<folder>/index``, gives the
    ``file``, ``offset`` and ``length`` of each record's frame.
    """
    target = Location(pages.sparkSession, folder)
    if target.children():
        raise FileExistsError(f"{folder} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary").alias("payload")
    captures = pages.select(
        col("page_id").cast("long"), make_valid_utf8("url").alias("url"), payload
    )
    captures = captures.withColumns(
        {"bytes": length("payload"), "digest": sha1("payload")}
    )

    write_partition = partial(
        warc_format.write_archive,
        system=open_task_filesystem(target),
        dictionary=_train_dictionary(captures, date, compression),
        level=compression.level,
        date=date,
        index=to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA)),
    )
    # Sort so that every task attempt writes identical bytes and the index is valid whichever attempt's file is kept.
    records = _deduplicate_payloads(captures, min_revisit_bytes).sortWithinPartitions(
        "page_id", "url", "digest"
    )
    index_location = target / "index"
    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(index_location.uri)
    return index_location.read_rows(INDEX_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records in ``folder`` as ``RECORD_SCHEMA``. A revisit has no payload and ``refers_to`` a ``record_id``."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{warc_format.SUFFIX}"
    )
    filesystem = open_task_filesystem(Location(spark, folder))
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read_partition = partial(
        warc_format.read_archives, system=filesystem, out=to_arrow_schema(schema)
    )
    return files.select(substring_index("path", "/", -1).alias("file")).mapInArrow(
        read_partition, schema
    )


def _train_dictionary(
    captures: DataFrame, date: str, compression: Compression
) -> bytes:
    sample = _sample_training_pages(captures, compression)
    records = [
        warc_format.build_page_record(page.asDict() | {"original": None}, date)
        for page in sample
    ]
    if len(records) < _MIN_TRAINING_SAMPLES:
        return b""
    return zstandard.train_dictionary(
        compression.dictionary_bytes, records, k=512, d=8
    ).as_bytes()


def _sample_training_pages(captures: DataFrame, compression: Compression) -> list[Row]:
    """Sample pages by hash, checking sizes first so that the collected payloads stay within the byte budget."""
    hashed = captures.withColumn("order", xxhash64("page_id", "url"))
    hash_cutoff = (
        hashed.select("order")
        .orderBy("order")
        .limit(compression.samples)
        .agg(F.max("order"))
        .first()[0]
    )
    within_size_limit = (
        col("bytes") <= compression.training_bytes // _MIN_TRAINING_SAMPLES
    )
    with scope():
        candidates = hashed.where(
            (col("order") <= lit(hash_cutoff)) & within_size_limit
        )
        candidates = materialize(
            candidates.withColumn("number", monotonically_increasing_id())
        )
        sizes = (
            candidates.orderBy("order", "digest")
            .select("number", "bytes")
            .limit(compression.samples)
            .collect()
        )
        selected_ids, remaining_bytes = [], compression.training_bytes
        for row_id, size in sizes:
            if size <= remaining_bytes:
                selected_ids.append(row_id)
                remaining_bytes -= size
        pages = candidates.where(col("number").isin(selected_ids)).collect()
    return sorted(pages, key=lambda page: (page.digest, page.order))


def _deduplicate_payloads(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Set ``original`` on revisits and null their payload, without shuffling all copies of a payload to one task."""
    page_key = struct("page_id", "url")
    large_pages = materialize(
        captures.where(col("bytes") >= min_bytes).select(
            page_key.alias("page"), "digest"
        )
    )
    digest_groups = large_pages.groupBy("digest").agg(
        F.max("page").alias("original"), count("*").alias("pages")
    )
    revisits = lookup_join(
        large_pages, digest_groups.where(col("pages") > 1).drop("pages"), "digest"
    )
    revisits = materialize(revisits.where(col("page") != col("original")).distinct())
    joined = captures.withColumn("page", page_key).join(
        revisits, ["page", "digest"], "left"
    )
    return joined.withColumn("payload", when(isnull("original"), col("payload"))).drop(
        "page"
    )
