"""Shared operator utilities for document keys, result staging, sampling and skewed buckets."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    broadcast,
    coalesce,
    col,
    inline,
    length,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeward.operators.bloom import build_filter, probe_filter
from lakeward.operators.joins import lookup_join
from lakeward.scratch import new_folder, scope, materialize
from lakeward.session import configure

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Caps the broadcast Bloom filter at 32 MB. The false positive rate rises gradually beyond about 20 million documents.
_FILTER_BLOCKS = 1 << 19


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return configure(spark).read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[str]], *columns: str
) -> DataFrame:
    """Create a small DataFrame from rows of string literals."""
    return (
        spark.range(1)
        .select(inline(array(*[struct(*map(lit, row)) for row in rows])))
        .toDF(*columns)
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit("")).alias(column)


def document_key() -> Column:
    """Build a null-safe join key from the document id and a hash of its text. Keys sort by id."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Return ``(document, row)``, nesting the input columns in ``row`` to avoid name collisions in operators."""
    return docs_df.select(document_key(), struct("*").alias("row"))


def lookup_texts(keys_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Look up one ``(document, text)`` row per key in ``keys_df``, using a Bloom filter to reduce the shuffle."""
    document_keys_df = keys_df.select("document")
    bloom_df = broadcast(materialize(build_filter(document_keys_df, _FILTER_BLOCKS)))
    candidates_df = (
        probe_filter(texts_df, "document", bloom_df, "likely")
        .where("likely")
        .drop("likely")
    )
    return candidates_df.dropDuplicates(["document"]).join(
        document_keys_df, "document", "left_semi"
    )


def refresh_char_counts(docs_df: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    return (
        docs_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs_df.columns
        else docs_df
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it in a higher-order function."""
    return transform(array(value), func)[0]


@contextmanager
def dropping_finished_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step. Intended for jobs whose later steps do not reuse them."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def staged(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to run eagerly and retain only its result in the shared scratch folder."""

    @wraps(job)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = configure(df.sparkSession)
        folder = new_folder(spark, "result")
        with scope(), dropping_finished_shuffles(spark):
            result_df = job(df, *args, **kwargs)
            result_df.write.parquet(folder.uri)
        return spark.read.schema(result_df.schema).parquet(folder.uri)

    return wrapper


def get_valid_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` for ids labelled 0 or 1, excluding null ids and ids with conflicting labels."""
    valid_df = labels_df.where(
        col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1)
    )
    means_df = valid_df.groupBy("doc_id").agg(
        avg(col(label_col).cast("int")).alias("label")
    )
    return means_df.where(col("label").isin(0, 1)).withColumn(
        "label", col("label").cast("int")
    )


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by hash and return their distinct ``(text, label)`` pairs."""
    matched_labels_df = get_valid_labels(labels_df, label_col).join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = matched_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return (
        docs_df.select("doc_id", text_or_empty())
        .join(broadcast(sample_df), "doc_id")
        .select("text", "label")
        .distinct()
    )


def drop_singleton_buckets(entries_df: DataFrame) -> DataFrame:
    """Keep only entries whose ``key`` occurs more than once."""
    shared_keys_df = (
        entries_df.groupBy("key").count().where(col("count") > 1).select("key")
    )
    return lookup_join(entries_df, shared_keys_df, "key", "left_semi")


def hamming_distance(bitmap_col: str, num_words: int) -> Column:
    """Compute the Hamming distance between an entry's bitmap and its ``pivot``'s, over ``num_words`` 64-bit words."""
    return sum(
        bit_count(col(bitmap_col)[n].bitwiseXOR(col("pivot")[bitmap_col][n]))
        for n in range(num_words)
    )


def pivot_counts() -> Iterator[int]:
    """Yield, for each pass, the approximate number of pivots to compare with the rest of their bucket."""
    return (8**n for n in itertools.count(1))


def pivot_cutoff(sort_key: Column, num_pivots: int) -> Column:
    """Approximate a bucket's ``num_pivots``-th smallest ``sort_key`` with an aggregate, avoiding a sort.

    One in ``num_pivots`` members is sampled by hash. The pivots are all members up to the first sampled one.
    """
    is_sampled = pmod(xxhash64(sort_key, lit(num_pivots)), lit(num_pivots)) == 0
    return coalesce(F.min(when(is_sampled, sort_key)), F.max(sort_key)).alias(
        "last_pivot"
    )
