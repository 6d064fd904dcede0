"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. All stages except the last preserve the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    queries,
    toxicity,
)
from lakeward.llm.corpus import read_table, refresh_char_counts
from lakeward.scratch import new_folder, scope


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the ``docs`` it flags."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and drop documents left empty."""
    return refresh_char_counts(line_dedup.drop_duplicate_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated."""
    return refresh_char_counts(
        decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    return packing.pack_pieces(queries.checksummed_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order, materializing each output as Parquet in the shared folder for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage_fn in STAGES:
        output = new_folder(spark, name)
        with scope():
            stage_fn(spark, docs, sf_dir).write.parquet(output.uri)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(output.uri)
        previous_output = output
    return docs
