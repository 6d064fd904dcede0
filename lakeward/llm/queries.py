"""Queries that run each operator with its production settings, given ``(spark, folder)``.

``folder`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    sha1,
    sha2,
    size,
    struct,
)

from lakeward.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    toxicity,
    url_filter,
    warc,
)
from lakeward.llm.corpus import create_literal_df, read_table
from lakeward.llm.kernels.noisy_or import SentenceModel
from lakeward.llm.text_statistics import compute_text_statistics
from lakeward.scratch import new_folder, materialize

TOKENIZER = "word_bpe_49k.json"

# (verdict, host, path)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_verdicts(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Classify each page against ``URL_RULES``, treating page links and crawler ``redirects`` as URL aliases."""
    rules = create_literal_df(pages.sparkSession, URL_RULES, "verdict", "host", "path")
    return url_filter.classify_urls(
        pages, rules, url_filter.extract_page_links(pages).unionByName(redirects)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str) -> SentenceModel:
    """Train the toxicity model on three quarters of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, folder, "labels").where(~_is_in_fold(2, of=4))
    return toxicity.train(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, toxic sentences and holdout flag."""
    scores = toxicity.score(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return scores.select(
        "doc_id",
        _is_in_fold(2, of=4),
        "score",
        _predicted_label(toxicity.THRESHOLD),
        "sentences",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on two thirds of the labels and return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(1, of=3)
    model = quality_classifier.train(
        docs, read_table(spark, folder, "labels").where(~is_held_out)
    )
    return quality_classifier.score(docs, model).select(
        "doc_id", is_held_out, "score", _predicted_label(0.5)
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with ``TOKENIZER`` and add a CRC-32 checksum of each piece's token IDs."""
    pieces = packing.tokenize_documents(
        docs, packing.get_tokenizer_path(TOKENIZER), word_by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token IDs."""
    return packing.pack_pieces(
        checksummed_pieces(read_table(spark, folder, "documents")).drop("ids")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    statistics = materialize(
        compute_text_statistics(read_table(spark, folder, "documents"))
    )
    evaluated = quality_rules.judge(
        statistics, quality_rules.learn(statistics, read_table(spark, folder, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contaminated word count, plus a count and checksum of the matching benchmark items."""
    docs = read_table(spark, folder, "documents")
    items = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch folder, read them back and summarize each page."""
    archive_uri = new_folder(spark, "warc").uri
    warc.write_archives(read_table(spark, folder, "pages"), archive_uri)
    payload_summary = struct(
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    records = materialize(
        warc.read_archives(spark, archive_uri).withColumn("payload", payload_summary)
    )
    responses = records.where(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("refers_to"), col("page_id").alias("original"), "payload"
    )
    revisits = records.where(col("record_type") == "revisit").drop("payload")
    resolved = responses.unionByName(
        revisits.join(originals.distinct(), "refers_to"), allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload.*", "record_type", col("original").alias("refers_to")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, along with the removed line numbers."""
    return line_dedup.deduplicate_lines(read_table(spark, folder, "documents"))


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of == fold).alias(
        "held_out"
    )


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
