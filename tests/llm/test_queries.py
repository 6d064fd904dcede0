"""Tests for the corpus operators with production settings, on realistic and edge-case data."""

import math
import zlib
from itertools import cycle
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakeward.llm import packing, queries, sql, toxicity
from lakeward.llm.corpus import read_table
from lakeward.llm.decontamination import find_contamination
from lakeward.llm.kernels.tokens import serialize_ids
from lakeward.scratch import materialize
from tests.builders import row_multiset
from tests.comparison import assert_same_table
from tests.llm.corpus import create_labels_df, build_edge_case_documents, table


def compute_expected_table(statement: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.register(
                name, pq.read_table(Path(corpus_dir, f"{name}.parquet"))
            )
        return connection.sql(statement).to_arrow_table()


def write_corpus(spark, corpus_dir: Path, docs: list[tuple]) -> str:
    pages = [(n, None, text) for n, (_, text) in enumerate(docs * 2)]
    benchmark_items = [(n, text and text[:n]) for n, (_, text) in enumerate(docs * 9)]
    table(spark, docs).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, pages, "page_id long, url string, html string").write.parquet(
        f"{corpus_dir}/pages.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    create_labels_df(spark, "toxic", [(doc_id, 0) for doc_id, _ in docs]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def larger(sample):
    """Return the path to a corpus large enough to have labelled toxic examples in every language."""
    return str(Path(sample).with_name("sf0.1"))


@pytest.fixture(scope="module")
def odd_texts(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        list(enumerate(text for _, text in build_edge_case_documents())),
    )


@pytest.mark.parametrize("corpus", ["sample", "odd_texts"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.archive_round_trip, sql.ARCHIVE_ROUND_TRIP),
    ],
    ids=["benchmark_overlap", "archive_round_trip"],
)
def test_query_matches_reference_sql(spark, request, corpus, query, statement):
    corpus_dir = request.getfixturevalue(corpus)
    assert_same_table(
        query(spark, corpus_dir).toArrow(),
        compute_expected_table(statement, corpus_dir),
    )


def test_fixed_rules_match_reference_sql_and_learned_rules_match_labels(spark, sample):
    verdicts = queries.quality_verdicts(spark, sample)
    assert_same_table(
        verdicts.drop("kept", "rejected_by").toArrow(),
        compute_expected_table(sql.FIXED_QUALITY_RULES, sample),
    )
    labelled = (
        verdicts.where("NOT base_failed")
        .join(read_table(spark, sample, "labels"), "doc_id")
        .collect()
    )
    assert sum(row.kept == row.quality for row in labelled) >= 0.98 * len(labelled)


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 1, 3),
    ],
)
def test_classifiers_meet_accuracy_target_on_held_out_documents(
    spark, larger, query, label, fold, folds
):
    rows = (
        query(spark, larger)
        .join(read_table(spark, larger, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == read_table(spark, larger, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    is_correct = [
        row.predicted == row[label]
        for row in rows
        if row.held_out and row[label] is not None
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_detects_toxic_text_inside_a_long_clean_document_in_every_language(
    spark, larger
):
    model = queries.toxicity_model(spark, larger)
    labelled = (
        read_table(spark, larger, "documents")
        .join(read_table(spark, larger, "labels"), "doc_id")
        .sort("doc_id")
    )
    held_out = [
        row
        for row in labelled.collect()
        if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
    ]

    def is_flagged(*texts: str) -> bool:
        return (
            model.judge("\n".join(texts), toxicity.THRESHOLD)["score"]
            >= toxicity.THRESHOLD
        )

    for language in ("de", "en", "es", "fr"):
        clean_texts, toxic_texts = (
            [row.text for row in held_out if (row.lang, row.toxic) == (language, n)]
            for n in (0, 1)
        )
        true_negatives, padding = (
            cycle(text for text in clean_texts if not is_flagged(text)),
            [],
        )
        while sum(len(text.split()) for text in padding) < 20_000:
            padding.append(next(true_negatives))
        true_positives, midpoint = (
            list(filter(is_flagged, toxic_texts)),
            len(padding) // 2,
        )
        assert len(true_positives) > len(toxic_texts) / 2
        assert all(
            is_flagged(*padding[:midpoint], text, *padding[midpoint:])
            for text in true_positives
        )
        assert not is_flagged(*padding)


def test_toxicity_classifier_is_accurate_with_a_few_hundred_labels(spark, sample):
    scores = queries.toxicity_scores(spark, sample).where("held_out")
    rows = scores.join(read_table(spark, sample, "labels"), "doc_id").collect()
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)


def test_packing_layout_matches_tokenizer_ids_with_near_optimal_sequence_count(
    spark, sample
):
    tokenizer = Tokenizer.from_file(packing.get_tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc_id, text in (
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, n, zlib.crc32(serialize_ids(ids[n : n + 2048])))
            for n in range(0, len(ids), 2048)
        ]
    layout = queries.packing_layout(spark, sample).collect()
    assert row_multiset(
        (row.doc_id, row.start, row.ids_crc32) for row in layout
    ) == row_multiset(expected)
    assert (
        len({row.sequence_id for row in layout})
        <= math.ceil(sum(row.length for row in layout) / 2048) + 2
    )


def test_each_pipeline_stage_applies_its_transformation(spark, larger):
    stages = [read_table(spark, larger, "documents")]
    for _, apply_stage in corpus_pipeline.STAGES:
        stages.append(materialize(apply_stage(spark, stages[-1], larger)))
    raw, non_toxic, line_deduplicated, doc_deduplicated, decontaminated, pieces = stages
    assert all(
        docs.dtypes == raw.dtypes and docs.where("n_chars != length(text)").isEmpty()
        for docs in stages[:-1]
    )

    labels = read_table(spark, larger, "labels")
    benchmark_items = read_table(spark, larger, "benchmark")
    counts_before, counts_after = (
        row_multiset(docs.join(labels, "doc_id").select("toxic"))
        for docs in (raw, non_toxic)
    )
    assert (
        counts_after[1,] <= 0.1 * counts_before[1,]
        and counts_after[0,] >= 0.98 * counts_before[0,]
    )
    lines = [
        line
        for row in line_deduplicated.collect()
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert (
        len(lines) == len(set(lines))
        and doc_deduplicated.count() <= line_deduplicated.count() < non_toxic.count()
    )
    assert [
        find_contamination(docs, benchmark_items).where("n_hit > 0").isEmpty()
        for docs in (doc_deduplicated, decontaminated)
    ] == [False, True]
    assert row_multiset(pieces.where("piece = 0").select("doc_id")) == row_multiset(
        decontaminated.select("doc_id")
    )
    assert row_multiset(corpus_pipeline.run(spark, larger)) == row_multiset(pieces)


def test_toxicity_stage_filters_unlabelled_documents(spark, sample):
    labelled = read_table(spark, sample, "documents").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    renumbered = labelled.withColumn("doc_id", -1 - labelled.doc_id)
    filtered = corpus_pipeline.drop_toxic_documents(spark, renumbered, sample)
    counts_before = row_multiset(renumbered.select("toxic"))
    counts_after = row_multiset(filtered.select("toxic"))
    assert (
        counts_after[1,] <= 0.1 * counts_before[1,]
        and counts_after[0,] >= 0.98 * counts_before[0,]
    )


@pytest.mark.parametrize(
    ("docs", "left"),
    [(build_edge_case_documents(), {None, 903, 905, 906}), ([], set())],
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, docs, left):
    assert {
        row.doc_id
        for row in corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, docs)
        ).collect()
    } == left
