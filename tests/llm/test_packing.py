"""Tests for sequence packing: token preservation, packing efficiency and sum-of-squares bin selection."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakeward.llm import packing
from lakeward.llm.kernels import tokens
from lakeward.llm.kernels.bins import pack_sum_of_squares
from lakeward.llm.queries import TOKENIZER
from tests.builders import row_multiset
from tests.llm.corpus import build_edge_case_documents, generate_prose, table

PIECES_SCHEMA = "doc_id long, piece int, length long"


def test_bin_selection_minimises_sum_of_squared_gap_counts():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    lengths, gaps = Random(1).choices(range(1, 31), k=400), []
    for length, (bin_index, offset) in zip(
        lengths, pack_sum_of_squares(lengths, 30), strict=True
    ):
        candidate_costs = [
            sum_of_squares([*gaps[:n], gap - length, *gaps[n + 1 :]])
            for n, gap in enumerate(gaps)
            if gap >= length
        ]
        gaps += [] if candidate_costs else [30]
        assert offset == 30 - gaps[bin_index]
        gaps[bin_index] -= length
        assert gaps[bin_index] >= 0 and sum_of_squares(gaps) == min(
            candidate_costs, default=sum_of_squares(gaps)
        )


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_sequences_contain_every_document_token_exactly_once(spark, name, word_by_word):
    random = Random(2)
    path = packing.get_tokenizer_path(name)
    docs = (
        [(n, generate_prose(random, random.randint(1, 30))) for n in range(150)]
        + build_edge_case_documents()
        + [(0, "a " * 255)]
    )
    tokenizer, expected = Tokenizer.from_file(path), []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 256, start, *ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]

    pieces = packing.tokenize_documents(
        table(spark, docs), path, 256, word_by_word=word_by_word
    )
    packed = packing.pack_pieces(pieces, 256, shard_pieces=500)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.build_sequences(packed).collect()
    }
    actual = [
        (*row[:3], *sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed.collect()
    ]
    assert row_multiset(actual) == row_multiset(expected)
    sequence_lengths = list(map(len, sequences.values()))
    assert sum(sequence_lengths) == sum(len(piece) - 3 for piece in expected)
    assert max(sequence_lengths) <= 256 and len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths) / 256
    )


def test_tokenization_keeps_arrow_memory_below_half_the_input_size():
    tokenizer = Tokenizer.from_file(packing.get_tokenizer_path(TOKENIZER))
    text = "one two three four " * 100
    docs = pa.record_batch({"doc_id": range(20_000), "text": [text] * 20_000})
    ids = tokens.serialize_ids(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    )
    baseline_bytes = pa.total_allocated_bytes()
    piece_counts = Counter()
    for batch in tokens.cut_pieces(
        [docs], tokenizer.to_str(), True, 0, packing.CAPACITY
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < docs.nbytes / 2
        piece_counts.update(batch["ids"].to_pylist())
    assert piece_counts == {ids: len(docs)}


@pytest.mark.parametrize("remembered_bytes", [0, 2000, 1 << 20])
def test_token_ids_are_independent_of_word_cache_size(monkeypatch, remembered_bytes):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered_bytes)
    random = Random(4)
    tokenizer = Tokenizer.from_file(packing.get_tokenizer_path(TOKENIZER))
    encoder = tokens.Encoder(tokenizer.to_str())
    for texts in [
        [""],
        *[[generate_prose(random, 5), " a ~ b\té ", ""] for _ in range(8)],
        [" "],
        ["a"],
    ] * 2:
        expected = [
            tokens.serialize_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert list(encoder.word_by_word(pa.chunked_array([texts]))) == expected


def test_packing_breaks_ties_independently_of_partitioning_and_preserves_extra_columns(
    spark,
):
    rows = [
        (n, 0, length) for n, length in enumerate(Random(3).choices([3, 4, 5], k=300))
    ]
    pieces = spark.createDataFrame(rows, PIECES_SCHEMA).selectExpr(
        "*", "'kept' AS slot", "'replaced' AS offset"
    )
    first, second = (
        packing.pack_pieces(pieces.repartition(n), 12, shard_pieces=100) for n in (2, 5)
    )
    assert (
        row_multiset(first) == row_multiset(second)
        and first.where("slot = 'kept' AND offset < 12").count() == 300
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        packing.pack_pieces(spark.createDataFrame([(1, 0, length)], PIECES_SCHEMA))


def test_empty_input_returns_no_sequences(empty):
    assert packing.build_sequences(
        packing.pack_pieces(
            packing.tokenize_documents(empty, packing.get_tokenizer_path(TOKENIZER))
        )
    ).isEmpty()
