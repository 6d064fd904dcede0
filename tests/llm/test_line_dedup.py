"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm.kernels.edits import banded_distance, outline
from lakeward.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from tests.builders import row_multiset
from tests.llm.corpus import build_edge_case_documents, table, generate_words


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def apply_random_edits(random: Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = random.randrange(len(line))
        line = (
            line[:position]
            + random.choice(["", "x", "😀", "a"])
            + line[position + random.randint(0, 1) :]
        )
    return line


def brute_force_line_dedup(docs, max_edits, min_length):
    seen_lines, result = set(), []
    for doc_id, text in sorted(docs):
        retained_lines = []
        exact_duplicates = []
        near_duplicates = []
        for line_number, raw_line in enumerate(text.split("\n")):
            line = raw_line.strip(" \t\r")
            candidates = (
                seen
                for seen in seen_lines
                if min_length <= len(seen) and abs(len(seen) - len(line)) <= max_edits
            )
            if line and line in seen_lines:
                exact_duplicates.append(line_number)
            elif len(line) >= min_length and any(
                levenshtein(line, candidate) <= max_edits for candidate in candidates
            ):
                near_duplicates.append(line_number)
            else:
                retained_lines.append(raw_line)
            seen_lines.add(line)
        result.append(
            (doc_id, "\n".join(retained_lines), exact_duplicates, near_duplicates)
        )
    return result


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 5))
def test_banded_distance_matches_levenshtein_up_to_limit(a, b, limit):
    assert banded_distance(a, b, limit) == min(levenshtein(a, b), limit + 1)


def test_lines_within_edit_limit_share_a_blocking_key_and_have_similar_parity_bitmaps():
    random = Random(1)
    for limit in (0, 1, 2, 3) * 100:
        line = " ".join(generate_words(random, 8))
        a, b = (
            outline(text, limit)
            for text in (line, apply_random_edits(random, line, limit))
        )
        assert set(a["views"]) & set(b["views"])
        for bitmap, max_bits_per_edit in (("characters", 2), ("pairs", 4)):
            assert (
                int.from_bytes(a[bitmap] ^ b[bitmap]).bit_count()
                <= max_bits_per_edit * limit
            )


@pytest.mark.parametrize(
    ("max_edits", "min_length"), [(2, 20), (1, 2), (3, 10), (0, 1)]
)
def test_line_dedup_matches_brute_force(spark, max_edits, min_length):
    random = Random(max_edits)
    originals = [
        " ".join(generate_words(random, random.randint(2, 14))) for _ in range(60)
    ]
    lines = [
        apply_random_edits(random, random.choice(originals), random.randint(0, 4))
        for _ in range(400)
    ] + ["", "  ", "\r"] * 5
    random.shuffle(lines)
    docs = [(n, "\n".join(lines[n::70])) for n in range(70)]
    actual = (
        deduplicate_lines(table(spark, docs), max_edits, min_length)
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, actual)) == brute_force_line_dedup(
        docs, max_edits, min_length
    )


def test_finds_all_duplicates_in_a_skewed_bucket_of_templated_lines(spark):
    random = Random(5)
    docs = [
        (n, f"Posted in the forum by member {random.randrange(10**5):05d} of the club")
        for n in range(300)
    ]
    expected = brute_force_line_dedup(docs, 2, 20)
    assert 50 < sum(bool(near_duplicates) for *_, near_duplicates in expected) < 280
    assert (
        list(
            map(
                tuple, deduplicate_lines(table(spark, docs)).orderBy("doc_id").collect()
            )
        )
        == expected
    )


def test_preserves_edge_case_rows_and_deduplicates_very_long_line(spark):
    long_line = dict(build_edge_case_documents())[903]
    docs = table(spark, [*build_edge_case_documents(), (999, f"x{long_line[:-1]}\n\n")])
    actual = row_multiset(deduplicate_lines(docs).select("doc_id", "text"))
    assert actual == row_multiset([*build_edge_case_documents(), (999, "\n")])
    assert row_multiset(drop_duplicate_lines(docs)) == row_multiset(
        table(spark, build_edge_case_documents())
    )


def test_empty_input_returns_no_rows(empty):
    assert drop_duplicate_lines(empty).isEmpty()


def test_min_length_must_exceed_max_edits(empty):
    with pytest.raises(ValueError):
        deduplicate_lines(empty, max_edits=3, min_length=3)
