"""Test benchmark contamination detection against a brute-force n-gram search."""

import math
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm.decontamination import MatchConfig, find_contamination, decontaminate
from lakeward.llm.kernels.automaton import ItemMatcher, SuffixAutomaton, inspect
from tests.builders import row_multiset
from tests.llm.corpus import build_edge_case_documents, table, generate_words

ITEMS_SCHEMA = "item_id long, text string"


def tokenise(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(text, items, config):
    tokens = tokenise(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item_tokens = tokenise(item)
        ngram_size = min(
            config.min_words, math.ceil(config.min_coverage * len(item_tokens))
        )
        ngrams = {
            tuple(item_tokens[n : n + ngram_size])
            for n in range(len(item_tokens) - ngram_size + 1)
        }
        for start in range(len(tokens) - ngram_size + 1 if ngram_size else 0):
            if tuple(tokens[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add("" if item_id is None else str(item_id))
    return len(tokens), len(matched_positions), tuple(sorted(item_ids))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=15))
def test_automaton_finds_longest_match_at_each_position(items, text):
    actual_lengths = {
        end: length for end, length, _ in SuffixAutomaton(items).longest_matches(text)
    }
    for end in range(1, len(text) + 1):
        match_lengths = [
            length
            for length in range(1, end + 1)
            if any(text[end - length : end] in item for item in items)
        ]
        assert actual_lengths.get(end, 0) == max(match_lengths, default=0)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("abc", max_size=25),
    st.integers(1, 6),
)
def test_finds_all_overlapping_and_nested_items(items, text, min_words):
    items, text = [(str(n), " ".join(item)) for n, item in enumerate(items)], " ".join(
        text
    )
    result = inspect(ItemMatcher(items, min_words, 1.0), text, None)
    assert (
        result["n_words"],
        result["n_hit"],
        tuple(result["item_ids"]),
    ) == brute_force_contamination(text, items, MatchConfig(min_words))


def test_handles_long_item_and_text_of_one_repeated_word():
    result = inspect(
        ItemMatcher([("long", "0 " * 50_000), ("short", "0 0")], 10, 1.0),
        "0 " * 100_000,
        None,
    )
    assert (result["spans"], result["item_ids"]) == ([(0, 100_000)], ["long", "short"])


@pytest.mark.parametrize(
    "limits",
    [
        MatchConfig(),
        MatchConfig(min_words=7, min_coverage=0.5),
        MatchConfig(automaton_bytes=300),
    ],
)
def test_find_contamination_matches_brute_force(spark, limits):
    rng = Random(1)

    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "A", "é", "É"]) + rng.choice(" ,\n_")
            for _ in range(num_words)
        )

    items = [(n, generate_text(rng.randint(4, 20))) for n in range(30)] + [
        (30, None),
        (31, "?!"),
        (None, "漢字。"),
    ]
    items += [items[0], (32, items[1][1])]
    docs = [
        (n, generate_text(n) + rng.choice(items[:30])[1][n % 9 :] + generate_text(5))
        for n in range(80)
    ] + build_edge_case_documents()[4:]
    actual = find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), limits
    ).collect()
    expected = row_multiset(
        (doc_id, *brute_force_contamination(text, items, limits))
        for doc_id, text in docs
    )
    assert (
        row_multiset(
            (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in actual
        )
        == expected
    )


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    item = generate_words(Random(2), 20)
    long_text = dict(build_edge_case_documents())[903]
    docs = [
        (1, f"{long_text} «é» ({', '.join(item[3:15]).upper()}) end"),
        (2, " ".join(item)),
        (3, " ".join(item[:9])),
    ]
    cleaned_df = decontaminate(
        table(spark, docs + build_edge_case_documents()),
        table(spark, [(7, " ".join(item))], ITEMS_SCHEMA),
    )
    assert row_multiset(cleaned_df) == row_multiset(
        table(
            spark,
            [(1, f"{long_text} «é» () end"), docs[2], *build_edge_case_documents()],
        )
    )


@pytest.mark.parametrize(
    "limits",
    [MatchConfig(), MatchConfig(automaton_bytes=150)],
    ids=["one automaton", "several"],
)
def test_drops_document_when_span_removal_creates_a_new_match(spark, limits):
    rng = Random(3)
    items = [generate_words(rng, 12) for _ in range(6)]
    filler = generate_words(rng, 60)
    nested_docs = [
        (n, " ".join(filler + outer[:6] + items[n - 1] + outer[6:]))
        for n, outer in enumerate(items)
    ]
    docs_df = table(
        spark,
        [*nested_docs, (9, " ".join(filler + items[0])), *build_edge_case_documents()],
    )
    cleaned_df = decontaminate(
        docs_df, table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA), limits
    )
    assert row_multiset(cleaned_df) == row_multiset(
        table(spark, [(9, " ".join([*filler, ""])), *build_edge_case_documents()])
    )


def test_handles_empty_tables(spark, odd, empty):
    assert row_multiset(
        decontaminate(odd, table(spark, [], ITEMS_SCHEMA))
    ) == row_multiset(odd)
    assert find_contamination(
        empty, table(spark, [(1, "item")], ITEMS_SCHEMA)
    ).isEmpty()
