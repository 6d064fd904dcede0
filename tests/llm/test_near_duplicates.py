"""Tests for near-duplicate grouping against brute force, and for weighted MinHash against exact Jaccard similarity."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from lakeward.llm.kernels.darts import weighted_minhash
from lakeward.llm.kernels.hashing import mix64
from lakeward.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.builders import row_multiset
from tests.llm.corpus import table, generate_words


def brute_force_duplicate_groups(texts: list[str]) -> dict[int, int]:
    shingles = []
    for text in texts:
        words = text.lower().split()
        shingles.append(
            Counter(tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4)))
        )
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = (shingles[a] & shingles[b]).total()
        if Fraction(
            intersection_size,
            shingles[a].total() + shingles[b].total() - intersection_size,
        ) >= Fraction(4, 5):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return dict(enumerate(group_ids))


def collect_duplicate_groups(spark, texts, similarity=SimilarityConfig()):
    groups = group_near_duplicates(table(spark, enumerate(texts)), similarity)
    return dict(groups.select("doc_id", "group_id").collect())


def mutate_words(random: Random, original: list[str], count: int) -> list[str]:
    mutated = list(original)
    for position in random.sample(range(len(mutated)), count):
        mutated[position] = f"new{random.random()}"
    return mutated


@pytest.mark.parametrize(("elements", "scale"), [(3, 1.0), (40, 0.05), (3000, 4.0)])
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(
    elements, scale
):
    random = np.random.default_rng(elements)
    element_hashes = mix64(np.arange(elements, dtype=np.uint64) + 1)
    a, b = random.random((2, elements)) * scale
    collision_rate = np.mean(
        weighted_minhash(element_hashes, a, 4096)
        == weighted_minhash(element_hashes, b, 4096)
    )
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03
    )


def test_groups_match_brute_force_for_exact_transitive_and_borderline_duplicates(spark):
    random, texts = Random(2), []
    for _ in range(25):
        original = generate_words(random, random.randint(30, 200))
        texts += [
            mutate_words(random, original, random.randint(0, 5)) for _ in range(6)
        ]
    for _ in range(15):
        texts.append(mutate_words(random, texts[-1], 1))
    texts = [" ".join(text) for text in texts]
    texts += [
        texts[0].upper(),
        texts[1].replace(" ", "\n "),
        "just two",
        "just  TWO",
        "two just",
    ]
    random.shuffle(texts)
    assert collect_duplicate_groups(spark, texts) == brute_force_duplicate_groups(texts)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(bands=16, band_rows=1)]
)
def test_widely_shared_passage_causes_no_false_positives_or_negatives(
    spark, similarity
):
    random = Random(3)
    passage = generate_words(random, 100)
    texts = [
        passage + generate_words(random, random.randint(10, 40)) for _ in range(150)
    ]
    texts += [
        text + generate_words(random, random.randint(20, 35)) for text in texts[:40]
    ]
    texts = [" ".join(text) for text in texts]
    expected = brute_force_duplicate_groups(texts)
    assert 50 < len(set(expected.values())) < 160
    assert collect_duplicate_groups(spark, texts, similarity) == expected


def test_finds_all_duplicates_when_documents_contain_only_shared_passages(spark):
    random = Random(4)
    passages = [generate_words(random, 30) for _ in range(12)]
    texts = [
        " ".join(
            word for n in sorted(random.sample(range(12), 7)) for word in passages[n]
        )
        for _ in range(120)
    ]
    texts += [f"{text} {' '.join(passages[0])}" for text in texts[:30]]
    assert collect_duplicate_groups(
        spark, texts, SimilarityConfig(bands=12, band_rows=1)
    ) == brute_force_duplicate_groups(texts)


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(spark):
    a = generate_words(Random(5), 54)
    b = generate_words(Random(6), 20)
    texts = [" ".join(text) for text in (a, a[:44], a[11:], b * 2, b * 9)]
    assert collect_duplicate_groups(spark, texts) == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}


def test_groups_edge_case_rows_and_keeps_one_row_per_group(odd):
    blank_rows = [(doc_id, None, 4, doc_id is None) for doc_id in (900, 901, 902, None)]
    singleton_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (903, 904, 906, 906, None)
    ]
    assert row_multiset(group_near_duplicates(odd)) == row_multiset(
        [*blank_rows, *singleton_rows, *[(905, 905, 2, True)] * 2]
    )
    deduplicated = drop_near_duplicates(odd)
    assert deduplicated.columns == odd.columns
    assert row_multiset(deduplicated.select("doc_id")) == row_multiset(
        (doc_id,) for doc_id in (None, None, 903, 904, 905, 906, 906)
    )


def test_empty_input_returns_no_rows(empty):
    assert drop_near_duplicates(empty).isEmpty()
