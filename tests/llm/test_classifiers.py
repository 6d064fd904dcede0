"""Test the accuracy of the toxicity and quality models on held-out documents."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm import quality_classifier, toxicity
from lakeward.llm.corpus import sample_labelled_docs
from lakeward.llm.kernels.ftrl import Ftrl
from lakeward.llm.kernels.noisy_or import SentenceModel, extract_sentence_terms
from tests.builders import row_multiset
from tests.llm.corpus import (
    INSULTS,
    generate_low_quality_text,
    create_labels_df,
    build_edge_case_documents,
    generate_prose,
    generate_sentence,
    table,
)

EDGE_CASE_LABELS = [
    (None, 1),
    (900, 0),
    (901, 1),
    (903, None),
    (904, 7),
    (905, 0),
    (905, 1),
    (906, 0),
    (906, 0),
]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = Random(1)

    def generate_text(is_toxic: bool) -> str:
        insults = [
            generate_sentence(rng, rng.choice(INSULTS)) for _ in range(2 * is_toxic)
        ]
        return " ".join(
            [generate_prose(rng, rng.randint(0, 20)), *insults, generate_prose(rng, 3)]
        )

    labels = [(n, int(n % 6 == 0)) for n in range(300)]
    docs_df = table(
        spark,
        [(n, generate_text(is_toxic)) for n, is_toxic in labels]
        + build_edge_case_documents(),
    )
    return toxicity.train(
        docs_df, create_labels_df(spark, "toxic", labels + EDGE_CASE_LABELS)
    )


def test_locates_toxic_sentence_from_document_level_labels(spark, toxicity_model):
    rng = Random(2)
    insults = {
        n: generate_sentence(rng, rng.choice(INSULTS)) if n % 2 else ""
        for n in range(60)
    }
    texts = {
        n: f"{generate_prose(rng, n * n)} {insult} {generate_prose(rng)}"
        for n, insult in insults.items()
    }
    for doc_id, score, sentences in toxicity.score(
        table(spark, texts.items()), toxicity_model
    ).collect():
        assert (score >= toxicity.THRESHOLD) == bool(insults[doc_id])
        assert (
            "".join(texts[doc_id][span.start : span.end] for span in sentences)
            == insults[doc_id]
        )


def test_clean_text_does_not_lower_sentence_or_document_toxicity(toxicity_model):
    rng = Random(6)
    insult = generate_sentence(rng, INSULTS[0])
    results = [
        toxicity_model.judge(f"{insult} {generate_prose(rng, n)}", toxicity.THRESHOLD)
        for n in (0, 30, 3000)
    ]
    assert len(results[0]["sentences"]) == 1 and all(
        result["sentences"] == results[0]["sentences"] for result in results
    )
    assert (
        results[0]["score"] <= results[1]["score"] == pytest.approx(results[2]["score"])
    )


def test_flags_borderline_sentences_only_when_clustered_and_excludes_neighbours():
    weights = {
        extract_sentence_terms(word)[2][0]: weight
        for word, weight in {"hm": 1.0, "bah": 5.0, "ugh": 20.0}.items()
    }
    model = SentenceModel(
        *map(np.array, zip(*sorted(weights.items()), strict=True)), bias=-5
    )
    filler = generate_prose(Random(7), 500)
    expected_counts = {
        f"Bah. {filler} Bah.": 0,
        f"{filler} Bah. So. Bah. {filler}": 2,
        "Hm. Ugh. So.": 1,
    }
    for text, expected_count in expected_counts.items():
        result = model.judge(text, toxicity.THRESHOLD)
        assert len(result["sentences"]) == expected_count and (
            result["score"] >= toxicity.THRESHOLD
        ) == bool(expected_count)


def test_detects_unseen_inflections_of_insults(spark, toxicity_model):
    rng = Random(5)
    variants = [insult[:7] + suffix for insult in INSULTS for suffix in ("s", "ishly")]
    docs_df = table(
        spark,
        [
            (n, f"{generate_prose(rng)} {generate_sentence(rng, variant)}")
            for n, variant in enumerate(variants)
        ],
    )
    assert toxicity.drop_toxic(docs_df, toxicity_model).isEmpty()


def test_learns_every_term_of_a_large_toxic_vocabulary(spark):
    rng = Random(8)
    # Use random strings as synthetic insults.
    insults = ["q" + "".join(rng.choices(ascii_lowercase, k=7)) for _ in range(1200)]
    toxic_texts = [
        generate_sentence(rng, *insults[n::20] * 3) for n in range(20) for _ in range(3)
    ]
    texts = toxic_texts + [generate_prose(rng, 20) for _ in range(600)]
    labels_df = create_labels_df(
        spark, "toxic", [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    model = toxicity.train(table(spark, enumerate(texts)), labels_df)
    terms = np.unique(extract_sentence_terms(" ".join(insults))[2])
    assert len(terms) > 5_000 and np.isin(terms, model.vocabulary).all()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("aé漢", min_size=1, max_size=9),
    st.text("aé漢", max_size=3),
    st.text("aé漢", max_size=3),
)
def test_words_share_one_term_per_common_stem(prefix, suffix, other_suffix):
    word = prefix + suffix
    other_word = prefix + other_suffix
    num_stems = sum(
        word[:n] == other_word[:n]
        for n in range(4, min(len(word), len(other_word), 7) + 1)
    )
    assert len(
        np.intersect1d(
            extract_sentence_terms(word)[2], extract_sentence_terms(other_word)[2]
        )
    ) == num_stems + (word == other_word)


def test_document_score_is_noisy_or_of_sentence_scores(spark, toxicity_model):
    docs_df = table(spark, [(1, f"{generate_prose(Random(3), 4)}\n{INSULTS[0]}")])
    _, score, sentences = toxicity.score(
        docs_df, toxicity_model, sentence_threshold=0
    ).first()
    assert len(sentences) == 5 and score == pytest.approx(
        1 - np.prod([1 - span.score for span in sentences])
    )


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, odd, toxicity_model):
    scores = dict(
        toxicity.score(odd, toxicity_model).select("doc_id", "score").collect()
    )
    assert scores[900] == scores[901] == scores[902] == 0
    docs_df = table(spark, [*build_edge_case_documents(), (1, INSULTS[1].upper())])
    assert row_multiset(toxicity.drop_toxic(docs_df, toxicity_model)) == row_multiset(
        odd
    )


def test_sharded_quality_training_is_accurate_and_independent_of_partitioning(spark):
    rng = Random(4)
    labels = {n: int(n % 4 > 0) for n in range(600)}
    texts = [
        (n, generate_prose(rng) if label else generate_low_quality_text(rng, n))
        for n, label in labels.items()
    ]
    docs_df = table(spark, texts + build_edge_case_documents())
    train_labels_df = create_labels_df(
        spark, "quality", list(labels.items())[:400] + EDGE_CASE_LABELS
    )
    model = quality_classifier.train(docs_df, train_labels_df, shard_examples=150)
    scores = quality_classifier.score(docs_df, model).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (score >= 0.5) == labels[doc_id]
        for doc_id, score in scores
        if doc_id in range(400, 600)
    )

    retrained_model = quality_classifier.train(
        docs_df.repartition(7), train_labels_df, shard_examples=150
    )
    np.testing.assert_allclose(retrained_model.weights, model.weights, atol=1e-4)


def test_ftrl_without_regularisation_matches_adagrad():
    rng = np.random.default_rng(0)
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0, l2=0)
    z, n, weights, squared_gradient_sum = np.zeros((4, 6))
    for label in rng.integers(0, 2, 50):
        features = rng.normal(size=6)
        optimizer.update(z, n, np.arange(6), features, label)
        gradient = (1 / (1 + np.exp(-weights @ features)) - label) * features
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / (1 + np.sqrt(squared_gradient_sum))
    np.testing.assert_allclose(optimizer.weights(z, n), weights)
    assert not Ftrl(l1=np.abs(z).max()).weights(z, n).any()


def test_sample_respects_limit_and_skips_invalid_or_conflicting_labels(spark, odd):
    sample_df = sample_labelled_docs(
        odd, create_labels_df(spark, "toxic", EDGE_CASE_LABELS), "toxic", 100
    )
    assert row_multiset(sample_df) == row_multiset(
        [
            ("", 0),
            ("", 1),
            *[
                (text, 0)
                for doc_id, text in build_edge_case_documents()
                if doc_id == 906
            ],
        ]
    )
    docs_df = table(spark, [(n, str(n)) for n in range(50)])
    labels_df = create_labels_df(spark, "toxic", [(n, 0) for n in range(99)])
    assert sample_labelled_docs(docs_df, labels_df, "toxic", 20).count() == 20


def test_empty_training_set_gives_non_toxic_and_neutral_quality_scores(
    spark, odd, empty
):
    labels_df = create_labels_df(spark, "toxic", [])
    empty_toxicity_model = toxicity.train(empty, labels_df)
    empty_quality_model = quality_classifier.train(empty, labels_df, "toxic")
    assert toxicity.drop_toxic(odd, empty_toxicity_model).count() == odd.count()
    assert {
        row.score
        for row in quality_classifier.score(odd, empty_quality_model).collect()
    } == {0.5}
    assert (
        toxicity.score(empty, empty_toxicity_model).isEmpty()
        and quality_classifier.score(empty, empty_quality_model).isEmpty()
    )
