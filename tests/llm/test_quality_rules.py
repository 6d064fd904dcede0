"""Tests for text statistics, checked against a pure-Python reference, and the quality rules learned from them."""

import re
from collections import Counter
from random import Random

from lakeward.llm import quality_rules
from lakeward.llm.quality_rules import Condition, DecisionList
from lakeward.llm.text_statistics import compute_text_statistics
from tests.builders import row_multiset, get_executed_plan
from tests.llm.corpus import (
    generate_low_quality_text,
    create_labels_df,
    build_edge_case_documents,
    generate_prose,
    table,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def compute_expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference_without_udfs_or_shuffle(spark):
    random = Random(1)
    fragments = [
        "a",
        "b",
        "a ",
        "b ",
        " ",
        "\n",
        "\r",
        "\x0c",
        "#",
        "<>",
        "😀",
        " ",
        " ",
    ]
    docs = (
        [(n, "".join(random.choices(fragments, k=n))) for n in range(150)]
        + build_edge_case_documents()
        + [(0, "a a a a")]
    )
    statistics = compute_text_statistics(table(spark, docs)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert row_multiset(statistics) == row_multiset(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in docs
    )
    plan = get_executed_plan(
        compute_text_statistics(
            spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_learns_a_conjunction_and_a_second_rule_from_noisy_labels(spark):
    random = Random(2)
    rows = [
        (n, 100, 0, random.random(), random.random(), random.random())
        for n in range(4000)
    ]
    ground_truth = {
        n: not (x > 0.6 and y <= 0.3 or z > 0.9) for n, _, _, x, y, z in rows
    }
    labels = [
        (n, int(ground_truth[n] != (random.random() < 0.02))) for n in range(3000)
    ]
    statistics = table(
        spark,
        rows,
        "doc_id long, n_words long, n_repeat_words long, x double, y double, z double",
    )
    model = quality_rules.learn(
        statistics, create_labels_df(spark, "quality", labels), features=("x", "y", "z")
    )
    rule_conditions = [
        {(condition.feature, condition.above) for condition in rule}
        for rule in model.rules[:2]
    ]
    assert any({("x", True), ("y", False)} <= rule for rule in rule_conditions) and any(
        ("z", True) in rule for rule in rule_conditions
    )
    held_out = quality_rules.judge(statistics, model).where("doc_id >= 3000").collect()
    assert sum(row.kept == ground_truth[row.doc_id] for row in held_out) >= 970


def test_rejects_low_quality_text_and_keeps_prose(spark):
    random = Random(3)
    ground_truth = {n: n % 4 > 0 for n in range(200)}
    statistics = compute_text_statistics(
        table(
            spark,
            [
                (
                    n,
                    (
                        generate_prose(random)
                        if ground_truth[n]
                        else generate_low_quality_text(random, n)
                    ),
                )
                for n in ground_truth
            ],
        )
    )
    model = quality_rules.learn(
        statistics,
        create_labels_df(
            spark, "quality", [(n, int(ground_truth[n])) for n in range(120)]
        ),
    )
    assert (
        dict(quality_rules.judge(statistics, model).select("doc_id", "kept").collect())
        == ground_truth
    )


def test_rejected_by_reports_first_matching_rule(spark):
    single_long_line_rule = Condition("n_words", True, 2), Condition(
        "n_lines", False, 1
    )
    rules = DecisionList((single_long_line_rule, (Condition("n_words", True, 1),)))
    verdicts = quality_rules.judge(
        compute_text_statistics(table(spark, enumerate(["a", "a b", "a b c"]))), rules
    )
    rejection_reasons = [
        row.rejected_by for row in verdicts.orderBy("doc_id").collect()
    ]
    assert rejection_reasons == [None, "n_words > 1", "n_words > 2 AND n_lines <= 1"]


def test_only_fixed_rules_apply_without_low_quality_examples(spark, odd, empty):
    labels = create_labels_df(
        spark, "quality", [(None, 0), (903, None), (905, 1), (905, 1)]
    )
    for docs in (odd, empty):
        model = quality_rules.learn(compute_text_statistics(docs), labels)
        verdicts = quality_rules.judge(compute_text_statistics(docs), model).collect()
        assert not model.rules and len(verdicts) == docs.count()
        assert all(
            row.kept == (not row.base_failed) == (row.n_words >= 50) for row in verdicts
        )
