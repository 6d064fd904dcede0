"""Learn human-readable quality rules from labelled documents as a decision list.

Sequential covering learns one rule at a time and removes the documents it covers. A rule is a
conjunction of thresholds on text statistics. It is grown on two thirds of the examples using FOIL
gain, and pruned on the held-out third (Fuernkranz and Widmer, "Incremental Reduced Error Pruning",
1994). Each step is one Spark aggregation over all labelled rows; only histograms are collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnull,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from lakeward.llm.corpus import get_valid_labels
from lakeward.llm.text_statistics import RATIOS
from lakeward.scratch import scope, materialize

FEATURES = ("n_words", *RATIOS)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"

    def column(self) -> Column:
        return (
            col(self.feature) > self.threshold
            if self.above
            else col(self.feature) <= self.threshold
        )


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Document rejection rules, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE WHEN`` expression that returns the text of the first matching rule, or null."""
        case_expr = when(lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(_fits(rule), " AND ".join(map(str, rule)))
        return case_expr


def base_failed() -> Column:
    """Check whether a document fails the fixed rules: too few words, or too many in repeated trigrams."""
    num_words = col("n_words")
    return (num_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )


def learn(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    features: Sequence[str] = FEATURES,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rules to reject documents that pass the fixed rules but have a ``label_col`` of 0.

    ``statistics`` is the output of ``compute_text_statistics``, or any DataFrame with the same counts and
    non-null, non-negative ``features``. Training stops at the first rule whose precision is below
    ``min_precision``. The decision list is empty if there are no documents to reject.
    """
    labelled = (
        statistics.where(~base_failed())
        .select("doc_id", *features)
        .join(get_valid_labels(labels, label_col), "doc_id")
    )
    is_held_out = (pmod(xxhash64("doc_id"), 3) == 0).alias("held_back")
    rules: list[Rule] = []
    with scope():
        examples = materialize(
            labelled.select(
                *features, (col("label") == 0).alias("bad"), is_held_out
            ).hint("rebalance")
        )
        while len(rules) < max_rules:
            unpruned_rule = _grow_rule(
                examples.where(~col("held_back")), features, max_conditions
            )
            if not (
                rule := unpruned_rule
                and _prune_rule(examples, unpruned_rule, min_precision)
            ):
                break
            rules.append(rule)
            examples = examples.where(~_fits(rule))
    return DecisionList(tuple(rules))


def judge(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (the first matching learned rule) and ``kept`` (true if neither applies)."""
    evaluated = statistics.withColumns(
        {"base_failed": base_failed(), "rejected_by": rules.first_match()}
    )
    return evaluated.withColumn("kept", ~col("base_failed") & isnull("rejected_by"))


def _fits(rule: Rule) -> Column:
    return reduce(and_, [condition.column() for condition in rule], lit(True))


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no good documents or no split has positive gain."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        best_split = max(
            _iter_candidate_splits(
                _compute_histograms(examples.where(_fits(rule)), features)
            ),
            default=None,
        )
        if best_split is None:
            break
        _, _, condition, false_positives = best_split
        rule += (condition,)
        if not false_positives:
            break
    return rule


def _compute_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Count bad and good documents per feature in log-scale bins (16 per doubling, regardless of row count)."""
    values = examples.unpivot(
        "bad",
        [col(name).cast("double").alias(name) for name in features],
        "feature",
        "value",
    )
    bins = values.groupBy("feature", floor(16 * log2("value"))).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count_if("bad").alias("bad"),
        count_if(~col("bad")).alias("good"),
    )
    return sorted(bins.collect(), key=lambda row: (row.feature, row.low))


def _iter_candidate_splits(
    histograms: Sequence[Row],
) -> Iterator[tuple[float, float, Condition, int]]:
    """Yield ``(gain, margin, condition, false positives)`` for each positive-gain split between adjacent bins."""
    for feature, rows in groupby(histograms, key=lambda row: row.feature):
        bins = list(rows)
        total_bad = sum(row.bad for row in bins)
        total_good = sum(row.good for row in bins)
        bad_below = good_below = 0
        for lower, upper in pairwise(bins):
            bad_below = bad_below + lower.bad
            good_below = good_below + lower.good
            splits = (False, bad_below, good_below), (
                True,
                total_bad - bad_below,
                total_good - good_below,
            )
            for above, num_bad, num_good in splits:
                if num_bad * total_good > num_good * total_bad:
                    gain = num_bad * math.log(
                        num_bad
                        / (num_bad + num_good)
                        * (total_bad + total_good)
                        / total_bad
                    )
                    condition = Condition(
                        feature, above, _round_between(lower.high, upper.low)
                    )
                    yield gain, 1 - lower.high / upper.low, condition, num_good


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the range."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 7))
    return next(
        (value for value in rounded if abs(value - midpoint) <= (high - low) / 4),
        midpoint,
    )


def _prune_rule(examples: DataFrame, rule: Rule, min_precision: float) -> Rule:
    """Return the shortest prefix of ``rule`` with the best holdout score among those that meet ``min_precision``.

    The result is empty if no prefix qualifies or the best score is negative.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    row_score = when(col("bad"), 1).otherwise(-1)

    def build_metrics(prefix: Rule) -> Column:
        return struct(
            F.sum(when(_fits(prefix) & col("held_back"), row_score).otherwise(0)).alias(
                "worth"
            ),
            (
                (count_if(_fits(prefix) & col("bad")) + 1)
                / (count_if(_fits(prefix)) + 2)
            ).alias("precision"),
        )

    results = examples.select(*map(build_metrics, prefixes)).first()
    eligible = [
        (prefix, metrics)
        for prefix, metrics in zip(prefixes, results, strict=True)
        if metrics.precision >= min_precision
    ]
    prefix, metrics = max(eligible, key=lambda pair: pair[1].worth, default=((), None))
    return prefix if prefix and metrics.worth >= 0 else ()
