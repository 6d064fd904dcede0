"""Toxicity classifier using multiple-instance learning: sentence scores are learned from document labels.

A document is toxic if any of its sentences is, so its score is the noisy-OR of the sentence scores. One
clearly toxic sentence is therefore enough, whereas averaging would dilute it in a long document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, least, lit, log

from lakeward.llm.corpus import sample_labelled_docs
from lakeward.llm.kernels import noisy_or
from lakeward.llm.kernels.noisy_or import SentenceModel
from lakeward.llm.text_functions import text_udf
from lakeward.scratch import scope, materialize

THRESHOLD = 0.3

# A term is a candidate if its toxic-to-clean frequency ratio exceeds this value.
_MIN_RATIO = 7
# Cap the term frequency per document so that a heavily repeated word cannot dominate.
_MAX_USES = 3


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    penalty: float = 0.3,
    steps: int = 150,
) -> SentenceModel:
    """Train a sentence-level model on at most ``max_examples`` documents whose ``label`` is 0 or 1.

    Spark counts the words and stems in the sample and selects those associated with label 1.
    Only the occurrences of those terms are collected for fitting. If there are no positive examples, the
    model classifies nothing as toxic.
    """
    with scope():
        examples = materialize(sample_labelled_docs(docs, labels, label, max_examples))
        terms = _candidate_terms(examples).toArrow().sort_by("term")
        vocabulary = terms["term"].to_numpy()
        bag_udf = text_udf(
            partial(noisy_or.bag, vocabulary),
            "count long, sentences array<long>, terms array<long>",
        )
        bags = (
            examples.select("label", bag_udf("text").alias("bag"))
            .select("label", "bag.*")
            .toArrow()
        )
    columns = (
        pc.list_parent_indices(bags["terms"]),
        pc.list_flatten(bags["sentences"]),
        pc.list_flatten(bags["terms"]),
    )
    entries = tuple(np.asarray(column, np.int64) for column in columns)
    # One sentence can explain a label, so without a prior the document's other toxic terms would get no weight.
    # Rare terms often correlate with the label by chance and add up in long documents, so subtract one standard error.
    prior = (terms["leaning"].to_numpy() - terms["texts"].to_numpy() ** -0.5).clip(0)
    weights, bias = noisy_or.fit(
        bags["label"].to_numpy(),
        bags["count"].to_numpy(),
        entries,
        prior,
        penalty,
        steps,
    )
    return SentenceModel(vocabulary[weights > 0], weights[weights > 0], bias)


def score(
    docs: DataFrame, model: SentenceModel, sentence_threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, sentences)`` for every row.

    ``sentences`` holds the ``start``, ``end`` and ``score`` of each sentence that reaches the threshold.
    Offsets are zero-based code point indices, with ``end`` exclusive. A text without words scores 0.
    """
    return docs.select(
        "doc_id", _score_toxicity(model, sentence_threshold).alias("judged")
    ).select("doc_id", "judged.*")


def drop_toxic(
    docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.where(_score_toxicity(model, threshold)["score"] < threshold)


def _score_toxicity(model: SentenceModel, sentence_threshold: float) -> Column:
    score_fn = partial(model.judge, sentence_threshold=sentence_threshold)
    return text_udf(
        score_fn,
        "score double, sentences array<struct<start:int,end:int,score:double>>",
    )("text")


def _candidate_terms(examples: DataFrame) -> DataFrame:
    """Return ``(term, texts, leaning)``: each candidate's toxic document count and log(frequency ratio / minimum).

    A term must occur in at least two toxic documents. Clean counts use add-one smoothing.
    """
    term_counts_udf = text_udf(
        noisy_or.term_counts, "term array<long>, uses array<long>"
    )
    term_counts = examples.select("label", term_counts_udf("text").alias("counts"))
    term_counts = term_counts.select(
        "label", inline(arrays_zip("counts.term", "counts.uses"))
    )
    term_counts = term_counts.withColumn("uses", least("uses", lit(_MAX_USES)))
    toxic_count = col("label") * col("uses")
    terms = term_counts.groupBy("term").agg(
        F.sum("label").alias("texts"),
        F.sum(toxic_count).alias("toxic"),
        F.sum(col("uses") - toxic_count).alias("clean"),
    )
    terms = materialize(terms)
    total_toxic, total_clean = terms.agg(F.sum("toxic"), F.sum("clean")).first()
    log_ratio = log(
        col("toxic")
        / (col("clean") + 1)
        * (total_clean or 1)
        / (total_toxic or 1)
        / _MIN_RATIO
    )
    candidates = terms.withColumn("leaning", log_ratio).where(
        (col("texts") >= 2) & (col("leaning") > 0)
    )
    return candidates.select("term", "texts", "leaning")
