"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularized-leader (FTRL)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from lakeward.llm.corpus import dropping_finished_shuffles, sample_labelled_docs
from lakeward.llm.kernels.ftrl import Ftrl, NgramHasher, learn_shard
from lakeward.llm.text_functions import text_udf
from lakeward.scratch import scope, materialize


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per hashed feature. Its size is independent of the corpus."""

    hasher: NgramHasher
    weights: np.ndarray


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 30_000,
    shard_examples: int = 1_000,
    epochs: int = 3,
    hasher: NgramHasher = NgramHasher(),
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on at most ``max_examples`` documents whose ``label_col`` is 0 or 1.

    The sample is hash-partitioned into shards of about ``shard_examples``. In each epoch, every shard
    runs online updates from the shared state and the deltas are averaged (iterative parameter mixing).
    Shard assignment and row order are derived from the content, so the model is unaffected by input
    partitioning or task retries. With no training examples, every text scores 0.5.
    """
    state = np.zeros((2, hasher.size), np.float32)
    with scope(), dropping_finished_shuffles(docs.sparkSession):
        examples = materialize(
            sample_labelled_docs(docs, labels, label_col, max_examples)
        )
        num_shards = max(1, math.ceil(examples.count() / shard_examples))
        row_hash = xxhash64("text", "label")
        shards = examples.repartitionById(
            num_shards, pmod(row_hash, num_shards).cast("int")
        ).sortWithinPartitions(row_hash)
        for _ in range(epochs):
            train_shard = partial(
                learn_shard, hasher=hasher, learner=learner, state=state
            )
            deltas = shards.mapInArrow(train_shard, "coordinate long, z float, n float")
            totals = materialize(
                deltas.groupBy("coordinate").agg(
                    F.sum("z").alias("z"), F.sum("n").alias("n")
                )
            )
            coordinates, z, n = totals.toArrow().columns
            state[:, coordinates.to_numpy()] += np.array([z, n]) / num_shards
    return QualityModel(hasher, learner.weights(*state))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` with each row's probability of label 1. Empty text uses only the intercept."""
    score_udf = text_udf(partial(model.hasher.score, model.weights), "double")
    return docs.select("doc_id", score_udf("text").alias("score"))
