"""Detect and remove test set contamination in training documents.

Test items are tokenised into words and compiled into a generalised suffix automaton. Each task streams
its documents through it, tracking the longest match that ends at each word. The corpus is not
shuffled, and the cost per word is independent of the number of items.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from lakeward.llm.corpus import to_keyed_rows, text_or_empty
from lakeward.llm.kernels import automaton
from lakeward.llm.text_functions import text_udf
from lakeward.scratch import materialize

_MATCH_RESULT_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, spans array<struct<start:int,end:int>>, "
    "rest string, rejoined boolean"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: an n-gram must have at least ``min_words`` words or cover ``min_coverage`` of its item.

    Each automaton indexes about ``automaton_bytes`` of item text and uses roughly 120 times that in memory.
    Larger item sets are partitioned across several automata, each with its own pass over the corpus.
    """

    min_words: int = 10
    min_coverage: float = 1.0
    automaton_bytes: int = 1 << 20


def find_contamination(
    docs_df: DataFrame, items_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Match each row against ``(item_id, text)`` items and return ``(doc_id, n_words, n_hit, item_ids, spans, text)``.

    Words are sequences of ASCII alphanumeric and non-ASCII characters, with only A-Z lowercased.
    ``spans`` holds the zero-based, half-open ranges of matched words, and ``text`` has those spans
    removed. ``item_ids`` are sorted strings, with null ids mapped to the empty string. Items with
    no words never match.
    """
    matches_df = _scan_documents(
        docs_df, _partition_items(items_df, config.automaton_bytes), config
    )
    text = coalesce("found.rest", "row.text").alias("text")
    return matches_df.select(
        "row.doc_id",
        "found.n_words",
        "found.n_hit",
        "found.item_ids",
        "found.spans",
        text,
    )


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_match_ratio: float = 0.5,
) -> DataFrame:
    """Remove matched spans from the documents so that no output text matches a test item.

    A row is dropped if it loses more than ``max_match_ratio`` of its words, or if removing a span creates
    a new match, as when one test item is nested inside another. Rows without a match, including
    those with null or empty text, are unchanged.
    """
    item_partitions = _partition_items(items_df, config.automaton_bytes)
    is_usable = (col("found.n_hit") <= max_match_ratio * col("found.n_words")) & ~col(
        "found.rejoined"
    )
    row = col("row").withField("text", coalesce("found.rest", "row.text")).alias("row")
    cleaned_df = (
        _scan_documents(docs_df, item_partitions, config)
        .where(is_usable)
        .select(row, isnotnull("found.rest").alias("cut"))
    )
    if len(item_partitions) == 1:
        return cleaned_df.select("row.*")
    # Only the last automaton has checked the text after span removal, so recheck it against the others.
    cleaned_df = materialize(cleaned_df)
    rechecked_df = _scan_documents(
        cleaned_df.where("cut").select("row.*"), item_partitions[:-1], config
    ).where("found.n_hit = 0")
    return (
        cleaned_df.where("NOT cut").select("row.*").union(rechecked_df.select("row.*"))
    )


def _scan_documents(
    docs_df: DataFrame, item_partitions: list[DataFrame], config: MatchConfig
) -> DataFrame:
    """Scan once per item partition and return ``(row, found)``. The final pass merges in the earlier matches."""
    keyed_df = to_keyed_rows(docs_df)
    no_matches = lit(None).cast(f"array<struct<{_MATCH_RESULT_SCHEMA}>>")
    *earlier_partitions, last_partition = item_partitions
    if not earlier_partitions:
        return keyed_df.select(
            "row", _build_match_column(last_partition, config, no_matches)
        )
    scan_dfs = (
        keyed_df.select("document", _build_match_column(partition, config, no_matches))
        for partition in earlier_partitions
    )
    matches_df = reduce(
        DataFrame.union,
        [materialize(scan_df.where(col("found.n_hit") > 0)) for scan_df in scan_dfs],
    )
    earlier_matches_df = matches_df.groupBy("document").agg(
        collect_set(struct("found.spans", "found.item_ids")).alias("earlier")
    )
    return keyed_df.join(earlier_matches_df, "document", "left").select(
        "row", _build_match_column(last_partition, config, col("earlier"))
    )


def _partition_items(items_df: DataFrame, partition_bytes: int) -> list[DataFrame]:
    normalised_df = items_df.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item"), text_or_empty()
    ).distinct()
    num_partitions = max(
        1,
        math.ceil(
            (normalised_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / partition_bytes
        ),
    )
    return [
        normalised_df.where(
            pmod(xxhash64("item", "text"), num_partitions) == partition_id
        )
        for partition_id in range(num_partitions)
    ]


def _build_match_column(
    items_df: DataFrame, config: MatchConfig, earlier_matches: Column
) -> Column:
    matcher = automaton.ItemMatcher(
        items_df.collect(), config.min_words, config.min_coverage
    )
    return text_udf(partial(automaton.inspect, matcher), _MATCH_RESULT_SCHEMA)(
        "row.text", earlier_matches
    ).alias("found")
