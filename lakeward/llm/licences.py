"""Detects each file's licence from its own notice, falling back to the licence file in the nearest ancestor directory.

Passages and templates are sparse TF-IDF vectors whose cosine similarity is computed by joining on terms.
IDF is computed from the templates alone, so a file's matches do not depend on other files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    length,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from lakeward.functions.keys import file_name, parent_folder
from lakeward.llm.corpus import let, create_literal_df, staged, text_or_empty
from lakeward.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from lakeward.operators.joins import join_ancestor_folders, lookup_join
from lakeward.scratch import materialize

# Limited because the template vectors are broadcast to every task.
MAX_TEMPLATE_CHARACTERS = 4_000_000

_LICENCE_FILE_PATTERN = (
    r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:-[\w.-]+|\.(?:txt|md|rst|lesser))?$"
)
_TERM_PATTERN = r"\p{N}+(?:\.\p{N}+)*+|\p{L}[\p{L}\p{N}]*"
# Lines without a letter or digit, such as a bare comment marker, separate paragraphs.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
# Words that do not help identify a licence.
_STOP_WORDS = "a an and are as at be by for from in is it of on or that the this to was with".split()
# Upper bound on (1 + ln n)² / n, the squared weight per occurrence, for any term count n.
_SQUARED_WEIGHT_PER_USE = 1.48


@staged
def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return ``(doc_id, path, licence, similarity, licence_path)`` for every ``(doc_id, path, text)`` row.

    Every line and paragraph, anywhere in a file, is compared with the ``(licence, text)`` templates, as is
    the full text of files named like ``LICENSE`` or ``COPYING``. The most similar template at or above
    ``min_similarity`` determines the licence. "All rights reserved" applies only if no licence matches,
    and ties are broken by licence name. An unmatched file inherits from the nearest ancestor directory
    with a matched licence file; ``licence_path`` is the file the licence was detected in. Files with a
    null path inherit nothing. If no licence is found, the last three columns are null.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    vectors = materialize(_build_template_vectors(files.sparkSession, templates))
    vocabulary = vectors.agg(collect_set("term")).first()[0]

    passages = _extract_candidate_passages(vocabulary, min_similarity).alias("passages")
    candidates = files.select("doc_id", "path", text_or_empty()).select(
        "doc_id", "path", passages
    )
    candidates = materialize(
        candidates.withColumn("file", monotonically_increasing_id())
    )
    exploded = candidates.select("file", "path", explode("passages").alias("terms"))
    matches = _find_best_matches(
        exploded.select("terms").distinct(), vectors, len(templates), min_similarity
    )
    detected = materialize(
        lookup_join(exploded, matches, "terms")
        .groupBy("file", "path")
        .agg(F.min("match").alias("match"))
    )

    paths = candidates.select("file", "doc_id", "path", _directory())
    resolved = paths.join(
        detected.select("file", struct("match", "path").alias("own")), "file", "left"
    )
    resolved = lookup_join(
        resolved,
        _resolve_inherited_licences(paths.select("directory").distinct(), detected),
        "directory",
        "left",
    )
    effective_licence = coalesce("own", "inherited")
    return resolved.select(
        "doc_id",
        "path",
        effective_licence["match"]["licence"].alias("licence"),
        (1 - effective_licence["match"]["distance"]).alias("similarity"),
        effective_licence["path"].alias("licence_path"),
    )


def _extract_terms(text: Column) -> Column:
    words = regexp_extract_all(
        replace(lower(text), lit("licenc"), lit("licens")), lit(_TERM_PATTERN), 0
    )
    return F.filter(words, lambda word: ~word.isin(_STOP_WORDS))


def _smoothed_idf(templates: int, doc_freq: Column) -> Column:
    return 1 + log((1 + templates) / (1 + doc_freq))


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return ``(template, licence, term, idf, unit)``, where ``unit`` is the L2-normalised TF-IDF weight."""
    df = create_literal_df(
        spark,
        [(str(i), *row) for i, row in enumerate(templates)],
        "template",
        "licence",
        "text",
    )
    counts = (
        df.withColumn("term", explode(_extract_terms(col("text"))))
        .groupBy("template", "licence", "term")
        .count()
    )
    idf = counts.groupBy("term").agg(
        _smoothed_idf(len(templates), count("*")).alias("idf")
    )
    tfidf = counts.join(broadcast(idf), "term").withColumn(
        "weight", (1 + log("count")) * col("idf")
    )
    norms = tfidf.groupBy("template").agg(_l2_norm("weight"))
    unit_weight = (col("weight") / col("norm")).alias("unit")
    return tfidf.join(broadcast(norms), "template").select(
        "template", "licence", "term", "idf", unit_weight
    )


def _l2_norm(weight_col: str) -> Column:
    return sqrt(F.sum(col(weight_col) ** 2)).alias("norm")


def _extract_candidate_passages(
    vocabulary: Sequence[str], min_similarity: float
) -> Column:
    """Return the terms of each passage in ``text`` that could reach ``min_similarity`` with a template.

    Cosine similarity is at most the fraction of the passage's norm that comes from known terms. Unknown
    terms have the highest IDF, so term counts alone bound that fraction, which filters out prose early.
    """
    unknown_factor = min_similarity**2 / _SQUARED_WEIGHT_PER_USE

    def is_candidate(terms: Column) -> Column:
        def has_enough_known_terms(unknown: Column) -> Column:
            known = size(terms) - size(unknown)
            return (known > 0) & (
                known * (1 - min_similarity**2)
                >= unknown_factor * size(array_distinct(unknown))
            )

        return let(
            F.filter(terms, lambda term: ~term.isin(list(vocabulary))),
            has_enough_known_terms,
        )

    full_text = when(_is_licence_file(), array("text")).otherwise(array())
    passages = array_distinct(
        concat(split("text", "\n"), split("text", _PARAGRAPH_BREAK_PATTERN), full_text)
    )
    return F.filter(transform(passages, _extract_terms), is_candidate)


def _find_best_matches(
    passages: DataFrame, vectors: DataFrame, templates: int, min_similarity: float
) -> DataFrame:
    """Return ``(terms, match)`` with the best match, if any, for each distinct passage. Better matches sort first."""
    passages = materialize(
        passages.withColumn("passage", monotonically_increasing_id())
    )
    counts = (
        passages.select("passage", explode("terms").alias("term"))
        .groupBy("passage", "term")
        .count()
    )
    idf = coalesce("idf", _smoothed_idf(templates, lit(0)))
    tfidf = counts.join(
        broadcast(vectors.select("term", "idf").distinct()), "term", "left"
    )
    tfidf = tfidf.select("passage", "term", ((1 + log("count")) * idf).alias("weight"))

    shared_terms = tfidf.join(broadcast(vectors), "term").groupBy(
        "passage", "template", "licence"
    )
    dot_products = shared_terms.agg(F.sum(col("weight") * col("unit")).alias("dot"))
    distance = F.round(1 - col("dot") / col("norm"), 9).alias("distance")
    norms = tfidf.groupBy("passage").agg(_l2_norm("weight"))
    similar_pairs = dot_products.join(norms, "passage").where(
        1 - distance >= min_similarity
    )
    match = struct(
        (col("licence") == ALL_RIGHTS_RESERVED).alias("reserved"), distance, "licence"
    )
    best_matches = similar_pairs.groupBy("passage").agg(F.min(match).alias("match"))
    return passages.join(best_matches, "passage").select("terms", "match")


def _is_licence_file() -> Column:
    return file_name("path").rlike(_LICENCE_FILE_PATTERN)


def _directory() -> Column:
    """Return the parent directory with leading and trailing slashes, so that the root needs no special handling."""
    return concat(lit("/"), parent_folder(regexp_replace("path", "^/+", ""))).alias(
        "directory"
    )


def _resolve_inherited_licences(
    directories: DataFrame, detected: DataFrame
) -> DataFrame:
    """Return ``(directory, inherited)`` with the best licence file in each directory, or else its nearest ancestor."""
    licence_files = detected.where(_is_licence_file()).groupBy(
        _directory().alias("ancestor")
    )
    declared_licences = licence_files.agg(
        F.min(struct("match", "path")).alias("declared")
    )
    ancestors = join_ancestor_folders(
        directories, "directory", declared_licences, "ancestor"
    )
    return ancestors.groupBy("directory").agg(
        max_by("declared", length("ancestor")).alias("inherited")
    )
