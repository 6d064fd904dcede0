"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Near duplicates are found with a partition-based edit-distance join (Li et al., "Pass-Join", 2011).
Each line is split into ``max_edits + 1`` segments, so any line within ``max_edits`` contains at least
one segment unchanged, at nearly the same offset. Each distinct line indexes its segments by length
class and probes with the substrings that could be segments of an equal-length or slightly shorter line.

Candidate generation shuffles only hashes. Text is fetched only for lines that share a bucket. Each is
verified against the bucket's earliest members in small batches, until it matches or no candidates remain.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from lakeward.llm.corpus import (
    hamming_distance,
    document_key,
    to_keyed_rows,
    pivot_cutoff,
    let,
    pivot_counts,
    staged,
    lookup_texts,
)
from lakeward.llm.kernels import edits
from lakeward.llm.text_functions import text_udf
from lakeward.operators.joins import lookup_join
from lakeward.scratch import materialize

MAX_EDITS = 2
MIN_LENGTH = 20

# Buckets with at most this many lines are not worth splitting.
_BUCKET_SPLIT_THRESHOLD = 8


def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove duplicate lines and return ``(doc_id, text, exact_lines, near_lines)`` for each row.

    ``exact_lines`` and ``near_lines`` hold the zero-based numbers of the removed lines. Text is split
    on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Lines are
    ordered by ``doc_id`` and line number. A line is removed if it equals or is within ``max_edits`` of
    any earlier line, even one that was itself removed. Lines shorter than ``min_length`` characters
    only match exactly, and blank lines are always kept. Text with no duplicate lines is unchanged,
    including null; text with every line removed becomes an empty string.
    """
    joined = _with_duplicate_lines(docs, max_edits, min_length)
    removed_cols = [
        coalesce(name, array().cast("array<int>")).alias(name)
        for name in ("exact_lines", "near_lines")
    ]
    return joined.select("row.doc_id", _remaining_text().alias("text"), *removed_cols)


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``docs`` with the text from ``deduplicate_lines``, dropping rows that become blank as a result."""
    deduplicated = _with_duplicate_lines(docs, max_edits, min_length).select(
        col("row").withField("text", _remaining_text()).alias("row"),
        isnull("exact_lines").alias("untouched"),
    )
    return deduplicated.where(
        col("untouched") | col("row.text").rlike(r"[^ \t\r\n]")
    ).select("row.*")


def _with_duplicate_lines(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and less than min_length")
    return to_keyed_rows(docs).join(
        _find_duplicate_lines(docs, max_edits, min_length), "document", "left"
    )


def _remaining_text() -> Column:
    def join_remaining(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), concat("exact_lines", "near_lines")
        )
        return array_join(transform(line_numbers, lambda i: lines[i]), "\n")

    return when(isnull("exact_lines"), col("row.text")).otherwise(
        let(split("row.text", "\n"), join_remaining)
    )


@staged
def _find_duplicate_lines(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return ``(document, exact_lines, near_lines)`` for documents with at least one duplicate line."""
    texts = docs.select(document_key(), "text")
    lines = _explode_lines(texts).select("*", F.length("line").alias("length"))
    keys = when(col("length") >= min_length, _substring_keys(max_edits))
    hashed = lines.select(
        "spot", "length", unhex(md5("line")).alias("digest"), keys.alias("keys")
    )
    hashed = materialize(hashed.withColumn("id", monotonically_increasing_id()))

    positions = hashed.drop("keys")
    position_bounds = positions.groupBy("digest").agg(
        F.min("spot").alias("first"), F.max("spot").alias("last")
    )
    duplicate_digests = position_bounds.where(col("first") != col("last")).select(
        "digest", "first"
    )
    exact = materialize(
        lookup_join(positions, duplicate_digests, "digest")
        .where("spot != first")
        .select("id", "spot")
    )
    members = materialize(
        _build_candidate_buckets(
            hashed.select("id", "keys").join(exact, "id", "left_anti"),
            positions,
            max_edits,
        )
    )
    near = _find_near_duplicate_lines(texts, members, max_edits)

    duplicates = exact.select("spot", lit(True).alias("exact")).union(
        near.withColumn("exact", lit(False))
    )
    return duplicates.groupBy("spot.document").agg(
        sort_array(collect_set(when(col("exact"), col("spot.number")))).alias(
            "exact_lines"
        ),
        sort_array(collect_set(when(~col("exact"), col("spot.number")))).alias(
            "near_lines"
        ),
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return ``(spot, line)`` for each non-blank line. ``spot`` is the line's position and sorts in corpus order."""
    exploded = texts.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = exploded.select(
        struct("document", "number").alias("spot"),
        btrim("line", lit(" \t\r")).alias("line"),
    )
    return lines.where(col("line") != "")


def _substring_keys(max_edits: int) -> Column:
    """Return a line's probe keys. The first ``max_edits + 1`` are the index keys of its own segments.

    A line within ``max_edits`` has an unchanged segment with no more edits than segments on either
    side of it. This bounds the shift, and anchors the first segment to the start and the last to the end.
    """

    def build_class_keys(length_class: Column) -> Column:
        segment_length = floor(length_class / (max_edits + 1)).cast("int")

        def hash_segment(segment: int, shift: int) -> Column:
            start = (
                segment * segment_length + shift
                if segment < max_edits
                else col("length") - segment_length
            )
            return xxhash64(
                length_class, lit(segment), substring("line", start + 1, segment_length)
            )

        index_keys = [hash_segment(segment, 0) for segment in range(max_edits + 1)]
        return array(
            *index_keys,
            *[
                hash_segment(n, shift)
                for n in range(max_edits)
                for shift in range(-n, n + 1)
                if shift
            ],
        )

    length_classes = array(
        *[_length_class(col("length") - delta) for delta in range(max_edits + 1)]
    )
    return flatten(transform(array_distinct(length_classes), build_class_keys))


def _length_class(length: Column) -> Column:
    """Round ``length`` down to four significant bits, so one segment size and key set covers the whole class."""
    return length - length % F.pow(
        2, greatest(F.length(F.bin(length)) - 4, lit(0))
    ).cast("int")


def _build_candidate_buckets(
    distinct_lines: DataFrame, positions: DataFrame, max_edits: int
) -> DataFrame:
    """Return ``(key, spot, indexed)``, bucketing indexed lines and matching probes by segment and length."""
    probes = distinct_lines.select("id", posexplode("keys").alias("place", "key"))
    probes = probes.select("key", "id", (col("place") <= max_edits).alias("indexed"))
    index = probes.where("indexed").groupBy("key").agg(F.min("id").alias("owner"))
    matches = lookup_join(probes, index, "key").where(col("id") != col("owner"))
    index_entry = struct(col("owner").alias("id"), lit(True).alias("indexed"))
    members = matches.select("key", inline(array(struct("id", "indexed"), index_entry)))
    length_delta = explode(sequence(lit(0), lit(max_edits))).alias("shorter")
    by_length = members.join(positions, "id").select("*", length_delta)
    buckets = by_length.groupBy(
        xxhash64("key", col("length") - col("shorter")).alias("key"), "spot"
    )
    return buckets.agg(bool_or(col("indexed") & (col("shorter") == 0)).alias("indexed"))


def _find_near_duplicate_lines(
    texts: DataFrame, members: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of ``members`` within ``max_edits`` of an earlier line in any of their buckets."""
    members = materialize(
        _filter_unresolved_buckets(
            members.withColumn("open", lit(True)), count("*").alias("members")
        )
    )
    lines = materialize(
        _explode_lines(lookup_texts(members.select("spot.document"), texts)).join(
            members, "spot", "left_semi"
        )
    )
    pending = materialize(_split_large_buckets(members, lines, max_edits))
    matches = [pending.select("spot").limit(0)]
    for num_pivots in pivot_counts():
        pending = _filter_unresolved_buckets(
            pending, pivot_cutoff(col("spot"), num_pivots)
        )
        pending = materialize(
            pending.withColumn("is_pivot", col("spot") <= col("last_pivot")).drop(
                "last_pivot"
            )
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, matches)
        matches.append(
            materialize(
                _match_by_edit_distance(
                    pending.where("open"), pending.where("is_pivot"), lines, max_edits
                )
            )
        )
        remaining = pending.where("NOT is_pivot").join(
            matches[-1].withColumn("settled", lit(True)), "spot", "left"
        )
        pending = remaining.withColumn("open", col("open") & isnull("settled")).drop(
            "settled"
        )


def _split_large_buckets(
    members: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Split large buckets, such as those of templated lines, by ``views`` hash. Near duplicates share at least one."""
    schema = "views array<long>, characters array<long>, pairs array<long>"
    signature = text_udf(partial(edits.outline, limit=max_edits), schema)("line").alias(
        "outline"
    )
    with_signatures = members.join(lines.select("spot", signature), "spot").select(
        "*", "outline.*"
    )
    sub_bucket_keys = transform("views", lambda view: xxhash64("key", view))
    keys = when(col("members") > _BUCKET_SPLIT_THRESHOLD, sub_bucket_keys).otherwise(
        array("key")
    )
    return with_signatures.select(
        explode(keys).alias("key"), "spot", "indexed", "open", "characters", "pairs"
    )


def _filter_unresolved_buckets(members: DataFrame, agg_expr: Column) -> DataFrame:
    """Keep buckets with an indexed line and an unmatched line after the first, adding ``agg_expr`` to each member."""
    is_unresolved = (F.max(when(col("open"), col("spot"))) > F.min("spot")) & bool_or(
        "indexed"
    )
    buckets = members.groupBy("key").agg(is_unresolved.alias("undecided"), agg_expr)
    return lookup_join(members, buckets.where("undecided").drop("undecided"), "key")


def _match_by_edit_distance(
    candidates: DataFrame, pivots: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of ``candidates`` within ``max_edits`` of an earlier pivot in the same bucket."""
    pairs = candidates.join(
        pivots.select("key", struct("*").alias("pivot")), "key"
    ).where(
        (col("pivot.spot") < col("spot"))
        & (col("indexed") | col("pivot.indexed"))
        & (hamming_distance("characters", edits.PARITY_WORDS) <= 2 * max_edits)
        & (hamming_distance("pairs", edits.PARITY_WORDS) <= 4 * max_edits)
    )
    pairs = pairs.select("spot", col("pivot.spot").alias("earlier")).distinct()
    line_pairs = pairs.join(lines, "spot").join(
        lines.toDF("earlier", "earlier_line"), "earlier"
    )
    edit_distance = text_udf(partial(edits.banded_distance, limit=max_edits), "int")
    return (
        line_pairs.where(edit_distance("line", "earlier_line") <= max_edits)
        .select("spot")
        .distinct()
    )
