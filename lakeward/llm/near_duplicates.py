"""Group near-duplicate documents using locality-sensitive hashing (LSH) on DartMinHash signatures.

Two documents are similar if the weighted Jaccard similarity of their word shingles meets the
threshold, with each shingle weighted by its count. A group is a connected component of similar pairs.

1. Documents with identical shingle counts are collapsed into a single node.
2. Nodes with a matching signature band share a bucket. Exact similarity is computed only against the
   bucket's smallest node, so the cost of a bucket of near duplicates is linear in its size.
3. Buckets that still span several components, e.g. due to a widely quoted passage, are resolved by prefix
   filtering on the rarest shared shingles, a few pivots at a time, until no edge can be missing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from lakeward.llm.corpus import (
    hamming_distance,
    document_key,
    drop_singleton_buckets,
    to_keyed_rows,
    pivot_cutoff,
    pivot_counts,
    staged,
    lookup_texts,
)
from lakeward.llm.kernels import darts
from lakeward.llm.text_functions import text_udf
from lakeward.operators.components import connected_components
from lakeward.operators.joins import lookup_join
from lakeward.scratch import materialize

# Floating-point tolerance, so pairs exactly at the threshold are not dropped.
_EPSILON = 1e-6
_PARITY_WORDS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings. The defaults miss 3 in a million pairs at similarity 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, group_id, group_size, kept)`` for each row.

    ``group_id`` is the smallest ``doc_id`` in the group, and that document is the one kept. Text is
    lowercased and split on whitespace. A text shorter than one shingle only matches texts with the
    same words, so all null, empty and blank texts form one group.
    """
    return _assign_groups(docs, similarity).select(
        "document.doc_id", "group_id", "group_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row of ``docs`` per group, even if the retained row appears more than once."""
    retained_keys = _assign_groups(docs, similarity).where("kept").select("document")
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["document"])
        .join(retained_keys, "document", "left_semi")
        .select("row.*")
    )


@staged
def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(document_key(), "text")
    sketches = materialize(_compute_sketches(texts, similarity))
    nodes = sketches.groupBy("digest").agg(
        F.min(struct("document", "size", "keys")).alias("first")
    )
    nodes = materialize(
        nodes.select("digest", "first.*", monotonically_increasing_id().alias("node"))
    )
    members = materialize(
        drop_singleton_buckets(
            nodes.select("node", "size", explode("keys").alias("key"))
        )
    )
    candidates = materialize(
        nodes.select("document", "node").join(members, "node", "left_semi")
    )
    shingles = materialize(
        _hash_shingle_occurrences(texts, candidates, similarity.shingle_words)
    )
    components = _find_components(members, shingles, similarity.threshold)

    rows = sketches.select("document", "digest").join(
        _with_component(nodes.select("digest", "node"), components), "digest"
    )
    groups = rows.groupBy("component").agg(
        F.min("document").alias("first"), count("*").alias("group_size")
    )
    is_retained = (col("document") == col("first")).alias("kept")
    with_groups = lookup_join(rows, groups, "component")
    return with_groups.select(
        "document", col("first.doc_id").alias("group_id"), "group_size", is_retained
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    compute_sketch = partial(
        darts.sketch,
        shingle_words=similarity.shingle_words,
        bands=similarity.bands,
        band_rows=similarity.band_rows,
    )
    sketch_col = text_udf(compute_sketch, "digest binary, size int, keys array<long>")(
        "text"
    )
    return texts.select("document", sketch_col.alias("sketch")).select(
        "document", "sketch.*"
    )


def _hash_shingle_occurrences(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``(node, cells)``, where ``cells`` holds one hash per shingle occurrence."""
    hash_shingles = text_udf(
        partial(darts.text_cells, shingle_words=shingle_words), "array<long>"
    )
    node_texts = lookup_texts(nodes, texts).join(nodes, "document")
    return node_texts.select("node", hash_shingles("text").alias("cells"))


def _find_components(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(node, component)`` for the graph of all similar pairs that share a bucket."""
    pivots = members.groupBy("key").agg(F.min(struct("size", "node")).alias("pivot"))
    non_pivots = materialize(
        lookup_join(members, pivots, "key").where(col("node") != col("pivot.node"))
    )
    candidates = non_pivots.where(
        col("pivot.size") + _EPSILON >= threshold * col("size")
    )
    components = connected_components(
        _filter_similar_pairs(candidates, shingles, threshold)
    )

    unresolved = shingles.join(
        _filter_multi_component_buckets(_with_component(non_pivots, components)),
        "node",
        "left_semi",
    )
    pending = materialize(
        _build_prefix_index(
            _build_node_profiles(_with_component(unresolved, components)), threshold
        )
    )
    for num_pivots in pivot_counts():
        pending = materialize(_prune_candidates(pending, threshold, num_pivots))
        if pending.isEmpty():
            return components
        pairs = pending.join(
            pending.where("is_pivot").select("key", struct("*").alias("pivot")), "key"
        )
        edges = materialize(
            _filter_similar_pairs(
                pairs.where(_is_candidate(threshold)), shingles, threshold
            )
        )
        pending = pending.where("NOT is_pivot")
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
            pending = _with_component(pending.drop("component"), components)


def _filter_similar_pairs(
    pairs: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Return the node-pivot pairs whose exact Jaccard similarity meets ``threshold``."""
    distinct_pairs = pairs.select("node", col("pivot.node").alias("other")).distinct()
    with_shingles = distinct_pairs.join(shingles, "node").join(
        shingles.toDF("other", "other_cells"), "other"
    )
    overlap = size(array_intersect("cells", "other_cells"))
    is_similar = overlap * (1 + threshold) + _EPSILON >= threshold * (
        size("cells") + size("other_cells")
    )
    return with_shingles.where(is_similar).select("node", "other")


def _build_node_profiles(shingles: DataFrame) -> DataFrame:
    """Collect the shingles each node shares with other components as ``keys`` (rarest first) and a ``parity`` bitmap.

    Among a component's nodes with identical keys, keep only the smallest: it is the most similar to any external node.
    """
    exploded = shingles.select(
        "node", "component", size("cells").alias("size"), explode("cells").alias("key")
    )
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("key", lit(64)).cast("int")
    )
    word_idx = pmod(shiftright("key", 6), lit(_PARITY_WORDS))
    parity = array(
        *[bit_xor(when(word_idx == n, mask).otherwise(0)) for n in range(_PARITY_WORDS)]
    ).alias("parity")
    keys = sort_array(collect_list(struct("holders", "key")))["key"].alias("keys")
    profiles = (
        _filter_multi_component_buckets(exploded)
        .groupBy("node", "component", "size")
        .agg(keys, parity)
    )
    smallest = profiles.groupBy("component", "keys").agg(
        F.min(struct("size", "node", "parity")).alias("smallest")
    )
    return smallest.select("component", "keys", "smallest.*").withColumn(
        "private", col("size") - size("keys")
    )


def _build_prefix_index(profiles: DataFrame, threshold: float) -> DataFrame:
    """Emit a bucket ``key`` for each shingle that could be the rarest one a node shares with a similar node.

    ``rarer`` counts the preceding shingles, including the unshared (``private``) ones; ``rest`` counts the remainder.
    """
    exploded = profiles.select("*", posexplode("keys").alias("before", "key"))
    position = col("private") + col("before")
    entries = exploded.withColumns(
        {"rarer": position, "rest": col("size") - position}
    ).drop("keys", "before")
    return entries.where(_can_meet_threshold(col("rest"), col("rarer"), threshold))


def _is_candidate(threshold: float) -> Column:
    """Check whether an entry could match an earlier ``pivot``. Each differing parity bit implies an unshared shingle."""
    min_difference = (
        col("private")
        + col("pivot.private")
        + hamming_distance("parity", _PARITY_WORDS)
    )
    return (
        (col("component") != col("pivot.component"))
        & (struct("rarer", "node") > struct("pivot.rarer", "pivot.node"))
        & _can_meet_threshold(
            least("rest", "pivot.rest"), col("rarer") + col("pivot.rarer"), threshold
        )
        & _can_meet_threshold(
            (col("size") + col("pivot.size") - min_difference) / 2,
            min_difference,
            threshold,
        )
    )


def _prune_candidates(
    entries: DataFrame, threshold: float, num_pivots: int
) -> DataFrame:
    """Keep entries that could match the top-ranked entry of a multi-component bucket, and flag the next pivots."""
    sort_key = struct("rarer", "node")
    unresolved = _filter_multi_component_buckets(
        entries, F.min("rarer").alias("fewest"), pivot_cutoff(sort_key, num_pivots)
    )
    candidates = unresolved.where(
        _can_meet_threshold(col("rest"), col("rarer") + col("fewest"), threshold)
    )
    return candidates.withColumn("is_pivot", sort_key <= col("last_pivot")).drop(
        "holders", "fewest", "last_pivot"
    )


def _can_meet_threshold(
    max_overlap: Column, min_difference: Column, threshold: float
) -> Column:
    """Check whether two nodes can meet ``threshold``, given bounds on their overlap and symmetric difference."""
    return max_overlap + _EPSILON >= threshold * (max_overlap + min_difference)


def _filter_multi_component_buckets(
    entries: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Keep entries whose ``key`` spans multiple components, adding the bucket size (``holders``) and ``agg_exprs``."""
    is_multi_component = (F.min("component") != F.max("component")).alias("mixed")
    buckets = entries.groupBy("key").agg(
        is_multi_component, count("*").alias("holders"), *agg_exprs
    )
    return lookup_join(entries, buckets.where("mixed").drop("mixed"), "key")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
