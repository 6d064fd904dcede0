"""Pack tokenized documents into training sequences to minimize padding."""

from __future__ import annotations

import math
import os
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lakeward.llm.corpus import text_or_empty
from lakeward.llm.kernels import bins, tokens
from lakeward.scratch import materialize
from lakeward.settings import ConfigurationError

CAPACITY = 2048


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError("name the tokenizers' folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, with ``ids`` encoded as little-endian uint32.
    ``tokenizer_path`` points to a ``tokenizers`` JSON file and is only read on the driver. Empty text
    yields one piece containing only ``end_id``, and duplicate rows yield duplicate pieces.
    ``word_by_word`` caches token IDs per word, which is several times faster but only correct for
    tokenizers that discard whitespace.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenize = partial(
        tokens.cut_pieces,
        definition=tokenizer_json,
        word_by_word=word_by_word,
        end_id=end_id,
        capacity=capacity,
    )
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence using sum-of-squares bin packing.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Pieces are hash-partitioned
    into shards of about ``shard_pieces``, so each shard follows the corpus's length distribution. A task
    packs one shard at a time using only the lengths, at a cost of about one partially filled sequence
    per shard. Pieces of equal length are placed in ID order.
    """
    rows = materialize(
        pieces.select(
            monotonically_increasing_id().alias("slot"), struct("*").alias("row")
        )
    )
    num_pieces, num_valid = rows.agg(
        count("*"), count_if(col("row.length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces do not have a length of 1 to {capacity}"
        )
    num_shards = max(1, math.ceil(num_pieces / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        return bins.pack_shard(shard, capacity)

    lengths = rows.select("slot", "row.doc_id", "row.piece", "row.length")
    sharded = lengths.withColumn(
        "shard", pmod(xxhash64(coalesce("doc_id", "slot"), "piece"), num_shards)
    )
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "slot long, shard long, bin long, offset long"
    )
    sequence_id = col("bin") * num_shards + col("shard")
    packed_row = (
        col("row")
        .withField("sequence_id", sequence_id)
        .withField("offset", col("offset"))
    )
    return (
        rows.join(assignments, "slot").select(packed_row.alias("row")).select("row.*")
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into unpadded sequences, returning ``(sequence_id, ids, doc_ids, offsets)``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
