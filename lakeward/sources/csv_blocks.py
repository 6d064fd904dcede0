"""Split CSV files into blocks of complete rows.

A block is ``(object_key, status, header_row, rows_before, rows)``: consecutive records from one file
as raw text, the number of preceding records, and the file's header and status. A small file is a
single block. A large file is split into multiple blocks so that no task has to parse all of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    first,
    get,
    greatest,
    inline,
    isnull,
    lag,
    last,
    left,
    length,
    lit,
    sort_array,
    struct,
    substr,
    when,
)

from lakeward.functions.csv_text import (
    has_unclosed_quote,
    split_rows,
    text_of,
    strip_bom,
)
from lakeward.functions.records import with_columns_evaluated_once
from lakeward.scratch import materialize

READABLE = "ok"


def files_to_blocks(contents: DataFrame) -> DataFrame:
    """Convert each ``(object_key, body)`` row into a single block."""
    files = with_columns_evaluated_once(
        contents, {"lines": split_rows(text_of(strip_bom(col("body"))))}
    )
    with_metadata = files.withColumns(
        {
            "not_utf8": col("lines").isNull(),
            "open_quote": has_unclosed_quote("lines"),
            "header_row": get("lines", 0),
            "lines_before": lit(0).cast("long"),
        }
    )
    return _as_blocks(with_metadata)


def blocks_of_pieces(
    pieces: DataFrame, decode: Callable[[Column], Column] = text_of
) -> DataFrame:
    """Build blocks from ``(object_key, piece, body)`` file chunks, which may be split after any line ending.

    ``decode`` converts bytes to text with LF-terminated rows, or to null if they are not valid UTF-8.
    """
    body = when(col("piece") == 0, strip_bom(col("body"))).otherwise(col("body"))
    decoded_chunks = materialize(
        pieces.select("object_key", "piece", decode(body).alias("text"))
    )
    states = materialize(_quote_states(decoded_chunks))
    # Exclude malformed files: an unclosed quote would collect the rest of the file into a single row.
    is_malformed = col("not_utf8") | col("open_quote")
    aligned = _align_to_rows(
        decoded_chunks.join(states.where(~is_malformed), ["object_key", "piece"])
    )
    blocks = materialize(
        aligned.select("object_key", "piece", split_rows("text").alias("lines"))
    )

    running_window = Window.partitionBy("object_key").orderBy("piece")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_summaries = blocks.select(
        "object_key",
        "piece",
        array_size("lines").alias("line_count"),
        get("lines", 0).alias("first_line"),
    )
    metadata = block_summaries.select(
        "object_key",
        "piece",
        first("first_line", ignorenulls=True).over(file_window).alias("header_row"),
        (F.sum("line_count").over(running_window) - col("line_count")).alias(
            "lines_before"
        ),
    )
    malformed = states.where(is_malformed & (col("piece") == 0)).select(
        "object_key", "not_utf8", "open_quote"
    )
    return _as_blocks(
        blocks.join(metadata, ["object_key", "piece"]).unionByName(
            malformed, allowMissingColumns=True
        )
    )


def _as_blocks(df: DataFrame) -> DataFrame:
    status = (
        when(col("not_utf8"), "not_utf8")
        .when(col("open_quote"), "open_quote")
        .when(col("header_row").isNull(), "no_header")
        .otherwise(READABLE)
    )
    is_readable = col("status") == READABLE
    first_record_pos = when(col("lines_before") == 0, 2).otherwise(1)
    return df.withColumn("status", status).select(
        "object_key",
        "status",
        when(is_readable, col("header_row")).alias("header_row"),
        greatest(col("lines_before") - 1, lit(0)).alias("rows_before"),
        when(
            is_readable, F.slice("lines", first_record_pos, array_size("lines"))
        ).alias("rows"),
    )


def _rows_if_inside_quotes() -> Column:
    return split_rows(concat(lit('"'), "text"))


def _quote_states(decoded_chunks: DataFrame) -> DataFrame:
    """Determine whether each chunk starts ``inside`` a quoted cell, and in which chunk that row began.

    Each chunk is parsed twice, as if starting outside and inside quotes. If both parses end in the
    same state, the end state is independent of earlier chunks; otherwise the chunk preserves or
    flips the incoming state. This reduces the problem to a running parity over a few flags per
    chunk. ``not_utf8`` and ``open_quote`` apply to the whole file.
    """
    transitions = decoded_chunks.withColumn(
        "continued", _rows_if_inside_quotes()
    ).select(
        "object_key",
        "piece",
        isnull("text").alias("broken"),
        has_unclosed_quote(split_rows("text")).alias("opens"),
        has_unclosed_quote("continued").alias("stays_open"),
        (array_size("continued") == 1).alias("one_row"),
    )
    running_window = Window.partitionBy("object_key").orderBy("piece")
    segment_window = Window.partitionBy("object_key", "stretch").orderBy("piece")
    states = (
        transitions.withColumn(
            "stretch", count_if(col("opens") == col("stays_open")).over(running_window)
        )
        .withColumn("ends_inside", count_if("opens").over(segment_window) % 2 == 1)
        .withColumn("inside", lag("ends_inside", 1, False).over(running_window))
    )
    has_row_start = ~(col("inside") & col("one_row") & col("stays_open"))
    start_chunk = F.max(when(has_row_start, col("piece"))).over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return states.select(
        "object_key",
        "piece",
        "inside",
        start_chunk.alias("row_began"),
        F.max("broken").over(file_window).alias("not_utf8"),
        last("ends_inside").over(file_window).alias("open_quote"),
    )


def _align_to_rows(pieces: DataFrame) -> DataFrame:
    """Move the remainder of each row that was split inside quotes to the chunk where the row began."""
    remainder_length = when(
        col("inside"), length(get(_rows_if_inside_quotes(), 0)) - 1
    ).otherwise(0)
    fragments = array(
        struct(
            coalesce("row_began", "piece").alias("owner"),
            left("text", "overhang").alias("part"),
        ),
        struct(
            col("piece").alias("owner"),
            substr("text", col("overhang") + 1).alias("part"),
        ),
    )
    fragments_df = pieces.withColumn("overhang", remainder_length).select(
        "object_key", "piece", inline(fragments)
    )
    reassembled = fragments_df.groupBy("object_key", "owner").agg(
        array_join(sort_array(collect_list(struct("piece", "part")))["part"], "").alias(
            "text"
        )
    )
    return reassembled.withColumnRenamed("owner", "piece")
