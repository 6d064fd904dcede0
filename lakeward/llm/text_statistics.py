"""Text counts and ratios for quality filtering, computed per row without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
)

from lakeward.llm.corpus import let, text_or_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Output column -> regex for the characters it counts.
_CHARACTER_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
}

# Output column -> (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, counts and ``RATIOS`` for each row. All statistics are 0 for text with no words.

    Words are split on ASCII whitespace and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once.
    """
    texts = docs.select("doc_id", text_or_empty())
    tokenized = texts.select(
        "doc_id",
        regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    ).withColumn("letters", array_join("words", ""))
    counts = tokenized.select(
        "doc_id",
        size("words").alias("n_words"),
        length("letters").alias("word_chars"),
        *[
            regexp_count("letters", lit(pattern)).alias(name)
            for name, pattern in _CHARACTER_PATTERNS.items()
        ],
        size("lines").alias("n_lines"),
        (size("lines") - size(array_distinct("lines"))).alias("n_dup_lines"),
        let(col("words"), _count_repeated_words).alias("n_repeat_words"),
    )
    counts = counts.withColumns(
        {name: col(name).cast("long") for name in counts.columns[1:]}
    )
    return counts.withColumns(
        {name: coalesce(try_divide(*ratio), lit(0.0)) for name, ratio in RATIOS.items()}
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicates adjacent, so the cost is O(n log n)."""

    def build_trigram(word: Column, start: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[start + 1], words[start + 2]).alias("run"),
            start.alias("start"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return (entry["run"] == get(trigrams, i - 1)["run"]) | (
                entry["run"] == get(trigrams, i + 1)["run"]
            )

        positions = transform(
            F.filter(trigrams, is_repeated)["start"],
            lambda start: array(start, start + 1, start + 2),
        )
        return size(array_distinct(flatten(positions)))

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return let(sort_array(transform(start_words, build_trigram)), count_covered_words)
