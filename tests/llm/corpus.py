"""Small test corpora. All words, including the insults, are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeward.scratch import local_table

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "sk")
]
INSULTS = ["grobnak", "snivelwort", "dunderplonk", "mudgrub"]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "score row document key node size count label line length slot rule verdict words found offset".split()

Document = tuple[int | None, str | None]


def generate_words(rng: Random, num_words: int) -> list[str]:
    return rng.choices(VOCABULARY, k=num_words)


def generate_sentence(rng: Random, *extra_words: str) -> str:
    return (
        " ".join(
            [
                *generate_words(rng, rng.randint(2, 6)),
                *extra_words,
                *generate_words(rng, 3),
            ]
        ).capitalize()
        + "."
    )


def generate_prose(rng: Random, num_sentences: int = 12) -> str:
    return " ".join(generate_sentence(rng) for _ in range(num_sentences))


def generate_low_quality_text(rng: Random, noise_type: int) -> str:
    """Generate prose corrupted with symbols, all-caps words or repetition."""
    add_noise = [
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
        lambda word: " ".join([word] * 9),
    ][noise_type % 3]
    return " ".join(map(add_noise, generate_prose(rng).split()))


def build_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blanks, a very long text, a duplicate row and a duplicate ID."""
    rng = Random(0)
    duplicate_row = (905, generate_prose(rng))
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\r\n"),
        (903, " ".join(generate_words(rng, 60_000))),
        (904, "İ ẞ ΟΔΟΣ 😀 é \x00 <|endoftext|> it's\x0b\x1c漢字。"),
        duplicate_row,
        duplicate_row,
        (906, generate_prose(rng)),
        (906, generate_prose(rng)),
        (None, generate_prose(rng)),
        (None, None),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to expose name collisions."""
    return (
        local_table(spark, rows, schema)
        .withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra")))
        .repartition(3)
    )


def create_labels_df(
    spark: SparkSession, label_col: str, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return table(spark, labels, f"doc_id long, {label_col} int")
