"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = "doc_id bigint, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tun", "sa", "ri", "po", "ne", "vu", "da"),
    "bb": ("sch", "ver", "ung", "ö", "keit", "zw", "ber", "pf", "ach", "ein"),
    "cc": ("eau", "é", "oux", "qui", "ç", "ment", "oi", "elle", "ier", "gn"),
}


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    """Generate seeded random sentences in a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )


LONG_TEXT = generate_text(120_000, 99)

EDGE_CASE_ROWS = [
    (9001, None, "aa", "web"),
    (9002, "", "aa", "web"),
    (9003, " \t\r\n\x0b\x0c", None, "web"),
    (9004, "12 + 34", None, None),
    (9005, LONG_TEXT, "aa", "web"),
    (9006, generate_text(40, 1), "aa", None),
    (9006, generate_text(40, 1), "aa", None),
    (9007, generate_text(40, 1), None, "web"),
    (-9008, "\U0001f600 Ünï\u00a0cöde\x00 İ \u2028 ΣΑΣ", None, "Web"),
    (None, generate_text(30, 2), "aa", "web"),
    (None, None, None, None),
]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame, filling omitted ``lang`` and ``source`` values with nulls."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], COLUMNS
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns or require quoting."""
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in ("count", "_id", "_salt", "a.b", *names)
        ],
    )
