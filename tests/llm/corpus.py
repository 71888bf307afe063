"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from watchtally.sources.tables import create_config_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    row key draw group range weight base shard slot copy position count spans rest digest kept score language margin
    component_id n_words scope point distance name cdf ticket others first node root ids start a.b""".split()

_SYLLABLES = "ka lo mi ren tu sa vel do ni par es ul".split()


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [84, 8, 5, 3])[0] for word in words
    ).rstrip()


def apply_random_edits(
    text: str, seed: int, n_edits: int, replacements: Sequence[str] = ()
) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = (
            rng.choice(replacements) if replacements else f"new{seed}x{index}"
        )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    records = (
        {"lang": "xx", "source": "web"}
        | dict(zip(("doc_id", "text", "lang", "source"), row))
        for row in rows
    )
    return create_config_df(spark, records, DOCUMENTS_SCHEMA).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "xx", "web"),
    (3, " \t\n\x0b\x0c\r", "xx", None),
    (4, "12 34 -- !!", None, "web"),
    (5, "Word", "xx", "web"),
    (6, "word", "xx", "web"),
    (7, "Ünï çödé 日本語 🙂\x00\x1c  it's <|endoftext|>  x \n\n y ", "xx", "web"),
    (8, generate_text(8, 200), "xx", "web"),
    (8, generate_text(8, 200), "xx", "web"),
    (9, generate_text(9, 150), "xx", "web"),
    (9, generate_text(90, 150), "xx", "web"),
    (None, generate_text(10, 120), "xx", "web"),
    (None, None, None, None),
    (11, generate_text(11, 200_000), "xx", "web"),
    (12, "a" * 70_000, "xx", "web"),
    (-(2**63), generate_text(13, 100), None, None),
    (2**63 - 1, generate_text(13, 100), "xx", "web"),
]
