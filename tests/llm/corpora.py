"""Builders for test documents. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.sources.datasets import create_local_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "score kept row key label salt bucket class_id ids start host words n_words document other odd.`name".split()


def generate_text(
    seed: object,
    num_words: int,
    syllables: str = "ta re mi lo su ka ne di po vu an el or",
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def edited(text: str, seed: object, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "?!"),
    (5, "ሰላም 💊 Ünïcode\u00a0and\u2003spaces\r\n<|endoftext|>\x00"),
    (6, generate_text("long", 60_000)),
    (7, "x" * 100_000),
    (8, generate_text("twice", 60)),
    (8, generate_text("twice", 60)),
    (None, generate_text("no id", 60)),
    (-(2**63), generate_text("least", 55)),
    (2**63 - 1, generate_text("greatest", 55)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns that test for name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string").coalesce(
            num_partitions
        )
    )
