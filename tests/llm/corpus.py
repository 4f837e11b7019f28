"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import frame

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "é", "vor", "ny", "pa", "dü", "os")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "place",
    "variant",
    "hash",
    "size",
    "score",
    "fold",
    "start",
    "failures",
    "row_id",
    "_salt",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random text that is unlikely to contain repeated word n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [30, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two WORDS ",
    "no break space\u0085 　 \x1c\x00 stays  \n\n",
    "ÉTÉ ΟΔΟΣ İstanbul é 日本語のテキスト 🙂🙂 it's <|endoftext|> 12,50.",
    "echo " * 300,
    "x" * 3000,
    generate_text(25_000, seed=999),
]


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return (doc_id, text) rows that include nulls, a duplicate row and two different texts with the same ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate = (first_id + 50, generate_text(40, seed=998))
    return [
        *rows,
        duplicate,
        duplicate,
        (first_id + 50, generate_text(40, seed=997)),
        (None, generate_text(30, seed=996)),
        (None, None),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        frame(spark, rows, schema)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
        .repartition(3)
    )
