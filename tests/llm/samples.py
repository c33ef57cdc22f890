"""Synthetic test corpora. All texts, turns and credentials are fake."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "copy",
    "row_key",
    "content",
    "digest",
    "address",
    "vertex",
    "root",
    "bucket",
    "block",
    "offset",
    "size",
    "origin",
    "stratum",
    "end",
    "body",
    "kept",
    "first_id",
    "_range",
    "odd.name",
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vor", "ne", "di", "pa", "zé", "gu")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random sentences with little overlap between seeds."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choices(["", ",", "."], [16, 1, 2])[0]
        )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return (id, text, language, source) rows with nulls, blank and very long texts, and duplicate IDs and rows."""
    duplicate_row = (7, generate_text(7, 60), "en", "web")
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\r\n\x0b\x0c", "en", None),
        (4, "Word", None, None),
        (5, " word\n", "de", "news"),
        (
            6,
            "nb sp \x1c Ünï 日本語 😀 a\x00b  <|endoftext|> it's 12,5%\n\n",
            "de",
            "news",
        ),
        duplicate_row,
        duplicate_row,
        (7, generate_text(8, 60), "en", "news"),
        (None, generate_text(9, 60), "en", "web"),
        (None, None, None, None),
        (None, generate_text(10, 50), "fr", "Éditions"),
        (-11, generate_text(10, 50), "fr", "Éditions"),
        (12, generate_text(12, 190_000), "en", "books"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, language, source) rows."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return create_local_df(
        spark,
        [(*row, len(row[1]) if row[1] else None) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could conflict with the operators' intermediate columns."""
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def create_data_dir(data_dir: Path, table_name: str, df: DataFrame) -> str:
    """Create a data directory containing one Parquet table and return its path."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(df.toArrow(), data_dir / f"{table_name}.parquet")
    return str(data_dir)
