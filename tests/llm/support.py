"""Synthetic documents and reference implementations of logic shared by several operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Synthetic edge cases: nulls, text without words, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "?! ... 12"),
    (-5, "The same row, written twice over."),
    (-5, "The same row, written twice over."),
    (-6, "One text under this id"),
    (-6, "and Another ÉCRIT ici 😀 \0 İ"),
    (None, "A text that has no id at all."),
    (None, None),
]


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    """Sample ``n_words`` random words from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def make_documents(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns to test for name collisions."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in extra_columns})


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that sends rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Arrow|Pandas", plan))
