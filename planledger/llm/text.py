"""Column expressions for splitting and tokenizing text. Null text is treated as empty."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

# The text hash distinguishes rows that have the same id but different text.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_hash() -> Column:
    """Hash ``text`` to produce the second column of :data:`DOCUMENT_KEY`."""
    return F.xxhash64(null_to_empty("text")).alias("text_hash")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )


def lines(text: Column | str) -> Column:
    """Split text on line feeds. Empty text yields one empty line."""
    return F.split(null_to_empty(text), "\n")


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)


def terms(text: Column | str) -> Column:
    """Extract runs of ASCII alphanumeric and non-ASCII characters, lowercasing ASCII letters."""
    return F.regexp_extract_all(
        ascii_lower(text), F.lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used in array functions."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
