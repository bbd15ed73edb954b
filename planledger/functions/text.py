"""Helpers for comparing user-entered text, ignoring case and trailing spaces."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces, preserving leading spaces, tabs and accents."""
    return F.lower(F.rtrim(text))


def equals_normalized(left: Column | str, right: Column | str) -> Column:
    """Compare two normalized values with null-safe equality. Never returns null."""
    return F.equal_null(fold(left), fold(right))


def differs_normalized(left: Column | str, right: Column | str) -> Column:
    """Return the negation of :func:`equals_normalized`."""
    return ~equals_normalized(left, right)


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition or flag, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def matches(text: Column | str, *keywords: str) -> Column:
    """Check whether the normalized text equals any keyword. Returns false for null input."""
    return is_true(fold(text).isin([keyword.lower() for keyword in keywords]))


def map_value(key: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a small constant mapping, returning null if it is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)


def append_to_reason_trail(trail: Column | str, tickets: Column) -> Column:
    """Append non-null tickets to a reason trail. Returns null if there is no trail or ticket."""
    has_tickets = F.size(F.array_compact(tickets)) > 0
    return F.when(F.isnotnull(trail) | has_tickets, F.concat_ws("; ", trail, tickets))
