"""Aggregates that combine map-side, so a hot key's rows are never all shuffled to one task."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has more than one distinct value, counting null as a value.

    Comparing 64-bit hashes allows hash aggregation; strings would force a sort-based aggregate.
    """
    return F.min(F.xxhash64(value)) != F.max(F.xxhash64(value))


def set_fingerprint(*columns: Column | str) -> Column:
    """Return a fixed-size fingerprint (row count and 128-bit hash) of a group of distinct rows.

    The fingerprint is independent of row order. Rows are serialized to JSON first because Spark's
    hash functions skip nulls, which would make (null, 1) and (1, null) collide.
    """
    row_json = F.to_json(F.struct(*columns))
    return F.struct(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64(F.lit("low"), row_json)).alias("low"),
        F.bit_xor(F.xxhash64(F.lit("high"), row_json)).alias("high"),
    )
