"""Helpers to join narrow results back to wide rows and filter rows without shuffling the text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.operators.keyed import lookup, get_shuffle_partitions
from planledger.sources.scratch import materialize

MAX_BROADCAST_BYTES_SETTING = "spark.planledger.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 32 << 20

# Skewed keys are salted into buckets no larger than the average task size divided by this value.
_SALTS_PER_TASK = 4


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame's JSON size is within the session limit.

    Larger DataFrames use a shuffle join, where adaptive query execution splits skewed keys.
    """
    max_bytes = df.sparkSession.conf.get(MAX_BROADCAST_BYTES_SETTING, None)
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return (
        F.broadcast(df)
        if size_bytes <= int(max_bytes or _DEFAULT_MAX_BROADCAST_BYTES)
        else df
    )


class DocumentSet:
    """A set of ``doc_id`` values, including null, stored as a bitmap of 64-bit words.

    For dense ids, the bitmap can be broadcast even when a plain id list would be far too large.
    """

    def __init__(self, members: DataFrame):
        bitmap = members.groupBy(self._word().alias("word")).agg(
            F.bit_or(self._bit()).alias("bits")
        )
        self._words = broadcast_if_small(materialize(bitmap))

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return df.join(self._words, self._holds(), "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set."""
        return df.join(self._words, self._holds(), "left_anti")

    def _holds(self) -> Column:
        is_set = self._words["bits"].bitwiseAND(self._bit()) != 0
        return (self._words["word"] == self._word()) & is_set

    @staticmethod
    def _word() -> Column:
        return F.coalesce(
            F.shiftright(F.col("doc_id").cast("bigint"), 6), F.lit(1 << 62)
        )

    @staticmethod
    def _bit() -> Column:
        return F.expr("shiftleft(1L, int(coalesce(doc_id, 0) & 63))")


def find_skewed_keys(sample: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the skewed keys, each with its number of salt buckets in ``stripes``.

    Key frequencies are estimated from a sample, so they may affect the plan but never the result.
    There are at most four skewed keys per shuffle partition, so they are safe to broadcast.
    """
    counts = materialize(sample.groupBy(*key).count())
    total_salts = _SALTS_PER_TASK * get_shuffle_partitions(sample.sparkSession)
    fraction = F.try_divide("count", counts.agg(F.sum("count")).scalar())
    salts = counts.where("count > 1").select(
        *key, F.ceil(fraction * total_salts).alias("stripes")
    )
    return salts.where("stripes > 1")


def with_salt(df: DataFrame, skewed_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the ``skewed_keys`` columns and a ``stripe`` salt column (0 for non-skewed keys)."""
    salt = F.coalesce(F.pmod(F.xxhash64(*df.columns), "stripes"), F.lit(0))
    return lookup(df, F.broadcast(skewed_keys), key).withColumn("stripe", salt)


def is_in_sample(fraction: Column | float) -> Column:
    """Return a predicate that deterministically samples a fraction of documents by id hash."""
    return F.pmod(F.xxhash64("doc_id", F.lit("lot")), 1 << 40) < F.lit(fraction) * (
        1 << 40
    )
