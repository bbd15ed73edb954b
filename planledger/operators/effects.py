"""Compute the net effect of a sequence of changes on a target's own value, without replaying it.

A configuration change always sets the value, as do tier inserts and deletes. Tier updates apply
only while an amount exists. Any sequence therefore reduces to two changes: the latest one that
determines whether a value exists, and the latest one overall, which supplies that value. Both are
max aggregates, so they can be partially aggregated before a shuffle and merged across
micro-batches.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import is_tier
from planledger.functions.times import timestamp_literal
from planledger.operators.changes import invert
from planledger.operators.live import with_live_tier
from planledger.sources.tables import Tables

_EPOCH = datetime(1970, 1, 1)


def to_steps(
    changes: DataFrame, tables: Tables, undo: Column | None = None
) -> DataFrame:
    """Add ``step``, an ascending execution-order key, and invert the changes matching ``undo``.

    Rollbacks come first, in exact reverse deployment order, which requires ``date_last_deployed``
    in ``changes``. Deployments follow, ordered by build and detail id. Tier changes get the
    ``tier_id`` of their live tier; those without one are no-ops and are dropped.
    """
    if undo is None:
        return filter_applicable_targets(changes, tables).withColumn(
            "step", F.struct("build_id", "detail_id")
        )

    def to_sort_key(column: str) -> Column:
        return (
            F.when(undo, F.bitwise_not(column)).otherwise(F.col(column)).alias(column)
        )

    step = F.struct(
        (~undo).alias("deploys"),
        (undo & F.isnull("date_last_deployed")).alias("undated"),
        F.when(undo, timestamp_literal(_EPOCH) - F.col("date_last_deployed")).alias(
            "age"
        ),
        to_sort_key("build_id"),
        to_sort_key("detail_id"),
    )
    return filter_applicable_targets(invert(changes, undo), tables).withColumn(
        "step", step
    )


def filter_applicable_targets(targets: DataFrame, tables: Tables) -> DataFrame:
    """Add ``tier_id`` and drop tier targets whose plan has no matching live tier."""
    tier_targets = with_live_tier(targets.where(is_tier()), tables).where(
        "tier_id IS NOT NULL"
    )
    return tier_targets.unionByName(targets.where(~is_tier()), allowMissingColumns=True)


def with_effect(steps: DataFrame) -> DataFrame:
    """Add the ``deciding`` and ``last`` structs, whose maxima per target give the net effect."""
    determines_existence = ~is_tier() | (F.col("operation") != "update")
    deciding = F.struct("step", F.isnotnull("new_value").alias("leaves_value"))
    return steps.withColumns(
        {
            "deciding": F.when(determines_existence, deciding),
            "last": F.struct("step", "new_value", "build_id"),
        }
    )


def compute_net_effects(
    steps: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate steps by key into the ``deciding`` and ``last`` step, plus any ``extra_aggs``."""
    max_aggs = (F.max(name).alias(name) for name in ("deciding", "last"))
    return with_effect(steps).groupBy(*key).agg(*max_aggs, *extra_aggs)


def value_after(initial_value: Column | str) -> Column:
    """Return the target's own value after applying a net effect to ``initial_value``."""
    has_value = F.coalesce("deciding.leaves_value", F.isnotnull(initial_value))
    return F.when(has_value, F.coalesce("last.new_value", initial_value))
