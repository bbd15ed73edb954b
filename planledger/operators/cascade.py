"""Simulate drift-checked rollbacks of the full history, where each rollback affects the next.

Whether a build can be rolled back depends on the outcome of every newer build on its targets, so
builds connected through shared targets must be processed sequentially. Separate connected
components are processed in parallel.

A component too large for one task is split into blocks of consecutive builds and solved by
fixed-point iteration. Each iteration derives every block's starting values from the currently
assumed outcomes, then replays all blocks in parallel. All blocks up to and including the first
one whose outcomes change started from correct values, so they have converged and are excluded
from later iterations.

A visit is a (build, target) pair, and ``turn`` is a build's position in the rollback order of its
component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.text import fold, is_true
from planledger.model import TARGET_KEY
from planledger.operators.changes import get_deployed_changes, has_drifted
from planledger.operators.effects import compute_net_effects, to_steps, value_after
from planledger.operators.graphs import connected_components
from planledger.operators.keyed import lookup, with_exists_flag
from planledger.operators.live import live_values, with_own_value
from planledger.operators.ordered import (
    with_window_columns,
    last_preceding,
    get_max_group_rows,
    next_row,
    previous_row,
    sum_preceding,
)
from planledger.sources.scratch import IterationScope, materialize
from planledger.sources.tables import Tables

_BLOCK_KEY = ["component", "block"]
_OUTCOME_KEY = [*_BLOCK_KEY, "build_id"]


def simulate_cascading_rollback(tables: Tables) -> DataFrame:
    """Count drifted changes for each deployed build that has changes.

    ``at_turn`` is the count when the rollback reaches the build, and ``at_start`` is the count
    before any rollback.
    """
    steps = to_steps(get_deployed_changes(tables), tables, undo=F.lit(True))
    steps = with_own_value(steps, live_values(tables), "live_value")
    normalized = [
        fold(name).alias(name) for name in ("new_value", "old_value", "live_value")
    ]
    steps = materialize(
        steps.select("build_id", *TARGET_KEY, "step", "operation", *normalized)
    )

    visits = materialize(_with_blocks(materialize(_build_target_visits(steps))))
    rejected = _find_rejected_builds(visits)

    join_keys = ["build_id", *TARGET_KEY]
    observed = _with_observed_value(visits, rejected).select(
        *join_keys, F.struct("found").alias("visit")
    )
    value_at_rollback = F.when(F.isnull("visit"), F.col("live_value")).otherwise(
        F.col("visit.found")
    )
    return (
        lookup(steps, observed, join_keys)
        .groupBy("build_id")
        .agg(
            F.count_if(has_drifted("old_value", value_at_rollback)).alias("at_turn"),
            F.count_if(has_drifted("old_value", "live_value")).alias("at_start"),
        )
    )


def _find_rejected_builds(visits: DataFrame) -> DataFrame:
    """Return the ``build_id``, component and block of each rollback rejected due to drift."""
    # No rollback precedes a target's first visit, so drift there is a safe initial assumption.
    rejected = visits.where(F.isnull("previous") & _is_drifted("live_value")).select(
        *_OUTCOME_KEY
    )
    iterations = IterationScope()
    with iterations.next():
        visits = materialize(_with_observed_value(visits, rejected))
    while True:
        with iterations.next():
            converged = rejected.join(
                visits.select(*_BLOCK_KEY).distinct(), _BLOCK_KEY, "left_anti"
            )
            prev_rejected, rejected = rejected, materialize(
                converged.unionByName(_replay_blocks(visits))
            )
            changed = prev_rejected.subtract(rejected).union(
                rejected.subtract(prev_rejected)
            )
            first_changed_blocks = changed.groupBy("component").agg(
                F.min("block").alias("first_change")
            )
            visits = lookup(visits, first_changed_blocks, ["component"], "inner")
            # The first predicate is pushed down to the scan, and most components have only block 0.
            if visits.where("block > 0 AND block > first_change").isEmpty():
                return rejected
            visits = materialize(
                _get_unresolved_visits(
                    visits.drop("found", "shared_in_block"), rejected
                )
            )


def _get_unresolved_visits(visits: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return visits after ``first_change``, using the converged blocks' results as live values."""
    unresolved = _with_observed_value(visits, rejected).where("block > first_change")
    unresolved = materialize(unresolved.drop("first_change", "live_value"))
    start_values = unresolved.groupBy(*TARGET_KEY).agg(
        F.min_by("found", "turn").alias("live_value")
    )
    return lookup(unresolved, start_values, TARGET_KEY)


def _build_target_visits(steps: DataFrame) -> DataFrame:
    """Compute the expected values and net rollback effect per build and target.

    Targets used by only one build can't affect any outcome and are dropped, unless they drifted.
    """
    visits = compute_net_effects(
        steps,
        ["build_id", *TARGET_KEY, "live_value"],
        F.min("old_value").alias("least_expected"),
        F.max("old_value").alias("greatest_expected"),
    ).selectExpr(
        "* EXCEPT (deciding, last)",
        "last.step",
        "deciding.leaves_value",
        "last.new_value",
    )
    adjacent_builds = {
        "previous": previous_row("build_id"),
        "following": next_row("build_id"),
    }
    visits = with_window_columns(
        visits, TARGET_KEY, ["step"], sized_by=steps, **adjacent_builds
    )
    is_shared = F.isnotnull("previous") | F.isnotnull("following")
    return visits.where(is_shared | _is_drifted("live_value")).drop("following")


def _with_blocks(visits: DataFrame) -> DataFrame:
    """Add each build's component, its ``turn`` in that component, and the block it starts in."""
    edges = visits.selectExpr("previous.build_id AS source", "build_id AS dest")
    components = connected_components(edges).withColumnRenamed("node", "build_id")
    builds = (
        visits.groupBy("build_id")
        .agg(F.min("step").alias("step"), F.count("*").alias("size"))
        .join(components, "build_id", "left")
        .withColumn("component", F.coalesce("component", "build_id"))
    )
    positions = with_window_columns(
        builds, ["component"], ["step"], components, turn=sum_preceding(F.col("size"))
    )
    block_expr = f"turn DIV {get_max_group_rows(visits.sparkSession)} AS block"
    positions = positions.selectExpr("build_id", "component", "turn", block_expr)
    return lookup(visits.drop("step"), positions, ["build_id"])


def _is_drifted(value_column: str) -> Column:
    return is_true(
        F.expr(
            f"least_expected <> {value_column} OR greatest_expected <> {value_column}"
        )
    )


def _with_observed_value(visits: DataFrame, rejected: DataFrame) -> DataFrame:
    """Add the value each visit observes when all but the ``rejected`` builds are rolled back."""
    is_rolled_back = ~F.col("refused")
    determines_presence = is_rolled_back & F.isnotnull("leaves_value")
    window_columns = {
        "deciding": last_preceding(
            F.when(determines_presence, F.struct("leaves_value"))
        ),
        "last": last_preceding(F.when(is_rolled_back, F.struct("new_value"))),
        "before": previous_row("block"),
        "after": next_row("block"),
    }
    flagged = with_exists_flag(visits, rejected, ["build_id"], "refused")
    return with_window_columns(
        flagged, TARGET_KEY, ["turn"], sized_by=visits, **window_columns
    ).select(
        *visits.columns,
        value_after("live_value").alias("found"),
        F.expr("block <=> before.block OR block <=> after.block").alias(
            "shared_in_block"
        ),
    )


def _replay_blocks(visits: DataFrame) -> DataFrame:
    """Replay each block starting from its ``found`` values and return the rejected builds."""

    def replay_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("turn")
        columns = {name: block[name].to_numpy() for name in block.column_names}
        _, first_indices, target_indices = np.unique(
            columns["target"], return_index=True, return_inverse=True
        )
        values = columns["found"][first_indices]
        _, build_starts = np.unique(columns["turn"], return_index=True)
        is_rejected = np.zeros(len(block), bool)
        for build_slice in map(slice, build_starts, [*build_starts[1:], None]):
            observed = values[target_indices[build_slice]]
            expected = columns["least_expected"][build_slice]
            differs = (observed != expected) | (
                observed != columns["greatest_expected"][build_slice]
            )
            drifted = differs & (observed != 0) & (expected != 0)
            if drifted.any() or columns["drifted_elsewhere"][build_slice.start]:
                is_rejected[build_slice.start] = True
            else:
                write_mask = columns["decides"][build_slice] | (observed != 0)
                values[target_indices[build_slice][write_mask]] = columns["new_value"][
                    build_slice
                ][write_mask]
        return block.filter(is_rejected).select(_OUTCOME_KEY)

    # Targets used by only one build in a block need no sequential replay. Only the last build can
    # overflow a block, so at most twice the block size remains, however large that build is.
    rejected_upfront = visits.where(
        ~F.col("shared_in_block") & _is_drifted("found")
    ).select(*_OUTCOME_KEY)
    shared = visits.where("shared_in_block").select(
        *_OUTCOME_KEY,
        "turn",
        F.xxhash64(*TARGET_KEY).alias("target"),
        F.isnotnull("leaves_value").alias("decides"),
        *(
            _encode_value(name)
            for name in ("found", "least_expected", "greatest_expected", "new_value")
        ),
    )
    shared = with_exists_flag(
        shared, rejected_upfront, ["build_id"], "drifted_elsewhere"
    )
    rejected_in_replay = shared.groupBy(*_BLOCK_KEY).applyInArrow(
        replay_block, rejected_upfront.schema
    )
    return rejected_upfront.union(rejected_in_replay).distinct()


def _encode_value(value_column: str) -> Column:
    """Hash a column to a non-zero integer, encoding null as 0."""
    return (
        F.when(F.isnotnull(value_column), F.xxhash64(value_column).bitwiseOR(1))
        .otherwise(0)
        .alias(value_column)
    )
