"""Jobs that check which deployed builds can be rolled back, and what blocks the others."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.aggregates import set_fingerprint
from planledger.model import TARGET_KEY
from planledger.operators.cascade import simulate_cascading_rollback
from planledger.operators.changes import (
    get_build_changes,
    check_drift,
    filter_to_builds,
)
from planledger.operators.graphs import find_reachable_nodes
from planledger.operators.impact import find_incentive_type_changes
from planledger.operators.keyed import keep_latest_per_key, lookup
from planledger.operators.patches import build_write_steps
from planledger.operators.registry import Guard, decide_actions
from planledger.sources.scratch import materialize
from planledger.sources.store import open_tables


def drift_guard(
    spark: SparkSession, data_dir: str, build_ids: Collection[int] | None = None
) -> DataFrame:
    """Check whether live values still match what the given deployed builds (default: all) wrote."""
    tables = filter_to_builds(open_tables(spark, data_dir), build_ids)
    deployed = tables.builds.where("is_deployed").select("build_id")
    return check_drift(deployed, get_build_changes(deployed, tables), tables)


def rollback_impact_preview(
    spark: SparkSession,
    data_dir: str,
    guard: Guard = Guard.DRIFT,
    build_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return the entities whose incentive type the requested or given rollbacks would change.

    The guard checks only a build's own targets, so a rollback that passes it can still leave
    an entity inconsistent with values set by later builds.
    """
    tables = filter_to_builds(open_tables(spark, data_dir), build_ids)
    actions = materialize(decide_actions(tables, build_ids, rollback=True, guard=guard))
    builds = actions.where("action = 'rolled_back'")
    changes = get_build_changes(builds, tables, ["ticket", "date_last_deployed"])
    return find_incentive_type_changes(
        build_write_steps(changes, tables, undo=F.lit(True)), tables
    )


def rollback_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a guarded rollback of every deployed build, newest first, and return the outcomes.

    A build is ``unlocked`` if it passes the guard only because newer builds were rolled back.
    Nothing is published.
    """
    tables = open_tables(spark, data_dir)
    deployed = tables.builds.where("is_deployed").select("build_id")
    passes_guard = F.col("at_turn") == 0
    return (
        deployed.join(simulate_cascading_rollback(tables), "build_id", "left")
        .fillna(0)
        .select(
            "build_id",
            F.when(passes_guard, "rolled_back").otherwise("refused").alias("outcome"),
            F.col("at_turn").alias("drifted_changes"),
            (passes_guard & (F.col("at_start") > 0)).alias("unlocked"),
        )
    )


def rollback_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested rollback, find the later builds transitively linked by shared targets."""
    tables = open_tables(spark, data_dir)
    sort_key = F.struct("date_last_deployed", "build_id")
    deployed = tables.builds.where("is_deployed").withColumn("node", sort_key)
    build_targets = materialize(
        get_build_changes(deployed, tables, ["node"])
        .select(*TARGET_KEY, "node")
        .distinct()
    )

    # Targets with the same set of builds produce identical edges, so deduplicate them. This
    # avoids pairing copies of a large build once per target.
    shared_targets = (
        build_targets.groupBy(*TARGET_KEY)
        .agg(set_fingerprint("node.build_id").alias("queue"))
        .where("queue.size > 1")
    )
    shared_targets = keep_latest_per_key(
        shared_targets, ["queue"], F.struct(*TARGET_KEY)
    )
    queues = materialize(
        lookup(build_targets, shared_targets, TARGET_KEY, "inner").select(
            "queue", "node"
        )
    )
    return find_reachable_nodes(
        queues, deployed.where("rollback_requested").select("node")
    ).selectExpr(
        "origin.build_id",
        "node.build_id AS prerequisite_build_id",
        "directly AS shares_target",
    )
