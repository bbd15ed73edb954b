"""Jobs that modify the live tables. Results are read back from the published snapshot."""

from collections.abc import Collection
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.changes import operation
from planledger.functions.text import differs_normalized
from planledger.model import DEFAULT_RUN_CONTEXT, TARGET_KEY, Run
from planledger.operators.changes import get_build_changes, prune_to_build_range
from planledger.operators.keyed import lookup
from planledger.operators.live import live_values, filter_to_owners, with_own_value
from planledger.operators.registry import Guard
from planledger.sources.scratch import materialize
from planledger.sources.store import Replace, Snapshot, Store, open_store
from planledger.workflows.deploy import get_actions_since, deploy, roll_back, run_builds
from planledger.workflows.release import release

# Tables modified by a deploy, mapped to the columns the recovery check uses for control totals.
_CONTROL_TOTAL_COLUMNS = {
    "setting_values": ["value_id"],
    "incentive_amounts": ["amount_id", "amount", "modified_reason"],
    "builds": ["is_deployed"],
}


def deploy_builds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    build_ids: Collection[int] | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Deploy the pending builds, and return all explicitly set values.

    ``last_build_id`` is populated only for values written by this run.
    """
    snapshot = deploy(open_store(spark, data_dir, store_dir), run, build_ids)
    values = live_values(snapshot.tables, ["last_build_id", "last_version"])
    run_build_id = F.when(
        F.col("last_version") == snapshot.version, F.col("last_build_id")
    )
    return values.select(*TARGET_KEY, "value", run_build_id.alias("last_build_id"))


def rollback_builds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    build_ids: Collection[int] | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Roll back the requested builds unless they drifted, and return before and after values."""
    store = open_store(spark, data_dir, store_dir)
    after = roll_back(store, run, build_ids)
    before = store.snapshot(after.version - 1)
    builds = get_actions_since(after, before.version).withColumnRenamed(
        "action", "outcome"
    )
    changes = get_build_changes(
        builds, prune_to_build_range(after.tables, builds), ["outcome"]
    )
    changes = changes.select("detail_id", "build_id", *TARGET_KEY, "outcome")
    return lookup(
        changes,
        materialize(_get_before_after_values(changes, before, after)),
        TARGET_KEY,
    )


def deploy_or_undo_builds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    build_ids: Collection[int] | None = None,
    rollback: bool | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Force the requested rollbacks, then deploy the pending builds, and return the net changes.

    Pass ``rollback=True`` to only roll back, or ``rollback=False`` to only deploy.
    """
    store = open_store(spark, data_dir, store_dir)
    after = run_builds(store, run, build_ids, rollback, Guard.NONE)
    before = store.snapshot(after.version - 1)
    builds = get_actions_since(after, before.version)
    changes = get_build_changes(builds, prune_to_build_range(after.tables, builds))
    return (
        _get_before_after_values(changes, before, after)
        .where(differs_normalized("value_before", "value_after"))
        .withColumn("net_operation", operation("value_after", "value_before"))
    )


def release_sheets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sheet_ids: Collection[int] | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Validate, build and deploy the backlog of sheets, and return this release's net changes."""
    snapshot = release(open_store(spark, data_dir, store_dir), run, sheet_ids)
    return (
        snapshot.read("release_log")
        .where(F.col("version") == snapshot.version)
        .drop("version")
    )


def resume_stopped_deploy(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Check failure recovery on a copy of the data: interrupt a deploy, resume it, then rerun it.

    Returns the control totals visible to a reader after each phase, to verify that deploys are
    atomic on the cluster's file system.
    """
    draft = open_store(spark, data_dir).begin()
    draft.write(
        *(Replace(table, draft.read(table)) for table in _CONTROL_TOTAL_COLUMNS)
    )
    root = draft.publish().store.root

    snapshots = {"before": Store(spark, root).snapshot()}
    with suppress(_SimulatedOutage):
        deploy(_FailingStore(spark, root), run)
    snapshots["stopped"] = Store(spark, root).snapshot()
    for phase in ("resumed", "rerun"):
        deploy(Store(spark, root), run)
        snapshots[phase] = Store(spark, root).snapshot()
    return _compute_control_totals(snapshots)


class _SimulatedOutage(Exception):
    pass


class _FailingStore(Store):
    """A store that simulates an outage on writes to any table except ``setting_values``."""

    def write_folder(self, table: str, df: DataFrame) -> str:
        if table != "setting_values":
            raise _SimulatedOutage(table)
        return super().write_folder(table, df)


def _compute_control_totals(snapshots: dict[str, Snapshot]) -> DataFrame:
    table_dfs = (
        snapshot.read(table).select(F.lit(phase).alias("phase"), *columns)
        for phase, snapshot in snapshots.items()
        for table, columns in _CONTROL_TOTAL_COLUMNS.items()
    )
    spark = snapshots["before"].store.spark
    phases_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(snapshots))).alias("phase")
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, True), table_dfs, phases_df
    )
    return combined_df.groupBy("phase").agg(
        F.count("value_id").alias("setting_rows"),
        F.count("amount_id").alias("amount_rows"),
        F.zeroifnull(F.sum(F.col("amount").cast("decimal(38,2)"))).alias(
            "amount_total"
        ),
        F.zeroifnull(F.sum(F.length("modified_reason"))).alias("reason_characters"),
        F.count_if("is_deployed").alias("deployed_builds"),
    )


def _get_before_after_values(
    changes: DataFrame, before: Snapshot, after: Snapshot
) -> DataFrame:
    """Return each changed target with its explicitly set value in both snapshots."""
    df = targets = materialize(changes.select(*TARGET_KEY).distinct())
    for name, snapshot in (("value_before", before), ("value_after", after)):
        df = with_own_value(
            df, live_values(filter_to_owners(snapshot.tables, targets)), name
        )
    return df
