"""Deploy and roll back builds."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.times import timestamp_literal
from planledger.model import Run
from planledger.operators.changes import (
    get_build_details,
    prune_to_build_range,
    filter_to_builds,
    unusable,
    filter_valid_changes,
    flag_settings_without_code,
)
from planledger.operators.patches import (
    build_amounts_patch,
    build_settings_patch,
    build_write_steps,
)
from planledger.operators.registry import Guard, apply_actions, decide_actions
from planledger.sources.scratch import materialize, scratch_scope
from planledger.sources.store import Append, Draft, Merge, Snapshot, Store
from planledger.sources.tables import SCHEMAS, Tables


@scratch_scope()
def run_builds(
    store: Store,
    run: Run,
    build_ids: Collection[int] | None = None,
    rollback: bool | None = None,
    guard: Guard = Guard.DRIFT,
) -> Snapshot:
    """Deploy builds (``rollback=False``), roll them back (``True``), or process the whole queue.

    Settings, amounts and the registry are published atomically. Every selected build, including
    refused ones, gets a row in ``run_log``. Repeating the last run with no intervening table
    writes is a no-op and returns the version that run published.
    """
    idempotency_key = repr((run, build_ids and sorted(build_ids), rollback, guard.name))
    draft = store.begin()
    last_key, last_version = draft.marks.get("last_run", (None, None))
    if idempotency_key == last_key and draft.agrees_with(
        last_snapshot := store.snapshot(last_version), SCHEMAS
    ):
        return last_snapshot
    tables = filter_to_builds(draft.tables, build_ids)
    execute_actions(
        draft,
        materialize(decide_actions(tables, build_ids, rollback, guard)),
        tables,
        run,
    )
    draft.marks["last_run"] = (idempotency_key, draft.version)
    return draft.publish()


def deploy(
    store: Store, run: Run, build_ids: Collection[int] | None = None
) -> Snapshot:
    """Deploy the given builds, by default all pending ones, in id order."""
    return run_builds(store, run, build_ids, rollback=False)


def roll_back(
    store: Store,
    run: Run,
    build_ids: Collection[int] | None = None,
    guard: Guard = Guard.DRIFT,
) -> Snapshot:
    """Roll back the given builds, by default all marked for rollback, unless blocked by ``guard``."""
    return run_builds(store, run, build_ids, rollback=True, guard=guard)


def execute_actions(draft: Draft, actions: DataFrame, tables: Tables, run: Run) -> None:
    """Execute the ``action`` of each materialized registry row and write the results to the draft.

    Upserted settings and amounts record the draft's version in ``last_version``. Details that can't
    be applied go to ``quarantine``: invalid details, and settings for a procedure without a code.
    """
    accepted = actions.where("action <> 'refused'")
    passthrough_columns = ["action", "ticket", "date_last_deployed"]
    details = get_build_details(
        accepted, prune_to_build_range(tables, accepted), passthrough_columns
    )
    steps = build_write_steps(
        filter_valid_changes(details), tables, undo=F.col("action") == "rolled_back"
    )
    version_columns = {"last_version": F.lit(draft.version)}
    settings = build_settings_patch(steps, tables, run).withColumns(version_columns)
    amounts = build_amounts_patch(steps, tables, run).withColumns(version_columns)
    log_rows = actions.select(
        F.lit(draft.version).alias("version"),
        "build_id",
        "action",
        timestamp_literal(run.time).alias("run_at"),
        F.lit(run.user).alias("run_by"),
    )
    draft.write(
        Merge("setting_values", settings, ["value_id"]),
        Merge("incentive_amounts", amounts, ["amount_id"]),
        Merge("builds", apply_actions(accepted, run).drop("action"), ["build_id"]),
        Merge(
            "quarantine", unusable(flag_settings_without_code(details)), ["detail_id"]
        ),
        Append("run_log", log_rows),
    )


def get_actions_since(snapshot: Snapshot, version: int) -> DataFrame:
    """Return each ``build_id`` and ``action`` logged after ``version``, up to the snapshot."""
    if "run_log" not in snapshot:
        return (
            snapshot.read("builds")
            .limit(0)
            .select("build_id", F.lit("none").alias("action"))
        )
    return (
        snapshot.read("run_log")
        .where(F.col("version") > version)
        .select("build_id", "action")
    )
