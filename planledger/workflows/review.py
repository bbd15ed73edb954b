"""Review each build independently against the current tables, in a single batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.text import differs_normalized
from planledger.model import ENTITY_KEY, TARGET_KEY
from planledger.operators.apply_plans import plan_amount_changes, plan_setting_upserts
from planledger.operators.changes import (
    CHANGE_COLUMNS,
    get_build_changes,
    has_drifted,
    invert,
)
from planledger.operators.effects import to_steps
from planledger.operators.impact import classify_type_change
from planledger.operators.inheritance import (
    compare_with_current,
    own_current_value,
    own_stored_value,
    recorded_basis,
    with_stored_value,
)
from planledger.operators.keyed import with_counts
from planledger.operators.live import MaterializedTables
from planledger.operators.type_states import (
    get_type_affecting_writes,
    compute_entity_deltas,
    with_incentive_types,
)
from planledger.sources.scratch import materialize, scratch_scope
from planledger.sources.store import Replace, Snapshot, Store
from planledger.sources.tables import Tables


@scratch_scope()
def review(tables: Tables, reports: Store) -> Snapshot:
    """Dry-run each build's next action in isolation and publish five reports.

    ``review_settings`` and ``review_amounts`` contain the planned writes, ``review_mismatches`` the
    changes that conflict with current values, ``review_entities`` the entities whose incentive type
    would change, and ``review_verdicts`` the counts and verdict per build. No changes are applied.
    """
    is_rollback = F.col("is_deployed")
    build_columns = ["is_deployed", "import_type", "ticket"]
    tables = MaterializedTables(tables, amount_carry=["modified_reason"])
    changes = get_build_changes(tables.builds, tables, build_columns).select(
        *CHANGE_COLUMNS, *build_columns
    )
    changes = with_stored_value(changes.drop("operation"), tables)
    changes = materialize(changes.withColumn("live_value", own_stored_value()))
    # Builds are evaluated in isolation, so no date is needed to order steps across builds.
    undated_changes = changes.withColumn(
        "date_last_deployed", F.lit(None).cast("timestamp_ntz")
    )
    draft = reports.begin()
    mismatches, type_changes, *_ = draft.write(
        Replace("review_mismatches", _find_mismatches(changes, tables)),
        Replace(
            "review_entities",
            _find_type_changes(to_steps(undated_changes, tables, is_rollback), tables),
        ),
        Replace(
            "review_settings",
            plan_setting_upserts(invert(changes, is_rollback), tables, is_rollback),
        ),
        Replace(
            "review_amounts", plan_amount_changes(invert(changes, is_rollback), tables)
        ),
    )
    draft.write(
        Replace(
            "review_verdicts",
            _compute_verdicts(tables.builds, changes, mismatches, type_changes),
        )
    )
    return draft.publish()


def _find_type_changes(steps: DataFrame, tables: Tables) -> DataFrame:
    deltas = get_type_affecting_writes(steps, tables).withColumn(
        "delta", F.expr("written - live")
    )
    states = {"type_before": F.col("state"), "type_after": F.expr("state + delta")}
    incentive_types = with_incentive_types(
        compute_entity_deltas(deltas, tables, ["build_id"]), tables, **states
    )
    return incentive_types.where("type_before <> type_after").select(
        "build_id", *ENTITY_KEY, *states, classify_type_change().alias("effect")
    )


def _find_mismatches(changes: DataFrame, tables: Tables) -> DataFrame:
    """Return deployed changes that have drifted and undeployed changes with a stale old value."""
    is_rollback = F.col("is_deployed")
    current_value = F.when(is_rollback, own_current_value()).otherwise(recorded_basis())
    is_stale = differs_normalized("old_value", "today")
    is_mismatch = F.when(is_rollback, has_drifted("new_value", "today")).otherwise(
        is_stale
    )
    mismatches = (
        compare_with_current(changes, tables)
        .withColumn("today", current_value)
        .where(is_mismatch)
    )
    return mismatches.select(
        "build_id", "detail_id", *TARGET_KEY, "new_value", "old_value", "today"
    )


def _compute_verdicts(
    builds: DataFrame,
    changes: DataFrame,
    mismatches: DataFrame,
    type_changes: DataFrame,
) -> DataFrame:
    summary = builds.selectExpr(
        "build_id", "if(is_deployed, 'rollback', 'deploy') AS next_action"
    )
    summary = with_counts(summary, changes, ["build_id"], changes=F.lit(True))
    summary = with_counts(summary, mismatches, ["build_id"], mismatches=F.lit(True))
    effect_conditions = {
        name: F.col("effect") == name for name in ("breaks", "repairs", "switches")
    }
    verdict = (
        F.when(F.col("changes") == 0, "empty")
        .when(F.expr("mismatches > 0 AND next_action = 'rollback'"), "refused")
        .when(F.col("mismatches") > 0, "stale")
        .when(F.col("breaks") > 0, "breaking")
        .otherwise("clear")
    )
    return with_counts(
        summary, type_changes, ["build_id"], **effect_conditions
    ).withColumn("verdict", verdict)
