"""Streaming jobs that process writes to the live settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planledger.functions.changes import is_tier, is_at_level
from planledger.functions.text import differs_normalized
from planledger.model import CLIENT, INCENTIVE_SETTINGS, PLAN, TARGET_KEY
from planledger.operators.audit import with_incentive_settings
from planledger.operators.changes import get_deployed_changes
from planledger.operators.entities import get_active_entities, get_affected_entities
from planledger.operators.inheritance import get_inheritance_owners
from planledger.operators.keyed import lookup
from planledger.operators.live import filter_to_owners, setting_rows
from planledger.operators.ordered import with_window_columns, last_preceding
from planledger.sources.scratch import materialize
from planledger.sources.store import Append, Draft, Merge, Store
from planledger.sources.tables import Tables, get_column_types
from planledger.streaming.sink import aggregate_with_state, start_stream


def watch_for_drift(
    writes: DataFrame, tables: Tables, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append to ``drift_alerts`` the writes that conflict with the build in effect at the time."""
    deployed_changes = get_deployed_changes(tables).where(
        ~is_tier() & F.isnotnull("date_last_deployed")
    )
    change = F.struct("build_id", "detail_id", "new_value").alias("change")
    history = materialize(
        deployed_changes.select(*TARGET_KEY, "date_last_deployed", change)
    )

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        batch_writes = setting_rows(tables.replacing(setting_values=batch))
        draft.write(
            Append("drift_alerts", _find_conflicting_writes(batch_writes, history))
        )

    return start_stream("watch_for_drift", writes, store, write_batch, interval)


def track_plan_settings(
    writes: DataFrame, tables: Tables, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain each active plan's five effective incentive settings in ``plan_settings``.

    ``newest_writes`` holds the latest write for each client and plan setting. The first batch
    resolves all plans; later batches only recompute plans updated directly or through their client.
    """
    key = ["entity_type", "entity_id", "setting_id"]
    aggregates = {
        name: F.max_by(name, "value_id")
        for name in get_column_types("setting_values")
        if name not in key
    }
    is_client_or_plan = is_at_level(CLIENT, PLAN)
    tables_without_treatments = tables.replacing(
        covered_treatments=tables.covered_treatments.limit(0)
    )

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        batch_writes = setting_rows(tables.replacing(setting_values=batch))
        batch_writes = batch_writes.where(
            is_client_or_plan & F.col("setting_name").isin(INCENTIVE_SETTINGS)
        )
        state = aggregate_with_state(
            batch_writes, draft, "newest_writes", key, aggregates
        )
        (upserted,) = draft.write(Merge("newest_writes", state, key))

        current_tables = tables.replacing(
            setting_values=draft.read("newest_writes").where(is_client_or_plan)
        )
        if "plan_settings" in draft:
            changed = setting_rows(
                tables.replacing(setting_values=upserted.where(is_client_or_plan))
            )
            plans = materialize(
                get_affected_entities(changed, tables_without_treatments).where(
                    is_at_level(PLAN)
                )
            )
            current_tables = filter_to_owners(
                current_tables, get_inheritance_owners(plans)
            )
        else:
            plans = get_active_entities(tables_without_treatments).where(
                is_at_level(PLAN)
            )
        plan_settings = with_incentive_settings(plans, current_tables)
        plan_settings = plan_settings.selectExpr(
            "entity_id AS plan_id", "client_id", *INCENTIVE_SETTINGS
        )
        draft.write(Merge("plan_settings", plan_settings, ["plan_id"]))

    return start_stream("track_plan_settings", writes, store, write_batch, interval)


def _find_conflicting_writes(writes: DataFrame, history: DataFrame) -> DataFrame:
    """Return timestamped writes that differ from their target's last deployed change at the time.

    This is an as-of join implemented with a union and a window per target. A regular join would
    pair every write with every change to the same target, exploding the row count for hot keys.
    """
    writes = writes.where("date_modified IS NOT NULL")
    writes = materialize(
        writes.select(*TARGET_KEY, "date_modified", "value_id", "setting_value")
    )
    changes = lookup(
        history, writes.select(*TARGET_KEY).distinct(), TARGET_KEY, "left_semi"
    )
    changes = changes.withColumnRenamed("date_last_deployed", "date_modified")
    timeline = writes.unionByName(changes, allowMissingColumns=True)
    # Changes have a null value_id, so they sort before writes with the same timestamp.
    order_by = ["date_modified", "value_id", "change"]
    return (
        with_window_columns(
            timeline, TARGET_KEY, order_by, in_force=last_preceding(F.col("change"))
        )
        .where("value_id IS NOT NULL AND in_force IS NOT NULL")
        .where(differs_normalized("setting_value", "in_force.new_value"))
        .select(
            "value_id",
            *TARGET_KEY,
            "date_modified",
            "in_force.build_id",
            F.col("in_force.new_value").alias("expected_value"),
            F.col("setting_value").alias("written_value"),
        )
    )
