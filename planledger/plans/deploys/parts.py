"""Jobs that run a deploy's three writes separately, for review or export to another system.

Each job publishes its result as ``next_<table>`` and leaves the live table unchanged. The jobs
are idempotent because they always start from the live table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.times import timestamp_literal
from planledger.model import DEFAULT_RUN_CONTEXT, Run
from planledger.operators.changes import get_pending_changes
from planledger.operators.keyed import greatest_id
from planledger.operators.patches import (
    build_amounts_patch,
    build_settings_patch,
    build_write_steps,
)
from planledger.operators.registry import apply_actions, decide_actions
from planledger.sources.scratch import materialize
from planledger.sources.store import Merge, Store, open_tables
from planledger.sources.tables import Tables, get_column_types


def upsert_setting_values(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Return the settings with pending builds applied, marking rows kept, updated or inserted."""
    tables = open_tables(spark, data_dir)
    patch = build_settings_patch(_get_pending_steps(tables), tables, run)
    key, *columns = get_column_types("setting_values")
    is_modified = F.isnotnull("last_build_id") & (
        F.col("date_modified") == timestamp_literal(run.time)
    )
    action = (
        F.when(F.isnull("prior_id"), "inserted")
        .when(is_modified, "updated")
        .otherwise("kept")
    )
    return (
        _publish_patched_table("setting_values", patch, data_dir, store_dir)
        .withColumn("prior_id", _prior_id(tables.setting_values, key))
        .select("prior_id", *columns, action.alias("action"))
    )


def merge_incentive_amounts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Return the amounts with pending builds applied, updating audit columns and ticket trails."""
    tables = open_tables(spark, data_dir)
    patch = build_amounts_patch(_get_pending_steps(tables), tables, run)
    key, *columns = get_column_types("incentive_amounts")
    merged = _publish_patched_table("incentive_amounts", patch, data_dir, store_dir)
    return merged.select(
        _prior_id(tables.incentive_amounts, key).alias("prior_id"), *columns
    )


def registry_transitions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Return the registry after guarded rollbacks and deploys, with each build's action."""
    actions = materialize(decide_actions(open_tables(spark, data_dir)))
    patch = apply_actions(actions.where("action <> 'refused'"), run).drop("action")
    return (
        _publish_patched_table("builds", patch, data_dir, store_dir)
        .join(actions.select("build_id", "action"), "build_id", "left")
        .fillna("none", ["action"])
        .select(
            "build_id",
            "action",
            "is_deployed",
            "date_last_deployed",
            "date_last_rolled_back",
        )
    )


def _publish_patched_table(
    table: str, patch: DataFrame, data_dir: str, store_dir: str | None
) -> DataFrame:
    output_table = f"next_{table}"
    merge_key = next(iter(get_column_types(table)))
    draft = Store(patch.sparkSession, store_dir).begin()
    draft.link(data_dir, {table: output_table})
    draft.write(Merge(output_table, patch, [merge_key]))
    return draft.publish().read(output_table)


def _get_pending_steps(tables: Tables) -> DataFrame:
    return build_write_steps(get_pending_changes(tables, ["ticket"]), tables)


def _prior_id(original_df: DataFrame, key: str) -> Column:
    """Return the id for existing rows and null for new rows, whose ids exceed the previous max."""
    return F.when(F.col(key) <= greatest_id(original_df.select(key)), F.col(key))
