"""Jobs that reconstruct value history from the deployed builds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.changes import deploy_order
from planledger.functions.text import differs_normalized, equals_normalized
from planledger.functions.times import timestamp_literal
from planledger.model import ENTITY_KEY, TARGET_KEY
from planledger.operators.changes import (
    get_build_changes,
    get_deployed_changes,
    get_latest_changes_per_build,
)
from planledger.operators.effects import to_steps
from planledger.operators.keyed import apply_patch, keep_latest_per_key, lookup
from planledger.operators.live import live_values, with_own_value
from planledger.operators.ordered import (
    with_window_columns,
    last_preceding,
    next_row,
    number_rows,
    previous_row,
    sum_preceding,
)
from planledger.operators.type_states import (
    get_type_affecting_writes,
    compute_entity_deltas,
    with_incentive_types,
)
from planledger.sources.scratch import materialize
from planledger.sources.store import open_tables, publish_table


def setting_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store and return the SCD Type 2 history of every target.

    Each version is valid until the next one was deployed. ``follows_previous`` is false where a
    build's old value differs from the previous version, which suggests an edit in between.
    """
    changes = get_deployed_changes(open_tables(spark, data_dir))
    versions = with_window_columns(
        get_latest_changes_per_build(
            changes, ["date_last_deployed", "new_value", "old_value"]
        ),
        TARGET_KEY,
        ["date_last_deployed", "build_id"],
        sized_by=changes,
        earlier=sum_preceding(F.lit(1)),
        previous=previous_row("new_value"),
        following=next_row("date_last_deployed"),
    )
    history = versions.select(
        *TARGET_KEY,
        (F.col("earlier") + 1).alias("version"),
        "build_id",
        F.col("new_value").alias("value"),
        F.col("date_last_deployed").alias("valid_from"),
        F.col("following.date_last_deployed").alias("valid_to"),
        F.isnull("following").alias("is_current"),
        (
            F.isnull("previous") | equals_normalized("old_value", "previous.new_value")
        ).alias("follows_previous"),
    )
    return publish_table(history, "setting_history", store_dir)


def settings_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return the explicitly set values as of ``moment`` by reverting changes deployed after it."""
    tables = open_tables(spark, data_dir)
    prior_value = F.struct(
        F.col("old_value").alias("value"), F.col("build_id").alias("undone_build_id")
    )
    rollback_patch = (
        get_deployed_changes(tables)
        .where(F.col("date_last_deployed") > timestamp_literal(moment))
        .groupBy(*TARGET_KEY)
        .agg(F.min_by(prior_value, deploy_order()).alias("earliest"))
        .select(*TARGET_KEY, "earliest.*")
    )
    current_values = live_values(tables).drop("source_id")
    return apply_patch(current_values, rollback_patch, TARGET_KEY).where(
        "value IS NOT NULL"
    )


def untracked_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect manual edits by comparing live values with each target's latest deployed change."""
    tables = open_tables(spark, data_dir)
    latest_changes = keep_latest_per_key(
        get_deployed_changes(tables), TARGET_KEY, deploy_order()
    )
    expected = latest_changes.select(
        *TARGET_KEY, "build_id", F.col("new_value").alias("expected_value")
    )
    finding = (
        F.when(F.isnull("live_value"), "missing")
        .when(F.isnull("expected_value"), "reappeared")
        .otherwise("edited")
    )
    return (
        with_own_value(expected, live_values(tables), "live_value")
        .where(differs_normalized("expected_value", "live_value"))
        .withColumn("finding", finding)
    )


def incentive_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active entity's incentive type changes, with the build and deploy time of each.

    History is reconstructed by simulating an unguarded rollback of the deployed builds, newest
    first. The current entities, tiers and defaults are assumed to apply throughout.
    """
    tables = open_tables(spark, data_dir)
    deployed = tables.builds.where("is_deployed")
    deployed = materialize(
        number_rows(deployed, [], ["date_last_deployed", "build_id"], "turn")
    )
    changes = get_build_changes(deployed, tables, ["date_last_deployed", "turn"])
    writes = materialize(
        get_type_affecting_writes(
            to_steps(changes, tables, F.lit(True)), tables, ["turn"]
        )
    )

    newest_first = [-F.col("turn")]
    writes = with_window_columns(
        writes, TARGET_KEY, newest_first, found=last_preceding(F.col("written"))
    )
    deltas = writes.withColumn("delta", F.expr("written - coalesce(found, live)"))
    entity_deltas = materialize(compute_entity_deltas(deltas, tables, ["turn"]))
    cumulative_deltas = with_window_columns(
        entity_deltas, ENTITY_KEY, newest_first, since=sum_preceding(F.col("delta"))
    )
    states = {
        "type_before": F.expr("state + since + delta"),
        "type_after": F.expr("state + since"),
    }
    type_changes = with_incentive_types(cumulative_deltas, tables, **states).where(
        "type_before <> type_after"
    )
    type_changes = materialize(type_changes.select(*ENTITY_KEY, "turn", *states))

    window_columns = {"earlier": sum_preceding(F.lit(1)), "following": next_row("turn")}
    versions = with_window_columns(type_changes, ENTITY_KEY, ["turn"], **window_columns)
    return lookup(versions, deployed, ["turn"]).select(
        *ENTITY_KEY,
        (F.col("earlier") + 1).alias("version"),
        "build_id",
        F.col("date_last_deployed").alias("deployed_at"),
        "ticket",
        *states,
        F.isnull("following").alias("is_current"),
    )
