"""Build a run's patches to the live settings and amounts, processing all steps in one batch.

Each written row records the build that set its value in ``last_build_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import is_tier
from planledger.functions.numbers import MONEY_TYPE
from planledger.functions.text import append_to_reason_trail
from planledger.functions.times import timestamp_literal
from planledger.model import TARGET_KEY, Run
from planledger.operators.catalog import with_storable_code
from planledger.operators.effects import to_steps
from planledger.operators.keyed import lookup, generate_id
from planledger.operators.live import is_payable, filter_to_owners, setting_rows
from planledger.sources.scratch import materialize
from planledger.sources.tables import Tables

# Join key identifying the amounts affected by a tier change.
_AMOUNT_KEY = ["tier_id", "procedure_id"]


def build_write_steps(
    changes: DataFrame, tables: Tables, undo: Column | None = None
) -> DataFrame:
    """Convert changes with a ``ticket`` column to steps, materialized for reuse by both patches."""
    columns = ["step", *TARGET_KEY, "setting_id", "tier_id", "operation", "new_value"]
    return materialize(
        to_steps(changes, tables, undo).select(*columns, "build_id", "ticket")
    )


def build_settings_patch(steps: DataFrame, tables: Tables, run: Run) -> DataFrame:
    """Build one ``setting_values`` upsert per changed target, updating its latest row if it has one."""
    write = F.struct("step", "setting_id", "new_value", "ticket", "build_id")
    writes = steps.where(~is_tier()).select(*TARGET_KEY, write.alias("write"))
    existing_rows = setting_rows(filter_to_owners(tables, writes)).select(
        *TARGET_KEY, F.struct("value_id", "treatment_code").alias("stored")
    )
    targets = (
        writes.unionByName(existing_rows, allowMissingColumns=True)
        .groupBy(*TARGET_KEY)
        .agg(F.max("write").alias("write"), F.max("stored").alias("stored"))
        .where("write IS NOT NULL")
    )
    new_row = F.struct(
        generate_id(tables.setting_values.select("value_id")).alias("value_id"),
        "treatment_code",
    )
    return (
        with_storable_code(targets, tables)
        .sortWithinPartitions(*TARGET_KEY)
        .withColumn("row", F.coalesce("stored", new_row))
        .select(
            "row.value_id",
            "entity_type",
            "entity_id",
            "row.treatment_code",
            "write.setting_id",
            F.col("write.new_value").alias("setting_value"),
            timestamp_literal(run.time).alias("date_modified"),
            F.col("write.ticket").alias("modified_reason"),
            F.col("write.build_id").alias("last_build_id"),
        )
    )


def build_amounts_patch(steps: DataFrame, tables: Tables, run: Run) -> DataFrame:
    """Build the ``incentive_amounts`` rows that tier steps insert, update or mark as ``removed``.

    The result is equivalent to applying the steps sequentially: a delete removes all amounts for
    its tier and procedure, an update changes them all, and an insert adds one. Steps before the
    last delete therefore have no effect, and each remaining row gets every update after its insert.
    """
    changes = steps.where(is_tier()).withColumn(
        "amount", F.col("new_value").try_cast(MONEY_TYPE)
    )
    affected = materialize(_get_affected_amounts(changes, tables, run))
    remaining = affected.where("NOT removed")
    updates = _aggregate_updates_by_key(
        changes.where("operation = 'update'"), remaining
    )

    is_existing = F.isnull("step")
    is_updated = F.isnotnull("last_update") & (
        is_existing | F.expr("last_update.step > step")
    )
    tickets = F.filter(
        "tickets", lambda update: is_existing | (update["step"] > F.col("step"))
    )
    update_values = {
        "amount": F.col("last_update.amount"),
        "date_modified": timestamp_literal(run.time),
        "modified_by": F.lit(run.user),
        "modified_reason": append_to_reason_trail("modified_reason", tickets["ticket"]),
        "last_build_id": F.col("last_update.build_id"),
    }
    assignments = {
        name: F.when(is_updated, value).otherwise(F.col(name))
        for name, value in update_values.items()
    }
    return (
        lookup(remaining, updates, _AMOUNT_KEY)
        .where(~is_existing | is_updated)
        .withColumns(assignments)
        .drop("last_update", "tickets")
        .unionByName(affected.where("removed"))
        .drop("step")
    )


def _get_affected_amounts(changes: DataFrame, tables: Tables, run: Run) -> DataFrame:
    """Return existing rows for changed keys, plus inserts not later deleted, with their ``step``."""
    deletes = changes.where("operation = 'delete'")
    last_deletes = deletes.groupBy(*_AMOUNT_KEY).agg(F.max("step").alias("last_delete"))

    payable = tables.incentive_amounts.where(is_payable())
    existing_rows = lookup(
        payable, changes.select(*_AMOUNT_KEY).distinct(), _AMOUNT_KEY, "left_semi"
    )
    inserts = changes.where("operation = 'insert'").orderBy("step")
    new_rows = inserts.select(
        generate_id(tables.incentive_amounts.select("amount_id")).alias("amount_id"),
        *_AMOUNT_KEY,
        "amount",
        F.lit(0).cast(MONEY_TYPE).alias("nominal_amount"),
        F.lit(True).alias("is_active"),
        timestamp_literal(run.time).alias("date_added"),
        F.lit(run.user).alias("added_by"),
        F.col("ticket").alias("modified_reason"),
        F.col("build_id").alias("last_build_id"),
        "step",
    )
    return (
        lookup(
            new_rows.unionByName(existing_rows, allowMissingColumns=True),
            last_deletes,
            _AMOUNT_KEY,
        )
        .withColumn("removed", F.isnull("step") & F.isnotnull("last_delete"))
        .where("step IS NULL OR last_delete IS NULL OR step > last_delete")
        .drop("last_delete")
    )


def _aggregate_updates_by_key(updates: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the last applicable update per amount key, and the tickets of all applicable updates.

    The ticket list is limited to what the reason trail of the key's oldest row must contain.
    """
    # Wrap the step in a struct so that an existing row's null step counts as the minimum.
    sort_key = F.struct("step")
    earliest_steps = rows.groupBy(*_AMOUNT_KEY).agg(F.min(sort_key).alias("oldest"))
    ticket = F.when(F.isnotnull("ticket"), F.struct("step", "ticket"))
    return (
        lookup(updates, earliest_steps, _AMOUNT_KEY, "inner")
        .where(sort_key > F.col("oldest"))
        .groupBy(*_AMOUNT_KEY)
        .agg(
            F.max(F.struct("step", "amount", "build_id")).alias("last_update"),
            F.sort_array(F.collect_list(ticket)).alias("tickets"),
        )
    )
