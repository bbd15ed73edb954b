"""Plan the row-level writes for applying changes. Input changes must have a ``ticket`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import is_tier, is_at_level
from planledger.functions.numbers import MONEY_TYPE
from planledger.functions.text import append_to_reason_trail, is_true, map_value
from planledger.model import CLIENT_LEVELS, TARGET_KEY, TIER_NAMES
from planledger.operators.catalog import get_configuration_settings, procedure_catalog
from planledger.operators.keyed import lookup
from planledger.operators.live import (
    live_amounts,
    get_live_settings,
    with_live_tier,
    with_own_value,
)
from planledger.operators.ordered import number_rows
from planledger.sources.tables import Tables


def plan_setting_upserts(
    changes: DataFrame, tables: Tables, undo: Column | None = None
) -> DataFrame:
    """Return the setting upserts, numbered in execution order within each build.

    Where ``undo`` is true, changes to the same target are ordered in reverse. The target's
    ``live_value`` is looked up unless ``changes`` already has that column.
    """
    definitions = get_configuration_settings(tables).select(
        "setting_name", "group_key", "category_name"
    )
    df = changes.where(~is_tier())
    client_keys = tables.client_accounts.selectExpr(
        "client_id AS entity_id", "external_key"
    )
    client_changes = lookup(
        df.where(is_at_level(*CLIENT_LEVELS)), client_keys, ["entity_id"]
    )
    df = client_changes.unionByName(
        df.where(~is_true(is_at_level(*CLIENT_LEVELS))), True
    )
    if "live_value" not in df.columns:
        df = with_own_value(df, get_live_settings(tables), "live_value")
    df = lookup(
        df.join(definitions, "setting_name"),
        procedure_catalog(tables),
        ["procedure_id"],
    )
    sort_orders = {
        "step": ["entity_type", "entity_id", "treatment_code", "group_key"],
        "step_specific_first": [-F.col("entity_type"), "entity_id", "procedure_id"],
    }
    tiebreaker = F.col("detail_id")
    if undo is not None:
        tiebreaker = F.when(undo, F.bitwise_not(tiebreaker)).otherwise(tiebreaker)
    for name, order_by in sort_orders.items():
        order_by = [*order_by, "setting_name", tiebreaker]
        df = number_rows(
            df, ["build_id"], order_by, name, sized_by=tables.build_details
        )

    target_key = F.when(is_at_level(*CLIENT_LEVELS), F.col("external_key"))
    return df.select(
        "detail_id",
        "build_id",
        "entity_type",
        "entity_id",
        target_key.otherwise(F.col("entity_id").cast("string")).alias("target_key"),
        "treatment_code",
        "setting_name",
        "group_key",
        "category_name",
        "new_value",
        "old_value",
        "live_value",
        F.col("ticket").alias("reason"),
        *sort_orders,
    )


def plan_amount_changes(changes: DataFrame, tables: Tables) -> DataFrame:
    """Return tier changes with the matching live tier and amount, and the updated reason trail."""
    changes = with_live_tier(changes.where(is_tier()), tables)
    tier_numbers = {name: number for number, name in TIER_NAMES.items()}
    return lookup(
        changes, live_amounts(tables, ["modified_reason"]), TARGET_KEY
    ).select(
        "detail_id",
        "build_id",
        F.col("entity_id").alias("plan_id"),
        "procedure_id",
        map_value("setting_name", tier_numbers).alias("tier_number"),
        "tier_id",
        "amount_id",
        "operation",
        F.col("new_value").try_cast(MONEY_TYPE).alias("new_amount"),
        F.col("old_value").try_cast(MONEY_TYPE).alias("old_amount"),
        F.col("amount").alias("live_amount"),
        append_to_reason_trail("modified_reason", F.array("ticket")).alias("reason"),
    )
