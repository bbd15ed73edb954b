"""Own values: the values stored directly on a target in the live tables, before inheritance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import is_at_level
from planledger.functions.numbers import procedure_id
from planledger.functions.text import map_value
from planledger.model import (
    CLIENT,
    ENTITY_KEY,
    PLAN,
    PLAN_TREATMENT,
    TARGET_KEY,
    TIER_NAMES,
    TREATMENT_LEVELS,
)
from planledger.operators.catalog import get_configuration_settings
from planledger.operators.keyed import keep_latest_per_key, lookup
from planledger.sources.scratch import materialize
from planledger.sources.tables import Tables


class MaterializedTables(Tables):
    """Tables with live settings and amounts materialized once, for jobs that read them repeatedly.

    ``amount_carry`` lists additional columns to retain on the amounts.
    """

    def __init__(self, tables: Tables, amount_carry: Sequence[str] = ()):
        super().__init__(lambda name: getattr(tables, name))
        self.settings = materialize(get_live_settings(tables))
        self.amounts = materialize(live_amounts(tables, amount_carry))


def setting_rows(tables: Tables) -> DataFrame:
    """Return stored configuration rows with their target key, including superseded rows."""
    setting_names = get_configuration_settings(tables).select(
        "setting_id", "setting_name"
    )
    procedure = F.when(is_at_level(*TREATMENT_LEVELS), procedure_id("treatment_code"))
    return (
        tables.setting_values.withColumn("procedure_id", procedure)
        .where(is_at_level(CLIENT, PLAN) | F.isnotnull("procedure_id"))
        .join(setting_names, "setting_id")
    )


def get_live_settings(tables: Tables, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return each configuration target's own ``value`` and the ``source_id`` of its row.

    Only the latest row per target is used. If its value is null, the target has no own value.
    """
    if isinstance(tables, MaterializedTables) and not extra_columns:
        return tables.settings
    settings = setting_rows(tables).select(
        *TARGET_KEY,
        F.col("setting_value").alias("value"),
        F.col("value_id").alias("source_id"),
        *extra_columns,
    )
    return keep_latest_per_key(settings, TARGET_KEY, "source_id").where(
        "value IS NOT NULL"
    )


def get_active_tiers(tables: Tables) -> DataFrame:
    """Return all active tiers 1 to 3 with their plan (``entity_id``) and ``setting_name``."""
    return (
        tables.incentive_tiers.where("is_active AND plan_id IS NOT NULL")
        .where(F.col("tier_number").isin(*TIER_NAMES))
        .select(
            F.col("plan_id").alias("entity_id"),
            map_value("tier_number", TIER_NAMES).alias("setting_name"),
            "tier_id",
        )
    )


def live_tiers(tables: Tables) -> DataFrame:
    """Return the latest active tier for each plan and tier setting."""
    grouped_tiers = get_active_tiers(tables).groupBy("entity_id", "setting_name")
    return grouped_tiers.agg(F.max("tier_id").alias("tier_id"))


def is_payable() -> Column:
    """Check whether an amount row is active and has a non-null amount and procedure."""
    return F.col("is_active") & F.isnotnull("amount") & F.isnotnull("procedure_id")


def amount_rows(tables: Tables) -> DataFrame:
    """Return payable amounts of live tiers with their target key, including superseded rows."""
    payable = tables.incentive_amounts.where(is_payable())
    amounts = lookup(payable, live_tiers(tables), ["tier_id"], "inner")
    return amounts.withColumn("entity_type", F.lit(PLAN_TREATMENT))


def live_amounts(tables: Tables, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return the ``amount`` and ``amount_id`` of the latest payable row for each tier target."""
    columns = [*TARGET_KEY, "amount", "amount_id", *extra_columns]
    if isinstance(tables, MaterializedTables) and set(extra_columns) <= set(
        tables.amounts.columns
    ):
        return tables.amounts.select(*columns)
    return keep_latest_per_key(
        amount_rows(tables).select(*columns), TARGET_KEY, "amount_id"
    )


def live_values(tables: Tables, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Union settings and amounts in long format: target key, string ``value`` and ``source_id``.

    ``extra_columns`` lists additional columns to return from the source rows.
    """
    amounts = live_amounts(tables, extra_columns).select(
        *TARGET_KEY,
        F.col("amount").cast("string").alias("value"),
        F.col("amount_id").alias("source_id"),
        *extra_columns,
    )
    return get_live_settings(tables, extra_columns).unionByName(amounts)


def get_own_value_maps(tables: Tables) -> DataFrame:
    """Return a setting-to-value map ``own_values`` per entity. The setting catalog bounds its size."""
    entries = F.collect_list(F.struct("setting_name", "value"))
    return (
        live_values(tables)
        .groupBy(*ENTITY_KEY)
        .agg(F.map_from_entries(entries).alias("own_values"))
    )


def get_serialized_own_values(tables: Tables) -> DataFrame:
    """Return :func:`get_own_value_maps` with each map serialized to JSON for shuffling."""
    return get_own_value_maps(tables).withColumn("own_values", F.to_json("own_values"))


def with_own_value(rows: DataFrame, values: DataFrame, output_column: str) -> DataFrame:
    """Add the value for each row's target from ``values``, or null if there is no match."""
    return lookup(
        rows,
        values.select(*TARGET_KEY, F.col("value").alias(output_column)),
        TARGET_KEY,
    )


def with_live_tier(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add each target's live ``tier_id``, or null if it has none or is not a tier target."""
    return lookup(rows, live_tiers(tables), ["entity_id", "setting_name"])


def get_live_tier_names(tables: Tables) -> DataFrame:
    """Collect the active tier settings (up to three) per plan (``entity_id``) as ``live_tiers``."""
    tier_names = F.collect_set("setting_name").alias("live_tiers")
    return get_active_tiers(tables).groupBy("entity_id").agg(tier_names)


def filter_to_owners(tables: Tables, owners: DataFrame) -> Tables:
    """Filter the live tables to the clients and plans in ``owners.entity_id``.

    ``owners`` should be materialized so that Spark knows its size at planning time. If it is
    small, settings and amounts are then filtered on read instead of being shuffled.
    """
    owner_ids = owners.select("entity_id").distinct()

    def load_table(name: str) -> DataFrame:
        table = getattr(tables, name)
        if name == "setting_values":
            return lookup(table, owner_ids, ["entity_id"], "left_semi")
        if name == "incentive_tiers":
            return materialize(
                lookup(table, owner_ids.toDF("plan_id"), ["plan_id"], "left_semi")
            )
        return table

    return Tables(load_table)
