"""Propose own values that fix audit findings or reduce the number of stored rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import is_at_level, operation, encode_null_value
from planledger.functions.text import differs_normalized, matches
from planledger.model import (
    CLIENT,
    CLIENT_LEVELS,
    CLIENT_TREATMENT,
    CTO,
    DYNAMIC,
    ENTITY_KEY,
    INCONSISTENT,
    NO_VALUE,
    PLAN,
    PLAN_TREATMENT,
    STATIC,
    TARGET_KEY,
    TREATMENT_LEVELS,
)
from planledger.operators.audit import audit_report, has_dynamic_parameters
from planledger.operators.entities import get_active_entities
from planledger.operators.inheritance import (
    inherit,
    with_client,
    with_effective_value,
    with_level_values,
)
from planledger.operators.keyed import apply_patch, lookup
from planledger.operators.live import get_live_settings, with_own_value
from planledger.sources.scratch import materialize
from planledger.sources.tables import Tables

# Groups a client treatment setting with the plan treatments that would inherit it.
_GROUP_KEY = ["client_id", "procedure_id", "setting_name"]


def propose_repair_changes(tables: Tables) -> DataFrame:
    """Propose changes that give each inconsistent entity a valid type without affecting others.

    Only the provider type and the show flag are set, so no amounts are created or deleted. Levels
    are processed top-down, as a ``repair`` may also fix descendants. Consistent descendants whose
    effective value would change get a ``keep`` change that stores it as their own value.
    """
    incentive_type = F.col("incentive_type")
    is_consistent = incentive_type != INCONSISTENT
    repair_values = {
        "provider_type": F.when(F.col("type_after") == DYNAMIC, "dynamic").otherwise(
            "standard"
        ),
        "show_incentives": F.when(F.col("type_after") == CTO, "false").otherwise(
            "true"
        ),
    }
    settings = (
        F.struct(
            F.lit(name).alias("setting_name"),
            F.when(is_consistent, F.col(name)).otherwise(value).alias("new_value"),
        )
        for name, value in repair_values.items()
    )
    desired = materialize(
        audit_report(tables)
        .withColumn(
            "type_after",
            F.when(is_consistent, incentive_type).otherwise(_infer_incentive_type()),
        )
        .withColumn("purpose", F.when(is_consistent, "keep").otherwise("repair"))
        .select(
            *ENTITY_KEY,
            "client_id",
            "purpose",
            "type_after",
            F.inline(F.array(*settings)),
        )
    )
    own_values = get_live_settings(tables).where(
        F.col("setting_name").isin(*repair_values)
    )
    own_values = materialize(own_values.select(*TARGET_KEY, "value"))

    changes = desired.limit(0)
    for levels in ([CLIENT], [PLAN, CLIENT_TREATMENT], [PLAN_TREATMENT]):
        patched = apply_patch(
            own_values,
            changes.selectExpr(*TARGET_KEY, "new_value AS value"),
            TARGET_KEY,
        )
        resolved = with_effective_value(
            desired.where(is_at_level(*levels)), patched, tables
        )
        level_changes = resolved.where(differs_normalized("new_value", "value")).select(
            *desired.columns
        )
        changes = materialize(changes.unionByName(level_changes))
    return with_own_value(changes, own_values, "old_value").select(
        *TARGET_KEY,
        "new_value",
        "old_value",
        operation("new_value", "old_value").alias("operation"),
        "purpose",
        "type_after",
    )


def minimize_settings(tables: Tables, active_only: bool = False) -> DataFrame:
    """Return the smallest set of own values that exactly preserves every entity's effective values.

    Clients and plans need a row only where their value differs from the inherited one. A client
    treatment row is a trade-off because it overrides the plan: it is included if the client
    treatment itself needs it, or if it saves more plan treatment rows than it adds.

    Unless ``active_only`` is set, values of inactive entities are also preserved so that those
    entities can be reactivated.
    """
    own_values = materialize(
        with_client(get_live_settings(tables).select(*TARGET_KEY, "value"), tables)
    )
    if active_only:
        entities = get_active_entities(tables)
    else:
        configured_entities = own_values.select(*ENTITY_KEY, "client_id")
        entities = get_active_entities(_mark_all_active(tables)).unionByName(
            configured_entities
        )
    entities = materialize(entities.distinct())

    clients_and_plans = lookup(
        own_values.where(is_at_level(CLIENT, PLAN)), entities, ENTITY_KEY, "left_semi"
    )
    clients_and_plans = with_effective_value(
        clients_and_plans.withColumnRenamed("value", "wanted"),
        own_values,
        tables,
        include_own=False,
    ).where("NOT wanted <=> value")

    members = materialize(_get_group_members(entities, own_values, tables))
    shared_values = materialize(_select_shared_values(members))
    plan_treatments = lookup(
        members.where(is_at_level(PLAN_TREATMENT)), shared_values, _GROUP_KEY
    ).where("NOT wanted <=> coalesce(shared, fallback)")
    client_treatments = shared_values.selectExpr(
        str(CLIENT_TREATMENT), "client_id", "procedure_id", "setting_name", "shared"
    )
    return (
        clients_and_plans.select(*TARGET_KEY, "wanted")
        .union(client_treatments)
        .union(plan_treatments.select(*TARGET_KEY, "wanted"))
        .withColumnRenamed("wanted", "value")
    )


def _infer_incentive_type() -> Column:
    """Infer an entity's type from its amounts and parameters, defaulting to CTO (hidden)."""
    is_shown = matches("show_incentives", "true")
    is_dynamic = matches("provider_type", "dynamic") & has_dynamic_parameters()
    return (
        F.when(F.col("priced"), STATIC)
        .when(is_shown & is_dynamic, DYNAMIC)
        .when(is_shown & ~is_at_level(PLAN_TREATMENT), STATIC)
        .otherwise(CTO)
    )


def _mark_all_active(tables: Tables) -> Tables:
    table_names = ("client_accounts", "benefit_plans", "covered_treatments")
    return tables.replacing(
        **{
            name: getattr(tables, name).withColumn("is_active", F.lit(True))
            for name in table_names
        }
    )


def _get_group_members(
    entities: DataFrame, own_values: DataFrame, tables: Tables
) -> DataFrame:
    """Return the effective and fallback values of each target in groups with a stored value."""
    is_treatment = is_at_level(*TREATMENT_LEVELS)
    groups = own_values.where(is_treatment).select(*_GROUP_KEY).distinct()
    values_by_scope = own_values.select(
        *TARGET_KEY,
        F.when(is_treatment, F.col("value")).alias("specific"),
        F.when(~is_treatment, F.col("value")).alias("general"),
    )
    scopes = ["specific", "general"]
    extra_keys = ["setting_name"]
    # Values at the client levels are constant within a group, so join them before the fan-out.
    for level in CLIENT_LEVELS:
        groups = with_level_values(groups, values_by_scope, scopes, level, extra_keys)
    members = lookup(entities, groups, ["client_id", "procedure_id"], "inner")
    return (
        inherit(members, values_by_scope, scopes, extra_keys)
        .join(tables.setting_definitions, "setting_name")
        .withColumn("fallback", F.coalesce("general", "default_value"))
        .withColumn("wanted", F.coalesce("specific", "fallback"))
        .select(*TARGET_KEY, "client_id", "specific", "fallback", "wanted")
    )


def _select_shared_values(members: DataFrame) -> DataFrame:
    """Select the groups that get a client treatment row, with its value as ``shared``."""
    is_parent = is_at_level(CLIENT_TREATMENT)
    differs_from_fallback = F.expr("NOT wanted <=> fallback")
    value_stats = members.groupBy(*_GROUP_KEY, "wanted").agg(
        F.bool_or(is_parent).alias("is_binding"),
        F.bool_or(is_parent & differs_from_fallback).alias("is_needed"),
        F.bool_or(is_parent & F.isnotnull("specific")).alias("is_stored"),
        F.count_if(~is_parent).alias("plans"),
        F.count_if(~is_parent & differs_from_fallback).alias("deviating"),
    )
    group_stats = value_stats.groupBy(*_GROUP_KEY).agg(
        F.max(F.struct("is_binding", "plans", "wanted")).alias("best"),
        F.bool_or("is_needed").alias("is_needed"),
        F.bool_or("is_stored").alias("is_stored"),
        # Builds cannot write null or the null sentinel as a value, so these values are not moved.
        F.bool_or(encode_null_value("wanted") == NO_VALUE).alias("is_fixed"),
        F.sum("plans").alias("plans"),
        F.sum("deviating").alias("rows_without"),
    )
    should_share = F.expr("is_needed OR 1 + plans - best.plans < rows_without")
    has_row = F.when(F.col("is_fixed"), F.col("is_stored")).otherwise(should_share)
    return group_stats.where(has_row & F.isnotnull("client_id")).select(
        *_GROUP_KEY, F.col("best.wanted").alias("shared")
    )
