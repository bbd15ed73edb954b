"""Audits for redundant or shadowed settings and duplicate plan configurations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.aggregates import set_fingerprint
from planledger.functions.changes import is_at_level
from planledger.functions.text import differs_normalized, fold, equals_normalized
from planledger.model import (
    CLIENT_TREATMENT,
    DYNAMIC_PARAMETERS,
    INCENTIVE_SETTINGS,
    LEVEL_NAMES,
    PLAN,
    PLAN_LEVELS,
    PLAN_TREATMENT,
    TARGET_KEY,
    TIER_SETTINGS,
)
from planledger.operators.audit import audit_report, pivot_own_incentive_settings
from planledger.operators.entities import get_active_entities
from planledger.operators.inheritance import with_client, with_effective_value
from planledger.operators.keyed import lookup
from planledger.operators.live import live_amounts, get_live_settings
from planledger.operators.similarity import find_similar_sets
from planledger.sources.scratch import materialize
from planledger.sources.store import open_tables


def redundant_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored settings that equal the value their entity would otherwise inherit."""
    tables = open_tables(spark, data_dir)
    own_settings = get_live_settings(tables)
    overrides = with_client(
        own_settings.withColumnRenamed("value", "own_value"), tables
    )
    return (
        with_effective_value(overrides, own_settings, tables, include_own=False)
        .where(equals_normalized("own_value", "value"))
        .selectExpr(
            *TARGET_KEY,
            "own_value AS value",
            "value AS inherited_value",
            "source AS inherited_from",
        )
    )


def shadowed_plan_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan settings overridden by a different client treatment value for some treatments.

    Client treatment settings take precedence over plan settings, which is easy to overlook.
    """
    tables = open_tables(spark, data_dir)
    own_settings = pivot_own_incentive_settings(tables)
    plan_values = own_settings.where(is_at_level(PLAN)).select(
        "entity_id", F.struct(*INCENTIVE_SETTINGS).alias("plan")
    )
    plan_treatments = get_active_entities(
        tables, own_settings, INCENTIVE_SETTINGS
    ).where(is_at_level(PLAN_TREATMENT))
    rows = lookup(plan_treatments, plan_values, ["entity_id"], "inner")

    findings = []
    for name in INCENTIVE_SETTINGS:
        plan_value = F.col("plan")[name]
        is_from_client_treatment = (
            F.col(f"{name}_source") == LEVEL_NAMES[CLIENT_TREATMENT]
        )
        is_shadowed = (
            is_from_client_treatment
            & plan_value.isNotNull()
            & differs_normalized(name, plan_value)
        )
        findings.append(
            F.struct(
                F.lit(name).alias("setting_name"),
                plan_value.alias("plan_value"),
                F.count_if(is_shadowed).alias("shadowed_procedures"),
                F.min(F.when(is_shadowed, F.col("procedure_id"))).alias(
                    "first_procedure_id"
                ),
                F.count("*").alias("covered_procedures"),
            )
        )
    return (
        rows.groupBy("entity_id", "plan")
        .agg(F.array(*findings).alias("findings"))
        .select(F.col("entity_id").alias("plan_id"), F.inline("findings"))
        .where("shadowed_procedures > 0")
    )


def identical_plan_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's plans that have identical treatments, effective settings and amounts."""
    profile_columns = [
        "procedure_id",
        fold("show_incentives"),
        fold("provider_type"),
        *DYNAMIC_PARAMETERS,
        *TIER_SETTINGS,
    ]
    plans = materialize(
        audit_report(open_tables(spark, data_dir))
        .where(is_at_level(*PLAN_LEVELS))
        .groupBy(F.col("entity_id").alias("plan_id"), "client_id")
        .agg(set_fingerprint(*profile_columns).alias("profile"))
    )
    group_key = ["client_id", "profile"]
    groups = plans.groupBy(*group_key).agg(
        F.min("plan_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(plans, groups, group_key, "inner").drop("profile")


def similar_plan_schedules(
    spark: SparkSession, data_dir: str, min_entries: int = 10
) -> DataFrame:
    """Return plan pairs whose tier amounts have a Jaccard index >= 0.8, such as old copies."""
    amounts = live_amounts(open_tables(spark, data_dir))
    pairs = find_similar_sets(
        amounts, "entity_id", ["procedure_id", "setting_name", "amount"], min_entries
    )
    return pairs.toDF("plan_id", "other_plan_id", "shared_entries", "similarity")
