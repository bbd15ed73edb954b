"""The audit report: each entity's effective incentive settings, tier amounts and incentive type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import is_at_level
from planledger.functions.numbers import small_integer
from planledger.functions.text import is_true, matches
from planledger.model import (
    CTO,
    DYNAMIC,
    DYNAMIC_PARAMETERS,
    ENTITY_KEY,
    INCENTIVE_SETTINGS,
    INCONSISTENT,
    PLAN_TREATMENT,
    STATIC,
    TIER_NAMES,
    TIER_SETTINGS,
)
from planledger.operators.entities import get_active_entities
from planledger.operators.inheritance import get_inheritance_owners, inherit
from planledger.operators.live import filter_to_owners, setting_rows
from planledger.sources.tables import Tables

REPORT_VALUES = [*INCENTIVE_SETTINGS, *TIER_SETTINGS, "incentive_type"]
REPORT_COLUMNS = [*ENTITY_KEY, *REPORT_VALUES]

# Incentive types, keyed by the label used to name their counts and shares.
TYPE_LABELS = {
    "cto": CTO,
    "static": STATIC,
    "dynamic": DYNAMIC,
    "inconsistent": INCONSISTENT,
}

# The report truncates the two text settings to these lengths for display and classification.
_TEXT_WIDTHS = {"show_incentives": 6, "provider_type": 12}


def pivot_own_incentive_settings(tables: Tables) -> DataFrame:
    """Pivot each entity's latest own values of the five incentive settings into columns."""
    latest_values = (
        F.max_by(
            "setting_value", F.when(F.col("setting_name") == name, F.col("value_id"))
        )
        for name in INCENTIVE_SETTINGS
    )
    settings = setting_rows(tables).where(
        F.col("setting_name").isin(INCENTIVE_SETTINGS)
    )
    return (
        settings.groupBy(*ENTITY_KEY)
        .agg(*latest_values)
        .toDF(*ENTITY_KEY, *INCENTIVE_SETTINGS)
    )


def with_incentive_settings(entities: DataFrame | None, tables: Tables) -> DataFrame:
    """Add the five effective incentive settings as strings, each with a ``<setting>_source``.

    Uses all active entities if ``entities`` is None. The settings are pivoted first, so the joins
    process one row per entity instead of five.
    """
    return _resolve_effective_values(
        entities, tables, pivot_own_incentive_settings(tables), INCENTIVE_SETTINGS
    )


def get_stored_tier_amounts(tables: Tables) -> DataFrame:
    """Return each tier's maximum amount per ``plan_id`` and procedure with any stored amount.

    Active flags are deliberately ignored so that the audit exposes stale amounts.
    """
    tiers = tables.incentive_tiers.where("plan_id IS NOT NULL").drop("is_active")
    max_amounts = (
        F.max(F.when(F.col("tier_number") == number, F.col("amount"))).alias(name)
        for number, name in TIER_NAMES.items()
    )
    return (
        tables.incentive_amounts.where("procedure_id IS NOT NULL")
        .join(tiers, "tier_id")
        .groupBy("plan_id", "procedure_id")
        .agg(*max_amounts)
    )


def audit_report(tables: Tables, entities: DataFrame | None = None) -> DataFrame:
    """Audit all active entities, or only the given ones.

    In addition to :data:`REPORT_COLUMNS`, the result includes ``client_id``, the source of each
    setting, and a ``priced`` flag indicating whether the entity has any stored amount.
    """
    if entities is not None:
        tables = filter_to_owners(tables, get_inheritance_owners(entities))
    amounts = get_stored_tier_amounts(tables).select(
        F.lit(PLAN_TREATMENT).alias("entity_type"),
        F.col("plan_id").alias("entity_id"),
        "procedure_id",
        F.struct(*TIER_SETTINGS).alias("tiers"),
    )
    # Join amounts to the plan treatment settings first, so entities get both in a single lookup.
    settings = pivot_own_incentive_settings(tables)
    plan_treatments = settings.where(is_at_level(PLAN_TREATMENT)).join(
        amounts, ENTITY_KEY, "full"
    )
    plan_treatments = plan_treatments.withColumn("entity_type", F.lit(PLAN_TREATMENT))
    own_values = plan_treatments.unionByName(
        settings.where(~is_at_level(PLAN_TREATMENT)), allowMissingColumns=True
    )
    report = _resolve_effective_values(
        entities, tables, own_values, [*INCENTIVE_SETTINGS, "tiers"]
    )
    typed_columns = {
        **{name: to_report_value(name, F.col(name)) for name in INCENTIVE_SETTINGS},
        **{name: F.col("tiers")[name] for name in TIER_SETTINGS},
        "priced": F.isnotnull("tiers"),
    }
    report = report.withColumns(typed_columns).drop("tiers", "tiers_source")
    return report.withColumn("incentive_type", incentive_type())


def to_report_value(setting: str, value: Column) -> Column:
    """Convert an incentive setting for the report: truncate text and parse numbers as integers."""
    if setting in _TEXT_WIDTHS:
        return F.substring(value, 1, _TEXT_WIDTHS[setting])
    return small_integer(value)


def get_incentive_defaults(tables: Tables) -> dict[str, str | None]:
    """Return the default value of each incentive setting that has a definition."""
    definitions = tables.setting_definitions.where(
        F.col("setting_name").isin(INCENTIVE_SETTINGS)
    )
    return dict(definitions.select("setting_name", "default_value").collect())


def has_dynamic_parameters() -> Column:
    """Check that a report row's percentage, maximum and minimum are all set and non-zero."""
    return is_true(F.expr(" AND ".join(f"{name} <> 0" for name in DYNAMIC_PARAMETERS)))


def incentive_type() -> Column:
    """Derive the incentive type from ``provider_type`` and ``show_incentives``.

    The result is ``INCONSISTENT`` unless the amounts and dynamic parameters also match that type.
    """
    is_standard = matches("provider_type", "standard")
    is_dynamic = matches("provider_type", "dynamic")
    is_shown = matches("show_incentives", "true")
    is_hidden = matches("show_incentives", "false")
    is_priced = F.col("priced")
    return (
        F.when(is_standard & is_hidden & ~is_priced, CTO)
        .when(
            is_standard & is_shown & (is_priced | ~is_at_level(PLAN_TREATMENT)), STATIC
        )
        .when(is_dynamic & is_shown & ~is_priced & has_dynamic_parameters(), DYNAMIC)
        .otherwise(INCONSISTENT)
    )


def _resolve_effective_values(
    entities: DataFrame | None,
    tables: Tables,
    own_values: DataFrame,
    value_columns: list[str],
) -> DataFrame:
    defaults = get_incentive_defaults(tables)
    fallbacks = {}
    for name in INCENTIVE_SETTINGS:
        fallbacks[name] = F.coalesce(name, F.lit(defaults.get(name)))
        fallbacks[f"{name}_source"] = F.coalesce(f"{name}_source", F.lit("default"))
    if entities is None:
        return get_active_entities(tables, own_values, value_columns).withColumns(
            fallbacks
        )
    return inherit(entities, own_values, value_columns).withColumns(fallbacks)
