"""Preview the impact of a run on the audit without publishing anything."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.model import DEFAULT_RUN_CONTEXT, ENTITY_KEY, INCONSISTENT
from planledger.operators.audit import audit_report
from planledger.operators.entities import get_affected_entities
from planledger.operators.keyed import apply_patch, lookup
from planledger.operators.patches import build_amounts_patch, build_settings_patch
from planledger.sources.scratch import materialize
from planledger.sources.tables import Tables


def find_incentive_type_changes(steps: DataFrame, tables: Tables) -> DataFrame:
    """Return entities whose incentive type the materialized steps would change, with ``effect``.

    Only the entities that are changed or inherit a change are audited, before and after.
    """
    entities = materialize(get_affected_entities(steps, tables))
    settings_patch = materialize(
        build_settings_patch(steps, tables, DEFAULT_RUN_CONTEXT)
    )
    amounts_patch = materialize(build_amounts_patch(steps, tables, DEFAULT_RUN_CONTEXT))
    patched = tables.replacing(
        setting_values=apply_patch(tables.setting_values, settings_patch, ["value_id"]),
        incentive_amounts=apply_patch(
            tables.incentive_amounts, amounts_patch, ["amount_id"]
        ),
    )
    before = audit_report(tables, entities).withColumnRenamed(
        "incentive_type", "type_before"
    )
    after = audit_report(patched, entities).selectExpr(
        *ENTITY_KEY, "incentive_type AS type_after"
    )
    return (
        lookup(before, after, ENTITY_KEY, "inner")
        .where("type_before <> type_after")
        .select(
            *ENTITY_KEY,
            "client_id",
            "type_before",
            "type_after",
            classify_type_change().alias("effect")
        )
    )


def classify_type_change() -> Column:
    """Classify an entity's transition from ``type_before`` to a different ``type_after``."""
    return (
        F.when(F.col("type_after") == INCONSISTENT, "breaks")
        .when(F.col("type_before") == INCONSISTENT, "repairs")
        .otherwise("switches")
    )
