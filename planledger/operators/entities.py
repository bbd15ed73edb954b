"""Derive the active entities at all four hierarchy levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import is_at_level
from planledger.functions.numbers import procedure_id
from planledger.model import (
    CLIENT,
    CLIENT_LEVELS,
    CLIENT_TREATMENT,
    ENTITY_KEY,
    PLAN,
    PLAN_LEVELS,
    PLAN_TREATMENT,
)
from planledger.operators.inheritance import with_level_values, resolve_by_precedence
from planledger.operators.keyed import lookup, tiled_join, with_exists_flag
from planledger.sources.scratch import materialize
from planledger.sources.tables import Tables

# Target number of plans per salt bucket when joining a client's plans to its treatment list.
_PLANS_PER_TILE = 50


def get_active_plans(tables: Tables) -> DataFrame:
    """Return ``plan_id`` and ``client_id`` for the active plans of active clients."""
    clients = tables.client_accounts.where("is_active")
    plans = tables.benefit_plans.where("is_active")
    return plans.join(clients, "client_id", "left_semi").select("plan_id", "client_id")


def get_active_entities(
    tables: Tables,
    own_values: DataFrame | None = None,
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Every active client, plan, client treatment and plan treatment, with its ``client_id``.

    A client counts only if it has an active plan. A plan covers the active treatments on its
    client's list and all treatments on its own.

    With ``own``, entities also inherit its ``values`` as in :func:`inheritance.inherit`. Three of
    the levels are looked up before plans and lists are multiplied, so the product passes one join.
    """

    def join_levels(rows: DataFrame, *levels: int) -> DataFrame:
        for level in levels if value_columns else ():
            rows = with_level_values(rows, own_values, value_columns, level)
        return rows

    # A null ``entity_id`` denotes the client; a null procedure denotes the plan or client itself.
    plans = get_active_plans(tables).withColumnRenamed("plan_id", "entity_id")
    clients = join_levels(plans.select("client_id").distinct(), CLIENT)
    plans = join_levels(plans, CLIENT, PLAN)
    client_lists, plan_lists = _get_treatment_lists(tables)
    treatments = client_lists.unionByName(
        tables.client_accounts.select("client_id"), True
    )
    treatments = join_levels(treatments, CLIENT_TREATMENT)

    owners = plans.unionByName(clients, allowMissingColumns=True)
    expanded = tiled_join(
        owners, treatments, ["client_id"], _PLANS_PER_TILE, tables.benefit_plans
    )
    plan_only = plans.join(plan_lists, "entity_id")
    plan_only = plan_only.join(client_lists, ["client_id", "procedure_id"], "left_anti")
    rows = expanded.unionByName(join_levels(plan_only, CLIENT_TREATMENT))

    is_client = F.isnull("entity_id")
    is_treatment = F.isnotnull("procedure_id")
    level = (
        F.when(is_client & is_treatment, CLIENT_TREATMENT)
        .when(is_client, CLIENT)
        .when(is_treatment, PLAN_TREATMENT)
        .otherwise(PLAN)
    )
    rows = rows.withColumns(
        {"entity_type": level, "entity_id": F.nvl("entity_id", "client_id")}
    )
    if value_columns:
        rows = with_level_values(
            rows, own_values, value_columns, PLAN_TREATMENT, per=["entity_type"]
        )
    return resolve_by_precedence(rows, [*ENTITY_KEY, "client_id"], value_columns)


def get_affected_entities(changed: DataFrame, tables: Tables) -> DataFrame:
    """Return the active entities that are in ``changed`` or inherit from one that is.

    Only the changed plans and the plans of changed clients are expanded.
    """
    flagged = materialize(
        changed.select(*ENTITY_KEY).distinct().withColumn("affected", F.lit(True))
    )
    plans = tables.benefit_plans.where("is_active")
    for owner_column, levels in (
        ("plan_id", PLAN_LEVELS),
        ("client_id", CLIENT_LEVELS),
    ):
        changed_ids = flagged.where(is_at_level(*levels)).select(
            F.col("entity_id").alias(owner_column)
        )
        plans = with_exists_flag(
            plans, changed_ids, [owner_column], f"{owner_column}_changed"
        )
    plans = materialize(plans.where("plan_id_changed OR client_id_changed"))
    owners = plans.select(
        F.explode(F.array("plan_id", "client_id")).alias("entity_id")
    ).distinct()
    treatments = lookup(tables.covered_treatments, owners, ["entity_id"], "left_semi")
    pruned_tables = tables.replacing(benefit_plans=plans, covered_treatments=treatments)
    entities = get_active_entities(pruned_tables, flagged, ["affected"])
    return entities.where("affected").select(*ENTITY_KEY, "client_id")


def _get_treatment_lists(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the distinct procedures per client (``client_id``) and per plan (``entity_id``)."""
    treatments = tables.covered_treatments.withColumn(
        "procedure_id", procedure_id("treatment_code")
    )
    treatments = treatments.where("procedure_id IS NOT NULL")
    client_treatments = treatments.where(
        is_at_level(CLIENT_TREATMENT) & F.col("is_active")
    )
    return (
        client_treatments.select(
            F.col("entity_id").alias("client_id"), "procedure_id"
        ).distinct(),
        treatments.where(is_at_level(PLAN_TREATMENT))
        .select("entity_id", "procedure_id")
        .distinct(),
    )
