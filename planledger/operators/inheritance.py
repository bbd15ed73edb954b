"""Resolve effective values: a target's own value, or else the highest-precedence inherited one."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import is_tier, is_at_level, encode_null_value
from planledger.functions.text import differs_normalized, map_value
from planledger.model import (
    CLIENT,
    CLIENT_LEVELS,
    CLIENT_TREATMENT,
    LEVEL_NAMES,
    NO_VALUE,
    PLAN,
    PLAN_LEVELS,
    PLAN_TREATMENT,
    TREATMENT_LEVELS,
)
from planledger.operators.keyed import lookup, sparse_lookup
from planledger.operators.live import get_live_tier_names, get_serialized_own_values
from planledger.operators.requests import (
    serialize_requests,
    explode_settings,
    deserialize_values,
)
from planledger.sources.tables import Tables

# Levels from highest to lowest precedence, each mapped to the levels that inherit from it.
DESCENDANT_LEVELS = {
    PLAN_TREATMENT: [],
    CLIENT_TREATMENT: [PLAN_TREATMENT],
    PLAN: [PLAN_TREATMENT],
    CLIENT: [PLAN_TREATMENT, CLIENT_TREATMENT, PLAN],
}


def with_client(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``client_id``: a client's own id or a plan's client id, null for unknown plans."""
    return lookup(rows, _get_plan_clients(tables), ["entity_id"]).withColumn(
        "client_id", _resolve_client_id()
    )


def get_inheritance_owners(entities: DataFrame) -> DataFrame:
    """Return the ``entity_id`` of each plan and client whose values can apply to ``entities``."""
    return entities.select(
        F.explode(F.array("entity_id", "client_id")).alias("entity_id")
    )


def inherit(
    entities: DataFrame,
    own_values: DataFrame,
    value_columns: Sequence[str],
    per: Sequence[str] = (),
    include_own: bool = True,
) -> DataFrame:
    """Add each of ``value_columns`` as the first non-null value in an entity's inheritance chain.

    ``entities`` must have a ``client_id``. ``own_values`` has at most one row per entity and
    ``per`` columns, so settings may be in wide or long format. ``<value>_source`` names the level
    that supplied a value; both are null if no level has one. Levels already added by
    :func:`with_level_values` aren't looked up again.
    """
    levels = [
        level
        for level in DESCENDANT_LEVELS
        if f"_level_{level}" not in entities.columns
    ]
    rows = _with_all_level_values(
        entities, own_values, value_columns, levels, per, include_own
    )
    return resolve_by_precedence(rows, entities.columns, value_columns)


def with_level_values(
    rows: DataFrame,
    own_values: DataFrame,
    value_columns: Sequence[str],
    level: int,
    per: Sequence[str] = (),
    join: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Add a ``_level_<n>`` struct with each row's matching ``own_values`` at the given level.

    The join key is ``client_id`` for client levels and ``entity_id`` for plan levels.
    """
    owner_column = "client_id" if level in CLIENT_LEVELS else "entity_id"
    key = ["procedure_id", *per] if level in TREATMENT_LEVELS else list(per)
    level_values = own_values.where(is_at_level(level)).select(
        F.col("entity_id").alias(owner_column),
        *key,
        F.struct(*value_columns).alias(f"_level_{level}"),
    )
    return join(rows, level_values, [owner_column, *key])


def resolve_by_precedence(
    rows: DataFrame, columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` plus each highest-precedence value and source from the level structs."""
    resolved_exprs = []
    for column in value_columns:
        value_sql, source_sql = _build_precedence_sql(column, rows)
        resolved_exprs += [
            f"{value_sql} AS {column}",
            f"{source_sql} AS {column}_source",
        ]
    return rows.selectExpr(*columns, *resolved_exprs)


def with_effective_value(
    targets: DataFrame, own_values: DataFrame, tables: Tables, include_own: bool = True
) -> DataFrame:
    """Add the effective ``value`` and its ``source`` to targets, which must have a ``client_id``.

    If no level of ``own_values`` has a value, fall back to the setting's default, even if null.
    """
    return (
        inherit(targets, own_values, ["value"], ["setting_name"], include_own)
        .join(_get_setting_defaults(tables), "setting_name", "left")
        .select(
            *targets.columns,
            F.coalesce("value", "default_value").alias("value"),
            F.coalesce("value_source", F.lit("default")).alias("source"),
        )
    )


def with_stored_value(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per requested value, with its highest-precedence ``stored_value``.

    ``stored_level`` names the source level, and ``has_tier`` flags whether a target's tier is live.
    """
    own_values = get_serialized_own_values(tables)
    has_maps = "new_values" in requests.columns
    rows = (serialize_requests(requests) if has_maps else requests).withColumn(
        "is_plan", is_at_level(*PLAN_LEVELS)
    )
    # Plan and client values widen every matching row, so minimize shuffling after joining them.
    rows = _with_all_level_values(rows, own_values, ["own_values"], [PLAN_TREATMENT])
    rows = lookup(
        rows, _aggregate_by_owner(own_values, tables), ["entity_id", "is_plan"]
    )
    rows = rows.withColumn("client_id", _resolve_client_id())
    rows = _with_all_level_values(
        rows, own_values, ["own_values"], [CLIENT_TREATMENT], join=sparse_lookup
    )
    level_columns = [f"_level_{level}" for level in DESCENDANT_LEVELS]
    rows = rows.withColumns(
        {
            name: F.struct(deserialize_values(f"{name}.own_values").alias("own_values"))
            for name in level_columns
        }
    )
    if has_maps:
        requests = explode_settings(requests)
        rows = explode_settings(rows, deserialize_values())
    value_sql, level_sql = _build_precedence_sql("own_values[setting_name]", rows)
    return rows.selectExpr(
        *requests.columns,
        f"{value_sql} AS stored_value",
        f"{level_sql} AS stored_level",
        "array_contains(live_tiers, setting_name) AS has_tier",
    )


def own_stored_value() -> Column:
    """Return ``stored_value`` if it is set directly on the target, otherwise null."""
    is_own = F.col("stored_level") == map_value("entity_type", LEVEL_NAMES)
    return F.when(is_own, F.col("stored_value"))


def compare_with_current(
    requests: DataFrame, tables: Tables, changed_only: bool = False
) -> DataFrame:
    """Return one row per requested value, with ``current_value``, ``source`` and ``would_change``.

    ``requests`` has an entity and either a ``new_values`` map or, like change records, a
    ``setting_name`` and ``new_value``. It may also be the output of :func:`with_stored_value`.
    Tier amounts are never inherited: if there is no amount, the current value is the ``NO_VALUE``
    sentinel, or null if the plan doesn't have the tier.
    """
    rows = (
        requests
        if "stored_level" in requests.columns
        else with_stored_value(requests, tables)
    )
    requests = rows.drop("stored_value", "stored_level", "has_tier")
    has_tier = F.col("has_tier")
    fallback = F.when(~is_tier(), F.col("default_value")).when(has_tier, NO_VALUE)
    current = F.coalesce("stored_value", fallback)
    source = (
        F.when(~is_tier(), F.coalesce("stored_level", F.lit("default")))
        .when(F.isnotnull("stored_value"), "amount")
        .when(has_tier, "no_amount")
        .otherwise("no_tier")
    )
    would_change = F.isnotnull("current_value") & differs_normalized(
        "current_value", encode_null_value("new_value")
    )
    result = (
        rows.join(_get_setting_defaults(tables), "setting_name", "left")
        .select(
            *requests.columns, current.alias("current_value"), source.alias("source")
        )
        .withColumn("would_change", would_change)
    )
    return result.where("would_change") if changed_only else result


def own_current_value() -> Column:
    """Return ``current_value`` if it is set directly on the target, otherwise null."""
    is_own = F.col("source").isin(map_value("entity_type", LEVEL_NAMES), "amount")
    return F.when(is_own, F.col("current_value"))


def recorded_basis() -> Column:
    """Return ``current_value`` as a new build of the row's ``import_type`` would record it."""
    uses_inheritance = F.isnotnull("import_type") & ~is_tier()
    return F.when(uses_inheritance, F.col("current_value")).otherwise(
        own_current_value()
    )


def _get_plan_clients(tables: Tables) -> DataFrame:
    return tables.benefit_plans.select(F.col("plan_id").alias("entity_id"), "client_id")


def _resolve_client_id() -> Column:
    return F.when(is_at_level(*CLIENT_LEVELS), F.col("entity_id")).otherwise(
        F.col("client_id")
    )


def _aggregate_by_owner(own_values: DataFrame, tables: Tables) -> DataFrame:
    """Denormalize values and live tiers per plan or client, so requests need only one join."""

    def select_level(level: int, owner_column: str) -> DataFrame:
        columns = (
            f"entity_id AS {owner_column}",
            f"struct(own_values) AS _level_{level}",
        )
        return own_values.where(is_at_level(level)).selectExpr(*columns)

    clients = select_level(CLIENT, "client_id")
    plans = (
        _get_plan_clients(tables)
        .join(get_live_tier_names(tables), "entity_id", "full")
        .join(select_level(PLAN, "entity_id"), "entity_id", "full")
    )
    plans = lookup(plans, clients, ["client_id"]).selectExpr("*", "true AS is_plan")
    clients = clients.selectExpr("*", "client_id AS entity_id", "false AS is_plan")
    return plans.unionByName(clients, allowMissingColumns=True)


def _get_setting_defaults(tables: Tables) -> DataFrame:
    return tables.setting_definitions.select("setting_name", "default_value")


def _with_all_level_values(
    entities: DataFrame,
    own_values: DataFrame,
    value_columns: Sequence[str],
    levels: Sequence[int],
    per: Sequence[str] = (),
    include_own: bool = True,
    join: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Add one ``_level_<n>`` struct per level, with the values that apply to each entity."""
    rows, level_columns = entities, []
    for level in levels:
        target_levels = (
            [level, *DESCENDANT_LEVELS[level]]
            if include_own
            else DESCENDANT_LEVELS[level]
        )
        if not target_levels:
            continue
        name = f"_level_{level}"
        # Discard the match after the join for rows that don't inherit from this level. Nulling
        # their join key instead would skew them all into one partition.
        rows = with_level_values(rows, own_values, value_columns, level, per, join)
        level_columns.append(
            F.when(is_at_level(*target_levels), F.col(name)).alias(name)
        )
    return rows.select(*entities.columns, *level_columns)


def _build_precedence_sql(field: str, rows: DataFrame) -> tuple[str, str]:
    """Build SQL for the first non-null ``field`` in precedence order and its source level name."""
    level_exprs = {
        level: f"_level_{level}.{field}"
        for level in DESCENDANT_LEVELS
        if f"_level_{level}" in rows.columns
    }
    cases = (
        f"WHEN {expr} IS NOT NULL THEN '{LEVEL_NAMES[level]}'"
        for level, expr in level_exprs.items()
    )
    return f"coalesce({', '.join(level_exprs.values())})", f"CASE {' '.join(cases)} END"
