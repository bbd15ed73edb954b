"""Convert sheet rows to requests: resolve names to ids and unpivot cells to one row per setting."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import is_at_level
from planledger.functions.numbers import amount_text, is_number_or_null, procedure_id
from planledger.functions.text import fold, map_value, matches
from planledger.model import (
    CLIENT_LEVELS,
    ENTITY_KEY,
    INCENTIVE_SETTINGS,
    PLAN_LEVELS,
    PLAN_TREATMENT,
    DYNAMIC_CELL_TO_SETTING,
    SHEET_LEVEL_NAMES,
    TIER_SETTINGS,
    TREATMENT_LEVELS,
)
from planledger.operators.keyed import lookup, with_exists_flag, with_bloom_filter_flag
from planledger.sources.tables import Tables

NAME_KEY = ["client_key", "plan_key"]
# Sheet columns from which the requested values are derived.
VALUE_COLUMNS = ["incentive_type", *DYNAMIC_CELL_TO_SETTING, *TIER_SETTINGS]


def get_client_names(tables: Tables) -> DataFrame:
    """Return clients that have a name, with the normalized name as ``client_key``."""
    named_clients = tables.client_accounts.where("client_name IS NOT NULL")
    return named_clients.select(
        "client_id", fold("client_name").alias("client_key"), "is_active"
    )


def get_plan_names(tables: Tables) -> DataFrame:
    """Return named plans of named clients, with both normalized names and the plan's active flag."""
    return (
        tables.benefit_plans.where("plan_name IS NOT NULL")
        .join(get_client_names(tables).drop("is_active"), "client_id")
        .select(
            "plan_id", "client_key", fold("plan_name").alias("plan_key"), "is_active"
        )
    )


def with_name_keys(rows: DataFrame) -> DataFrame:
    """Add each sheet row's level and the normalized names used as join keys at that level."""
    levels_by_name = {name.lower(): level for level, name in SHEET_LEVEL_NAMES.items()}
    return rows.withColumn(
        "entity_type", map_value(fold("hierarchy"), levels_by_name)
    ).withColumns(
        {
            "client_key": fold("client_name"),
            "plan_key": F.when(is_at_level(*PLAN_LEVELS), fold("plan_name")),
        }
    )


def match_sheet_rows(
    tables: Tables, custom_reject_reason: Column | None = None
) -> DataFrame:
    """Join sheet rows to entities. Valid rows appear once per match; others get a null ``entity_id``.

    Only columns used downstream pass through the join. :func:`filter_rejected` keeps all sheet
    columns, so apply :func:`filter_reject_candidates` before matching for it.
    ``custom_reject_reason`` optionally supplies a caller-defined reason to reject a row.
    """
    entity_lookup = _build_entity_lookup(tables).selectExpr("*", "true sound")
    matched = lookup(
        _get_keyed_rows(tables, custom_reject_reason),
        entity_lookup,
        [*NAME_KEY, "sound"],
    )
    sheet_columns = tables.import_rows.drop("reject_reason").columns
    return matched.select(*sheet_columns, "reject_reason", *ENTITY_KEY)


def filter_reject_candidates(
    tables: Tables, custom_reject_reason: Column | None = None
) -> Tables:
    """Prefilter sheet rows to those :func:`filter_rejected` returns, plus a few false positives."""
    name_keys = with_name_keys(tables.import_rows).select(*NAME_KEY).distinct()
    unmatched = lookup(name_keys, _build_entity_lookup(tables), NAME_KEY, "left_anti")
    rows = with_bloom_filter_flag(
        _get_keyed_rows(tables, custom_reject_reason),
        unmatched,
        NAME_KEY,
        "may_be_unknown",
    )
    rows = rows.where("may_be_unknown OR NOT sound").select(*tables.import_rows.columns)
    return tables.replacing(import_rows=rows)


def filter_resolved(matched: DataFrame) -> DataFrame:
    """Return the rows from :func:`match_sheet_rows` that resolved to an entity."""
    return matched.where("entity_id IS NOT NULL").drop("reject_reason")


def filter_rejected(matched: DataFrame, tables: Tables) -> DataFrame:
    """Return the unresolved rows from :func:`match_sheet_rows`, each with its ``reject_reason``."""
    rejected = matched.where("entity_id IS NULL")
    flagged = with_exists_flag(
        with_name_keys(rejected), get_client_names(tables), ["client_key"], "has_client"
    )
    flagged = with_exists_flag(flagged, get_plan_names(tables), NAME_KEY, "has_plan")
    reason = _reject_reason(F.col("has_client"), F.col("has_plan"))
    return (
        flagged.withColumn("reject_reason", reason)
        .select(*rejected.columns)
        .drop(*ENTITY_KEY)
    )


def resolve_sheet_rows(tables: Tables) -> DataFrame:
    """Return valid sheet rows with their entity key, once per matching client or plan."""
    return filter_resolved(match_sheet_rows(tables))


def requested_values() -> dict[str, Column]:
    """Return an expression per setting for the value that a resolved row requests.

    Every row sets all five incentive settings, so no stale values remain from a previous type.
    Tiers exist only on plan treatments, where an empty cell means there should be no amount.
    """
    is_dynamic = matches("incentive_type", "dynamic")
    is_hidden = matches("incentive_type", "cto")
    return {
        "provider_type": F.when(is_dynamic, "dynamic").otherwise("standard"),
        "show_incentives": F.when(is_hidden, "false").otherwise("true"),
        **{
            name: F.coalesce(column, F.lit("0"))
            for column, name in DYNAMIC_CELL_TO_SETTING.items()
        },
        **{
            name: F.when(is_at_level(PLAN_TREATMENT), amount_text(name))
            for name in TIER_SETTINGS
        },
    }


def get_sheet_requests(tables: Tables) -> DataFrame:
    """Return all valid sheet rows with the columns added by :func:`with_requests`."""
    return with_requests(resolve_sheet_rows(tables))


def with_requests(rows: DataFrame) -> DataFrame:
    """Add the requested ``new_values`` map and the ``entity_name`` as entered to resolved rows."""
    values = requested_values()

    def build_value_map(names: Sequence[str]) -> Column:
        return F.map_from_arrays(
            F.lit(names), F.array(*(values[name] for name in names))
        )

    entity_name = F.when(is_at_level(*CLIENT_LEVELS), F.col("client_name")).otherwise(
        F.col("plan_name")
    )
    return rows.withColumns(
        {
            "new_values": _build_from_setting_names(build_value_map),
            "entity_name": entity_name,
        }
    )


def serialize_requests(requests: DataFrame) -> DataFrame:
    """Serialize ``new_values`` to JSON, which is much smaller to shuffle than a map.

    Setting names are omitted when they match the standard settings of a sheet row.
    """
    has_standard_keys = F.map_keys("new_values") == _build_from_setting_names(F.lit)
    compact_json = F.when(has_standard_keys, F.to_json(F.map_values("new_values")))
    return requests.withColumn(
        "new_values", compact_json.otherwise(F.to_json("new_values"))
    )


def deserialize_values(json_column: str = "new_values") -> Column:
    """Parse :func:`serialize_requests` output or a JSON object into a setting-to-value map."""
    from_array = F.map_from_arrays(
        _build_from_setting_names(F.lit), F.from_json(json_column, "array<string>")
    )
    from_object = F.from_json(json_column, "map<string, string>")
    return F.when(F.col(json_column).startswith("["), from_array).otherwise(from_object)


def explode_settings(
    requests: DataFrame, values: Column | str = "new_values"
) -> DataFrame:
    """Explode ``new_values`` into one row per entry, as ``setting_name`` and ``new_value``.

    For :func:`serialize_requests` output, pass the result of :func:`deserialize_values` as ``values``.
    """
    entry = F.explode(values).alias("setting_name", "new_value")
    return requests.select("*", entry).drop("new_values")


def settings_to_requests(settings: DataFrame) -> DataFrame:
    """Convert each row to a single-setting request, the reverse of :func:`explode_settings`."""
    requests = settings.withColumn(
        "new_values", F.create_map("setting_name", "new_value")
    )
    return requests.drop("setting_name", "new_value")


def _build_from_setting_names(build_column: Callable[[list[str]], Column]) -> Column:
    """Apply ``build_column`` to the sorted names of the settings a sheet row sets at its level."""
    with_tiers = build_column(sorted(INCENTIVE_SETTINGS + TIER_SETTINGS))
    return F.when(is_at_level(PLAN_TREATMENT), with_tiers).otherwise(
        build_column(sorted(INCENTIVE_SETTINGS))
    )


def _build_entity_lookup(tables: Tables) -> DataFrame:
    clients = get_client_names(tables).select(
        F.col("client_id").alias("entity_id"), "client_key"
    )
    plans = get_plan_names(tables).select(
        F.col("plan_id").alias("entity_id"), *NAME_KEY
    )
    return plans.unionByName(clients, allowMissingColumns=True)


def _get_keyed_rows(tables: Tables, custom_reject_reason: Column | None) -> DataFrame:
    """Return sheet rows with join keys. ``sound`` marks rows that only an unknown name can reject."""
    rows = tables.import_rows.withColumn(
        "reject_reason", F.lit(custom_reject_reason).cast("string")
    )
    reason = _reject_reason(
        client_found=F.lit(True), plan_found=F.isnotnull("plan_key")
    )
    return _with_procedure_id(with_name_keys(rows)).withColumn("sound", reason.isNull())


def _with_procedure_id(rows: DataFrame) -> DataFrame:
    procedure = F.when(is_at_level(*TREATMENT_LEVELS), procedure_id("treatment_code"))
    return rows.withColumn("procedure_id", procedure)


def _reject_reason(client_found: Column, plan_found: Column) -> Column:
    has_valid_amounts = reduce(and_, map(is_number_or_null, TIER_SETTINGS))
    return (
        F.when(F.isnotnull("reject_reason"), F.col("reject_reason"))
        .when(F.isnull("modify_type"), "empty")
        .when(F.isnull("entity_type"), "hierarchy")
        .when(~client_found, "client")
        .when(is_at_level(*PLAN_LEVELS) & ~plan_found, "plan")
        .when(is_at_level(*TREATMENT_LEVELS) & F.isnull("procedure_id"), "code")
        .when(is_at_level(PLAN_TREATMENT) & ~has_valid_amounts, "amount")
    )
