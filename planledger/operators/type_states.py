"""Evaluate incentive types for many what-if scenarios without running an audit for each.

The incentive type depends only on the category of each directly set value, such as whether a
parameter is zero. An entity's ``state`` is a bit field with a two-bit category code per setting and
level. A write that changes a code adds a ``delta`` to the state of every entity under its target,
so the effect of one or more builds is a sum of deltas. Writes that change no code don't propagate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import is_tier, is_at_level
from planledger.functions.text import fold, is_true, map_value
from planledger.model import (
    CLIENT_LEVELS,
    DYNAMIC_PARAMETERS,
    ENTITY_KEY,
    INCENTIVE_SETTINGS,
    PLAN_TREATMENT,
    TARGET_KEY,
    TIER_SETTINGS,
    TREATMENT_LEVELS,
)
from planledger.operators.audit import (
    to_report_value,
    get_incentive_defaults,
    incentive_type,
)
from planledger.operators.entities import get_active_entities
from planledger.operators.inheritance import DESCENDANT_LEVELS
from planledger.operators.keyed import lookup, tiled_join, with_bloom_filter_flag
from planledger.operators.live import (
    is_payable,
    live_tiers,
    live_values,
    with_own_value,
)
from planledger.sources.scratch import materialize
from planledger.sources.tables import Tables

# Keywords are encoded from 1 in this order. Code 0 means unset, and 3 means any other value.
_KEYWORDS = {
    "show_incentives": ["true", "false"],
    "provider_type": ["standard", "dynamic"],
}
_OTHER_VALUE_CODE = 3

# Pseudo-setting for stored amounts that aren't in effect and so can't be removed by a build.
_LEFTOVER = "leftover"
_SETTINGS = [*INCENTIVE_SETTINGS, *TIER_SETTINGS, _LEFTOVER]
# The highest-precedence level takes the top bits, as only it has more than the five settings.
_LEVEL_BIT_OFFSETS = {
    level: 2 * len(INCENTIVE_SETTINGS) * n
    for n, level in enumerate(reversed(DESCENDANT_LEVELS))
}


def get_type_affecting_writes(
    steps: DataFrame, tables: Tables, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the ``written`` and ``live`` state bits per build and type-affecting target.

    Amount updates are excluded because they neither add nor remove an amount. If ``steps``
    already has a ``live_value`` column, the live value lookup is skipped.
    """
    is_incentive_setting = F.col("setting_name").isin(INCENTIVE_SETTINGS)
    steps = steps.where(
        is_incentive_setting | (is_tier() & (F.col("operation") != "update"))
    )
    group_key = ["build_id", *extra_columns, *TARGET_KEY]
    written_bits = F.max_by("bits", "step").alias("written")
    steps = steps.withColumn("bits", _bits("new_value"))
    live_bits = _bits("live_value").alias("live")
    if "live_value" in steps.columns:
        return (
            steps.groupBy(*group_key, live_bits)
            .agg(written_bits)
            .select(*group_key, "written", "live")
        )
    latest_writes = with_own_value(
        steps.groupBy(*group_key).agg(written_bits), live_values(tables), "live_value"
    )
    return latest_writes.select(*group_key, "written", live_bits)


def compute_entity_deltas(
    deltas: DataFrame, tables: Tables, group_columns: Sequence[str]
) -> DataFrame:
    """Return current ``state`` and total ``delta`` per affected active entity and group."""
    source = F.struct(*ENTITY_KEY).alias("source")
    totals = deltas.groupBy(source, *group_columns).agg(F.sum("delta").alias("delta"))
    totals = materialize(totals.where("delta <> 0"))
    descendants = _states(tables).withColumn(
        "source", F.explode(F.array(*map(_ancestor, DESCENDANT_LEVELS)))
    )
    descendants = (
        with_bloom_filter_flag(descendants, totals, ["source"], "reached")
        .where("reached")
        .drop("reached")
    )
    descendants = materialize(
        descendants.join(totals.select("source").distinct(), "source", "left_semi")
    )
    grouped = tiled_join(descendants, totals, ["source"]).groupBy(
        *ENTITY_KEY, "state", *group_columns
    )
    return grouped.agg(F.sum("delta").alias("delta"))


def with_incentive_types(
    rows: DataFrame, tables: Tables, **states: Column
) -> DataFrame:
    """Add one column per keyword argument with the incentive type decoded from that state."""
    defaults = get_incentive_defaults(tables)
    for name, state in states.items():
        settings = {
            setting: _decode_effective_value(setting, defaults.get(setting))
            for setting in INCENTIVE_SETTINGS
        }
        amount_bits = F.shiftright(
            "_state", _bit_offset(PLAN_TREATMENT, TIER_SETTINGS[0])
        )
        decoded = rows.withColumn("_state", state).withColumns(
            {**settings, "priced": amount_bits > 0}
        )
        rows = decoded.select(*rows.columns, incentive_type().alias(name))
    return rows


def _bit_offset(level: int, setting: str) -> int:
    return _LEVEL_BIT_OFFSETS[level] + 2 * _SETTINGS.index(setting)


def _encode_value(setting: str, value: Column) -> Column:
    report_value = to_report_value(setting, value)
    if setting in DYNAMIC_PARAMETERS:
        return F.when(report_value != 0, 1).otherwise(_OTHER_VALUE_CODE)
    first, second = _KEYWORDS[setting]
    return (
        F.when(fold(report_value) == first, 1)
        .when(fold(report_value) == second, 2)
        .otherwise(_OTHER_VALUE_CODE)
    )


def _bits(value_column: str) -> Column:
    """Encode a target's value and shift it to its position in the state bit field."""
    code = F.when(F.isnull(value_column), 0)
    for setting in INCENTIVE_SETTINGS:
        code = code.when(
            F.col("setting_name") == setting,
            _encode_value(setting, F.col(value_column)),
        )
    setting_multiplier = map_value(
        "setting_name", {name: 4**n for n, name in enumerate(_SETTINGS)}
    )
    level_multiplier = map_value(
        "entity_type",
        {level: 1 << offset for level, offset in _LEVEL_BIT_OFFSETS.items()},
    )
    return code.otherwise(1).cast("bigint") * setting_multiplier * level_multiplier


def _decode_effective_value(setting: str, default: str | None) -> Column:
    """Return a representative value for the setting's highest-precedence code in ``_state``."""
    level_codes = [
        f"nullif(shiftright(_state, {_bit_offset(level, setting)}) & 3, 0)"
        for level in DESCENDANT_LEVELS
    ]
    code = F.coalesce(
        *map(F.expr, level_codes), _encode_value(setting, F.lit(default).cast("string"))
    )
    return F.try_element_at(F.lit(_KEYWORDS.get(setting, [1])), code.cast("int"))


def _ancestor(level: int) -> Column:
    """Return the key of the row's entity or its ancestor at ``level``, or null if there is none."""
    procedure = (
        F.col("procedure_id")
        if level in TREATMENT_LEVELS
        else F.lit(None).cast("bigint")
    )
    owner_id = F.col("client_id" if level in CLIENT_LEVELS else "entity_id")
    key_fields = zip([F.lit(level), owner_id, procedure], ENTITY_KEY)
    ancestor_key = F.struct(*(field.alias(name) for field, name in key_fields))
    return F.when(is_at_level(level, *DESCENDANT_LEVELS[level]), ancestor_key)


def _states(tables: Tables) -> DataFrame:
    values = (
        live_values(tables).drop("source_id").unionByName(_get_leftover_amounts(tables))
    )
    level_states = {
        f"state_{level}": F.when(is_at_level(level), F.col("bits"))
        for level in DESCENDANT_LEVELS
    }
    own_bits = (
        values.groupBy(*ENTITY_KEY)
        .agg(F.bit_or(_bits("value")).alias("bits"))
        .withColumns(level_states)
    )
    entities = get_active_entities(tables, materialize(own_bits), list(level_states))
    return entities.select(
        *ENTITY_KEY, "client_id", sum(map(F.zeroifnull, level_states)).alias("state")
    )


def _get_leftover_amounts(tables: Tables) -> DataFrame:
    tiers = tables.incentive_tiers.select("tier_id", "plan_id")
    tiers = tiers.join(
        live_tiers(tables).select("tier_id", "setting_name"), "tier_id", "left"
    )
    amounts = lookup(tables.incentive_amounts, tiers, ["tier_id"], "inner")
    return amounts.where(~is_true(is_payable()) | F.isnull("setting_name")).select(
        F.lit(PLAN_TREATMENT).alias("entity_type"),
        F.col("plan_id").alias("entity_id"),
        "procedure_id",
        *(F.lit(_LEFTOVER).alias(name) for name in ("setting_name", "value")),
    )
