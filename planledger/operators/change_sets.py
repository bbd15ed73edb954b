"""Compute a build's changes by diffing requested values against the live tables.

Each ``wanted`` row has a ``build_id`` with its ``origin_id``, an entity, a ``new_values`` map from
setting to value, and a ``position`` giving the request order. Changes are sorted by build and
position, so conflicting requests are deployed in the order they were made. Rows are exploded to
one row per setting only after the joins, when unchanged settings can be filtered out immediately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import (
    is_tier,
    is_at_level,
    operation,
    encode_null_procedure,
    encode_null_value,
    decode_null_value,
)
from planledger.functions.text import differs_normalized
from planledger.model import ENTITY_KEY, TARGET_KEY, TREATMENT_LEVELS
from planledger.operators.inheritance import compare_with_current
from planledger.operators.keyed import (
    keep_latest_per_key,
    lookup,
    with_bloom_filter_flag,
)
from planledger.operators.live import get_live_tier_names, get_serialized_own_values
from planledger.operators.ordered import with_window_columns, previous_row
from planledger.operators.requests import (
    settings_to_requests,
    serialize_requests,
    explode_settings,
    deserialize_values,
)
from planledger.sources.tables import Tables

_BUILD_COLUMNS = ["build_id", "origin_id"]
_CHANGE_COLUMNS = [*_BUILD_COLUMNS, *TARGET_KEY, "new_value", "old_value"]
_SORT_COLUMNS = ["build_id", "position", *TARGET_KEY, "new_value"]


def exact_changes(wanted: DataFrame, tables: Tables) -> DataFrame:
    """Diff requested values against each target's own value, which is recorded as the old value.

    Rolling back such a build restores the own values exactly. Input rows also need an
    ``entity_name``. The no-value sentinel is treated as null, as when reading a stored change.
    """
    requests = _deduplicate_requests(
        wanted, entity_name=F.min_by("entity_name", "position")
    )
    requests = lookup(
        serialize_requests(requests), get_serialized_own_values(tables), ENTITY_KEY
    )
    return (
        _explode_settings(_sort_requests(requests), "own_values")
        .withColumns(
            {name: decode_null_value(name) for name in ("new_value", "old_value")}
        )
        .where(differs_normalized("new_value", "old_value"))
        .select(
            *_CHANGE_COLUMNS,
            "entity_name",
            operation("new_value", "old_value").alias("operation")
        )
    )


def inherited_changes(wanted: DataFrame, tables: Tables) -> DataFrame:
    """Diff requested values against the effective value, which is recorded as the old value.

    Requesting an already inherited value is a no-op. The trade-off is that rolling back such a
    build stores an inherited old value as the target's own. Nulls are stored as sentinels.
    """
    procedure = F.when(is_at_level(*TREATMENT_LEVELS), F.col("procedure_id"))
    procedure = procedure.otherwise(encode_null_procedure("procedure_id"))
    requests = _deduplicate_requests(wanted.withColumn("procedure_id", procedure))
    return (
        compare_with_current(requests, tables, changed_only=True)
        .withColumnsRenamed({"current_value": "old_value", "source": "old_source"})
        .withColumn("new_value", encode_null_value("new_value"))
        .withColumn("procedure_id", encode_null_procedure("procedure_id"))
        .select(*_CHANGE_COLUMNS, "old_source", "position")
        .orderBy(*_SORT_COLUMNS)
        .drop("position")
    )


def get_latest_requests(wanted: DataFrame, tables: Tables) -> DataFrame:
    """Return the last sheet row per build and entity, joined with the entity's ``own_values``.

    Tier settings with no matching live tier are dropped. Both value maps are serialized.
    """
    wanted = serialize_requests(
        wanted.select(
            *_BUILD_COLUMNS, *ENTITY_KEY, "entity_name", "position", "new_values"
        )
    )
    possible_duplicates, unique = _split_possible_duplicates(wanted)
    latest = unique.unionByName(
        keep_latest_per_key(possible_duplicates, ["build_id", *ENTITY_KEY], "position")
    )
    applicable_values = F.map_filter(
        deserialize_values(),
        lambda name, _: ~is_tier(name) | F.array_contains("live_tiers", name),
    )
    requests = lookup(latest, get_live_tier_names(tables), ["entity_id"]).withColumn(
        "new_values", applicable_values
    )
    return lookup(
        serialize_requests(requests.drop("live_tiers")),
        get_serialized_own_values(tables),
        ENTITY_KEY,
    )


def compute_chained_changes(requests: DataFrame) -> DataFrame:
    """Compute exact changes from :func:`get_latest_requests` for builds deployed in id order.

    All sheet rows for an entity set the same settings, so a build's old values are the values
    requested by the previous build and can be derived without deploying it first.
    """
    chained = with_window_columns(
        requests, ENTITY_KEY, ["build_id"], previous=previous_row("new_values")
    )
    chained = chained.withColumn(
        "old_values", F.coalesce("previous.new_values", "own_values")
    )
    changes = _get_changed_settings(_sort_requests(chained), "old_values").select(
        *_CHANGE_COLUMNS, "entity_name"
    )
    return changes.withColumn("operation", operation("new_value", "old_value"))


def compute_net_changes(requests: DataFrame) -> DataFrame:
    """Return the last request from :func:`get_latest_requests` per target with a net change."""
    return _get_changed_settings(
        keep_latest_per_key(requests.drop("entity_name"), ENTITY_KEY, "build_id"),
        "own_values",
    )


def _deduplicate_requests(wanted: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate requests by build, target and value, keeping the last position.

    Only entities that may occur more than once in a build are exploded by setting. ``aggregates``
    holds the aggregate expressions for any additional columns to keep.
    """
    aggregates["position"] = F.max("position")
    possible_duplicates, unique = _split_possible_duplicates(wanted)
    deduplicated = (
        explode_settings(possible_duplicates)
        .withColumn("new_value", decode_null_value("new_value"))
        .groupBy(*_BUILD_COLUMNS, *TARGET_KEY, "new_value")
        .agg(*(column.alias(name) for name, column in aggregates.items()))
    )
    return unique.select(
        *_BUILD_COLUMNS, *ENTITY_KEY, *aggregates, "new_values"
    ).unionByName(settings_to_requests(deduplicated))


def _split_possible_duplicates(wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split possible (build, entity) duplicates from known unique rows."""
    hashed = wanted.withColumn("subject", F.xxhash64("build_id", *ENTITY_KEY))
    duplicate_keys = hashed.groupBy("subject").count().where("count > 1")
    flagged = with_bloom_filter_flag(hashed, duplicate_keys, ["subject"], "may_repeat")
    return (
        flagged.where("may_repeat").select(*wanted.columns),
        flagged.where("NOT may_repeat").select(*wanted.columns),
    )


def _sort_requests(requests: DataFrame) -> DataFrame:
    """Sort serialized requests. The order is preserved when their settings are exploded."""
    return requests.orderBy("build_id", "position", *ENTITY_KEY, "new_values")


def _explode_settings(requests: DataFrame, old_values_column: str) -> DataFrame:
    exploded = explode_settings(
        requests.withColumn(old_values_column, deserialize_values(old_values_column)),
        deserialize_values(),
    )
    return exploded.withColumn(
        "old_value", F.try_element_at(old_values_column, "setting_name")
    )


def _get_changed_settings(requests: DataFrame, old_values_column: str) -> DataFrame:
    return _explode_settings(requests, old_values_column).where(
        differs_normalized("new_value", "old_value")
    )
