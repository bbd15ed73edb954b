"""Jobs that report build contents and apply plans, optionally filtered by ``build_ids``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.changes import build_state, is_tier, is_at_level
from planledger.functions.text import fold, map_value
from planledger.model import LEVEL_NAMES, TARGET_KEY
from planledger.operators.apply_plans import plan_amount_changes, plan_setting_upserts
from planledger.operators.catalog import procedure_catalog
from planledger.operators.changes import (
    CHANGE_COLUMNS,
    get_build_changes,
    decode_details,
    get_deployed_changes,
    get_build_details,
    invert,
    filter_to_builds,
)
from planledger.operators.inheritance import compare_with_current
from planledger.operators.keyed import lookup, only
from planledger.operators.ordered import number_rows
from planledger.sources.store import Store, open_tables
from planledger.workflows.review import review


def build_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each detail row as an insert, update or delete, or report why it is invalid."""
    return decode_details(open_tables(spark, data_dir)).select(
        *CHANGE_COLUMNS, "problem"
    )


def current_settings(
    spark: SparkSession, data_dir: str, changed_only: bool = False
) -> DataFrame:
    """Compare each change with the current effective value, and report that value's source."""
    tables = open_tables(spark, data_dir)
    changes = get_build_changes(tables.builds, tables)
    changes = changes.select("detail_id", "build_id", *TARGET_KEY, "new_value")
    return compare_with_current(changes, tables, changed_only).drop("new_value")


def build_summary_counts(
    spark: SparkSession, data_dir: str, build_ids: Collection[int] | None = None
) -> DataFrame:
    """Count detail rows per build, entity and treatment for the given builds (default: all)."""
    tables = open_tables(spark, data_dir)
    details = (
        only(tables.build_details, "build_id", build_ids)
        .where(is_at_level(*LEVEL_NAMES))
        .join(tables.setting_definitions, "setting_id", "left_semi")
    )
    return (
        lookup(details, procedure_catalog(tables), ["procedure_id"])
        .groupBy(
            "build_id",
            map_value("entity_type", LEVEL_NAMES).alias("entity_type_name"),
            "entity_id",
            fold("entity_name").alias("entity_name"),
            "category_code",
            "treatment_code",
            "treatment_name",
        )
        .agg(F.count("*").alias("change_count"))
    )


def change_operation_counts(
    spark: SparkSession, data_dir: str, build_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each build's state and its operation, invalid row, tier change and entity counts."""
    tables = filter_to_builds(open_tables(spark, data_dir), build_ids)
    is_valid = F.isnull("problem")
    count_conditions = {
        **{
            f"{name}s": F.col("operation") == name
            for name in ("insert", "update", "delete")
        },
        "unusable": ~is_valid,
        "tier_changes": is_valid & is_tier(),
    }
    build_counts = (
        get_build_details(tables.builds, tables)
        .groupBy("build_id", "entity_type", "entity_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.bool_or(is_valid).alias("is_changed"),
        )
        .groupBy("build_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.count_if("is_changed").alias("entities"),
        )
    )
    builds = tables.builds.select("build_id", build_state().alias("state"))
    return builds.join(build_counts, "build_id", "left").fillna(0)


def config_apply_plan(
    spark: SparkSession, data_dir: str, build_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each build's setting upserts by external address, with new, recorded and live values.

    For systems that apply upserts one at a time, ``step`` orders them from the most general
    level to the most specific, and ``step_specific_first`` from most specific to most general.
    """
    tables = filter_to_builds(open_tables(spark, data_dir), build_ids)
    return plan_setting_upserts(
        get_build_changes(tables.builds, tables, ["ticket"]), tables
    )


def amount_apply_plan(
    spark: SparkSession, data_dir: str, build_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each tier change with its matching tier and amount and the resulting ticket trail."""
    tables = filter_to_builds(open_tables(spark, data_dir), build_ids)
    return plan_amount_changes(
        get_build_changes(tables.builds, tables, ["ticket"]), tables
    )


def invert_changes(
    spark: SparkSession, data_dir: str, build_ids: Collection[int] | None = None
) -> DataFrame:
    """Return the changes that would roll back each deployed build, numbered in reverse order."""
    tables = filter_to_builds(open_tables(spark, data_dir), build_ids)
    inverted = invert(get_deployed_changes(tables)).select(*CHANGE_COLUMNS)
    newest_first = [F.bitwise_not("detail_id")]
    return number_rows(
        inverted, ["build_id"], newest_first, "undo_step", tables.build_details
    )


def review_builds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    build_ids: Collection[int] | None = None,
) -> DataFrame:
    """Check whether each build can be deployed or rolled back, and what that would break.

    Each build is evaluated independently. The supporting apply plans, mismatched changes and
    affected entities are stored along with the verdicts.
    """
    tables = filter_to_builds(open_tables(spark, data_dir), build_ids)
    return review(tables, Store(spark, store_dir)).read("review_verdicts")
