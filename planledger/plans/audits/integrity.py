"""Data integrity checks for orphaned rows, duplicate keys, and malformed or unaudited values."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.aggregates import has_multiple_values
from planledger.functions.changes import is_tier, is_at_level
from planledger.functions.numbers import is_below_zero, procedure_id, whole_number
from planledger.functions.text import fold, matches
from planledger.model import (
    CLIENT_LEVELS,
    DYNAMIC_PARAMETERS,
    ENTITY_KEY,
    PLAN,
    PLAN_LEVELS,
    TARGET_KEY,
    TREATMENT_LEVELS,
)
from planledger.operators.catalog import procedure_catalog
from planledger.operators.entities import get_active_entities, get_active_plans
from planledger.operators.keyed import lookup, with_exists_flag
from planledger.operators.live import (
    get_active_tiers,
    amount_rows,
    live_values,
    setting_rows,
)
from planledger.sources.store import open_store, open_tables
from planledger.workflows.archive import ARCHIVE_ID_COLUMNS, archive

# Each entry is (table, column, parent table, levels the constraint applies to or None for all).
_FOREIGN_KEYS = [
    ("benefit_plans", "client_id", "client_accounts", None),
    ("incentive_tiers", "plan_id", "benefit_plans", None),
    ("incentive_amounts", "tier_id", "incentive_tiers", None),
    ("incentive_amounts", "procedure_id", "procedures", None),
    ("setting_values", "setting_id", "setting_definitions", None),
    ("setting_values", "entity_id", "client_accounts", CLIENT_LEVELS),
    ("setting_values", "entity_id", "benefit_plans", PLAN_LEVELS),
    ("setting_values", "treatment_code", "procedures", TREATMENT_LEVELS),
    ("build_details", "build_id", "builds", None),
    ("build_details", "setting_id", "setting_definitions", None),
    ("build_details", "entity_id", "client_accounts", CLIENT_LEVELS),
    ("build_details", "entity_id", "benefit_plans", PLAN_LEVELS),
    ("build_details", "procedure_id", "procedures", TREATMENT_LEVELS),
    ("import_rows", "sheet_id", "import_sheets", None),
]


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every null or dangling foreign key by table, row and column.

    Each foreign key is checked in a separate join over two or three columns, so that joins to
    small tables avoid a shuffle.
    """
    tables = open_tables(spark, data_dir)
    procedures = procedure_catalog(tables)

    def find_orphans(
        table: str, column: str, parent_table: str, levels: list[int] | None
    ) -> DataFrame:
        rows = getattr(tables, table)
        parent_rows = (
            procedures
            if parent_table == "procedures"
            else getattr(tables, parent_table)
        )
        join_key = procedure_id(column) if column == "treatment_code" else F.col(column)
        references = (rows.where(is_at_level(*levels)) if levels else rows).select(
            F.lit(table).alias("table_name"),
            F.col(rows.columns[0]).alias("record_id"),
            F.lit(column).alias("column_name"),
            join_key.alias("key"),
        )
        parent_keys = parent_rows.select(F.col(parent_rows.columns[0]).alias("key"))
        return lookup(references, parent_keys, ["key"], "left_anti").drop("key")

    return reduce(
        DataFrame.unionByName,
        (find_orphans(*foreign_key) for foreign_key in _FOREIGN_KEYS),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate settings, tiers and amounts, with the effective row and a conflict flag."""
    tables = open_tables(spark, data_dir)

    def find_duplicates(
        record_type: str, rows: DataFrame, id_column: str, has_conflict: Column
    ) -> DataFrame:
        groups = rows.groupBy(*TARGET_KEY).agg(
            F.count("*").alias("copies"),
            F.max(id_column).alias("winner_id"),
            has_conflict.alias("conflicting"),
        )
        return groups.where("copies > 1").select(F.lit(record_type).alias("kind"), "*")

    tiers = get_active_tiers(tables).withColumns(
        {"entity_type": F.lit(PLAN), "procedure_id": F.lit(None).cast("bigint")}
    )
    return (
        find_duplicates(
            "setting",
            setting_rows(tables),
            "value_id",
            has_multiple_values(fold("setting_value")),
        )
        .unionByName(find_duplicates("tier", tiers, "tier_id", F.lit(False)))
        .unionByName(
            find_duplicates(
                "amount",
                amount_rows(tables),
                "amount_id",
                F.min("amount") != F.max("amount"),
            )
        )
    )


def malformed_live_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report directly set values that no valid spreadsheet could produce, with their source row id.

    The audit only exposes these values indirectly, through the entities that inherit them.
    """
    setting = F.col("setting_name")
    integer_value = whole_number("value")
    is_parameter = setting.isin(DYNAMIC_PARAMETERS)
    is_invalid_flag = (setting == "show_incentives") & ~matches(
        "value", "true", "false"
    )
    is_invalid_provider = (setting == "provider_type") & ~matches(
        "value", "standard", "dynamic"
    )
    finding = (
        F.when(is_invalid_flag | is_invalid_provider, "unknown_keyword")
        .when(is_parameter & integer_value.isNull(), "not_whole")
        .when((is_parameter | is_tier()) & is_below_zero("value"), "negative")
        .when((setting == "percentage_of_savings") & (integer_value > 100), "above_100")
    )
    values = live_values(open_tables(spark, data_dir))
    return values.withColumn("finding", finding).where("finding IS NOT NULL")


def unaudited_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values set directly on entities excluded from the audit, with the exclusion reason.

    These values are currently unchecked, but take effect once their plan or treatment is activated.
    """
    tables = open_tables(spark, data_dir)
    owner_key = ["entity_id", "is_plan"]

    def union_owners(plans: DataFrame, clients: DataFrame) -> DataFrame:
        owners = plans.selectExpr("plan_id", "true").union(
            clients.selectExpr("client_id", "false")
        )
        return owners.toDF(*owner_key)

    all_owners = union_owners(tables.benefit_plans, tables.client_accounts)
    active = get_active_plans(tables)
    values = lookup(
        live_values(tables), get_active_entities(tables), ENTITY_KEY, "left_anti"
    )
    rows = values.withColumn("is_plan", is_at_level(*PLAN_LEVELS))
    rows = lookup(
        rows,
        with_exists_flag(
            all_owners, union_owners(active, active), owner_key, "is_active"
        ),
        owner_key,
    )
    reason = (
        F.when(F.isnull("is_active"), "unknown_entity")
        .when(~F.col("is_active"), "inactive")
        .otherwise("not_covered")
    )
    return rows.select(*values.columns, reason.alias("reason"))


def archive_dead_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Archive rows that supply no live value, and list each archived row with the reason."""
    snapshot = archive(open_store(spark, data_dir, store_dir))
    archived_rows = (
        snapshot.read(f"archived_{table}")
        .where(F.col("version") == snapshot.version)
        .selectExpr(
            f"'{table}' AS table_name",
            f"{id_column} AS record_id",
            "reason",
            "superseded_by",
        )
        for table, id_column in ARCHIVE_ID_COLUMNS.items()
    )
    return reduce(DataFrame.union, archived_rows)
