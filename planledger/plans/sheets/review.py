"""Detect spreadsheet errors and patterns that the validation rules don't catch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.aggregates import has_multiple_values
from planledger.functions.changes import is_tier
from planledger.functions.numbers import MONEY_TYPE
from planledger.functions.text import fold, map_value
from planledger.model import (
    ENTITY_KEY,
    INCENTIVE_TYPE_NAMES,
    DYNAMIC_CELL_TO_SETTING,
    TIER_SETTINGS,
)
from planledger.operators.audit import audit_report
from planledger.operators.keyed import lookup
from planledger.operators.live import live_amounts
from planledger.operators.ordered import with_window_columns, lower_median, previous_row
from planledger.operators.requests import (
    get_client_names,
    explode_settings,
    get_plan_names,
    requested_values,
    resolve_sheet_rows,
    get_sheet_requests,
    with_name_keys,
)
from planledger.operators.similarity import fuzzy_match_names
from planledger.operators.validation import filter_non_empty_rows
from planledger.sources.scratch import materialize
from planledger.sources.store import open_tables

# Sentinel live type for entities missing from the audit report.
NOT_AUDITED = -1


def sheet_vs_live_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's rows by requested and live incentive type."""
    tables = open_tables(spark, data_dir)
    type_ids = {name.lower(): type_id for type_id, name in INCENTIVE_TYPE_NAMES.items()}
    requested_types = (
        resolve_sheet_rows(tables)
        .select(
            "sheet_id",
            *ENTITY_KEY,
            map_value(fold("incentive_type"), type_ids).alias("requested_type"),
        )
        .where("requested_type IS NOT NULL")
    )
    live_types = audit_report(tables).select(
        *ENTITY_KEY, F.col("incentive_type").alias("live_type")
    )
    return (
        lookup(requested_types, live_types, ENTITY_KEY)
        .fillna(NOT_AUDITED, ["live_type"])
        .groupBy("sheet_id", "requested_type", "live_type")
        .agg(F.count("*").alias("row_count"))
    )


def sheet_conflicting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with multiple rows in one sheet and count their conflicting settings."""
    tables = open_tables(spark, data_dir)
    conflict_count = sum(
        has_multiple_values(fold(value)).cast("bigint")
        for value in requested_values().values()
    )
    return (
        resolve_sheet_rows(tables)
        .groupBy("sheet_id", *ENTITY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            conflict_count.alias("conflicting_settings"),
        )
        .where("row_count > 1")
    )


def sheet_resubmission_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added, removed or changed since the previous sheet on the same ticket."""
    tables = open_tables(spark, data_dir)
    sheets = tables.import_sheets.where("ticket IS NOT NULL").withColumn(
        "ticket", fold("ticket")
    )
    order_by = ["submitted_at", "sheet_id"]
    sheet_pairs = (
        with_window_columns(
            sheets, ["ticket"], order_by, previous=previous_row("sheet_id")
        )
        .where("previous IS NOT NULL")
        .selectExpr("sheet_id AS later", "previous.sheet_id AS earlier")
    )
    exploded_pairs = sheet_pairs.withColumn(
        "sheet_id", F.explode(F.array("later", "earlier"))
    )

    row_key = [
        fold(cell)
        for cell in ("hierarchy", "client_name", "plan_name", "treatment_code")
    ]
    content = F.array(
        *map(fold, ["incentive_type", *DYNAMIC_CELL_TO_SETTING, *TIER_SETTINGS])
    )
    row_version = F.struct("row_id", content.alias("content"))
    is_later = F.col("sheet_id") == F.col("later")
    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "removed")
        .when(F.col("before.content") != F.col("after.content"), "changed")
    )
    return (
        filter_non_empty_rows(tables.import_rows)
        .join(exploded_pairs, "sheet_id")
        .groupBy("later", "earlier", *row_key)
        .agg(
            F.max(F.when(is_later, row_version)).alias("after"),
            F.max(F.when(~is_later, row_version)).alias("before"),
        )
        .select(
            F.col("later").alias("sheet_id"),
            F.col("earlier").alias("previous_sheet_id"),
            "after.row_id",
            F.col("before.row_id").alias("previous_row_id"),
            change_type.alias("difference"),
        )
        .where("difference IS NOT NULL")
    )


def client_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest active client within edit distance 2 for each unmatched client name."""
    tables = open_tables(spark, data_dir)
    sheet_rows = with_name_keys(filter_non_empty_rows(tables.import_rows))
    return _suggest_names(
        sheet_rows, get_client_names(tables), "client_key", "client_id", scope=[]
    )


def plan_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known client's closest active plan (edit distance <= 2) per unmatched plan name."""
    tables = open_tables(spark, data_dir)
    scope = ["client_key"]
    sheet_rows = with_name_keys(filter_non_empty_rows(tables.import_rows))
    suggestions = _suggest_names(
        sheet_rows, get_plan_names(tables), "plan_key", "plan_id", scope
    )
    clients = get_client_names(tables).select(*scope).distinct()
    known_client_suggestions = lookup(suggestions, clients, scope, "left_semi")
    return known_client_suggestions.withColumnRenamed("client_key", "client_name")


def requested_amount_outliers(
    spark: SparkSession, data_dir: str, factor: int = 10, min_peers: int = 5
) -> DataFrame:
    """Find requested tier amounts at least ``factor`` times above or below the live median.

    This catches misplaced decimal points, which pass validation.
    """
    tables = open_tables(spark, data_dir)
    join_keys = ["procedure_id", "setting_name"]
    live_medians = lower_median(
        live_amounts(tables).where("amount > 0"), join_keys, "amount"
    )
    requests = explode_settings(get_sheet_requests(tables)).where(is_tier())
    amount = F.col("new_value").try_cast(MONEY_TYPE)
    median = F.col("median")
    return (
        lookup(
            requests, live_medians.where(F.col("size") >= min_peers), join_keys, "inner"
        )
        .where((amount >= median * factor) | (amount * factor <= median))
        .select(
            "row_id",
            "sheet_id",
            F.col("entity_id").alias("plan_id"),
            *join_keys,
            amount.alias("amount"),
            median.alias("usual_amount"),
            F.col("size").alias("peers"),
        )
    )


def frequent_client_treatments(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Return exact counts of client-treatment pairs found in at least one in ``one_in`` sheet rows.

    One client-level setting could probably replace their many plan-level rows.
    """
    sheet_rows = filter_non_empty_rows(open_tables(spark, data_dir).import_rows)
    sheet_rows = sheet_rows.where(
        "client_name IS NOT NULL AND treatment_code IS NOT NULL"
    )
    total_rows = sheet_rows.agg(F.count("*")).scalar()
    return (
        sheet_rows.groupBy(
            *(fold(cell).alias(cell) for cell in ("client_name", "treatment_code"))
        )
        .agg(F.count("*").alias("estimated_rows"))
        .where(F.col("estimated_rows") * one_in >= total_rows)
    )


def _suggest_names(
    df: DataFrame,
    reference_df: DataFrame,
    name_column: str,
    id_column: str,
    scope: list[str],
) -> DataFrame:
    """Count rows per unmatched name and find the closest active one, breaking ties by lowest ID."""
    join_keys = [*scope, "typed_name"]
    suggested_id_column = f"suggested_{id_column}"
    counts = (
        df.where(F.isnotnull(name_column))
        .groupBy(*scope, name_column)
        .count()
        .toDF(*join_keys, "affected_rows")
    )
    known_names = reference_df.select(*scope, name_column).distinct().toDF(*join_keys)
    unmatched = materialize(counts.join(known_names, join_keys, "left_anti"))
    active_names = (
        reference_df.where("is_active")
        .groupBy(*scope, F.col(name_column).alias("known_name"))
        .agg(F.min(id_column).alias(suggested_id_column))
    )
    best_matches = (
        fuzzy_match_names(unmatched.select(*join_keys), active_names, scope)
        .groupBy(*join_keys)
        .agg(F.min(F.struct("edit_distance", suggested_id_column)).alias("closest"))
    )
    return unmatched.join(best_matches, join_keys, "left").select(
        *join_keys,
        "affected_rows",
        f"closest.{suggested_id_column}",
        "closest.edit_distance",
    )
