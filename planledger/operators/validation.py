"""Spreadsheet validation: required column checks and fourteen row-level rules."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.numbers import (
    is_below_zero,
    is_number,
    is_number_or_null,
    whole_number,
)
from planledger.functions.text import fold, is_true, map_value, matches
from planledger.model import (
    CHANGE_OPERATIONS,
    CLIENT,
    CLIENT_LEVELS,
    CELL_TO_HEADER,
    INCENTIVE_TYPE_NAMES,
    PLAN,
    PLAN_LEVELS,
    REQUIRED_HEADERS,
    DYNAMIC_CELL_TO_SETTING,
    TIER_SETTINGS,
    TREATMENT_LEVELS,
)
from planledger.operators.keyed import lookup, sparse_lookup, with_exists_flag
from planledger.operators.requests import (
    NAME_KEY,
    get_client_names,
    get_plan_names,
    with_name_keys,
)
from planledger.sources.tables import Tables

# Maps each row-level rule's flag column to the error type reported when the rule fails.
LOOKUP_RULES = {
    "client_ok": "Client",
    "plan_ok": "Plan",
    "treatment_ok": "Treatment",
    "hierarchy_ok": "Hierarchy",
    "modify_ok": "Modify Type",
    "type_ok": "Incentive Type",
    "ticket_ok": "Ticket",
}
AMOUNT_RULES = {
    "savings_ok": "DI Savings",
    "max_ok": "DI Max Incentive",
    "min_ok": "DI Min Incentive",
    "tier1_ok": "Static Tier 1",
    "tier2_ok": "Static Tier 2",
    "tier3_ok": "Static Tier 3",
    "parameters_ok": "Incentive Type Parameters",
}
ROW_RULES = LOOKUP_RULES | AMOUNT_RULES
MISSING_COLUMN_PREFIX = "Missing Column: "

_HEADER_BY_KEY = {header.lower(): header for header in REQUIRED_HEADERS}


def normalize_headers(headers: Column | str = "headers") -> Column:
    """Normalize an array of headers for comparison."""
    return F.transform(headers, lambda header: fold(header))


def missing_headers(headers: Column | str = "headers") -> Column:
    """Return the required headers that are missing from the ``headers`` array."""
    missing = F.array_except(F.lit(list(_HEADER_BY_KEY)), normalize_headers(headers))
    return F.transform(missing, lambda key: map_value(key, _HEADER_BY_KEY))


def filter_complete_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheets that have every required column."""
    return sheets.where(F.size(missing_headers()) == 0)


def filter_non_empty_rows(rows: DataFrame) -> DataFrame:
    """Drop empty rows. A row without a modify type counts as empty."""
    return rows.where("modify_type IS NOT NULL")


def has_known_modify_type() -> Column:
    """Return whether a row's modify type is update, insert or delete."""
    return matches("modify_type", *(name for _, name in CHANGE_OPERATIONS))


def diff_columns(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Compare each sheet's columns to the required ones, with statuses and non-null cell counts."""
    count_entries = [
        (F.lit(header.lower()), F.count(cell))
        for cell, header in CELL_TO_HEADER.items()
    ]
    non_null_counts = rows.groupBy("sheet_id").agg(
        F.create_map(*sum(count_entries, ())).alias("filled")
    )

    sheet_headers = sheets.select(
        "sheet_id", "headers", normalize_headers().alias("found_keys")
    )
    column_keys = F.array_union(
        F.lit(list(_HEADER_BY_KEY)), F.array_compact("found_keys")
    )
    header_index = F.expr("int(array_position(found_keys, column_key)) - 1")
    columns = (
        lookup(sheet_headers, non_null_counts, ["sheet_id"])
        .withColumn("column_key", F.explode(column_keys))
        .withColumn("required_name", map_value("column_key", _HEADER_BY_KEY))
        .withColumn("found_name", F.get("headers", header_index))
    )
    status = (
        F.when(F.isnull("required_name"), "extra")
        .when(F.isnull("found_name"), "missing")
        .otherwise("match")
    )
    cell_count = F.coalesce(F.try_element_at("filled", "column_key"), F.lit(0))
    return columns.select(
        "sheet_id",
        "column_key",
        "required_name",
        "found_name",
        status.alias("status"),
        F.when(status == "match", cell_count).alias("filled_cells"),
    )


def with_lookup_flags(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add a boolean flag column for each rule in :data:`LOOKUP_RULES`.

    Each distinct client/plan name pair is validated once, and only rows with an invalid pair go
    through the join.
    """
    active_clients = get_client_names(tables).where("is_active")
    active_plans = get_plan_names(tables).where("is_active")
    codes = tables.treatment_codes.select(fold("treatment_code").alias("code_key"))

    keyed = with_name_keys(rows).withColumn("code_key", fold("treatment_code"))
    names = with_exists_flag(
        keyed.select(*NAME_KEY).distinct(), active_plans, NAME_KEY, "plan_found"
    )
    names = with_exists_flag(names, active_clients, ["client_key"], "client_found")
    invalid_names = names.where(
        "NOT client_found OR (plan_key IS NOT NULL AND NOT plan_found)"
    )
    keyed = sparse_lookup(
        with_exists_flag(keyed, codes, ["code_key"], "code_found"),
        invalid_names,
        NAME_KEY,
    )

    level = F.col("entity_type")
    rules = {
        "client_ok": F.coalesce("client_found", F.lit(True)),
        "plan_ok": (
            level.isin(PLAN_LEVELS) & F.coalesce("plan_found", F.isnotnull("plan_key"))
        )
        | (level.isin(CLIENT_LEVELS) & F.isnull("plan_name")),
        "treatment_ok": (level.isin(TREATMENT_LEVELS) & F.col("code_found"))
        | (level.isin(CLIENT, PLAN) & F.isnull("treatment_code")),
        "hierarchy_ok": level.isNotNull(),
        "modify_ok": has_known_modify_type(),
        "type_ok": matches("incentive_type", *INCENTIVE_TYPE_NAMES.values()),
        "ticket_ok": F.isnotnull("ticket"),
    }
    return keyed.select(
        *rows.columns, *(is_true(rule).alias(flag) for flag, rule in rules.items())
    )


def with_amount_flags(rows: DataFrame) -> DataFrame:
    """Add a boolean flag column for each rule in :data:`AMOUNT_RULES`."""
    savings, maximum, minimum = (whole_number(cell) for cell in DYNAMIC_CELL_TO_SETTING)
    first_tier, *optional_tiers = TIER_SETTINGS
    no_parameters = F.isnull(F.coalesce(*DYNAMIC_CELL_TO_SETTING))
    no_tiers = F.isnull(F.coalesce(*TIER_SETTINGS))
    has_tiers = reduce(
        and_, map(is_number_or_null, optional_tiers), is_number(first_tier)
    )

    incentive_type = fold("incentive_type")
    is_valid_for_type = (
        F.when(incentive_type == "cto", no_parameters & no_tiers)
        .when(
            incentive_type == "dynamic",
            savings.isNotNull() & (maximum > minimum) & no_tiers,
        )
        .when(incentive_type == "static", no_parameters & has_tiers)
        .otherwise(incentive_type.isNotNull())
    )
    rules = {
        "savings_ok": F.isnull("di_savings") | savings.between(0, 100),
        "max_ok": F.isnull("di_max_incentive") | (maximum >= 0),
        "min_ok": F.isnull("di_min_incentive") | (minimum >= 0),
        **{
            f"tier{number}_ok": F.isnull(cell)
            | (is_number(cell) & ~is_below_zero(cell))
            for number, cell in enumerate(TIER_SETTINGS, start=1)
        },
        "parameters_ok": is_valid_for_type,
    }
    return rows.withColumns({flag: is_true(rule) for flag, rule in rules.items()})


def with_error_types(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add an ``error_types`` array listing the rules each row fails. Empty rows have no errors."""
    flagged = with_amount_flags(with_lookup_flags(rows, tables))
    is_non_empty = F.isnotnull("modify_type")
    failures = [
        F.when(is_non_empty & ~F.col(flag), error).otherwise("")
        for flag, error in ROW_RULES.items()
    ]
    # Using nulls with array_compact instead would disable codegen for all the rules.
    error_types = F.array_remove(F.array(*failures), "")
    return flagged.select(*rows.columns, error_types.alias("error_types"))


def build_error_report(sheets: DataFrame, validated_rows: DataFrame) -> DataFrame:
    """Return one row per missing column (reported as row 0) and per row-level rule failure."""
    column_errors = sheets.select(
        "sheet_id", F.explode(missing_headers()).alias("header")
    ).select(
        "sheet_id",
        F.lit(0).cast("bigint").alias("row_number"),
        F.concat(F.lit(MISSING_COLUMN_PREFIX), "header").alias("error_type"),
    )
    row_errors = validated_rows.join(
        filter_complete_sheets(sheets), "sheet_id", "left_semi"
    ).select("sheet_id", "row_number", F.explode("error_types").alias("error_type"))
    return column_errors.unionByName(row_errors)


def summarize_sheets(sheets: DataFrame, validated_rows: DataFrame) -> DataFrame:
    """Return each sheet's column, row and error counts, most frequent error and verdict."""
    error_count = F.size("error_types")
    # Negate the counts so that least() picks the most frequent error, breaking ties by name.
    error_ranks = (
        F.struct(
            (-F.count_if(F.array_contains("error_types", error))).alias("rank"),
            F.lit(error).alias("error"),
        )
        for error in ROW_RULES.values()
    )
    row_stats = validated_rows.groupBy("sheet_id").agg(
        F.count("*").alias("total_rows"),
        F.count("modify_type").alias("kept_rows"),
        F.sum(error_count).alias("errors"),
        F.count_if(error_count > 0).alias("failed_rows"),
        F.least(*error_ranks)["error"].alias("top_error"),
    )
    extra_headers = F.array_except(
        F.array_compact(normalize_headers()), F.lit(list(_HEADER_BY_KEY))
    )
    column_stats = sheets.select(
        "sheet_id",
        F.size(missing_headers()).cast("bigint").alias("missing_columns"),
        F.size(extra_headers).cast("bigint").alias("extra_columns"),
    )
    has_missing_columns = F.col("missing_columns") > 0
    has_row_errors = ~has_missing_columns & (F.col("errors") > 0)
    return (
        lookup(column_stats, row_stats, ["sheet_id"])
        .fillna(0)
        .select(
            "sheet_id",
            (len(REQUIRED_HEADERS) - F.col("missing_columns")).alias("matched_columns"),
            "missing_columns",
            "extra_columns",
            "total_rows",
            F.expr("total_rows - kept_rows").alias("empty_rows"),
            "kept_rows",
            F.when(has_row_errors, F.col("errors")).otherwise(0).alias("errors"),
            F.when(has_row_errors, F.col("failed_rows"))
            .otherwise(0)
            .alias("failed_rows"),
            F.when(has_row_errors, F.col("top_error")).alias("top_error"),
            F.when(has_missing_columns, "stopped")
            .when(has_row_errors, "failed")
            .otherwise("ready")
            .alias("verdict"),
        )
    )
