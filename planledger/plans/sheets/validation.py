"""Validate spreadsheets before they are converted to builds."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from planledger.operators import validation
from planledger.sources.store import open_store, open_tables
from planledger.workflows.validation import validate_sheets


def validate_import(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sheet_ids: Collection[int] | None = None,
) -> DataFrame:
    """Validate spreadsheets, store the reports, and return each failure by sheet and row number.

    If a sheet is missing a column, only that error is reported, under row 0.
    """
    reports = validate_sheets(open_store(spark, data_dir, store_dir), sheet_ids)
    return reports.read("validation_errors")


def sheet_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's missing, extra and matching columns, with filled-cell counts for matches."""
    tables = open_tables(spark, data_dir)
    return validation.diff_columns(tables.import_sheets, tables.import_rows)


def sheet_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sheet with its counts, most frequent error and readiness status."""
    tables = open_tables(spark, data_dir)
    validated_rows = validation.with_error_types(tables.import_rows, tables)
    return validation.summarize_sheets(tables.import_sheets, validated_rows)


def import_reference_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each non-empty row's client, plan, treatment, keywords and ticket are valid."""
    tables = open_tables(spark, data_dir)
    flagged = validation.with_lookup_flags(
        validation.filter_non_empty_rows(tables.import_rows), tables
    )
    return flagged.select("row_id", "sheet_id", *validation.LOOKUP_RULES)


def import_amount_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each non-empty row's six amounts are well formed and fit its incentive type."""
    sheet_rows = validation.filter_non_empty_rows(
        open_tables(spark, data_dir).import_rows
    )
    return validation.with_amount_flags(sheet_rows).select(
        "row_id", "sheet_id", *validation.AMOUNT_RULES
    )
