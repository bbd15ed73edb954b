"""Validate submitted spreadsheets."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from planledger.operators.keyed import only
from planledger.operators.ordered import number_rows
from planledger.operators.validation import (
    diff_columns,
    build_error_report,
    summarize_sheets,
    with_error_types,
)
from planledger.sources.scratch import materialize, scratch_scope
from planledger.sources.store import Replace, Snapshot, Store
from planledger.sources.tables import Tables

ERROR_SORT_COLUMNS = ["sheet_id", "row_number", "error_type"]


@scratch_scope()
def validate_sheets(store: Store, sheet_ids: Collection[int] | None = None) -> Snapshot:
    """Validate the given sheets (all by default) and publish four reports.

    ``validation_columns`` lists matching, missing and extra columns; ``validation_rows`` each row
    with its row number and error types; ``validation_errors`` all errors in sorted order; and
    ``validation_summary`` each sheet's row counts and verdict.
    """
    draft = store.begin()
    tables = filter_by_sheet_ids(draft.tables, sheet_ids)
    sheets = tables.import_sheets
    (validated_rows,) = draft.write(
        Replace("validation_rows", validate_rows(sheets, tables))
    )
    draft.write(
        Replace("validation_columns", diff_columns(sheets, validated_rows)),
        Replace(
            "validation_errors",
            build_error_report(sheets, validated_rows).orderBy(*ERROR_SORT_COLUMNS),
        ),
        Replace("validation_summary", summarize_sheets(sheets, validated_rows)),
    )
    return draft.publish()


def filter_by_sheet_ids(tables: Tables, sheet_ids: Collection[int] | None) -> Tables:
    """Filter the import sheets and their rows to ``sheet_ids``, or keep all if it is ``None``."""
    return tables.replacing(
        import_sheets=only(tables.import_sheets, "sheet_id", sheet_ids),
        import_rows=only(tables.import_rows, "sheet_id", sheet_ids),
    )


def validate_rows(
    sheets: DataFrame, tables: Tables, with_cells: bool = True
) -> DataFrame:
    """Return the rows of the given sheets with ``row_number`` and ``error_types`` added."""
    validated_rows = with_error_types(tables.import_rows, tables)
    if not with_cells:
        # Materialize first; otherwise Spark shuffles the cell data and validates afterwards.
        validated_rows = materialize(
            validated_rows.select("sheet_id", "row_id", "error_types")
        )
    # Join with the sheets last so that the join and the row numbering share one shuffle.
    validated_rows = validated_rows.join(sheets, "sheet_id", "left_semi")
    return number_rows(
        validated_rows, ["sheet_id"], ["row_id"], "row_number", tables.import_rows
    )
