"""Ingest spreadsheets into a store's ``import_sheets`` and ``import_rows`` tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.times import timestamp_literal
from planledger.model import CELLS, CELL_TO_HEADER, Run
from planledger.operators.keyed import (
    lookup,
    generate_id,
    with_bloom_filter_flag,
    filter_to_id_range,
)
from planledger.operators.ordered import number_rows
from planledger.operators.validation import normalize_headers, missing_headers
from planledger.sources import sheet_files
from planledger.sources.scratch import materialize, scratch_scope
from planledger.sources.store import Append, Draft, Merge, Snapshot, Store
from planledger.sources.tables import get_column_types

_ID_COLUMNS = ["sheet_id", "row_id"]
_FILE_VERSION_KEY = ["file", "size", "modified_at"]


@scratch_scope()
def stage_sheet_files(store: Store, source_dir: str, run: Run) -> Snapshot:
    """Load a folder of CSV exports, each with ``sheet_id``, ``row_id`` and the required columns.

    Columns are matched by normalized name, so their order and spelling may vary by file. Files with
    missing columns go to ``quarantined_files`` and are not read further. Already processed files
    are skipped, as are duplicate rows (same sheet, id and cells). Every other record is either
    staged or written to ``quarantined_records`` with its ``problem``.
    """
    draft = store.begin()
    listing = sheet_files.list_files(store.spark, source_dir)
    for table in ("staged_files", "quarantined_files"):
        if table in draft:
            listing = listing.join(draft.read(table), _FILE_VERSION_KEY, "left_anti")
    missing_columns = F.concat(
        F.array_except(F.lit(_ID_COLUMNS), normalize_headers()), missing_headers()
    )
    new_files = materialize(
        sheet_files.with_headers(listing).withColumn("missing_columns", missing_columns)
    )
    if "staged_files" in draft and new_files.isEmpty():
        return store.snapshot()

    is_complete = F.size("missing_columns") == 0
    valid_files = new_files.where(is_complete).drop("missing_columns")
    invalid_files = new_files.where(~is_complete)
    records = materialize(_read_cells(valid_files))
    deduplicated = _deduplicate_records(records.where("problem IS NULL"), draft)
    new_rows = deduplicated.where("problem IS NULL").withColumn(
        "sent_at", timestamp_literal(run.time)
    )
    invalid_records = records.unionByName(deduplicated).where("problem IS NOT NULL")
    draft.write(
        Merge("import_rows", _assign_row_numbers(new_rows, draft), _ID_COLUMNS),
        Append("import_sheets", _build_new_sheets(new_rows, valid_files, draft, run)),
        Append("staged_files", valid_files),
        Append("quarantined_files", invalid_files),
        Append("quarantined_records", invalid_records),
    )
    return draft.publish()


def submit_sheet(
    store: Store,
    sheet: DataFrame,
    run: Run,
    sheet_name: str,
    build_name: str | None = None,
    ticket: str | None = None,
    notes: str | None = None,
) -> int:
    """Ingest one spreadsheet from a DataFrame with its headers as column names, and return its id.

    Row order is preserved. Missing and extra columns are recorded for validation to report.
    """
    draft = store.begin()
    sheets = draft.read("import_sheets")
    stored_rows = draft.read("import_rows")
    existing_ids = sheets.select("sheet_id").union(stored_rows.select("sheet_id"))
    sheet_id = (existing_ids.agg(F.max("sheet_id")).first()[0] or 0) + 1
    id_column = F.lit(sheet_id).cast("bigint").alias("sheet_id")

    by_position = sheet.toDF(
        *(f"cell_{position}" for position in range(len(sheet.columns)))
    )
    columns_by_header = {}
    for header, column in zip(sheet.columns, by_position.columns):
        columns_by_header.setdefault(header.rstrip(" ").lower(), F.col(column))
    rows = by_position.select(
        generate_id(stored_rows.select("row_id")).alias("row_id"),
        id_column,
        *(
            columns_by_header.get(header.lower(), F.lit(None))
            .cast("string")
            .alias(cell)
            for cell, header in CELL_TO_HEADER.items()
        ),
        timestamp_literal(run.time).alias("sent_at"),
    )
    metadata = {
        "sheet_name": sheet_name,
        "build_name": build_name,
        "ticket": ticket,
        "notes": notes,
    }
    sheet_record = store.spark.range(1, numPartitions=1).select(
        id_column,
        F.lit(sheet.columns).alias("headers"),
        *(F.lit(value).cast("string").alias(name) for name, value in metadata.items()),
        F.lit(run.user).alias("submitted_by"),
        timestamp_literal(run.time).alias("submitted_at"),
    )
    draft.write(Append("import_rows", rows), Append("import_sheets", sheet_record))
    draft.publish()
    return sheet_id


def _read_cells(valid_files: DataFrame) -> DataFrame:
    """Read records from the valid files, locating ids and cells by each file's header.

    Records with a ``problem`` also keep their raw ``cells``.
    """
    column_to_header = {name: name for name in _ID_COLUMNS} | CELL_TO_HEADER
    positions = F.transform(
        F.lit([header.lower() for header in column_to_header.values()]),
        lambda header: F.array_position(normalize_headers(), header).cast("int"),
    )
    records = sheet_files.read_records(
        valid_files.select("file", positions.alias("positions"))
    )
    cells = {
        name: F.expr(f"get(cells, positions[{n}] - 1)")
        for n, name in enumerate(column_to_header)
    }
    cells |= {name: cells[name].try_cast("bigint") for name in _ID_COLUMNS}
    has_null_id = cells["sheet_id"].isNull() | cells["row_id"].isNull()
    problem = F.coalesce("problem", F.when(has_null_id, "no_ids"))
    return records.select(
        "file",
        "record",
        problem.alias("problem"),
        F.when(problem.isNotNull(), F.col("cells")).alias("cells"),
        *(cell.alias(name) for name, cell in cells.items()),
    )


def _deduplicate_records(records: DataFrame, draft: Draft) -> DataFrame:
    """Keep the first record per sheet and row id, and flag differing ones as ``conflicting_row``.

    Already staged rows take precedence, followed by incoming records in file name order.
    """
    ids = records.select(*_ID_COLUMNS)
    if "import_rows" in draft:
        ids = ids.union(_get_staged_sheet_rows(records, draft).select(*_ID_COLUMNS))
    duplicate_ids = materialize(ids.groupBy(*_ID_COLUMNS).count().where("count > 1"))
    if duplicate_ids.isEmpty():
        return records
    flagged = with_bloom_filter_flag(records, duplicate_ids, _ID_COLUMNS, "may_repeat")
    deduplicated = _deduplicate_by_content(
        flagged.where("may_repeat").drop("may_repeat"), draft
    )
    return (
        flagged.where("NOT may_repeat")
        .drop("may_repeat")
        .unionByName(materialize(deduplicated))
    )


def _deduplicate_by_content(records: DataFrame, draft: Draft) -> DataFrame:
    """Resolve candidate duplicates for :func:`_deduplicate_records` by comparing content hashes."""
    content_hash = F.xxhash64(F.to_json(F.struct(*CELLS))).alias("content")
    versions = records.select(*_ID_COLUMNS, "file", "record", content_hash)
    if "import_rows" in draft:
        staged = _get_staged_sheet_rows(records, draft).select(
            *_ID_COLUMNS, content_hash
        )
        versions = versions.unionByName(staged, allowMissingColumns=True)
    first_versions = versions.groupBy(*_ID_COLUMNS).agg(
        F.min(F.struct("file", "record", "content")).alias("first"),
        F.count("*").alias("versions"),
    )
    rows = records.join(first_versions.where("versions > 1"), _ID_COLUMNS, "left")
    is_first = F.isnull("first") | F.expr(
        "first.file <=> file AND first.record <=> record"
    )
    rows = rows.withColumn(
        "problem", F.when(content_hash != F.col("first.content"), "conflicting_row")
    )
    return rows.where(is_first | F.isnotnull("problem")).select(*records.columns)


def _get_staged_sheet_rows(rows: DataFrame, draft: Draft) -> DataFrame:
    staged = filter_to_id_range(
        draft.read("import_rows"), "sheet_id", rows.select("sheet_id")
    )
    return lookup(staged, rows.select("sheet_id").distinct(), ["sheet_id"], "left_semi")


def _assign_row_numbers(new_rows: DataFrame, draft: Draft) -> DataFrame:
    """Assign ``row_number`` within each sheet. Existing sheets that gain rows are renumbered."""
    rows = new_rows.select(*get_column_types("import_rows"))
    if "import_rows" in draft:
        rows = rows.unionByName(
            _get_staged_sheet_rows(rows, draft).select(*rows.columns)
        )
    return number_rows(rows, ["sheet_id"], ["row_id"], "row_number")


def _build_new_sheets(
    rows: DataFrame, valid_files: DataFrame, draft: Draft, run: Run
) -> DataFrame:
    """Build an ``import_sheets`` row for each new sheet, using its first non-null ticket."""
    first_ticket = F.min_by("ticket", F.when(F.isnotnull("ticket"), F.col("row_id")))
    sheets = rows.groupBy("sheet_id").agg(
        F.min("file").alias("file"), first_ticket.alias("ticket")
    )
    if "import_sheets" in draft:
        sheets = sheets.join(draft.read("import_sheets"), "sheet_id", "left_anti")
    return sheets.join(valid_files, "file").select(
        "sheet_id",
        F.substring_index("file", "/", -1).alias("sheet_name"),
        F.filter("headers", lambda header: ~header.isin(_ID_COLUMNS)).alias("headers"),
        F.lit(None).cast("string").alias("build_name"),
        "ticket",
        F.lit(None).cast("string").alias("notes"),
        F.lit(run.user).alias("submitted_by"),
        timestamp_literal(run.time).alias("submitted_at"),
    )
