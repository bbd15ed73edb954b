"""Validate, build and deploy a backlog of spreadsheets in a single batch."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.text import fold
from planledger.model import TARGET_KEY, Run
from planledger.operators.change_sets import (
    compute_chained_changes,
    get_latest_requests,
    compute_net_changes,
)
from planledger.operators.keyed import filter_to_id_range
from planledger.operators.registry import get_builds_by_origin
from planledger.operators.validation import build_error_report
from planledger.sources.scratch import materialize, scratch_scope
from planledger.sources.store import Append, Draft, Replace, Snapshot, Store
from planledger.workflows.builds import (
    SHEET_ORIGIN,
    prune_for_builds,
    register_sheets,
    get_rejected_build_rows,
    get_build_rows,
    store_changes,
    get_empty_builds,
    get_requested_values,
)
from planledger.workflows.deploy import execute_actions
from planledger.workflows.validation import (
    ERROR_SORT_COLUMNS,
    validate_rows,
    filter_by_sheet_ids,
)


@scratch_scope()
def release(
    store: Store, run: Run, sheet_ids: Collection[int] | None = None
) -> Snapshot:
    """Release valid, unbuilt sheets as if they were processed sequentially by ``sheet_id``.

    Each sheet gets a deployed build whose old values reflect the preceding sheets, so it can be
    rolled back like any other build. Invalid sheets are skipped, and ``release_errors`` stores the
    latest error report for each. The net change per target is appended to ``release_log`` under
    this ``version``. All writes are published atomically.
    """
    draft = store.begin()
    tables = filter_by_sheet_ids(draft.tables, sheet_ids)
    pending_sheets = tables.import_sheets.join(
        _get_built_sheets(draft), "sheet_id", "left_anti"
    )
    rows = filter_to_id_range(
        tables.import_rows, "sheet_id", pending_sheets.select("sheet_id")
    )
    validated_rows = validate_rows(
        pending_sheets, tables.replacing(import_rows=rows), with_cells=False
    )
    errors = build_error_report(pending_sheets, validated_rows).withColumn(
        "version", F.lit(draft.version)
    )
    if "release_errors" in draft:
        retained_errors = draft.read("release_errors").join(
            pending_sheets, "sheet_id", "left_anti"
        )
        errors = errors.unionByName(retained_errors, allowMissingColumns=True)
    (errors,) = draft.write(
        Replace("release_errors", errors.sortWithinPartitions(*ERROR_SORT_COLUMNS))
    )

    valid_sheets = pending_sheets.join(
        errors.select("sheet_id").distinct(), "sheet_id", "left_anti"
    )
    builds = register_sheets(draft, valid_sheets, run, import_type=None)
    rows = get_build_rows(builds, tables)
    requests = materialize(
        get_latest_requests(
            *prune_for_builds(get_requested_values(rows), builds, tables)
        )
    )
    log_rows = compute_net_changes(requests).select(
        *TARGET_KEY,
        fold("old_value").alias("value_before"),
        fold("new_value").alias("value_after"),
        F.col("origin_id").alias("sheet_id"),
        F.lit(draft.version).alias("version"),
    )
    rejected_rows = get_rejected_build_rows(builds, tables)
    report_writes = Append("rejected_rows", rejected_rows), Append(
        "release_log", log_rows
    )
    details = store_changes(
        draft, builds, SHEET_ORIGIN, compute_chained_changes(requests), *report_writes
    )
    deploy_actions = builds.withColumn("action", F.lit("deployed"))
    execute_actions(draft, deploy_actions, tables.replacing(build_details=details), run)
    return draft.publish()


def _get_built_sheets(draft: Draft) -> DataFrame:
    """Return sheets that have a build, excluding builds whose changes are not yet stored."""
    registered_builds = get_builds_by_origin(
        draft.read("builds"), SHEET_ORIGIN, "sheet_id"
    )
    return registered_builds.join(
        get_empty_builds(draft, SHEET_ORIGIN), "build_id", "left_anti"
    )
