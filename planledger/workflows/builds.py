"""Create builds from spreadsheets or from precomputed sets of requested values."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.model import ENTITY_KEY, SHEET_IMPORT_TYPE, TARGET_KEY, Run
from planledger.operators.change_sets import exact_changes, inherited_changes
from planledger.operators.changes import prune_to_build_range
from planledger.operators.inheritance import get_inheritance_owners, with_client
from planledger.operators.keyed import generate_id, with_counts, filter_to_id_range
from planledger.operators.live import filter_to_owners
from planledger.operators.registry import (
    get_builds_by_origin,
    create_registry_rows,
    reopen_empty_builds,
)
from planledger.operators.requests import (
    VALUE_COLUMNS,
    settings_to_requests,
    filter_reject_candidates,
    match_sheet_rows,
    filter_rejected,
    filter_resolved,
    with_requests,
)
from planledger.operators.validation import (
    filter_complete_sheets,
    has_known_modify_type,
)
from planledger.sources.scratch import materialize, scratch_scope
from planledger.sources.store import Append, Draft, Merge, Snapshot, Store
from planledger.sources.tables import Tables, get_column_types
from planledger.workflows.validation import filter_by_sheet_ids

SHEET_ORIGIN = "sheet"

# Prune the tables only when there are at least this many plans per new build.
_PLANS_PER_BUILD = 100


@scratch_scope()
def build_sheets(
    store: Store,
    run: Run,
    sheet_ids: Collection[int] | None = None,
    inherit: bool = False,
) -> Snapshot:
    """Create a build for each sheet that has all required columns and hasn't been built yet.

    Name, ticket and notes come from the sheet. Old values are the targets' own values, or their
    effective values if ``inherit`` is set. Invalid rows go to ``rejected_rows``.
    """
    draft = store.begin()
    tables = filter_by_sheet_ids(draft.tables, sheet_ids)
    sheets = filter_complete_sheets(tables.import_sheets)
    builds = register_sheets(draft, sheets, run, SHEET_IMPORT_TYPE if inherit else None)
    # Only exact builds validate the modify type.
    is_unknown_type = (
        F.lit(not inherit) & F.isnotnull("modify_type") & ~has_known_modify_type()
    )
    reject_reason = F.when(is_unknown_type, "modify_type")
    requests = get_requested_values(get_build_rows(builds, tables, reject_reason))
    compute_changes = inherited_changes if inherit else exact_changes
    changes = compute_changes(*prune_for_builds(requests, builds, tables))
    rejected_write = Append(
        "rejected_rows", get_rejected_build_rows(builds, tables, reject_reason)
    )
    store_changes(draft, builds, SHEET_ORIGIN, changes, rejected_write)
    return draft.publish()


@scratch_scope()
def build_from_values(
    store: Store, run: Run, origin: str, headers: DataFrame, wanted: DataFrame
) -> Snapshot:
    """Create one build per set of requested values, using effective values as the old values.

    ``headers`` has one row per set: ``origin_id``, ``build_name``, ``ticket``, ``import_type`` and
    ``notes``. ``wanted`` has ``origin_id``, the target key, ``new_value`` and ``position``.
    ``origin`` identifies the source type; sets already built for that origin are skipped.
    """
    draft = store.begin()
    builds = register_sources(
        draft, headers.withColumn("added_by", F.lit(run.user)), origin, run
    )
    wanted = settings_to_requests(
        wanted.select("origin_id", *TARGET_KEY, "new_value", "position")
    )
    wanted = wanted.join(builds.select("origin_id", "build_id"), "origin_id")
    store_changes(
        draft,
        builds,
        origin,
        inherited_changes(*prune_for_builds(wanted, builds, draft.tables)),
    )
    return draft.publish()


@scratch_scope()
def propose_build(
    store: Store, run: Run, build_name: str, wanted: DataFrame
) -> Snapshot:
    """Create one pending build by comparing each target's ``new_value`` with its own value.

    Idempotent for a given build name and run time.
    """
    draft = store.begin()
    null_string = F.lit(None).cast("string")
    header = store.spark.range(1, numPartitions=1).select(
        F.lit(int(f"{run.time:%Y%m%d%H%M%S}")).alias("origin_id"),
        F.lit(build_name).alias("build_name"),
        F.lit(run.user).alias("added_by"),
        *(null_string.alias(name) for name in ("ticket", "import_type", "notes")),
    )
    builds = register_sources(draft, header, build_name, run)
    build = builds.first()
    if build is None:
        return store.snapshot()
    wanted = wanted.select(
        F.lit(build.build_id).cast("bigint").alias("build_id"),
        F.lit(build.origin_id).cast("bigint").alias("origin_id"),
        *TARGET_KEY,
        "new_value",
        F.lit(0).alias("position"),
        null_string.alias("entity_name"),
    )
    changes = exact_changes(settings_to_requests(materialize(wanted)), draft.tables)
    store_changes(draft, builds, build_name, changes)
    return draft.publish()


def register_sources(
    draft: Draft, headers: DataFrame, origin: str, run: Run
) -> DataFrame:
    """Write and return registry rows for the sources that haven't been built yet.

    A source that is already registered but has no stored changes reuses its build, which is reset
    to pending with the import type from ``headers``.
    """
    reopened = reopen_empty_builds(get_empty_builds(draft, origin), headers)
    new_builds = create_registry_rows(headers, draft.read("builds"), origin, run)
    (builds,) = draft.write(Append("builds", new_builds))
    _quarantine_orphan_details(draft, builds)
    if reopened.isEmpty():
        return builds
    (reopened,) = draft.write(Merge("builds", reopened, ["build_id"]))
    return builds.unionByName(reopened)


def get_empty_builds(snapshot: Snapshot, origin: str) -> DataFrame:
    """Return an origin's registered builds that have no details and no ``build_log`` entry."""
    registry = snapshot.read("builds")
    builds = get_builds_by_origin(registry, origin)
    if "origin" not in registry.columns:
        return builds
    if "build_log" in snapshot:
        builds = builds.join(snapshot.read("build_log"), "build_id", "left_anti")
    return builds.join(
        prune_to_build_range(snapshot.tables, builds).build_details,
        "build_id",
        "left_anti",
    )


def _quarantine_orphan_details(draft: Draft, builds: DataFrame) -> None:
    """Quarantine orphaned details so they aren't attributed to a new build with the same id."""
    orphans = prune_to_build_range(draft.tables, builds).build_details.join(
        builds, "build_id", "left_semi"
    )
    if not orphans.isEmpty():
        orphans = orphans.select(*get_column_types("build_details"))
        key = ["detail_id"]
        draft.write(
            Merge("build_details", orphans.withColumn("removed", F.lit(True)), key),
            Merge(
                "quarantine", orphans.withColumn("problem", F.lit("unknown_build")), key
            ),
        )


def register_sheets(
    draft: Draft, sheets: DataFrame, run: Run, import_type: str | None
) -> DataFrame:
    """Register builds for ``import_sheets`` rows using :func:`register_sources`."""
    headers = sheets.select(
        F.col("sheet_id").alias("origin_id"),
        "build_name",
        "ticket",
        F.lit(import_type).cast("string").alias("import_type"),
        F.col("submitted_by").alias("added_by"),
        "notes",
    )
    return register_sources(draft, headers, SHEET_ORIGIN, run)


def get_build_rows(
    builds: DataFrame, tables: Tables, reject_reason: Column | None = None
) -> DataFrame:
    """Return the matched sheet rows for the given builds, each with its ``build_id``."""
    sheet_to_build = builds.select(F.col("origin_id").alias("sheet_id"), "build_id")
    rows = _prefilter_import_rows(builds, tables).import_rows.join(
        sheet_to_build, "sheet_id"
    )
    return match_sheet_rows(tables.replacing(import_rows=rows), reject_reason)


def get_rejected_build_rows(
    builds: DataFrame, tables: Tables, reject_reason: Column | None = None
) -> DataFrame:
    """Return the rejected rows from :func:`get_build_rows`, with all their cells and the reason."""
    candidate_tables = filter_reject_candidates(
        _prefilter_import_rows(builds, tables), reject_reason
    )
    return filter_rejected(
        get_build_rows(builds, candidate_tables, reject_reason), tables
    )


def _prefilter_import_rows(builds: DataFrame, tables: Tables) -> Tables:
    rows = filter_to_id_range(
        tables.import_rows, "sheet_id", builds.select("origin_id")
    )
    return tables.replacing(import_rows=rows)


def get_requested_values(rows: DataFrame) -> DataFrame:
    """Return the values requested by the resolved rows from :func:`get_build_rows`.

    Each request's ``position`` is its source ``row_id``.
    """
    id_exprs = ["build_id", "sheet_id AS origin_id", "row_id AS position", *ENTITY_KEY]
    resolved_rows = filter_resolved(rows).selectExpr(
        *id_exprs, "client_name", "plan_name", *VALUE_COLUMNS
    )
    return with_requests(materialize(resolved_rows))


def prune_for_builds(
    wanted: DataFrame, builds: DataFrame, tables: Tables
) -> tuple[DataFrame, Tables]:
    """Return the requested values and the tables to compare against, pruned if there are few builds."""
    if builds.count() * _PLANS_PER_BUILD > tables.benefit_plans.count():
        return wanted, tables
    wanted = materialize(wanted)
    return wanted, filter_to_owners(
        tables, materialize(get_inheritance_owners(with_client(wanted, tables)))
    )


def store_changes(
    draft: Draft,
    builds: DataFrame,
    origin: str,
    changes: DataFrame,
    *extra_writes: Append,
) -> DataFrame:
    """Append and return new builds' sorted changes as details, with ids increasing in that order.

    The build's origin is denormalized onto each detail so it can be filtered on without a join.
    One ``build_log`` entry is written per build.
    """
    existing_ids = draft.read("build_details").select("detail_id")
    if "quarantine" in draft:
        existing_ids = existing_ids.union(draft.read("quarantine").select("detail_id"))
    setting_ids = draft.read("setting_definitions").select("setting_name", "setting_id")
    details = (
        changes.withColumns(
            {"detail_id": generate_id(existing_ids), "build_origin": F.lit(origin)}
        )
        .join(setting_ids, "setting_name", "left")
        .withColumnsRenamed(
            {
                "new_value": "value_new",
                "old_value": "value_old",
                "origin_id": "build_origin_id",
            }
        )
    )
    details, *_ = draft.write(Append("build_details", details), *extra_writes)

    log_rows = builds.select("build_id", "build_name", "origin", "origin_id")
    log_rows = with_counts(log_rows, details, ["build_id"], changes=F.lit(True))
    draft.write(
        Append("build_log", log_rows.withColumn("version", F.lit(draft.version)))
    )
    return details


def read_stored_changes(snapshot: Snapshot, origin: str, id_column: str) -> DataFrame:
    """Read the stored build details for an origin, with the source id in ``id_column``."""
    builds = get_builds_by_origin(snapshot.read("builds"), origin, id_column).select(
        "build_id", id_column
    )
    details = prune_to_build_range(snapshot.tables, builds).build_details
    if "build_origin" in details.columns:
        tagged = details.where(F.col("build_origin") == origin)
        untagged = details.where("build_origin IS NULL").join(builds, "build_id")
        details = untagged.unionByName(
            tagged.withColumn(id_column, F.col("build_origin_id"))
        )
    else:
        details = details.join(builds, "build_id")
    return details.withColumnsRenamed(
        {"value_new": "new_value", "value_old": "old_value"}
    )
