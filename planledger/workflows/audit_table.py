"""Materialized audit report, refreshed incrementally to reflect deploys and rollbacks."""

from pyspark.sql import functions as F

from planledger.model import ENTITY_KEY
from planledger.operators.audit import REPORT_COLUMNS, REPORT_VALUES, audit_report
from planledger.operators.changes import get_build_changes, prune_to_build_range
from planledger.operators.entities import get_affected_entities
from planledger.operators.keyed import lookup
from planledger.sources.scratch import materialize, scratch_scope
from planledger.sources.store import Merge, Replace, Snapshot, Store
from planledger.workflows.deploy import get_actions_since

AUDIT_TABLE = "audit_report"


def store_audit(store: Store) -> Snapshot:
    """Fully refresh the stored report. Also use this to pick up new clients, plans or treatments."""
    draft = store.begin()
    report = audit_report(draft.tables).select(
        *REPORT_COLUMNS, F.lit(False).alias("changed")
    )
    draft.write(Replace(AUDIT_TABLE, report))
    draft.marks[AUDIT_TABLE] = draft.version
    return draft.publish()


@scratch_scope()
def refresh_audit(store: Store) -> Snapshot:
    """Incrementally update the stored report for builds run since the last refresh.

    Only entities changed by those builds, and entities that inherit from them, are recomputed.
    Rows that differ are upserted. They keep their originally stored values in ``first`` and are
    flagged as ``changed`` for as long as they differ from that baseline.
    """
    draft = store.begin()
    if AUDIT_TABLE not in draft.marks:
        return store_audit(store)
    actions = get_actions_since(draft, draft.marks[AUDIT_TABLE])
    builds = actions.where("action <> 'refused'").select("build_id").distinct()
    if builds.isEmpty():
        return store.snapshot()

    tables = draft.tables
    changes = get_build_changes(builds, prune_to_build_range(tables, builds))
    entities = materialize(get_affected_entities(changes, tables))
    values = F.struct(*REPORT_VALUES)
    stored = draft.read(AUDIT_TABLE)
    baseline = F.coalesce("first", values) if "first" in stored.columns else values
    stored = stored.select(*ENTITY_KEY, values.alias("stored"), baseline.alias("first"))
    updates = (
        lookup(stored, materialize(audit_report(tables, entities)), ENTITY_KEY, "inner")
        .where(values != F.col("stored"))
        .select(*REPORT_COLUMNS, (values != F.col("first")).alias("changed"), "first")
    )
    draft.write(Merge(AUDIT_TABLE, updates, ENTITY_KEY))
    draft.marks[AUDIT_TABLE] = draft.version
    return draft.publish()
