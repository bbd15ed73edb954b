"""Archive rows that don't contribute to any live value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.text import is_true
from planledger.model import TARGET_KEY
from planledger.operators.keyed import lookup, with_exists_flag
from planledger.operators.live import is_payable, setting_rows
from planledger.sources.scratch import materialize, scratch_scope
from planledger.sources.store import Append, Merge, Snapshot, Store
from planledger.sources.tables import Tables

# Id column of each table to archive. Rows are moved to ``archived_<table>``.
ARCHIVE_ID_COLUMNS = {
    "setting_values": "value_id",
    "incentive_tiers": "tier_id",
    "incentive_amounts": "amount_id",
}


@scratch_scope()
def archive(store: Store) -> Snapshot:
    """Atomically move superseded, inactive and empty rows to the archive tables.

    Archived rows keep all their columns and gain a ``reason``, a ``superseded_by`` id and the
    ``version`` that archived them. Entities' own values are unchanged, but orphaned amounts no
    longer appear in the audit.
    """
    draft = store.begin()
    tables = draft.tables
    tiers = materialize(_find_obsolete_tiers(tables))
    obsolete = dict(
        zip(
            ARCHIVE_ID_COLUMNS,
            (
                _find_obsolete_settings(tables),
                tiers,
                _find_obsolete_amounts(tables, tiers),
            ),
        )
    )
    obsolete = {
        table: rows.withColumn("version", F.lit(draft.version))
        for table, rows in obsolete.items()
    }
    archived = draft.write(
        *(Append(f"archived_{table}", rows) for table, rows in obsolete.items())
    )
    draft.write(
        *(
            Merge(table, rows.select(key, F.lit(True).alias("removed")), [key])
            for (table, key), rows in zip(ARCHIVE_ID_COLUMNS.items(), archived)
        )
    )
    return draft.publish()


def _find_obsolete_settings(tables: Tables) -> DataFrame:
    rows = setting_rows(tables)
    rows = _with_successor(rows, rows, TARGET_KEY, "value_id")
    reason = F.when(F.isnotnull("successor"), "superseded").when(
        F.isnull("setting_value"), "empty"
    )
    return _select_archivable_rows(rows, tables.setting_values.columns, reason)


def _find_obsolete_tiers(tables: Tables) -> DataFrame:
    tiers = tables.incentive_tiers
    key = ["plan_id", "tier_number"]
    rows = _with_successor(
        tiers, tiers.where("is_active").dropna(subset=key), key, "tier_id"
    )
    reason = F.when(~is_true("is_active"), "inactive").when(
        F.isnotnull("successor"), "superseded"
    )
    return _select_archivable_rows(rows, tiers.columns, reason)


def _find_obsolete_amounts(tables: Tables, obsolete_tiers: DataFrame) -> DataFrame:
    amounts = tables.incentive_amounts
    key = ["tier_id", "procedure_id"]
    rows = _with_successor(amounts, amounts.where(is_payable()), key, "amount_id")
    retained_tiers = tables.incentive_tiers.join(obsolete_tiers, "tier_id", "left_anti")
    rows = with_exists_flag(rows, retained_tiers, ["tier_id"], "has_tier")
    reason = (
        F.when(~is_true("is_active"), "inactive")
        .when(~F.col("has_tier"), "dead_tier")
        .when(~is_payable(), "empty")
        .when(F.isnotnull("successor"), "superseded")
    )
    return _select_archivable_rows(rows, amounts.columns, reason)


def _with_successor(
    rows: DataFrame, candidates: DataFrame, key: list[str], id_column: str
) -> DataFrame:
    """Add ``successor``: the highest candidate id for the row's key, if it exceeds the row's id."""
    max_ids = candidates.groupBy(*key).agg(
        F.max(id_column).alias("newest"), F.count("*").alias("copies")
    )
    successor = F.when(F.col("newest") > F.col(id_column), F.col("newest"))
    return lookup(rows, max_ids.where("copies > 1"), key).withColumn(
        "successor", successor
    )


def _select_archivable_rows(
    rows: DataFrame, columns: list[str], reason: Column
) -> DataFrame:
    obsolete = rows.withColumn("reason", reason).where("reason IS NOT NULL")
    successor = F.when(F.col("reason") == "superseded", F.col("successor"))
    return obsolete.select(*columns, "reason", successor.alias("superseded_by"))
