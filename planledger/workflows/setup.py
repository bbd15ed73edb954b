"""Initialize a store from existing tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.changes import is_configuration, is_tier
from planledger.functions.text import is_true
from planledger.functions.times import timestamp_literal
from planledger.model import CHANGE_OPERATIONS, ENTITY_TYPES, Run
from planledger.operators.changes import decode_details, unusable, filter_valid_changes
from planledger.sources.store import Replace, Snapshot, Store
from planledger.sources.tables import SCHEMAS, Tables, get_column_types

HISTORY_TABLES = ["setting_definitions", "builds", "build_details"]
OTHER_TABLES = [name for name in SCHEMAS if name not in HISTORY_TABLES]

_LOOKUPS = {
    "entity_types": ("entity_type int, name string, display_name string", ENTITY_TYPES),
    "change_operations": ("operation_id int, operation string", CHANGE_OPERATIONS),
}

# Maps each change store component to its table name and ID column.
_INVENTORY_TABLES = {
    "entity_types": ("entity_types", "entity_type"),
    "change_operations": ("change_operations", "operation_id"),
    "settings": ("settings", "setting_id"),
    "registry": ("builds", "build_id"),
    "changes": ("build_details", "detail_id"),
    "quarantine": ("quarantine", "detail_id"),
}


def set_up_store(
    store: Store, tables: Tables, run: Run, extra_tables: Iterable[str] = ()
) -> Snapshot:
    """Create the lookup tables and load the build history, overwriting any existing copies.

    ``build_details`` contains only valid rows, normalized to one encoding. Rows are sorted by build
    across and within files, so reads of a single build can skip data using Parquet statistics.
    """
    details = decode_details(tables)
    changes = filter_valid_changes(details).withColumnsRenamed(
        {"new_value": "value_new", "old_value": "value_old"}
    )
    changes = changes.select(
        *get_column_types("build_details"), "setting_name", "operation"
    )
    draft = store.begin()
    draft.write(
        *build_lookups(tables, run),
        Replace("setting_definitions", tables.setting_definitions),
        Replace("builds", tables.builds),
        Replace("build_details", changes.orderBy("build_id", "detail_id")),
        Replace("quarantine", unusable(details)),
        *(Replace(name, getattr(tables, name)) for name in extra_tables),
    )
    return draft.publish()


def build_lookups(tables: Tables, run: Run) -> list[Replace]:
    """Return writes for the entity type, operation and setting lookups, with initial audit values."""
    definitions = tables.setting_definitions
    spark = definitions.sparkSession
    lookups = {
        name: _create_constant_table(spark, *spec) for name, spec in _LOOKUPS.items()
    }
    is_implemented = is_true(is_configuration() | is_tier())
    lookups["settings"] = definitions.withColumn("is_implemented", is_implemented)
    audit_columns = {
        "date_added": timestamp_literal(run.time),
        "added_by": F.lit(run.user),
        "date_modified": F.lit(None).cast("timestamp_ntz"),
        "modified_by": F.lit(None).cast("string"),
        "modified_version": F.lit(0),
        "modified_reason": F.lit(None).cast("string"),
    }
    return [
        Replace(name, df.withColumns(audit_columns)) for name, df in lookups.items()
    ]


def summarize_store(snapshot: Snapshot) -> DataFrame:
    """Return the row count and ID range of each change store component."""
    summaries = (
        snapshot.read(table).select(
            F.lit(component).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(id_column).cast("bigint").alias("min_id"),
            F.max(id_column).cast("bigint").alias("max_id"),
        )
        for component, (table, id_column) in _INVENTORY_TABLES.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _create_constant_table(
    spark: SparkSession, schema: str, rows: list[tuple]
) -> DataFrame:
    row_structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(row_structs.cast(f"array<struct<{schema}>>"))
    )
