"""Jobs that initialize the change store and create builds."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.changes import is_pending, decode_null_value
from planledger.functions.text import differs_normalized, map_value
from planledger.model import (
    DEFAULT_RUN_CONTEXT,
    ENTITY_KEY,
    INCENTIVE_SETTINGS,
    SHEET_IMPORT_TYPE,
    TARGET_KEY,
    TIER_SETTINGS,
    Run,
)
from planledger.operators.changes import decode_details, get_pending_changes
from planledger.operators.inheritance import compare_with_current, own_current_value
from planledger.operators.registry import get_builds_by_origin
from planledger.operators.requests import get_sheet_requests
from planledger.operators.validation import (
    filter_complete_sheets,
    has_known_modify_type,
)
from planledger.sources.scratch import materialize
from planledger.sources.store import Store, open_store, open_tables
from planledger.workflows.builds import (
    SHEET_ORIGIN,
    build_from_values,
    build_sheets,
    register_sheets,
    read_stored_changes,
)
from planledger.workflows.setup import summarize_store, build_lookups, set_up_store

RENEWAL = "Renewal"
_CHANGE_COLUMNS = [*TARGET_KEY, "new_value", "old_value"]


def create_change_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Create the lookup, registry, change and quarantine tables, and return a summary of each."""
    return summarize_store(
        set_up_store(Store(spark, store_dir), open_tables(spark, data_dir), run)
    )


def lookup_catalog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Write the three lookup tables with audit columns, and count each entry's uses in builds."""
    tables = open_tables(spark, data_dir)
    draft = Store(spark, store_dir).begin()
    draft.write(*build_lookups(tables, run))
    snapshot = draft.publish()
    lookup_keys = ["entity_type", "operation", "setting_id"]
    usage_counts = materialize(decode_details(tables).groupBy(*lookup_keys).count())

    def read_entries(
        table: str, id_column: str, name_column: str, join_key: str
    ) -> DataFrame:
        counts = usage_counts.groupBy(join_key).agg(F.sum("count").alias("detail_rows"))
        entries = (
            snapshot.read(table)
            .join(counts, join_key, "left")
            .withColumn("table_name", F.lit(table))
        )
        return entries.withColumnsRenamed(
            {id_column: "entry_id", name_column: "entry_name"}
        )

    levels = read_entries("entity_types", "entity_type", "name", "entity_type")
    operations = read_entries(
        "change_operations", "operation_id", "operation", "operation"
    )
    settings = read_entries("settings", "setting_id", "setting_name", "setting_id")
    catalog = levels.unionByName(operations, True).unionByName(settings, True)
    return catalog.select(
        *("table_name", "entry_id", "entry_name", "display_name", "is_implemented"),
        *("date_added", "added_by", "date_modified", "modified_by", "modified_version"),
        "modified_reason",
        F.zeroifnull("detail_rows").alias("detail_rows"),
    )


def register_builds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Register a build id and name for each sheet that has all required columns.

    This runs only the first step of building a sheet. The builds stay empty until their
    sheets are built or released.
    """
    draft = open_store(spark, data_dir, store_dir).begin()
    register_sheets(
        draft,
        filter_complete_sheets(draft.tables.import_sheets),
        run,
        SHEET_IMPORT_TYPE,
    )
    return get_builds_by_origin(
        draft.publish().read("builds"), SHEET_ORIGIN, "sheet_id"
    ).select(
        "build_id",
        "sheet_id",
        "build_name",
        "is_deployed",
        "ticket",
        "import_type",
        "environment",
        "date_added",
        "added_by",
        "notes",
    )


def create_builds_exact(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sheet_ids: Collection[int] | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Store each sheet as a build diffed against explicitly set values, and return its changes."""
    snapshot = build_sheets(open_store(spark, data_dir, store_dir), run, sheet_ids)
    changes = read_stored_changes(snapshot, SHEET_ORIGIN, "sheet_id")
    return changes.select(
        "build_id", "sheet_id", *_CHANGE_COLUMNS, "entity_name", "operation"
    )


def create_builds_inherited(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sheet_ids: Collection[int] | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Store each sheet as a build diffed against effective values, and return its changes."""
    snapshot = build_sheets(
        open_store(spark, data_dir, store_dir), run, sheet_ids, inherit=True
    )
    changes = read_stored_changes(snapshot, SHEET_ORIGIN, "sheet_id")
    return changes.select("build_id", "sheet_id", *_CHANGE_COLUMNS, "old_source")


def create_builds_from_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Store each pending build's remaining changes as a renewal build with refreshed old values."""
    store = open_store(spark, data_dir, store_dir)
    tables = store.snapshot().tables
    renewals = get_builds_by_origin(tables.builds, RENEWAL).select("build_id")
    source_id = F.col("build_id").alias("origin_id")
    headers = (
        tables.builds.where(is_pending())
        .join(renewals, "build_id", "left_anti")
        .select(
            source_id,
            "build_name",
            "ticket",
            F.lit(RENEWAL).alias("import_type"),
            "notes",
        )
    )
    requested_values = get_pending_changes(tables).select(
        source_id, *TARGET_KEY, "new_value", F.col("detail_id").alias("position")
    )
    snapshot = build_from_values(store, run, RENEWAL, headers, requested_values)
    changes = read_stored_changes(snapshot, RENEWAL, "source_build_id")
    return changes.select("build_id", "source_build_id", *_CHANGE_COLUMNS)


def exact_vs_inherited_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the targets each sheet would change in exact and inherited mode, without building it.

    ``old_value_differs`` counts the targets where the two builds would roll back differently.
    """
    tables = open_tables(spark, data_dir)
    requests = get_sheet_requests(tables).withColumn(
        "modify_ok", has_known_modify_type()
    )
    # One lookup covers both modes, since ``source`` shows whether a value is explicit or inherited.
    explicit_value = decode_null_value(own_current_value())
    effective_value = F.when(F.col("source") != "no_amount", F.col("current_value"))
    flags = {
        "exact": F.col("modify_ok")
        & differs_normalized(decode_null_value("new_value"), explicit_value),
        "inherited": F.col("would_change"),
        "old_differs": differs_normalized(explicit_value, effective_value),
    }
    # Pack each entity's per-setting flags into bitmasks so that it is shuffled as a single row.
    setting_bits = {
        name: 1 << i for i, name in enumerate(INCENTIVE_SETTINGS + TIER_SETTINGS)
    }
    bit = map_value("setting_name", setting_bits)
    count_masks = {
        "in_both": "exact & inherited",
        "only_exact": "exact & ~inherited",
        "only_inherited": "inherited & ~exact",
        "old_value_differs": "exact & inherited & old_differs",
    }
    counts = (
        compare_with_current(requests, tables)
        .groupBy("sheet_id", *ENTITY_KEY)
        .agg(
            *(
                F.bit_or(bit * flag.cast("int")).alias(name)
                for name, flag in flags.items()
            )
        )
        .groupBy("sheet_id")
        .agg(
            *(
                F.expr(f"sum(bit_count({mask})) AS {name}")
                for name, mask in count_masks.items()
            )
        )
    )
    sheets = filter_complete_sheets(tables.import_sheets).select("sheet_id")
    return sheets.join(counts, "sheet_id", "left").fillna(0)
