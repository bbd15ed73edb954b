"""Jobs that propose configuration changes, saved as a pending build if ``store_dir`` is given."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.model import DEFAULT_RUN_CONTEXT, TARGET_KEY, Run
from planledger.operators.keyed import apply_patch
from planledger.operators.live import get_live_settings
from planledger.operators.proposals import minimize_settings, propose_repair_changes
from planledger.sources.store import open_store, open_tables
from planledger.workflows.builds import propose_build


def repair_inconsistent_entities(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Return changes that fix all audit inconsistencies without affecting consistent entities.

    ``purpose`` indicates whether a change repairs its entity or prevents it from inheriting a
    repair. ``type_after`` is the entity's resulting incentive type.
    """
    changes = propose_repair_changes(open_tables(spark, data_dir))
    if store_dir:
        propose_build(open_store(spark, data_dir, store_dir), run, "Repair", changes)
    return changes


def minimise_overrides(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    active_only: bool = False,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Return the fewest stored settings, one row per target, that preserve all effective values."""
    tables = open_tables(spark, data_dir)
    settings = minimize_settings(tables, active_only)
    if store_dir:
        existing_keys = get_live_settings(tables).select(*TARGET_KEY)
        desired_settings = apply_patch(existing_keys, settings, TARGET_KEY).withColumn(
            "new_value", F.col("value")
        )
        propose_build(
            open_store(spark, data_dir, store_dir),
            run,
            "Fewer overrides",
            desired_settings,
        )
    return settings
