"""Reports on the effective live configuration that applies to members."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planledger.functions.changes import is_at_level
from planledger.functions.text import map_value, matches
from planledger.model import (
    DEFAULT_RUN_CONTEXT,
    DYNAMIC,
    ENTITY_KEY,
    INCENTIVE_SETTINGS,
    INCENTIVE_TYPE_NAMES,
    INCONSISTENT,
    PLAN_LEVELS,
    DYNAMIC_CELL_TO_SETTING,
    SHEET_LEVEL_NAMES,
    STATIC,
    TIER_SETTINGS,
    Run,
)
from planledger.operators import live
from planledger.operators.audit import (
    REPORT_COLUMNS,
    TYPE_LABELS,
    audit_report,
    get_stored_tier_amounts,
    with_incentive_settings,
)
from planledger.operators.catalog import procedure_catalog
from planledger.operators.entities import get_active_entities, get_active_plans
from planledger.operators.keyed import lookup, with_counts
from planledger.sources.scratch import materialize, new_output_folder
from planledger.sources.sheet_files import write_sheet
from planledger.sources.store import open_store, open_tables
from planledger.workflows.audit_table import AUDIT_TABLE, refresh_audit
from planledger.workflows.deploy import deploy

log = logging.getLogger(__name__)


def live_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every target's directly set value, for settings and tier amounts, in long format."""
    return live.live_values(open_tables(spark, data_dir))


def entity_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every active entity across the four hierarchy levels, with its client."""
    return get_active_entities(open_tables(spark, data_dir))


def effective_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active entity's five effective incentive settings and their source levels."""
    tables = open_tables(spark, data_dir)
    settings = (
        F.struct(
            F.lit(name).alias("setting_name"),
            F.col(name).alias("value"),
            F.col(f"{name}_source").alias("source"),
        )
        for name in INCENTIVE_SETTINGS
    )
    resolved = with_incentive_settings(None, tables)
    return resolved.select(*ENTITY_KEY, F.inline(F.array(*settings)))


def tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three tier amounts per active plan and procedure, including inactive rows."""
    tables = open_tables(spark, data_dir)
    return get_stored_tier_amounts(tables).join(
        get_active_plans(tables), "plan_id", "left_semi"
    )


def incentive_type_qa(
    spark: SparkSession, data_dir: str, view: str = "incentive_type_qa"
) -> DataFrame:
    """Report each active entity's settings, tier amounts and incentive type (0 if inconsistent).

    The report is also registered as a temporary view for SQL queries in the same session.
    """
    report = audit_report(open_tables(spark, data_dir)).select(*REPORT_COLUMNS)
    report.createOrReplaceTempView(view)
    return report


def qa_inconsistency_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each inconsistent entity matches no incentive type, and the levels to check."""
    is_standard = matches("provider_type", "standard")
    is_dynamic = matches("provider_type", "dynamic")
    reason = (
        F.when(~is_standard & ~is_dynamic, "unknown_provider")
        .when(~matches("show_incentives", "true", "false"), "unknown_show_flag")
        .when(is_dynamic & matches("show_incentives", "false"), "hidden_dynamic")
        .when(F.col("priced"), "leftover_amounts")
        .when(is_standard, "static_without_amounts")
        .otherwise("dynamic_parameter_missing")
    )
    report = audit_report(open_tables(spark, data_dir))
    return report.where(F.col("incentive_type") == INCONSISTENT).select(
        *ENTITY_KEY,
        "client_id",
        reason.alias("reason"),
        F.col("provider_type_source").alias("provider_source"),
        F.col("show_incentives_source").alias("show_source"),
    )


def incentive_mix_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entities by incentive type per client and level, with client totals as level 0."""
    type_counts = (
        F.count_if(F.col("incentive_type") == type_code).alias(f"{label}_count")
        for label, type_code in TYPE_LABELS.items()
    )
    return (
        audit_report(open_tables(spark, data_dir))
        .groupingSets(
            [["client_id", "entity_type"], ["client_id"]], "client_id", "entity_type"
        )
        .agg(F.count("*").alias("entities"), *type_counts)
        .fillna(0, ["entity_type"])
        .withColumn("inconsistent_share", F.expr("inconsistent_count / entities"))
    )


def qa_review_sample(
    spark: SparkSession, data_dir: str, size: int = 3, seed: int = 0
) -> DataFrame:
    """Sample ``size`` entities per client and incentive type for manual review.

    Entities are ranked by a hash of their key and ``seed``, so the sample is reproducible. Spark
    keeps only the top-ranked rows of each group before the shuffle, regardless of group size.
    """
    group_key = ["client_id", "incentive_type"]
    report = materialize(
        audit_report(open_tables(spark, data_dir)).select(*ENTITY_KEY, *group_key)
    )
    sample_window = Window.partitionBy(*group_key).orderBy(
        F.xxhash64(F.lit(seed), *ENTITY_KEY), *ENTITY_KEY
    )
    sampled = report.withColumn("rank", F.row_number().over(sample_window)).where(
        F.col("rank") <= size
    )
    return with_counts(sampled.drop("rank"), report, group_key, group_size=F.lit(True))


def export_live_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the consistent entities as a spreadsheet to edit and submit, and return its rows.

    ``output_dir`` must not exist yet.
    """
    tables = open_tables(spark, data_dir)
    incentive_type = F.col("incentive_type")
    plans = tables.benefit_plans.select(
        F.col("plan_id").alias("entity_id"), "plan_name"
    )
    enriched = lookup(audit_report(tables), plans, ["entity_id"])
    enriched = lookup(
        enriched,
        tables.client_accounts.select("client_id", "client_name"),
        ["client_id"],
    )
    enriched = lookup(enriched, procedure_catalog(tables), ["procedure_id"])
    rows = enriched.select(
        *ENTITY_KEY,
        map_value("entity_type", SHEET_LEVEL_NAMES).alias("hierarchy"),
        "client_name",
        F.when(is_at_level(*PLAN_LEVELS), F.col("plan_name")).alias("plan_name"),
        "treatment_code",
        *(
            F.when(incentive_type == DYNAMIC, F.col(setting).cast("string")).alias(cell)
            for cell, setting in DYNAMIC_CELL_TO_SETTING.items()
        ),
        *(
            F.when(incentive_type == STATIC, F.col(tier).cast("string")).alias(tier)
            for tier in TIER_SETTINGS
        ),
        map_value(incentive_type, INCENTIVE_TYPE_NAMES).alias("incentive_type"),
        F.lit("update").alias("modify_type"),
    )
    rows = materialize(rows).where("incentive_type IS NOT NULL")
    output_dir = output_dir or new_output_folder(spark, "live-sheet")
    write_sheet(rows, output_dir)
    log.info("Exported the live configuration to %s", output_dir)
    return rows


def refresh_qa_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run: Run = DEFAULT_RUN_CONTEXT,
) -> DataFrame:
    """Store the audit report, deploy pending builds and incrementally refresh the affected rows."""
    store = open_store(spark, data_dir, store_dir)
    refresh_audit(store)
    deploy(store, run)
    return refresh_audit(store).read(AUDIT_TABLE).select(*REPORT_COLUMNS, "changed")
