"""Resolve spreadsheet rows to their target entities and requested settings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.numbers import procedure_id
from planledger.model import ENTITY_KEY, TARGET_KEY
from planledger.operators.catalog import procedure_catalog
from planledger.operators.keyed import lookup
from planledger.operators.requests import (
    match_sheet_rows,
    explode_settings,
    filter_rejected,
    filter_resolved,
    get_sheet_requests,
)
from planledger.sources.scratch import materialize
from planledger.sources.store import open_tables, publish_table


def import_resolve_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each sheet row's resolved level, entity and procedure, or its rejection reason.

    The rejected rows are stored with all their cells as ``unresolved_rows``, for correction.
    """
    tables = open_tables(spark, data_dir)
    matched = materialize(match_sheet_rows(tables))
    unresolved = publish_table(
        filter_rejected(matched, tables), "unresolved_rows", store_dir
    )
    reject_reasons = unresolved.select("row_id", "sheet_id", "reject_reason")
    entities = filter_resolved(matched).select("row_id", "sheet_id", *ENTITY_KEY)
    return entities.unionByName(reject_reasons, allowMissingColumns=True)


def requested_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per setting requested by a sheet row, including derived and default values."""
    requests = explode_settings(get_sheet_requests(open_tables(spark, data_dir)))
    return requests.select("row_id", "sheet_id", *TARGET_KEY, "new_value")


def procedure_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each treatment code variant to its procedure, catalog entry and usage count."""
    tables = open_tables(spark, data_dir)
    referencing_tables = (
        tables.covered_treatments,
        tables.setting_values,
        tables.import_rows,
    )
    code_references = reduce(
        DataFrame.union,
        (table.select("treatment_code", F.lit(1)) for table in referencing_tables),
        tables.treatment_codes.select("treatment_code", F.lit(0).alias("uses")),
    )
    code_variants = (
        code_references.where("treatment_code IS NOT NULL")
        .groupBy("treatment_code")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("procedure_id", procedure_id("treatment_code"))
    )
    catalog = procedure_catalog(tables).withColumnRenamed(
        "treatment_code", "catalog_code"
    )
    return lookup(code_variants, catalog, ["procedure_id"]).select(
        "treatment_code", "procedure_id", "catalog_code", "category_code", "uses"
    )
