"""Lookups on the treatment and setting definition catalogs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import is_configuration
from planledger.functions.numbers import procedure_id_to_code, procedure_id
from planledger.operators.keyed import lookup
from planledger.sources.tables import Tables


def procedure_catalog(tables: Tables) -> DataFrame:
    """Return one catalog entry per procedure, keeping the one with the smallest treatment code."""
    entry = F.struct("treatment_code", "treatment_name", "category_code")
    return (
        tables.treatment_codes.groupBy(
            procedure_id("treatment_code").alias("procedure_id")
        )
        .agg(F.min(entry).alias("entry"))
        .where("procedure_id IS NOT NULL")
        .select("procedure_id", "entry.*")
    )


def with_storable_code(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``treatment_code`` under which a setting for the row's procedure is stored."""
    codes = procedure_catalog(tables).select("procedure_id", "treatment_code")
    fallback = F.when(F.isnotnull("procedure_id"), procedure_id_to_code("procedure_id"))
    joined = lookup(df, codes, ["procedure_id"])
    return joined.withColumn("treatment_code", F.coalesce("treatment_code", fallback))


def get_configuration_settings(tables: Tables) -> DataFrame:
    """Return the definitions of the settings that are stored per level and inherited."""
    return tables.setting_definitions.where(is_configuration())
