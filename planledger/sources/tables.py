"""Schemas and readers for the twelve source tables."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from planledger.model import CELLS

SCHEMAS = {
    "treatment_codes": "treatment_code string, treatment_name string, category_code string",
    "setting_definitions": (
        "setting_id bigint, setting_name string, setting_group string, group_key string, "
        "category_name string, default_value string"
    ),
    "client_accounts": (
        "client_id bigint, client_name string, is_active boolean, external_key string"
    ),
    "benefit_plans": "plan_id bigint, client_id bigint, plan_name string, is_active boolean",
    "covered_treatments": (
        "entity_id bigint, entity_type int, treatment_code string, is_active boolean"
    ),
    "setting_values": (
        "value_id bigint, entity_type int, entity_id bigint, treatment_code string, "
        "setting_id bigint, setting_value string, date_modified timestamp_ntz, "
        "modified_reason string"
    ),
    "incentive_tiers": "tier_id bigint, plan_id bigint, tier_number int, is_active boolean",
    "incentive_amounts": (
        "amount_id bigint, tier_id bigint, procedure_id bigint, amount decimal(18,2), "
        "nominal_amount decimal(18,2), is_active boolean, date_added timestamp_ntz, "
        "added_by string, date_modified timestamp_ntz, modified_by string, modified_reason string"
    ),
    "import_sheets": (
        "sheet_id bigint, sheet_name string, headers array<string>, build_name string, "
        "ticket string, notes string, submitted_by string, submitted_at timestamp_ntz"
    ),
    "import_rows": (
        "row_id bigint, sheet_id bigint, "
        + "".join(f"{cell} string, " for cell in CELLS)
        + "sent_at timestamp_ntz"
    ),
    "builds": (
        "build_id bigint, build_name string, is_deployed boolean, "
        "date_last_deployed timestamp_ntz, date_last_rolled_back timestamp_ntz, ticket string, "
        "import_type string, environment string, date_added timestamp_ntz, added_by string, "
        "notes string, rollback_requested boolean"
    ),
    "build_details": (
        "detail_id bigint, build_id bigint, entity_type int, entity_id bigint, entity_name string, "
        "procedure_id bigint, setting_id bigint, value_new string, value_old string"
    ),
}


class Tables:
    """A consistent view of the tables: ``tables.builds``, ``tables.import_rows`` and so on.

    Tables are loaded lazily, so a job needs only those that it reads. ``load`` may be any function
    that maps a table name to a DataFrame, such as ``spark.table``.
    """

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = cache(load)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"There is no table named {name}.")
        return self._load(name)

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a view with some tables overridden, to process a subset or a what-if scenario."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self._load(name)
        )


def get_column_types(name: str) -> dict[str, str]:
    """Return a table's declared schema as a mapping of column names to types."""
    return dict(column.split(" ") for column in SCHEMAS[name].split(", "))


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, either a Parquet file or a folder of part files."""
    return f"{data_dir}/{name}.parquet"


def read_folder(spark: SparkSession, data_dir: str) -> Tables:
    """Open the Parquet tables in a folder with their declared schemas."""
    return Tables(
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            table_path(data_dir, name)
        )
    )


def read_stream(
    spark: SparkSession, source_path: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table from the existing and newly arriving Parquet files at ``source_path``."""
    # Use a glob so that the path can be a single file; otherwise Spark requires a folder.
    parent, separator, basename = source_path.rstrip("/").rpartition("/")
    glob_pattern = f"{parent}{separator}{{{basename}}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob_pattern)
