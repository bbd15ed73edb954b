"""Helpers for writing small test datasets and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from planledger.model import REQUIRED_HEADERS
from planledger.plans.statements import statement
from planledger.sources.tables import SCHEMAS, get_column_types

DAY = datetime(2024, 3, 1)

SETTINGS = [
    (6, "static_tier_1", "incentive_amounts", None, None, None),
    (7, "static_tier_2", "incentive_amounts", None, None, None),
    (8, "static_tier_3", "incentive_amounts", None, None, None),
    (47, "show_incentives", "configuration", "member_view", "Display", "true"),
    (58, "welcome_banner", "configuration", None, "Display", None),
    (67, "provider_type", "configuration", "incentives", "Rewards", "standard"),
    (68, "minimum_incentive_amount", "configuration", "incentives", "Rewards", "0"),
    (69, "maximum_incentive_amount", "configuration", "incentives", "Rewards", "0"),
    (70, "percentage_of_savings", "configuration", "incentives", "Rewards", "0"),
    (101, "needs_referral", "treatment_parameter", None, None, None),
]
SETTING_IDS = {name: setting_id for setting_id, name, *_ in SETTINGS}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}
# Defaults for columns a row omits. The first column defaults to the 1-based row number.
_COLUMN_DEFAULTS = {
    "is_active": True,
    "is_deployed": False,
    "build_name": "A build",
    "sheet_name": "A sheet",
    "added_by": "analyst",
    "headers": REQUIRED_HEADERS,
    "date_added": DAY,
    "submitted_at": DAY,
    "sent_at": DAY,
}


def make_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build one of the twelve tables in Arrow from dicts or tuples of leading column values."""
    column_types = get_column_types(name)
    records = []
    for row_number, row in enumerate(rows, start=1):
        overrides = row if isinstance(row, dict) else dict(zip(column_types, row))
        record = {**_COLUMN_DEFAULTS, next(iter(column_types)): row_number, **overrides}
        if isinstance(record.get("amount"), str):
            record["amount"] = Decimal(record["amount"])
        records.append(record)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **rows: Iterable[dict | tuple]) -> str:
    """Write all twelve tables as Parquet. Omitted tables are empty, except ``setting_definitions``."""
    folder.mkdir(exist_ok=True)
    rows = {"setting_definitions": SETTINGS, **rows}
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_duckdb_query(statement(name), data_dir)


def to_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    result = result.select(list(columns)) if columns else result
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def to_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def run_concurrently[Key, Result](
    job: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Future[Result]]:
    """Run several small Spark jobs concurrently, since a single one leaves most cores idle."""
    pool = ThreadPoolExecutor(8)
    futures = {key: pool.submit(job, key) for key in keys}
    pool.shutdown()
    return futures
