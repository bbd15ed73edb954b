"""Catch-up jobs that ingest a stream's unprocessed files and return its output table.

Files arrive in ``arrivals_dir``, which defaults to the streamed table's path in ``data_dir``. The
other tables are read from ``data_dir``, which may be a store. Rerunning a job with the same
``store_dir`` resumes where it stopped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from planledger.model import TARGET_KEY
from planledger.operators.requests import explode_settings
from planledger.sources.files import exists
from planledger.sources.store import Snapshot, Store, StoreError, open_tables
from planledger.sources.tables import Tables, read_stream, table_path
from planledger.streaming.deploys import deploy_changes
from planledger.streaming.settings import track_plan_settings, watch_for_drift
from planledger.streaming.sheets import track_requests, validate_rows


def stream_validate_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Validate and route incoming sheet rows, and return hourly data quality counts."""
    snapshot = _run_catch_up_stream(
        spark, data_dir, store_dir, arrivals_dir, "import_rows", validate_rows
    )
    return snapshot.read("hourly_quality")


def stream_requested_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Process incoming sheet rows and return the latest requested value for each target."""
    snapshot = _run_catch_up_stream(
        spark, data_dir, store_dir, arrivals_dir, "import_rows", track_requests
    )
    state = explode_settings(snapshot.read("requested_state").select("*", "latest.*"))
    return state.select(*TARGET_KEY, "new_value", "row_id", "sent_at", "requests")


def stream_deploy_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Apply incoming changes from pending builds and return the resulting non-inherited values."""
    snapshot = _run_catch_up_stream(
        spark, data_dir, store_dir, arrivals_dir, "build_details", deploy_changes
    )
    values = snapshot.read("own_values").where("value IS NOT NULL")
    return values.select(*TARGET_KEY, "value", "last_build_id")


def stream_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Return the incoming setting writes that conflict with the build in effect at the time."""
    snapshot = _run_catch_up_stream(
        spark, data_dir, store_dir, arrivals_dir, "setting_values", watch_for_drift
    )
    return snapshot.read("drift_alerts")


def stream_plan_settings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Process incoming client and plan settings and return each active plan's effective values."""
    snapshot = _run_catch_up_stream(
        spark, data_dir, store_dir, arrivals_dir, "setting_values", track_plan_settings
    )
    return snapshot.read("plan_settings")


def _run_catch_up_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    arrivals_dir: str | None,
    table: str,
    start: Callable[[DataFrame, Tables, Store], StreamingQuery],
) -> Snapshot:
    source_path = arrivals_dir or table_path(data_dir, table)
    if not exists(spark, source_path):
        raise StoreError(
            f"{source_path} doesn't exist. Name the folder in which {table} arrive."
        )
    store = Store(spark, store_dir)
    query = start(
        read_stream(spark, source_path, table), open_tables(spark, data_dir), store
    )
    query.awaitTermination()
    return store.snapshot()
