"""Streaming results match batch results with out-of-order, incremental input and failures."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from planledger.plans.streams import catch_up
from planledger.sources.store import Draft, Store, StoreError, open_store
from planledger.sources.tables import SCHEMAS, read_stream
from planledger.streaming.sink import start_stream
from tests.support.tables import to_multiset, run_concurrently, run_statement

STREAMED_TABLE = {
    "stream_validate_rows": "import_rows",
    "stream_requested_state": "import_rows",
    "stream_deploy_changes": "build_details",
    "stream_drift_alerts": "setting_values",
    "stream_plan_settings": "setting_values",
}


@pytest.fixture(scope="module")
def outcomes(spark, odd_dir, tmp_path_factory):
    folders = {job: tmp_path_factory.mktemp(job) for job in STREAMED_TABLE}
    pending_faults = {}
    original_publish = Draft.publish

    def publish_with_fault_injection(draft):
        fault = pending_faults.pop(draft.store.root, None)
        snapshot = None if fault == "before publishing" else original_publish(draft)
        if fault:
            raise OSError(f"stopped {fault}")
        return snapshot

    def run_job(job):
        folder = folders[job]
        source_table = STREAMED_TABLE[job]
        for name in SCHEMAS.keys() - {source_table}:
            (folder / f"{name}.parquet").symlink_to(Path(odd_dir) / f"{name}.parquet")
        (folder / f"{source_table}.parquet").mkdir()
        rows = pq.read_table(f"{odd_dir}/{source_table}.parquet")
        indices = random.Random(0).sample(range(rows.num_rows), rows.num_rows)
        job_args = spark, str(folder), str(folder / "store")

        for part, fault in enumerate([None, "after publishing", "before publishing"]):
            pq.write_table(
                rows.take(indices[part::3]),
                folder / f"{source_table}.parquet" / f"{part}.parquet",
            )
            if fault:
                pending_faults[str(folder / "store")] = fault
                with pytest.raises(StreamingQueryException, match=fault):
                    getattr(catch_up, job)(*job_args)
            result_df = getattr(catch_up, job)(*job_args)
        return to_multiset(result_df), Store(spark, str(folder / "store")).snapshot()

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Draft, "publish", publish_with_fault_injection)
        return run_concurrently(run_job, STREAMED_TABLE)


@pytest.mark.parametrize("job", STREAMED_TABLE)
def test_stream_result_matches_reference_sql(outcomes, odd_dir, job):
    assert outcomes[job].result()[0] == to_multiset(run_statement(job, odd_dir))


def test_streams_read_static_tables_from_store(spark, odd_dir):
    def run_job(job):
        root = open_store(spark, odd_dir).root
        source_path = f"{odd_dir}/{STREAMED_TABLE[job]}.parquet"
        with pytest.raises(StoreError, match="Name the folder"):
            getattr(catch_up, job)(spark, root)
        return to_multiset(getattr(catch_up, job)(spark, root, root, source_path))

    for job, future in run_concurrently(run_job, STREAMED_TABLE).items():
        assert future.result() == to_multiset(run_statement(job, odd_dir)), job


def test_non_empty_rows_are_routed_exactly_once(outcomes, odd_dir):
    snapshot = outcomes["stream_validate_rows"].result()[1]
    routed_ids = to_multiset(snapshot.read("passed_rows"), "row_id") + to_multiset(
        snapshot.read("failed_rows"), "row_id"
    )
    assert routed_ids == to_multiset(
        run_statement("import_amount_flags", odd_dir), "row_id"
    )
    assert snapshot.read("failed_rows").where("size(error_types) = 0").isEmpty()


@pytest.mark.parametrize(
    ("job", "table", "statement", "columns"),
    [
        (
            "stream_requested_state",
            "rejected_requests",
            "import_resolve_rows",
            ["row_id", "reject_reason"],
        ),
        (
            "stream_deploy_changes",
            "unusable_details",
            "build_changes",
            ["detail_id", "problem"],
        ),
    ],
)
def test_invalid_rows_are_quarantined_exactly_once(
    outcomes, odd_dir, job, table, statement, columns
):
    expected = run_statement(statement, odd_dir).select(columns).drop_null()
    assert to_multiset(outcomes[job].result()[1].read(table), *columns) == to_multiset(
        expected
    )


def test_stream_restart_fails_when_checkpoint_is_missing(spark, odd_dir, tmp_path):
    def run_stream(root):
        stream_df = read_stream(spark, f"{odd_dir}/builds.parquet", "builds")
        start_stream(
            "builds", stream_df, Store(spark, str(root)), lambda *_: None
        ).awaitTermination()

    run_stream(tmp_path / "store")
    shutil.copytree(tmp_path / "store" / "versions", tmp_path / "copy" / "versions")
    with pytest.raises(StreamingQueryException, match="checkpoint of builds is gone"):
        run_stream(tmp_path / "copy")
