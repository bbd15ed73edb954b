"""Test the physical plan properties that the jobs need in order to scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from planledger.model import DEFAULT_RUN_CONTEXT
from planledger.operators import patches
from planledger.operators.changes import get_build_changes
from planledger.plans.builds.contents import build_summary_counts
from planledger.plans.directory import discover_jobs
from planledger.sources.store import open_tables
from tests.support.shop import BASE_TABLES, detail, sheet_row
from tests.support.tables import write_tables


@pytest.fixture
def plan_of(capsys):
    def capture_explain_output(df):
        df.explain()
        return capsys.readouterr().out

    return capture_explain_output


def session_with_broadcast_threshold(spark, broadcast_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def get_operators_above_scan(plan, table):
    """Return the operator names on the path from a table's scan to the plan root."""
    lines = [(re.search(r"[A-Z]", line), line) for line in plan.splitlines()]
    operators, depth = [], None
    for match, line in reversed(lines):
        if depth is None and "FileScan" in line and f"{table}.parquet" in line:
            depth = match.start()
        elif depth is not None and match and match.start() < depth:
            depth = match.start()
            operators.append(line[depth:].split()[0])
    return operators


def test_build_summary_pushes_down_filter_and_prunes_value_column(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        build_summary_counts(
            session_with_broadcast_threshold(spark, -1), sample_dir, build_ids=[7]
        )
    )
    (scan,) = (line for line in plan.splitlines() if "build_details.parquet" in line)
    assert "EqualTo(build_id,7)" in scan and "value_new" not in scan


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        ("create_builds_exact", {"sheet_ids": [2]}),
        ("release_sheets", {"sheet_ids": [2]}),
        ("deploy_builds", {"build_ids": [2]}),
        ("deploy_builds", {}),
        ("rollback_builds", {"build_ids": [1]}),
        ("rollback_builds", {}),
        ("drift_guard", {"build_ids": [1]}),
        ("config_apply_plan", {"build_ids": [1]}),
    ],
)
def test_id_filters_are_pushed_down_to_import_rows_and_build_details(
    spark, tmp_path, job, arguments
):
    folder = write_tables(
        tmp_path,
        **BASE_TABLES,
        import_sheets=[{}, {}],
        import_rows=[sheet_row(), sheet_row(sheet_id=2)],
        builds=[{"is_deployed": True, "rollback_requested": True}, {}],
        build_details=[
            detail(build_id, "welcome_banner", "a", None) for build_id in (1, 2)
        ],
    )
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        result_df = discover_jobs()[job](
            session_with_broadcast_threshold(spark, -1), folder, **arguments
        )
    dfs = [result_df, *(call.args[0]._df for call in write_spy.call_args_list)]
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    scans = re.findall(
        r"FileScan parquet \[[^]]*(?:value_new|client_name#\d+,plan_name).*", plans
    )
    scans = [
        scan
        for scan in scans
        if re.search(r"(import_rows|build_details)\.parquet", scan)
    ]
    assert scans
    for scan in scans:
        assert re.search(r"PushedFilters: .*(EqualTo|OrEqual)\((sheet|build)_id,", scan)


def test_small_deploy_filters_live_tables_before_any_shuffle(spark, samples, plan_of):
    tables = open_tables(
        session_with_broadcast_threshold(spark, broadcast_bytes=50_000),
        str(samples / "sf0.1"),
    )
    changes_df = get_build_changes(
        tables.builds.where("build_id <= 3"), tables, ["ticket"]
    )
    write_steps = patches.build_write_steps(changes_df, tables)
    with mock.patch.object(
        patches, "materialize", wraps=patches.materialize
    ) as materialize_spy:
        patches.build_amounts_patch(write_steps, tables, DEFAULT_RUN_CONTEXT)
    dfs_by_source_table = {
        "setting_values": patches.build_settings_patch(
            write_steps, tables, DEFAULT_RUN_CONTEXT
        ),
        "incentive_amounts": materialize_spy.call_args.args[0],
    }
    for table, df in dfs_by_source_table.items():
        operators = get_operators_above_scan(plan_of(df), table)
        assert "Exchange" not in "".join(
            operators[: operators.index("BroadcastHashJoin")]
        )
