import pyarrow.parquet as pq
import pytest

from planledger.model import DEFAULT_RUN_CONTEXT, TARGET_KEY
from planledger.operators.live import live_values
from planledger.plans.builds.contents import build_summary_counts, current_settings
from planledger.plans.builds.creation import (
    create_builds_exact,
    create_builds_from_changes,
    create_builds_inherited,
    create_change_store,
)
from planledger.sources.store import Store, open_store
from planledger.workflows.builds import (
    SHEET_ORIGIN,
    build_from_values,
    build_sheets,
    read_stored_changes,
)
from planledger.workflows.deploy import deploy
from tests.support.shop import PROCEDURE_ID, BASE_TABLES, detail, sheet_row, stored
from tests.support.tables import to_multiset, run_statement, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        **BASE_TABLES,
        setting_values=[
            stored(2, "provider_type", "Standard "),
            stored(5, "show_incentives", "false"),
        ],
        builds=[{"build_id": 40, "is_deployed": True}],
        build_details=[detail(41, "welcome_banner", "A stray row", None)],
        import_sheets=[
            {"build_name": "  ", "ticket": "T-9"},
            {"headers": ["Note"]},
            {},
        ],
        import_rows=[
            sheet_row(static_tier_1="90"),
            sheet_row(static_tier_1="10"),
            sheet_row(static_tier_1="90.00"),
            sheet_row(plan_name="Platinum"),
            sheet_row(modify_type="upsert", static_tier_1="10"),
            sheet_row(sheet_id=2),
        ],
    )


@pytest.fixture(scope="module")
def built(spark, folder):
    return build_sheets(open_store(spark, folder), DEFAULT_RUN_CONTEXT)


def changes(snapshot):
    return read_stored_changes(snapshot, SHEET_ORIGIN, "sheet_id")


def test_complete_sheets_are_registered_and_logged(built):
    log_df = built.read("build_log")
    assert set(to_multiset(log_df, "build_id", "build_name", "changes")) == {
        (41, "Build 41", 7),
        (42, "A build", 0),
    }
    build_df = built.read("builds").where("build_id = 41")
    assert to_multiset(build_df, "ticket", "import_type") == {("T-9", None): 1}
    rejected_df = built.read("rejected_rows")
    assert to_multiset(rejected_df, "plan_name", "reject_reason") == {
        ("Platinum", "plan"): 1,
        ("Gold", "modify_type"): 1,
    }


def test_orphan_detail_matching_new_build_id_is_quarantined(built):
    assert changes(built).where("setting_id = 58").isEmpty()
    quarantine_df = built.read("quarantine")
    assert list(to_multiset(quarantine_df, "detail_id", "problem")) == [
        (1, "unknown_build")
    ]
    id_counts = to_multiset(built.read("build_details"), "detail_id") + to_multiset(
        quarantine_df, "detail_id"
    )
    assert set(id_counts.values()) == {1}


def test_build_is_idempotent_and_last_row_wins_on_deploy(built):
    rebuilt = build_sheets(built.store, DEFAULT_RUN_CONTEXT)
    for table in ("builds", "build_details", "rejected_rows", "build_log"):
        assert to_multiset(rebuilt.read(table)) == to_multiset(built.read(table))
    live_df = live_values(deploy(built.store, DEFAULT_RUN_CONTEXT).tables)
    assert (6, 7, PROCEDURE_ID, "static_tier_1", "90.00") in to_multiset(
        live_df, *TARGET_KEY, "value"
    )


def test_inherit_mode_skips_values_already_inherited(spark, folder):
    snapshot = build_sheets(
        open_store(spark, folder), DEFAULT_RUN_CONTEXT, sheet_ids=[1], inherit=True
    )
    assert set(
        to_multiset(
            changes(snapshot), "setting_name", "new_value", "old_value", "old_source"
        )
    ) == {
        ("show_incentives", "true", "false", "treatment_client"),
        ("static_tier_1", "90.00", "NO_VALUE", "no_amount"),
        ("static_tier_1", "10.00", "NO_VALUE", "no_amount"),
    }
    assert set(to_multiset(snapshot.read("builds"), "build_id", "import_type")) == {
        (40, None),
        (41, "Incentives Template"),
    }


@pytest.mark.parametrize("job", [create_builds_exact, create_builds_inherited])
def test_single_sheet_changes_match_full_batch(spark, sample_dir, job):
    all_changes = run_statement(job.__name__, sample_dir).drop_columns("build_id")
    [((sheet_id,), _)] = to_multiset(all_changes, "sheet_id").most_common(1)
    single_sheet_df = job(spark, sample_dir, sheet_ids=[sheet_id]).drop("build_id")
    assert to_multiset(single_sheet_df) == {
        row: 1 for row in to_multiset(all_changes) if row[0] == sheet_id
    }


def test_settings_resolve_to_highest_precedence_level(spark, tmp_path):
    levels_by_setting = {
        "show_incentives": [1, 2, 5, 6],
        "provider_type": [1, 2, 5],
        "minimum_incentive_amount": [1, 2],
        "maximum_incentive_amount": [1],
        "percentage_of_savings": [],
    }
    folder = write_tables(
        tmp_path,
        **BASE_TABLES,
        setting_values=[
            stored(level, name, f"on {level}")
            for name in levels_by_setting
            for level in levels_by_setting[name]
        ],
        builds=[{}],
        build_details=[detail(1, name, "ON 1", None) for name in levels_by_setting],
    )
    result_df = current_settings(spark, folder, changed_only=True)
    assert set(to_multiset(result_df, "current_value", "source")) == {
        ("on 6", "treatment_plan"),
        ("on 5", "treatment_client"),
        ("on 2", "plan"),
        ("0", "default"),
    }


def test_build_from_values_accepts_nulls_and_sentinels(spark, folder):
    headers_df = spark.sql(
        """SELECT *, 'T-5' AS ticket, 'Script' AS import_type, string(NULL) AS notes
        FROM VALUES (10L, NULL), (20L, 'Nothing new') AS sets (origin_id, build_name)"""
    )
    requested_df = spark.sql(
        """SELECT *, 0 AS position FROM VALUES
            (10L, 2, 7L, -1L, 'provider_type', 'dynamic'),
            (10L, 1, 1L, NULL, 'show_incentives', 'false'),
            (20L, 6, 7L, 900421L, 'static_tier_1', 'NO_VALUE'),
            (20L, 6, 7L, 900421L, 'static_tier_2', NULL)
        AS wanted (origin_id, entity_type, entity_id, procedure_id, setting_name, new_value)"""
    )
    snapshot = build_from_values(
        open_store(spark, folder),
        DEFAULT_RUN_CONTEXT,
        "script",
        headers_df,
        requested_df,
    )
    log_rows = to_multiset(snapshot.read("build_log"), "build_name", "changes")
    assert set(log_rows) == {("Build 41", 2), ("Nothing new", 0)}
    changes_df = read_stored_changes(snapshot, "script", "set_id")
    assert set(to_multiset(changes_df, "procedure_id", "new_value", "old_value")) == {
        (-1, "dynamic", "Standard "),
        (-1, "false", "true"),
    }


def test_create_builds_from_changes_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        to_multiset(create_builds_from_changes(spark, odd_dir, str(tmp_path)))
        for _ in range(2)
    )
    store = Store(spark, str(tmp_path))
    assert first == second
    assert (
        store.snapshot().read("builds").count()
        == store.snapshot(2).read("builds").count()
    )


def test_create_change_store_overwrites_and_sorts_by_build_id(
    spark, sample_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    first, second = (
        to_multiset(create_change_store(session, sample_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second

    files = sorted(
        Store(spark, str(tmp_path)).snapshot().read("build_details").inputFiles()
    )
    build_ids = [
        build_id
        for path in files
        for build_id in pq.read_table(path)["build_id"].to_pylist()
    ]
    assert len(files) > 1 and build_ids == sorted(build_ids)


def test_summary_filters_by_build_id(spark, odd_dir):
    summary_df = build_summary_counts(spark, odd_dir)
    assert to_multiset(build_summary_counts(spark, odd_dir, [2])) == to_multiset(
        summary_df.where("build_id = 2")
    )
