"""Test jobs against a store that earlier jobs have already modified."""

import pytest

from planledger.model import DEFAULT_RUN_CONTEXT
from planledger.plans.builds.creation import create_builds_exact, register_builds
from planledger.plans.deploys.runs import deploy_builds, release_sheets
from planledger.plans.streams.catch_up import stream_deploy_changes
from planledger.sources.store import open_store
from planledger.workflows.audit_table import AUDIT_TABLE, refresh_audit
from planledger.workflows.builds import build_sheets
from planledger.workflows.deploy import deploy, roll_back
from tests.support.shop import BASE_TABLES, detail, sheet_row, stored
from tests.support.tables import to_multiset, write_tables


@pytest.fixture
def store_of(spark, tmp_path):
    return lambda **tables: open_store(
        spark, write_tables(tmp_path, **BASE_TABLES, **tables)
    )


def test_second_deploy_with_same_run_context_applies_and_reports_new_builds(
    spark, store_of
):
    store = store_of(
        builds=[{}],
        build_details=[detail(1, "welcome_banner", "Hello", None)],
        import_sheets=[{}],
        import_rows=[sheet_row()],
    )
    deploy(store, DEFAULT_RUN_CONTEXT)
    build_sheets(store, DEFAULT_RUN_CONTEXT)
    values_df = deploy_builds(spark, store.root, store.root)
    assert to_multiset(values_df, "last_build_id") == {(None,): 1, (2,): 6}
    snapshot = store.snapshot()
    assert to_multiset(snapshot.read("builds"), "is_deployed") == {(True,): 2}
    assert (
        deploy(store, DEFAULT_RUN_CONTEXT).version
        == snapshot.version
        == store.latest_version()
    )


def test_releases_have_separate_change_logs_and_preserve_earlier_errors(
    spark, store_of
):
    rows = [sheet_row(), sheet_row(sheet_id=2, ticket=None)]
    rows += [
        sheet_row(sheet_id=3, static_tier_1="60"),
        sheet_row(sheet_id=4, plan_name="Tin"),
    ]
    store = store_of(import_sheets=[{}] * 4, import_rows=rows)
    assert release_sheets(spark, store.root, store.root, [1, 2, 4]).count() == 6
    second_release_df = release_sheets(spark, store.root, store.root, [3, 4])
    assert to_multiset(
        second_release_df, "value_before", "value_after", "sheet_id"
    ) == {("50.00", "60.00", 3): 1}
    errors = to_multiset(
        store.snapshot().read("release_errors"), "sheet_id", "error_type"
    )
    assert errors == {(2, "Ticket"): 1, (4, "Plan"): 1}


def test_changes_are_generated_for_already_registered_sheets(spark, store_of):
    rows = [sheet_row(), sheet_row(sheet_id=2, hierarchy="Plan", treatment_code=None)]
    store = store_of(import_sheets=[{}, {}], import_rows=rows)
    register_builds(spark, store.root, store.root)
    changes_df = create_builds_exact(spark, store.root, store.root, [1])
    assert to_multiset(changes_df, "build_id") == {(1,): 6}
    assert release_sheets(spark, store.root, store.root).count() == 5
    builds = to_multiset(
        store.snapshot().read("builds"), "build_id", "import_type", "is_deployed"
    )
    assert builds == {(1, None, False): 1, (2, None, True): 1}


def test_audit_clears_changed_flag_after_rollback(store_of):
    store = store_of(
        builds=[{}], build_details=[detail(1, "provider_type", "x", None, level=2)]
    )
    refresh_audit(store)
    deploy(store, DEFAULT_RUN_CONTEXT)
    changed_df = refresh_audit(store).read(AUDIT_TABLE).where("changed")
    assert to_multiset(changed_df, "entity_type") == {(2,): 1, (6,): 1}
    roll_back(store, DEFAULT_RUN_CONTEXT, [1])
    assert to_multiset(refresh_audit(store).read(AUDIT_TABLE), "changed") == {
        (False,): 4
    }


def test_setting_for_procedure_without_code_is_quarantined(spark, store_of, tmp_path):
    setting_names = "welcome_banner", "static_tier_1"
    details = [detail(1, name, "5", None, procedure=10**18) for name in setting_names]
    store = store_of(builds=[{}], build_details=details)
    values_df = deploy_builds(spark, store.root, store.root)
    assert to_multiset(values_df, "setting_name") == {("static_tier_1",): 1}
    assert to_multiset(stream_deploy_changes(spark, str(tmp_path))) == to_multiset(
        values_df
    )
    assert to_multiset(store.snapshot().read("quarantine"), "detail_id", "problem") == {
        (1, "no_code"): 1
    }


def test_exact_build_treats_no_value_sentinel_as_delete(spark, store_of):
    store = store_of(
        import_sheets=[{}],
        import_rows=[sheet_row(di_savings="NO_VALUE", di_min_incentive="NO_VALUE")],
        setting_values=[stored(6, "percentage_of_savings", "5")],
    )
    changes_df = create_builds_exact(spark, store.root).where("new_value IS NULL")
    assert to_multiset(changes_df, "setting_name", "operation") == {
        ("percentage_of_savings", "delete"): 1
    }
