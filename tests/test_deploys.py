from datetime import datetime
from decimal import Decimal

import pytest

from planledger.model import DEFAULT_RUN_CONTEXT, ENTITY_KEY, Run
from planledger.operators.audit import REPORT_COLUMNS, audit_report
from planledger.operators.live import live_values
from planledger.operators.registry import Guard, decide_actions
from planledger.plans.deploys.parts import merge_incentive_amounts
from planledger.plans.deploys.runs import rollback_builds
from planledger.plans.deploys.undoing import rollback_impact_preview
from planledger.sources.store import Store, open_store, open_tables
from planledger.workflows.audit_table import AUDIT_TABLE, refresh_audit
from planledger.workflows.deploy import deploy, roll_back, run_builds
from planledger.workflows.release import release
from tests.support.sequential import ReferenceLedger, fold, get_target_key
from tests.support.shop import PROCEDURE_ID, BASE_TABLES, detail, stored
from tests.support.tables import DAY, to_multiset, to_records, write_tables

LATER_RUN = Run("operator", datetime(2025, 2, 1))


def own_values(snapshot):
    return {
        get_target_key(row): row["value"]
        for row in to_records(live_values(snapshot.tables))
    }


def normalize_values(values):
    return {target: fold(value) for target, value in values.items()}


class RegistryWriteFailingStore(Store):
    def write_folder(self, table, df):
        if table == "builds":
            raise OSError("no space left")
        return super().write_folder(table, df)


@pytest.fixture(scope="module")
def worked_off(spark, odd_dir):
    """Materialize the audit, fail one run, then drain the build queue and return the snapshot."""
    store = open_store(spark, odd_dir)
    refresh_audit(store)
    with pytest.raises(OSError, match="no space"):
        run_builds(
            RegistryWriteFailingStore(spark, store.root),
            DEFAULT_RUN_CONTEXT,
            guard=Guard.NONE,
        )
    assert store.latest_version() == 2
    return run_builds(store, DEFAULT_RUN_CONTEXT, guard=Guard.NONE)


def test_run_matches_sequential_reference(worked_off, odd_dir):
    ledger = ReferenceLedger(odd_dir)
    for build_id in ledger.newest_first(requested_only=True):
        ledger.undo(build_id)
    for build_id in ledger.pending():
        ledger.deploy(build_id)
    assert own_values(worked_off) == ledger.values

    registry = {
        build["build_id"]: build for build in to_records(worked_off.read("builds"))
    }
    for build in ledger.builds:
        if build["build_id"] in ledger.pending():
            build = build | {
                "is_deployed": True,
                "date_last_deployed": DEFAULT_RUN_CONTEXT.time,
            }
        elif build["is_deployed"] and build["rollback_requested"]:
            build = build | {
                "is_deployed": False,
                "date_last_rolled_back": DEFAULT_RUN_CONTEXT.time,
            }
        assert registry[build["build_id"]] == build


def test_run_keeps_ids_unique_and_quarantines_invalid_rows(worked_off):
    for table, key in (
        ("setting_values", "value_id"),
        ("incentive_amounts", "amount_id"),
    ):
        assert set(to_multiset(worked_off.read(table), key).values()) == {1}
    assert ("bad_amount",) in to_multiset(worked_off.read("quarantine"), "problem")


def test_rerun_commits_no_new_version(worked_off):
    latest_version = worked_off.store.latest_version()
    assert (
        run_builds(worked_off.store, DEFAULT_RUN_CONTEXT, guard=Guard.NONE).version
        == worked_off.version
    )
    assert worked_off.store.latest_version() == latest_version


def test_dry_run_on_store_excludes_previous_runs(spark, worked_off):
    latest_version = worked_off.store.latest_version()
    assert rollback_builds(spark, worked_off.store.root, build_ids=[]).isEmpty()
    assert worked_off.store.latest_version() == latest_version


def test_merge_incentive_amounts_is_idempotent(spark, odd_dir):
    root = open_store(spark, odd_dir).root
    first, second = (
        to_multiset(merge_incentive_amounts(spark, root, root)) for _ in range(2)
    )
    assert first == second


def test_audit_refresh_matches_full_recompute(worked_off):
    refreshed = refresh_audit(worked_off.store)
    expected_df = audit_report(refreshed.tables)
    assert to_multiset(refreshed.read(AUDIT_TABLE), *REPORT_COLUMNS) == to_multiset(
        expected_df, *REPORT_COLUMNS
    )
    assert refresh_audit(worked_off.store).version == refreshed.version


def test_rollback_preview_matches_actual_rollback(spark, odd_dir):
    def get_incentive_types(tables):
        rows = to_multiset(audit_report(tables), *ENTITY_KEY, "incentive_type")
        return {row[:-1]: row[-1] for row in rows}

    before = get_incentive_types(open_tables(spark, odd_dir))
    after = get_incentive_types(
        roll_back(
            open_store(spark, odd_dir), DEFAULT_RUN_CONTEXT, guard=Guard.NONE
        ).tables
    )
    expected = {
        (*key, before[key], after[key]): 1
        for key in before
        if before[key] != after[key]
    }
    preview_df = rollback_impact_preview(spark, odd_dir, Guard.NONE)
    assert (
        expected
        and to_multiset(preview_df, *ENTITY_KEY, "type_before", "type_after")
        == expected
    )


def test_amount_changes_are_applied_in_order(spark, tmp_path):
    amount_changes = [
        ("11", "10"),
        ("20", None),
        ("21", "20"),
        ("22", "21"),
        ("30", None),
    ]
    folder = write_tables(
        tmp_path,
        **BASE_TABLES,
        incentive_amounts=[
            {
                "tier_id": 71,
                "procedure_id": PROCEDURE_ID,
                "amount": "10.00",
                "modified_reason": "T-0",
            },
            {
                "tier_id": 71,
                "procedure_id": PROCEDURE_ID,
                "amount": "5.00",
                "is_active": False,
            },
            {"tier_id": 71, "procedure_id": 7001, "amount": "6.00"},
            {"tier_id": 72, "procedure_id": PROCEDURE_ID, "amount": "7.00"},
        ],
        builds=[{"ticket": ticket} for ticket in ("T-1", "T-2", None, "T-4", "T-5")],
        build_details=[
            *(
                detail(build_id, "static_tier_1", *change)
                for build_id, change in enumerate(amount_changes, start=1)
            ),
            detail(1, "static_tier_2", "8", None),
            detail(2, "static_tier_2", None, "8"),
            detail(3, "static_tier_2", "9", "8"),
            detail(4, "static_tier_3", "1", None),
        ],
    )
    merged_df = merge_incentive_amounts(spark, folder)
    assert set(to_multiset(merged_df, "prior_id", "amount", "modified_reason")) == {
        (1, Decimal(22), "T-0; T-1; T-4"),
        (2, Decimal(5), None),
        (3, Decimal(6), None),
        (None, Decimal(22), "T-2; T-4"),
        (None, Decimal(30), "T-5"),
    }


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({}, {1: "rolled_back", 2: "refused", 3: "rolled_back", 6: "deployed"}),
        (
            {"rollback": True, "guard": Guard.STRICT},
            {1: "rolled_back", 2: "refused", 3: "refused"},
        ),
        (
            {"rollback": True, "guard": Guard.NONE},
            dict.fromkeys([1, 2, 3], "rolled_back"),
        ),
        ({"rollback": True, "build_ids": [4, 5, 6]}, {4: "rolled_back"}),
        ({"rollback": False, "build_ids": [4, 5]}, {5: "deployed"}),
        ({"rollback": False, "build_ids": []}, {}),
    ],
)
def test_decide_actions_selects_expected_builds(spark, tmp_path, arguments, expected):
    pending_rollback = {"is_deployed": True, "rollback_requested": True}
    folder = write_tables(
        tmp_path,
        setting_values=[
            stored(2, "show_incentives", "TRUE "),
            stored(2, "provider_type", "standard"),
        ],
        builds=[
            *[pending_rollback] * 3,
            {"is_deployed": True},
            {"date_last_rolled_back": DAY},
            {},
        ],
        build_details=[
            detail(1, "show_incentives", "true", "false", level=2),
            detail(2, "provider_type", "dynamic", None, level=2),
            detail(3, "welcome_banner", "Removed since", None, level=2),
        ],
    )
    actions_df = decide_actions(open_tables(spark, folder), **arguments)
    assert dict(actions_df.select("build_id", "action").collect()) == expected


def test_release_is_idempotent_and_supports_rollback_and_redeploy(spark, odd_dir):
    store = open_store(spark, odd_dir)
    before = normalize_values(own_values(store.snapshot()))
    released = release(store, DEFAULT_RUN_CONTEXT)
    logged_values = {
        get_target_key(row): row["value_after"]
        for row in to_records(released.read("release_log"))
    }
    after = {
        target: value
        for target, value in (before | logged_values).items()
        if value is not None
    }
    assert logged_values and normalize_values(own_values(released)) == after
    assert not released.read("release_errors").isEmpty()

    rerun = release(store, LATER_RUN)
    for table in ("builds", "build_details", "setting_values", "incentive_amounts"):
        assert to_multiset(rerun.read(table)) == to_multiset(released.read(table))

    build_ids = [row["build_id"] for row in to_records(released.read("build_log"))]
    assert (
        normalize_values(own_values(roll_back(store, LATER_RUN, build_ids, Guard.NONE)))
        == before
    )
    assert normalize_values(own_values(deploy(store, LATER_RUN, build_ids))) == after
