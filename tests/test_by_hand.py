"""Check jobs against hand-computed rows on small synthetic tables with nulls, ties and duplicates."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from planledger.plans.directory import discover_jobs
from tests.support.shop import PROCEDURE_ID, BASE_TABLES, detail, sheet_row, stored
from tests.support.tables import DAY, to_multiset, run_concurrently, write_tables

SHOW = "show_incentives"
PROVIDER = "provider_type"
BANNER = "welcome_banner"
PERCENT = "percentage_of_savings"
TIER_1 = "static_tier_1"
TIER_2 = "static_tier_2"
CLIENT, PLAN = (1, 1, None), (2, 7, None)
CLIENT_SCAN = (5, 1, PROCEDURE_ID)
PLAN_SCAN = (6, 7, PROCEDURE_ID)
NEXT_DAY = DAY + timedelta(days=1)
ROLLED_BACK = {"date_last_rolled_back": DAY}

CASES = {}


def case(job, expected, **tables):
    CASES[job] = BASE_TABLES | tables, expected


def deployed(at=DAY, **overrides):
    return {"is_deployed": True, "date_last_deployed": at, **overrides}


def amount(value, tier_id=71, **overrides):
    return {
        "tier_id": tier_id,
        "procedure_id": PROCEDURE_ID,
        "amount": value,
        **overrides,
    }


case(
    "config_apply_plan",
    [
        (
            1,
            1,
            6,
            7,
            "7",
            "00421",
            BANNER,
            None,
            "Display",
            "b",
            None,
            None,
            "T-1",
            2,
            1,
        ),
        (
            2,
            1,
            1,
            1,
            "K1",
            None,
            SHOW,
            "member_view",
            "Display",
            None,
            "x",
            "false",
            "T-1",
            1,
            3,
        ),
        (
            3,
            1,
            6,
            7,
            "7",
            "00421",
            BANNER,
            None,
            "Display",
            "b",
            None,
            None,
            "T-1",
            3,
            2,
        ),
        (5, 2, 5, 1, "K1", None, BANNER, None, "Display", "c", None, None, None, 1, 1),
    ],
    builds=[{"ticket": "T-1"}, {}],
    setting_values=[stored(1, SHOW, "true"), stored(1, SHOW, "false")],
    build_details=[
        detail(1, BANNER, "b", None),
        detail(1, SHOW, "NO_VALUE", "x", level=1),
        detail(1, BANNER, "b", None),
        detail(1, TIER_1, "5", None),
        detail(2, BANNER, "c", None, level=5, procedure=4),
    ],
)
case(
    "amount_apply_plan",
    [
        (
            1,
            1,
            7,
            PROCEDURE_ID,
            1,
            71,
            2,
            "update",
            Decimal("12.35"),
            10,
            11,
            "T-0; T-1",
        ),
        (2, 2, 7, PROCEDURE_ID, 1, 71, 2, "delete", None, 11, 11, "T-0"),
        (3, 1, 7, PROCEDURE_ID, 2, 72, None, "insert", 5, None, None, "T-1"),
        (4, 2, 7, PROCEDURE_ID, 3, None, None, "insert", 5, None, None, None),
    ],
    builds=[{"ticket": "T-1"}, {}],
    incentive_amounts=[amount("10"), amount("11", modified_reason="T-0"), amount(None)],
    build_details=[
        detail(1, TIER_1, "12.345", "10"),
        detail(2, TIER_1, None, "11"),
        detail(1, TIER_2, "5", "NO_VALUE"),
        detail(2, "static_tier_3", "5", None),
        detail(2, TIER_2, "5", "5.00"),
    ],
)
case(
    "invert_changes",
    [
        (1, 1, *PLAN_SCAN, BANNER, None, "a", "delete", 3),
        (2, 1, *PLAN_SCAN, BANNER, "a", "b", "update", 2),
        (4, 1, *PLAN_SCAN, TIER_1, "5.00", None, "insert", 1),
    ],
    builds=[deployed(None), {}],
    build_details=[
        detail(1, BANNER, "a", None),
        detail(1, BANNER, "b", "a"),
        detail(1, BANNER, "B ", "b"),
        detail(1, TIER_1, "NO_VALUE", "5"),
        detail(2, BANNER, "c", "b"),
    ],
)
case(
    "procedure_code_map",
    [
        ("00421", PROCEDURE_ID, "00421", "SCAN", 2),
        ("900421", PROCEDURE_ID, "00421", "SCAN", 0),
        ("00421 ", PROCEDURE_ID, "00421", "SCAN", 2),
        ("421", 421, None, None, 1),
        ("A1", None, None, None, 1),
    ],
    treatment_codes=[("00421", "Knee scan", "SCAN"), ("900421", "The same", None)],
    import_rows=[
        sheet_row(treatment_code=code)
        for code in ("00421", "00421 ", "00421 ", "421", "A1", None)
    ],
)
case(
    "change_operation_counts",
    [
        (1, "deployed", 2, 1, 1, 1, 1, 2),
        (2, "rolled_back", *[0] * 6),
        (3, "pending", *[0] * 6),
    ],
    builds=[deployed(**ROLLED_BACK), ROLLED_BACK, {}],
    build_details=[
        *[detail(1, BANNER, "a", None)] * 2,
        detail(1, TIER_1, "2", "1"),
        detail(1, SHOW, None, "true", level=2),
        detail(1, SHOW, "TRUE", "true", level=1),
    ],
)
case(
    "qa_inconsistency_reasons",
    [
        (*PLAN, 1, "dynamic_parameter_missing", "plan", "default"),
        (*CLIENT_SCAN, 1, "unknown_show_flag", "default", "treatment_client"),
        (*PLAN_SCAN, 1, "hidden_dynamic", "plan", "treatment_plan"),
    ],
    setting_values=[
        stored(1, PROVIDER, "other"),
        stored(1, PROVIDER, None),
        stored(2, PROVIDER, "Dynamic "),
        stored(5, SHOW, ""),
        stored(6, SHOW, "false"),
    ],
)
case(
    "incentive_mix_by_client",
    [
        (1, 1, 1, 0, 1, 0, 0, 0.0),
        (1, 2, 1, 1, 0, 0, 0, 0.0),
        (1, 5, 1, 0, 1, 0, 0, 0.0),
        (1, 6, 1, 0, 0, 0, 1, 1.0),
        (1, 0, 4, 1, 2, 0, 1, 0.25),
    ],
    covered_treatments=[
        (1, 5, "00421", True),
        (1, 5, "900421", True),
        (7, 6, "00421", None),
    ],
    setting_values=[stored(2, SHOW, "false")],
    incentive_amounts=[amount(None, is_active=False)],
)
case(
    "redundant_overrides",
    [
        (*CLIENT, SHOW, "True ", "true", "default"),
        (*PLAN_SCAN, BANNER, "b", "B", "treatment_client"),
    ],
    setting_values=[
        stored(1, SHOW, "True "),
        stored(2, SHOW, "true"),
        stored(2, SHOW, None),
        stored(2, BANNER, "a"),
        stored(5, BANNER, "B"),
        stored(6, BANNER, "b"),
    ],
)
case(
    "shadowed_plan_settings",
    [(7, SHOW, "true", 1, PROCEDURE_ID, 2)],
    covered_treatments=[(1, 5, "00421", True), (7, 6, "7", False), (7, 6, "7", True)],
    setting_values=[
        *(
            stored(level, SHOW, value)
            for level, value in ((2, "true"), (5, "false"), (6, None))
        ),
        *(
            stored(level, PERCENT, value)
            for level, value in ((2, "1"), (5, "2"), (6, "3"))
        ),
        *(
            stored(level, PROVIDER, value)
            for level, value in ((2, "dynamic"), (5, "DYNAMIC"))
        ),
    ],
)
case(
    "orphan_audit",
    [
        ("incentive_amounts", 1, "tier_id"),
        ("setting_values", 1, "entity_id"),
        ("build_details", 1, "build_id"),
        ("build_details", 1, "procedure_id"),
        ("import_rows", 1, "sheet_id"),
    ],
    incentive_amounts=[amount("1", tier_id=None), amount("1")],
    setting_values=[
        stored(1, SHOW, "true") | {"entity_id": 7},
        stored(6, SHOW, "true"),
    ],
    build_details=[detail(9, SHOW, "true", None, procedure=-1)],
    import_rows=[sheet_row()],
)
case(
    "duplicate_key_audit",
    [
        ("setting", *PLAN, SHOW, 2, 2, False),
        ("setting", *PLAN, BANNER, 2, 4, True),
        ("tier", *PLAN, TIER_1, 2, 71, False),
        ("amount", *PLAN_SCAN, TIER_1, 2, 2, True),
    ],
    setting_values=[
        *(stored(2, SHOW, value) for value in ("true", "TRUE ")),
        *(stored(2, BANNER, value) for value in ("a", None)),
    ],
    incentive_tiers=[(70, 7, 1, True), (71, 7, 1, True), (72, 7, 1, None)],
    incentive_amounts=[amount("1"), amount("2"), amount(None), amount("3", tier_id=70)],
)
case(
    "exact_vs_inherited_changes",
    [(1, 2, 5, 0, 1), (2, 0, 0, 0, 0)],
    import_sheets=[{}, {}, {"headers": []}],
    import_rows=[sheet_row(static_tier_3="1")] * 2,
    setting_values=[stored(1, SHOW, "false")],
)
case(
    "sheet_vs_live_types",
    [(1, 2, 0, 2), (1, 1, 2, 1), (1, 3, -1, 1)],
    import_rows=[
        *[sheet_row()] * 2,
        sheet_row(hierarchy="Plan", incentive_type="cto "),
        sheet_row(treatment_code="7", incentive_type="Dynamic"),
        sheet_row(incentive_type=None),
    ],
)
case(
    "sheet_resubmission_diff",
    [(2, 1, 5, 2, "changed"), (2, 1, 6, None, "added"), (2, 1, None, 3, "removed")],
    import_sheets=[{"ticket": "T"}, {"ticket": "t "}, {}, {}],
    import_rows=[
        sheet_row(),
        sheet_row(static_tier_1="60"),
        sheet_row(plan_name=None),
        sheet_row(plan_name="Kept"),
        sheet_row(sheet_id=2),
        sheet_row(sheet_id=2, plan_name=""),
        sheet_row(sheet_id=2, plan_name="KEPT", note="Only a note"),
        sheet_row(sheet_id=4),
    ],
)
case(
    "setting_history",
    [
        (*PLAN_SCAN, BANNER, 1, 3, "a", None, DAY, False, True),
        (*PLAN_SCAN, BANNER, 2, 1, None, DAY, DAY, False, True),
        (*PLAN_SCAN, BANNER, 3, 2, "c", DAY, None, True, False),
    ],
    builds=[deployed(), deployed(), deployed(None)],
    build_details=[
        detail(1, BANNER, "b", "a"),
        detail(1, BANNER, None, "A"),
        detail(2, BANNER, "c", "b"),
        detail(3, BANNER, "a", None),
    ],
)
case(
    "settings_as_of",
    [(*PLAN_SCAN, BANNER, "first", 1), (*PLAN_SCAN, PERCENT, "5", None)],
    builds=[deployed(), deployed(), deployed(datetime(2024, 1, 1)), deployed(None)],
    setting_values=[stored(6, SHOW, "true"), stored(6, PERCENT, "5")],
    build_details=[
        detail(2, BANNER, None, "third"),
        detail(1, BANNER, "second", "first"),
        detail(1, BANNER, "third", "second"),
        detail(1, SHOW, "true", None),
        *(detail(build_id, PERCENT, "5", "4") for build_id in (3, 4)),
    ],
)
case(
    "untracked_changes",
    [
        (*PLAN_SCAN, BANNER, 2, "b", "a", "edited"),
        (*PLAN_SCAN, SHOW, 1, None, "true", "reappeared"),
        (*PLAN_SCAN, TIER_1, 3, "5.00", None, "missing"),
    ],
    builds=[deployed(), deployed(), deployed(None)],
    setting_values=[
        stored(6, BANNER, "a"),
        stored(6, SHOW, "true"),
        stored(6, PROVIDER, "X "),
    ],
    build_details=[
        *(
            detail(build_id, BANNER, value, None)
            for build_id, value in enumerate("aba", start=1)
        ),
        detail(1, SHOW, None, "true"),
        detail(1, PROVIDER, "x", None),
        detail(3, TIER_1, "5", None),
    ],
)
case(
    "ticket_trail_audit",
    [("t-1", 3, 2, 1, 2), ("t-2", 2, 2, 1, 0)],
    builds=[
        deployed(ticket="T-1"),
        deployed(ticket=" t-1"),
        {"ticket": "T-2"},
        deployed(),
    ],
    incentive_amounts=[
        amount("1", modified_reason=reason)
        for reason in ("T-1; T-2; t-1", "T-1;T-2; ", "", None)
    ],
)
case(
    "build_activity_report",
    [
        (date(2024, 3, 1), "UNKN", 3, 1, 1, 1, 2, 0),
        (date(2024, 3, 1), "QA", 1, 0, 0, 1, 0, None),
    ],
    builds=[
        deployed(NEXT_DAY),
        ROLLED_BACK | {"date_last_deployed": DAY, "environment": "UNKN"},
        {},
        {"environment": "QA"},
    ],
    build_details=[*[detail(1, BANNER, "a", None)] * 2, detail(4, BANNER, None, None)],
)
case(
    "malformed_live_values",
    [
        (*CLIENT, PERCENT, "101", 1, "above_100"),
        (*PLAN, PERCENT, "1.0", 2, "not_whole"),
        (*PLAN, SHOW, "", 6, "unknown_keyword"),
        (*PLAN_SCAN, TIER_1, "-1.00", 1, "negative"),
    ],
    setting_values=[
        *(
            stored(level, PERCENT, value)
            for level, value in ((1, "101"), (2, "1.0"), (5, "100"))
        ),
        *(
            stored(level, SHOW, value)
            for level, value in ((1, "maybe"), (1, None), (2, ""))
        ),
    ],
    incentive_amounts=[amount("-1")],
)
case(
    "unaudited_values",
    [
        (2, 8, None, SHOW, "x", 2, "inactive"),
        (2, 1, None, SHOW, "x", 3, "unknown_entity"),
        (6, 7, 4, SHOW, "x", 5, "not_covered"),
    ],
    benefit_plans=[(7, 1, "Gold", True), (8, 1, "Old", None)],
    setting_values=[
        *(stored(2, SHOW, "x") | {"entity_id": plan_id} for plan_id in (7, 8, 1)),
        *[stored(6, SHOW, "x") | {"treatment_code": "4"}] * 2,
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    folders = {
        item.callspec.id: tmp_path_factory.mktemp("by_hand") for item in selected_tests
    }
    jobs = discover_jobs()
    return run_concurrently(
        lambda job: to_multiset(
            jobs[job](spark, write_tables(folders[job], **CASES[job][0]))
        ),
        folders,
    )


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == Counter(CASES[job][1])
