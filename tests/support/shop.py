"""Minimal synthetic dataset with one client and one plan, small enough to verify by hand."""

from tests.support.tables import SETTING_IDS

PROCEDURE_ID = 900421

BASE_TABLES = {
    "treatment_codes": [("00421", "Knee scan", "SCAN")],
    "client_accounts": [(1, "Acme", True, "K1")],
    "benefit_plans": [(7, 1, "Gold", True)],
    "covered_treatments": [(1, 5, "00421", True)],
    "incentive_tiers": [(71, 7, 1, True), (72, 7, 2, True)],
}


def sheet_row(**cells):
    """Return a valid static incentive row for the plan's treatment, with ``cells`` as overrides."""
    return {
        "sheet_id": 1,
        "hierarchy": "Plan Treatment",
        "client_name": "Acme",
        "plan_name": "Gold",
        "treatment_code": "00421",
        "incentive_type": "Static",
        "static_tier_1": "50",
        "modify_type": "update",
        "ticket": "T-1",
        **cells,
    }


def detail(
    build_id, setting_name, new_value, old_value, level=6, procedure=PROCEDURE_ID
):
    """Return a ``build_details`` row for the client or the plan."""
    return {
        "build_id": build_id,
        "entity_type": level,
        "entity_id": 1 if level in (1, 5) else 7,
        "procedure_id": procedure,
        "setting_id": SETTING_IDS[setting_name],
        "value_new": new_value,
        "value_old": old_value,
    }


def stored(level, setting_name, value):
    """Return a live ``setting_values`` row for the client or the plan."""
    return {
        "entity_type": level,
        "entity_id": 1 if level in (1, 5) else 7,
        "treatment_code": "00421" if level in (5, 6) else None,
        "setting_id": SETTING_IDS[setting_name],
        "setting_value": value,
    }
