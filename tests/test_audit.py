import pytest

from planledger.plans.audits.configuration import incentive_type_qa
from planledger.plans.audits.overlap import identical_plan_groups
from tests.support.shop import PROCEDURE_ID, BASE_TABLES, stored
from tests.support.tables import to_multiset, write_tables

DYNAMIC = {
    "provider_type": "Dynamic ",
    "minimum_incentive_amount": "5",
    "maximum_incentive_amount": "49.99",
    "percentage_of_savings": "50",
}
# Each case is (explicit plan treatment settings, has a stored amount, expected incentive type).
CASES = [
    ({"show_incentives": "false"}, False, 1),
    ({"show_incentives": "FALSE and more", "provider_type": "Standard"}, False, 1),
    ({"show_incentives": "false"}, True, 0),
    ({}, True, 2),
    ({}, False, 0),
    (DYNAMIC, False, 3),
    (DYNAMIC, True, 0),
    (DYNAMIC | {"minimum_incentive_amount": "0.9"}, False, 0),
    (DYNAMIC | {"maximum_incentive_amount": "40000"}, False, 0),
    (DYNAMIC | {"show_incentives": "false"}, False, 0),
    ({"provider_type": ""}, True, 0),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write one plan per case. The amounts are inactive, but the audit still counts them."""
    cases_by_plan = dict(enumerate(CASES, start=1))
    tables = BASE_TABLES | {
        "benefit_plans": [(plan_id, 1, "Gold", True) for plan_id in cases_by_plan],
        "setting_values": [
            stored(6, name, value) | {"entity_id": plan_id}
            for plan_id, (settings, _, _) in cases_by_plan.items()
            for name, value in settings.items()
        ],
        "incentive_tiers": [(plan_id, plan_id, 1, True) for plan_id in cases_by_plan],
        "incentive_amounts": [
            {
                "tier_id": plan_id,
                "procedure_id": PROCEDURE_ID,
                "amount": "10.00",
                "is_active": False,
            }
            for plan_id, (_, has_amount, _) in cases_by_plan.items()
            if has_amount
        ],
    }
    return write_tables(tmp_path_factory.mktemp("cases"), **tables)


def test_view_reports_expected_incentive_types(spark, folder):
    incentive_type_qa(spark, folder, view="cases")
    result = spark.sql(
        "SELECT incentive_type FROM cases WHERE entity_type = 6 ORDER BY entity_id"
    )
    assert [row.incentive_type for row in result.collect()] == [
        expected for _, _, expected in CASES
    ]


def test_groups_only_plans_with_identical_report_rows(spark, folder):
    groups = identical_plan_groups(spark, folder).where("group_size > 1")
    assert set(to_multiset(groups, "plan_id", "group_id", "group_size")) == {
        (1, 1, 2),
        (2, 1, 2),
    }
