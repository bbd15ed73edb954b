import pytest

from planledger.model import REQUIRED_HEADERS
from planledger.operators.validation import ROW_RULES
from planledger.sources.store import open_store
from planledger.workflows.validation import validate_sheets
from tests.support.shop import BASE_TABLES, sheet_row
from tests.support.tables import to_multiset, to_records, write_tables

PARAMETERS = "Incentive Type Parameters"
DYNAMIC = {
    "incentive_type": "Dynamic",
    "static_tier_1": None,
    "di_savings": "50",
    "di_max_incentive": "200",
    "di_min_incentive": "10",
}
# Synthetic test cases: (overrides applied to a valid row, expected validation errors).
CASES = [
    ({}, []),
    (DYNAMIC, []),
    (
        {
            "client_name": "ACME  ",
            "hierarchy": "plan treatment ",
            "static_tier_2": "12.50",
        },
        [],
    ),
    ({"modify_type": None, "client_name": "Nobody"}, []),
    ({"ticket": ""}, []),
    ({"client_name": " Acme"}, ["Client", "Plan"]),
    ({"client_name": "Dormant", "plan_name": "Theirs"}, ["Client"]),
    ({"plan_name": "Theirs"}, ["Plan"]),
    ({"hierarchy": "Client"}, ["Plan", "Treatment"]),
    ({"treatment_code": "900421"}, ["Treatment"]),
    ({"hierarchy": "Employer"}, ["Plan", "Treatment", "Hierarchy"]),
    ({"modify_type": ""}, ["Modify Type"]),
    ({"incentive_type": "Other"}, ["Incentive Type"]),
    ({"incentive_type": None}, ["Incentive Type", PARAMETERS]),
    ({"ticket": None}, ["Ticket"]),
    (DYNAMIC | {"di_savings": "101"}, ["DI Savings"]),
    (DYNAMIC | {"di_max_incentive": "1,000"}, ["DI Max Incentive", PARAMETERS]),
    (DYNAMIC | {"di_min_incentive": "-1"}, ["DI Min Incentive"]),
    (DYNAMIC | {"di_min_incentive": "200"}, [PARAMETERS]),
    ({"static_tier_1": "$5"}, ["Static Tier 1", PARAMETERS]),
    ({"static_tier_2": "-0.001"}, ["Static Tier 2"]),
    ({"static_tier_3": "1e3"}, ["Static Tier 3", PARAMETERS]),
    ({"incentive_type": "CTO"}, [PARAMETERS]),
]


@pytest.fixture(scope="module")
def validated(spark, tmp_path_factory):
    tables = BASE_TABLES | {
        "client_accounts": [
            (1, "Acme", True),
            (2, "acme", True),
            (3, "Dormant", False),
        ],
        "benefit_plans": [
            (7, 1, "Gold", True),
            (8, 1, "gold", True),
            (9, 3, "Theirs", True),
        ],
        "import_sheets": [{}, {"headers": [*REQUIRED_HEADERS[:-1], "Notes"]}, {}],
        "import_rows": [
            *(sheet_row(**overrides) for overrides, _ in CASES),
            sheet_row(sheet_id=2, ticket=None),
            sheet_row(sheet_id=3, ticket=None),
        ],
    }
    folder = write_tables(tmp_path_factory.mktemp("sheets"), **tables)
    return validate_sheets(open_store(spark, folder), sheet_ids=[1, 2])


def test_each_row_reports_only_expected_errors(validated):
    rows_df = (
        validated.read("validation_rows").where("sheet_id = 1").orderBy("row_number")
    )
    assert [row["error_types"] for row in to_records(rows_df)] == [
        errors for _, errors in CASES
    ]
    assert {error for _, errors in CASES for error in errors} == set(ROW_RULES.values())


def test_sheet_with_missing_column_skips_row_validation(validated):
    errors_df = validated.read("validation_errors").where("sheet_id = 2")
    assert list(to_multiset(errors_df)) == [(2, 0, "Missing Column: Note")]
    mismatches_df = validated.read("validation_columns").where("status <> 'match'")
    assert set(to_multiset(mismatches_df, "column_key", "status")) == {
        ("note", "missing"),
        ("notes", "extra"),
    }


def test_summary_includes_only_requested_sheets(validated):
    summary_df = validated.read("validation_summary")
    assert set(
        to_multiset(
            summary_df, "sheet_id", "total_rows", "empty_rows", "kept_rows", "verdict"
        )
    ) == {
        (1, len(CASES), 1, len(CASES) - 1, "failed"),
        (2, 1, 0, 1, "stopped"),
    }


def test_error_report_is_sorted(validated):
    errors = list(to_multiset(validated.read("validation_errors")))
    assert errors == sorted(errors)
