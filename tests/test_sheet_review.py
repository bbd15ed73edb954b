from decimal import Decimal

from planledger.plans.sheets.review import (
    frequent_client_treatments,
    requested_amount_outliers,
    sheet_conflicting_rows,
)
from tests.support.shop import PROCEDURE_ID, BASE_TABLES, sheet_row
from tests.support.tables import to_multiset, write_tables


def test_outliers_differ_from_lower_median_by_at_least_10x(spark, tmp_path):
    amounts_by_plan = dict(
        enumerate(
            ["0.00", "10.00", "40.00", "50.00", "60.00", "70.00", "900.00"], start=1
        )
    )
    requested_amounts = ["500", "499.99", "5", "5.01", "-1", None]
    tables = BASE_TABLES | {
        "incentive_tiers": [(plan, plan, 1, True) for plan in amounts_by_plan],
        "incentive_amounts": [
            (plan, plan, PROCEDURE_ID, amount)
            for plan, amount in amounts_by_plan.items()
        ],
        "import_rows": [
            sheet_row(static_tier_1=amount) for amount in requested_amounts
        ],
    }
    outliers_df = requested_amount_outliers(spark, write_tables(tmp_path, **tables))
    expected = {(Decimal(amount), 50, 6): 1 for amount in ("500", "5", "-1")}
    assert to_multiset(outliers_df, "amount", "usual_amount", "peers") == expected


def test_duplicate_rows_conflict_only_when_normalized_values_differ(spark, tmp_path):
    rows = [
        sheet_row(static_tier_1="12"),
        sheet_row(static_tier_1="12.00", plan_name="GOLD ", treatment_code="900421"),
        sheet_row(sheet_id=2),
        sheet_row(sheet_id=2, static_tier_1="51", static_tier_2="0"),
        sheet_row(sheet_id=3),
    ]
    duplicates_df = sheet_conflicting_rows(
        spark, write_tables(tmp_path, **BASE_TABLES, import_rows=rows)
    )
    counts = to_multiset(duplicates_df, "sheet_id", "row_count", "conflicting_settings")
    assert set(counts) == {(1, 2, 0), (2, 2, 2)}


def test_client_treatment_frequency_threshold_is_inclusive(spark, tmp_path):
    codes = ["00421", "00421 ", "7001", "7002", None]
    folder = write_tables(
        tmp_path, import_rows=[sheet_row(treatment_code=code) for code in codes]
    )
    assert to_multiset(frequent_client_treatments(spark, folder, one_in=2)) == {
        ("acme", "00421", 2): 1
    }
