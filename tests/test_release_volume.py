"""Test that a release does not shuffle validated cells or individual changes for sorting."""

from planledger.plans.deploys.runs import release_sheets
from planledger.sources.store import Store
from tests.support.plans import find_shuffles, capture_plans
from tests.support.shop import BASE_TABLES, sheet_row
from tests.support.tables import to_multiset, write_tables


def test_release_numbers_rows_without_cell_columns_and_sorts_at_row_level(
    spark, tmp_path
):
    rows = [
        sheet_row(),
        sheet_row(sheet_id=2, static_tier_1="60", static_tier_3="5"),
        sheet_row(sheet_id=3),
        sheet_row(sheet_id=3, plan_name=None),
    ]
    folder = write_tables(
        tmp_path / "data", **BASE_TABLES, import_sheets=[{}] * 3, import_rows=rows
    )
    store = Store(spark, str(tmp_path / "store"))
    changes_df, plans = capture_plans(release_sheets, spark, folder, store.root)

    assert not [
        shuffle
        for shuffle in find_shuffles(plans, "di_savings")
        if "(sheet_id" in shuffle
    ]
    assert not find_shuffles(plans, "setting_name", "position")
    tiers_df = changes_df.where("setting_name LIKE 'static%'")
    assert to_multiset(tiers_df, "setting_name", "value_after") == {
        ("static_tier_1", "60.00"): 1
    }
    errors_df = store.snapshot().read("release_errors")
    assert to_multiset(errors_df, "sheet_id", "row_number", "error_type") == {
        (3, 2, "Plan"): 1
    }
