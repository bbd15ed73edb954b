"""Test that plan and client values are not shuffled with requests at both treatment levels."""

from planledger.plans.builds.creation import exact_vs_inherited_changes
from tests.support.plans import find_shuffles, capture_plans, without_broadcasts
from tests.support.shop import BASE_TABLES, sheet_row, stored
from tests.support.tables import to_multiset, run_statement, write_tables


def test_owner_values_are_shuffled_with_requests_once(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        **BASE_TABLES,
        setting_values=[
            stored(5, "provider_type", "dynamic"),
            stored(2, "show_incentives", "no"),
        ],
        import_sheets=[{}],
        import_rows=[sheet_row(), sheet_row(treatment_code="00422")],
    )
    counts_df, plans = capture_plans(
        exact_vs_inherited_changes, without_broadcasts(spark), folder
    )

    assert len(find_shuffles(plans, "sheet_id", "_level_2")) == 1
    assert to_multiset(counts_df) == to_multiset(
        run_statement("exact_vs_inherited_changes", folder)
    )
