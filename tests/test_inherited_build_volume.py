"""Test that builds with inherited old values deduplicate changes before any lookup."""

from planledger.plans.builds.creation import create_builds_inherited
from tests.support.plans import find_shuffles, capture_plans
from tests.support.shop import BASE_TABLES, sheet_row
from tests.support.tables import to_multiset, write_tables


def test_changes_are_shuffled_only_for_sorting(spark, tmp_path):
    rows = [
        sheet_row(hierarchy="Plan", di_savings=savings)
        for savings in ("10", "20", "10")
    ]
    folder = write_tables(
        tmp_path, **BASE_TABLES, import_sheets=[{}], import_rows=[*rows, sheet_row()]
    )
    changes_df, plans = capture_plans(create_builds_inherited, spark, folder)

    assert len(find_shuffles(plans, "old_source", "position")) == 1
    assert to_multiset(changes_df, "procedure_id", "new_value", "old_value") == {
        (-1, "10", "0"): 1,
        (-1, "20", "0"): 1,
        (900421, "50.00", "NO_VALUE"): 1,
    }
