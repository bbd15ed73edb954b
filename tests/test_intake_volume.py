"""Test that staging files shuffles cell values only to assign row numbers."""

from planledger.model import DEFAULT_RUN_CONTEXT, REQUIRED_HEADERS
from planledger.sources.store import Store
from planledger.workflows.intake import stage_sheet_files
from tests.support.plans import find_shuffles, capture_plans, without_broadcasts
from tests.support.tables import to_multiset


def test_rows_without_duplicates_are_shuffled_once(spark, tmp_path):
    lines = [
        ["sheet_id", "row_id", *REQUIRED_HEADERS],
        ["1", "9", "Plan"],
        ["1", "4", "Client"],
    ]
    (input_dir := tmp_path / "files").mkdir()
    (input_dir / "sheet.csv").write_text("\n".join(map(",".join, lines)))
    store = Store(without_broadcasts(spark))
    staged, plans = capture_plans(
        stage_sheet_files, store, str(input_dir), DEFAULT_RUN_CONTEXT
    )

    assert len(find_shuffles(plans, "hierarchy")) == 1
    assert to_multiset(staged.read("import_rows"), "row_number", "row_id") == {
        (1, 4): 1,
        (2, 9): 1,
    }
