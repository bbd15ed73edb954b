"""Larger batches of sheet rows increase the task count rather than the data per task."""

from planledger.plans.streams.catch_up import stream_requested_state
from tests.support.plans import find_shuffles, capture_plans
from tests.support.shop import BASE_TABLES, sheet_row
from tests.support.tables import to_multiset, write_tables


def test_single_entity_file_is_aggregated_across_multiple_tasks(
    splitting_spark, tmp_path
):
    rows = [sheet_row(row_id=1000 * n, static_tier_1=str(n)) for n in range(1, 31)]
    folder = write_tables(tmp_path, **BASE_TABLES, import_rows=rows)
    state_df, plans = capture_plans(stream_requested_state, splitting_spark, folder)

    assert [
        shuffle
        for shuffle in find_shuffles(plans, "row_id", "sent_at")
        if ", 11), REPARTITION" in shuffle
    ]
    first_tier_df = state_df.where("setting_name = 'static_tier_1'")
    assert to_multiset(first_tier_df, "new_value", "row_id", "requests") == {
        ("30.00", 30_000, 30): 1
    }
