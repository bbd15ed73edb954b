"""Test that client values are looked up per setting family rather than per plan."""

from planledger.plans.audits.proposals import minimise_overrides
from tests.support.plans import find_shuffles, capture_plans, without_broadcasts
from tests.support.shop import PROCEDURE_ID, BASE_TABLES, stored
from tests.support.tables import to_multiset, write_tables


def test_setting_family_rows_are_not_shuffled_by_client(spark, tmp_path):
    values = [stored(level, "welcome_banner", "Hello") for level in (5, 6)]
    folder = write_tables(tmp_path, **BASE_TABLES, setting_values=values)
    settings_df, plans = capture_plans(
        minimise_overrides, without_broadcasts(spark), folder
    )

    assert not [
        shuffle
        for shuffle in find_shuffles(plans, "entity_type", "_level_6")
        if "client_id" in shuffle
    ]
    assert to_multiset(settings_df) == {
        (5, 1, PROCEDURE_ID, "welcome_banner", "Hello"): 1
    }
