"""Test that a review looks up current values once for all of its reports."""

from planledger.plans.builds.contents import review_builds
from planledger.sources.store import Store
from tests.support.plans import capture_plans
from tests.support.shop import BASE_TABLES, detail, stored
from tests.support.tables import to_multiset, write_tables


def test_live_settings_are_scanned_once_and_exclude_inherited_values(spark, tmp_path):
    folder = write_tables(
        tmp_path / "data",
        **BASE_TABLES,
        setting_values=[stored(5, "welcome_banner", "old")],
        builds=[{}],
        build_details=[
            detail(1, "welcome_banner", "new", "old", level) for level in (5, 6)
        ],
    )
    store = Store(spark, str(tmp_path / "store"))
    verdicts_df, plans = capture_plans(review_builds, spark, folder, store.root)

    assert plans.count("setting_values.parquet") == 1
    assert to_multiset(verdicts_df, "changes", "mismatches", "verdict") == {
        (2, 1, "stale"): 1
    }
    upserts_df = store.snapshot().read("review_settings")
    assert to_multiset(upserts_df, "step", "target_key", "live_value") == {
        (1, "K1", "old"): 1,
        (2, "7", None): 1,
    }
