"""Check that builds shuffle narrow, unexploded sheet rows and still handle duplicates and rejects."""

from planledger.operators.keyed import lookup, sparse_lookup, with_bloom_filter_flag
from planledger.operators.requests import filter_reject_candidates
from planledger.plans.builds.creation import create_builds_exact
from planledger.sources.store import Store, open_tables
from tests.support.plans import find_shuffles, capture_plans
from tests.support.shop import BASE_TABLES, sheet_row
from tests.support.tables import to_multiset, write_tables


def test_changes_preserve_request_order_without_being_shuffled(spark, tmp_path):
    # This malformed percentage is synthetic test data.
    malformed_percentage = '["\\\\\\n, null'
    rows = [
        sheet_row(di_savings=savings) for savings in ("10", malformed_percentage, "10")
    ]
    rows.append(sheet_row(hierarchy="Plan", di_savings=""))
    folder = write_tables(
        tmp_path / "data", **BASE_TABLES, import_sheets=[{}], import_rows=rows
    )
    store = Store(spark, str(tmp_path / "store"))
    _, plans = capture_plans(create_builds_exact, spark, folder, store.root)

    assert not find_shuffles(plans, "old_value") + find_shuffles(
        plans, "value_old", "position"
    )
    savings_df = (
        store.snapshot().read("build_details").where("setting_name LIKE 'percentage%'")
    )
    ordered_values = [
        value
        for _, value in sorted(
            to_multiset(savings_df, "detail_id", "value_new").elements()
        )
    ]
    assert ordered_values == [malformed_percentage, "10", ""]


def test_filter_reject_candidates_excludes_valid_rows(spark, tmp_path):
    rows = [
        sheet_row(),
        sheet_row(plan_name="Tin"),
        sheet_row(hierarchy=None),
        sheet_row(),
    ]
    tables = open_tables(spark, write_tables(tmp_path, **BASE_TABLES, import_rows=rows))
    assert to_multiset(filter_reject_candidates(tables).import_rows, "row_id") == {
        (2,): 1,
        (3,): 1,
    }


def test_bloom_filter_has_no_false_negatives_across_int_and_long_keys(spark):
    df = spark.range(-2000, 2000).selectExpr("nullif(id, 0) AS key")
    lookup_df = spark.range(-2000, 2000, 100).selectExpr(
        "int(nullif(id, 0)) AS key", "id"
    )
    assert (
        40
        <= with_bloom_filter_flag(df, lookup_df, ["key"], "passes")
        .where("passes")
        .count()
        < 50
    )
    assert to_multiset(sparse_lookup(df, lookup_df, ["key"])) == to_multiset(
        lookup(df, lookup_df, ["key"])
    )
