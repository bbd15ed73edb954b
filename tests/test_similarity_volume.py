"""Signatures are not computed for sets that are dissimilar to all others."""

from unittest import mock

from planledger.operators import similarity


def test_sets_without_a_shared_band_are_filtered_before_join(spark):
    # Each set is a grid row or column: every entry is in two sets, and any two share at most one.
    cells_df = spark.range(40 * 40).selectExpr(
        "id", "explode(array(id DIV 40, 40 + id % 40)) owner"
    )
    entries_df = cells_df.selectExpr(
        "struct(40L AS size, owner) AS kind", "id AS entry"
    )
    with mock.patch.object(
        similarity, "tiled_join", wraps=similarity.tiled_join
    ) as join_spy:
        assert similarity.find_candidate_set_pairs(entries_df).isEmpty()
    assert join_spy.call_args.args[0].isEmpty()
