import pytest

from planledger.operators.graphs import connected_components
from planledger.sources import scratch
from planledger.sources.scratch import keeping_only_result, materialize, scratch_scope


@pytest.fixture
def folders(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    return lambda: len(list(tmp_path.iterdir()))


def test_only_final_iteration_is_retained_until_scope_exits(spark, folders):
    with scratch_scope():
        components_df = connected_components(
            spark.range(20).selectExpr("id source", "id + 1 dest")
        )
        assert components_df.count() == 20 and folders() == 1
    assert folders() == 0


def test_result_is_readable_after_intermediates_are_deleted(spark, folders):
    @keeping_only_result
    def materialize_twice():
        return materialize(materialize(spark.range(5)).where("id > 1"))

    assert materialize_twice().count() == 3 and folders() == 1
