import shutil
from types import SimpleNamespace

import pytest

from planledger.sources import store as store_module
from planledger.sources.files import exists
from planledger.sources.scratch import materialize, scratch_scope, shared_folder
from planledger.sources.store import (
    Append,
    ConcurrentUpdate,
    Merge,
    Replace,
    Store,
    StoreError,
    open_store,
    open_tables,
)
from tests.support.tables import to_multiset


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def rows(store, values, columns="id, text"):
    return store.spark.sql(f"SELECT * FROM VALUES {values} AS rows ({columns})")


def publish(store, *edits):
    draft = store.begin()
    draft.write(*edits)
    return draft.publish()


def test_draft_is_isolated_until_published_and_old_versions_remain_readable(store):
    publish(store, Replace("a", rows(store, "(1, 'old')")))
    draft = store.begin()
    draft.write(
        Replace("a", rows(store, "(1, 'new')")), Replace("b", rows(store, "(2, 'new')"))
    )
    assert store.snapshot().table_names == ["a"]
    assert set(to_multiset(store.snapshot().read("a"))) == {(1, "old")}

    draft.publish()
    assert store.snapshot().table_names == ["a", "b"]
    assert set(to_multiset(store.snapshot().read("a"))) == {(1, "new")}
    assert set(to_multiset(store.snapshot(1).read("a"))) == {(1, "old")}


def test_second_concurrent_publish_is_rejected(store):
    first, second = store.begin(), store.begin()
    first.marks["winner"], second.marks["winner"] = 1, 2
    first.publish()
    with pytest.raises(ConcurrentUpdate):
        second.publish()
    assert store.snapshot().marks == {"winner": 1}


def test_latest_version_increments_on_each_publish(store):
    for version in range(20):
        assert store.latest_version() == version
        store.begin().publish()


def test_latest_patch_takes_precedence_before_and_after_compaction(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)
    patch_cols = "id, text, removed"
    publish(store, Replace("a", rows(store, "(1, 'a'), (2, 'b'), (NULL, 'c')")))
    publish(
        store,
        Merge(
            "a", rows(store, "(1, 'x', true), (NULL, 'd', false)", patch_cols), ["id"]
        ),
    )
    patched_snapshot = publish(
        store, Merge("a", rows(store, "(1, 'back'), (3, 'new')"), ["id"])
    )
    assert to_multiset(patched_snapshot.read("a")) == dict.fromkeys(
        [(1, "back"), (2, "b"), (3, "new"), (None, "d")], 1
    )

    compacted_df = publish(
        store, Merge("a", rows(store, "(3, 'x', true)", patch_cols), ["id"])
    ).read("a")
    assert to_multiset(compacted_df) == dict.fromkeys(
        [(1, "back"), (2, "b"), (None, "d")], 1
    )
    assert len({path.rsplit("/", 1)[0] for path in compacted_df.inputFiles()}) == 1


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(store):
    publish(store, Append("a", rows(store, "(1, 'a')")))
    snapshot = publish(store, Append("a", rows(store, "(2, true)", "id, flag")))
    assert set(to_multiset(snapshot.read("a"))) == {(1, "a", None), (2, None, True)}
    with pytest.raises(StoreError, match="type"):
        publish(store, Append("a", rows(store, "(3, 3)")))


def test_copied_store_reads_from_new_location(store, tmp_path):
    publish(store, Replace("a", rows(store, "(1, 'a')")))
    copy_root = str(shutil.copytree(store.root, tmp_path / "copy"))
    df = Store(store.spark, copy_root).snapshot().read("a")
    assert df.count() == 1 and all(copy_root in path for path in df.inputFiles())


def test_cloned_store_inherits_patches_without_modifying_source(spark, odd_dir):
    def delete_build(store, build_id):
        tombstone_df = rows(store, f"({build_id}L, true)", "build_id, removed")
        publish(store, Merge("builds", tombstone_df, ["build_id"]))

    original = open_store(spark, odd_dir)
    delete_build(original, 1)
    clone = open_store(spark, original.root)
    delete_build(clone, 2)
    counts = [
        open_tables(spark, path).builds.count()
        for path in (odd_dir, original.root, clone.root)
    ]
    assert counts == [70, 69, 68]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    before_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(spark.range(3)).inputFiles()
    after_df = materialize(spark.range(3))
    assert before_df.count() == after_df.count() == 3
    assert not any(exists(spark, path) for path in scoped_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
