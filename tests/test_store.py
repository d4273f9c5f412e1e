"""Tests for the versioned store: commit cost as versions accumulate, and retention."""

from collections import Counter
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, table
from tieout.sources import filesystem
from tieout.sources import store as store_module
from tieout.sources.scratch import make_rolling_stage
from tieout.sources.store import VersionedStore, key_hash


def test_file_operations_per_commit_do_not_grow_with_version_count(
    tmp_path, monkeypatch
):
    files, call_counts = {}, Counter()

    def patch_with_counter(name, operation):
        def wrapper(_, *args):
            call_counts[name] += 1
            return operation(*args)

        monkeypatch.setattr(filesystem, name, wrapper)

    patch_with_counter("is_file", files.__contains__)
    patch_with_counter("is_folder", lambda path: False)
    patch_with_counter("list_names", lambda path: [])
    patch_with_counter("read_text", files.__getitem__)
    patch_with_counter("write_text", files.__setitem__)
    patch_with_counter(
        "move", lambda source, target: files.update({target: files.pop(source)})
    )
    store = VersionedStore(None, str(tmp_path))
    calls_per_commit = []
    for version in range(1000):
        call_counts.clear()
        with store.commit():
            pass
        assert store.last_version() == version
        calls_per_commit.append(call_counts.copy())
    assert (
        calls_per_commit[999] == calls_per_commit[9]
        and not calls_per_commit[999]["list_names"]
    )


def test_log_is_compacted_and_reads_use_bucket_pruning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "_MERGED_AT_ONCE", 3)
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 1000)
    store = VersionedStore(spark, str(tmp_path), {"log": ["id"]}, keep_versions=1)
    for version in range(13):
        with store.commit() as txn:
            txn.write("log", spark.range(2 * version, 2 * version + 2, 1, 1))
        assert len(store.folders("log")) <= 4
    assert_rows_equal(store.read("log"), [(row_id,) for row_id in range(26)])
    assert len(list((tmp_path / "log").iterdir())) == len(store.folders("log")) == 3

    lookup_keys_df = table(spark, [(1,), (19,), (25,)], "id bigint")
    pruned_df = store.read("log", lookup_keys_df.select(key_hash(["id"])))
    assert_rows_equal(pruned_df.join(lookup_keys_df, "id"), lookup_keys_df)
    assert len(pruned_df.inputFiles()) < len(store.read("log").inputFiles())


def test_folders_from_previous_run_expire_but_are_not_deleted(
    spark, tmp_path, monkeypatch
):
    store = VersionedStore(spark, str(tmp_path), keep_versions=0)
    with store.commit() as txn:
        txn.write("rows", spark.range(1))
    (previous_folder,) = store.folders("rows")
    monkeypatch.setattr(filesystem, "_made_folders", set())
    with store.commit() as txn:
        txn.write("rows", spark.range(2))
    assert Path(previous_folder).exists() and previous_folder in store.expired()
    assert not set(store.folders("rows")) & set(store.expired())
    with pytest.raises(KeyError):
        filesystem.remove_owned_folder(spark, previous_folder)


@pytest.mark.parametrize("pointer", ["", "1"], ids=["torn", "lagging"])
def test_last_version_recovers_from_torn_or_stale_manifest_pointer(
    spark, tmp_path, pointer
):
    store = VersionedStore(spark, str(tmp_path))
    for version in (3, 5, 8):
        with store.commit(version):
            pass
    filesystem.write_text(spark, str(tmp_path / "_last_manifest"), pointer)
    assert store.last_version() == 8


def test_rolling_stage_deletes_previous_table_after_next_write(spark):
    stage_next = make_rolling_stage(spark, "test")
    first_df = stage_next(spark.range(3))
    first_file, *_ = first_df.inputFiles()
    assert stage_next(first_df).count() == 3 and not filesystem.is_file(
        spark, first_file
    )
