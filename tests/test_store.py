"""Versioned outputs: only committed versions are visible, the latest wins."""

from __future__ import annotations

import os

from dealerlens.sources import store


def test_uncommitted_write_is_invisible_and_latest_commit_wins(spark, scratch_dir):
    assert store.current_path(spark, scratch_dir) is None

    def write(path):
        spark.range(3).write.parquet(path)
        return 3

    first = store.publish(spark, scratch_dir, write)
    assert store.current_path(spark, scratch_dir) == first
    assert store.latest_commit(spark, scratch_dir)["rows"] == 3
    # A run that stops after writing its data but before committing.
    orphan = store.version_path(scratch_dir, store.new_version())
    spark.range(10).write.parquet(orphan)
    assert store.current_path(spark, scratch_dir) == first
    assert spark.read.parquet(store.current_path(spark, scratch_dir)).count() == 3
    second = store.publish(spark, scratch_dir, lambda p: spark.range(5).write.parquet(p))
    assert store.current_path(spark, scratch_dir) == second
    assert spark.read.parquet(second).count() == 5
    # Nothing is deleted: earlier versions and the orphan stay on disk.
    assert os.path.isdir(first) and os.path.isdir(orphan)


def test_versions_sort_by_creation():
    names = [store.new_version() for _ in range(20)]
    assert names == sorted(names)
