import shutil
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from sluiceway.sources.folders import Folder, VersionedTable
from sluiceway.sources.scratch import (
    CHECKPOINT_DIR_CONF_KEY,
    leaves_only_its_result,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tests.support.faults import crash_before_publishing
from tests.support.frames import collect_sorted


def test_publish_does_not_overwrite_committed_data(spark, folder):
    (folder / "piece").publish(spark.range(1))
    assert collect_sorted((folder / "piece").publish(spark.range(5))) == [(0,)]


def test_uncommitted_partition_is_not_visible(spark, folder):
    with crash_before_publishing("batch=0"):
        folder.part("batch", 0).publish(spark.range(3))
    assert folder.part_numbers("batch") == []
    assert folder.read("id BIGINT").collect() == []


@pytest.mark.parametrize("missing", ["_COMMIT", "part-*"])
def test_publish_recovers_from_partial_rename(spark, folder, tmp_path, missing):
    table = VersionedTable(folder, "id BIGINT")
    table.publish(0, spark.range(0))
    with crash_before_publishing("version=1"):
        table.publish(1, spark.range(4, numPartitions=2))
    shutil.copytree(next(tmp_path.glob("_draft-*")), tmp_path / "version=1")
    next((tmp_path / "version=1").glob(missing)).unlink()
    assert table.numbers() == [0]
    table.publish(1, spark.range(4))
    assert (
        collect_sorted(table.current())
        == collect_sorted(folder.read("id BIGINT"))
        == [*zip(range(4))]
    )


def test_publish_rejects_directory_with_unmanaged_files(spark, folder):
    spark.range(7, 8).write.parquet((folder / "piece").path)
    for _ in range(2):
        with pytest.raises(FileExistsError):
            (folder / "piece").publish(spark.range(1))
    assert collect_sorted((folder / "piece").read("id BIGINT")) == [(7,)]


@pytest.mark.parametrize(("size", "last"), [(0, None), (5, 4)])
def test_publish_records_metrics_in_commit_metadata(spark, folder, size, last):
    (folder / "piece").publish(
        spark.range(size).distinct(), notes={"by": "é", "last": F.max("id")}
    )
    assert (folder / "piece").notes() == {"by": "é", "last": last}


def test_counts_consecutive_partitions_without_listing(folder):
    for number in range(10):
        assert folder.published_in_a_row("piece") == number
        folder.part("piece", number).publish_notes({})


def test_periodically_compacts_deltas_into_snapshot(spark, folder, monkeypatch):
    monkeypatch.setattr(VersionedTable, "MAX_LAYERS", 2)
    table = VersionedTable(folder, "id BIGINT", keep=2, merge=lambda df: df.distinct())
    for version in range(5):
        table.publish_changes(version, spark.range(version, version + 2))
        assert collect_sorted(table.current()) == [*zip(range(version + 2))]
    assert table.numbers() == [3, 4]


def test_retention_deletes_only_versions_from_current_run(spark, folder):
    VersionedTable(folder, "id BIGINT").publish(0, spark.range(1))
    table = VersionedTable(folder, "id BIGINT", keep=2)
    for version in (0, 1, 2, 10):
        table.publish(version, spark.range(version, version + 1))
    assert table.numbers() == [0, 2, 10]
    assert collect_sorted(table.current()) == [(10,)]
    assert collect_sorted(table.before(10)) == [(2,)]
    assert table.before(0) is None
    assert table.superseded() == [table.folder(0)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        urlparse(uri).path.startswith(urlparse(checkpoint_dir).path) for uri in files
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_dir = scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_dir = scratch_folder(spark, "inside")
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cleanup_keeps_result_and_removes_intermediate_files(spark):
    files = []

    @leaves_only_its_result
    def compute_total(df):
        intermediate_df = materialize(df)
        files.extend(intermediate_df.inputFiles())
        return intermediate_df.agg(F.sum("id").alias("total"))

    assert collect_sorted(compute_total(spark.range(4))) == [(6,)]
    assert files and not any(Folder(spark, uri).exists() for uri in files)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF_KEY):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")
