"""Tests for scratch folder selection and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from millrace.scratch import materialize, create_scratch_folder, temporary_results
from millrace.streaming.job import AppendJob
from tests.support import FileStreamSource


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster(spark, master):
    assert create_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "x")


def test_local_session_gets_default_checkpoint_dir_when_unset(spark):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert create_scratch_folder(session, "x").startswith(checkpoint_dirs[0])


def test_outlive_block_defers_cleanup_to_enclosing_scope(spark):
    def list_remaining_labels():
        return [
            folder.name.rpartition("-")[0]
            for folder in Path(create_scratch_folder(spark, "x")).parent.glob(
                "nested-*"
            )
        ]

    with temporary_results(spark):
        with temporary_results(spark):
            result = materialize(
                materialize(spark.range(1), "nested-step"),
                "nested-result",
                outlive_block=True,
            )
        assert list_remaining_labels() == ["nested-result"] and result.collect() == [
            (0,)
        ]
    assert list_remaining_labels() == []


def test_micro_batch_cleans_up_only_its_own_intermediate_results(spark, tmp_path):
    static_df = materialize(spark.range(1), "test-static")
    job = AppendJob(
        spark,
        str(tmp_path / "job"),
        lambda batch_df: materialize(batch_df.union(static_df), "test-per-batch"),
    )
    job.run(FileStreamSource(spark, tmp_path / "in", "id BIGINT").deliver((7,)))
    assert sorted(job.table.read().collect()) == [(0,), (7,)]
    remaining_folders = Path(create_scratch_folder(spark, "x")).parent.glob("test-*")
    assert [folder.name.rpartition("-")[0] for folder in remaining_folders] == [
        "test-static"
    ]
