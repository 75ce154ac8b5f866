"""Tests for intermediate result storage and output overwrite behaviour."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from poiscape import workspace
from poiscape.sources.files import publish
from tests.support import read_output_lines


def make_fake_cluster_session(checkpoint_dir):
    """Return a stub SparkSession with a YARN master."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        workspace.get_shared_folder(make_fake_cluster_session("hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_cluster_session(None))


@pytest.mark.parametrize("store", [workspace.materialize, workspace.as_table])
def test_materialized_data_uses_checkpoint_dir_and_ignores_source_changes(
    spark, tmp_path, store
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    source = tmp_path / "source.txt"
    source.write_text("before\n")
    existing_paths = set(checkpoint_dir.glob("*/*"))
    materialized_df = store(spark.read.text(str(source)))
    source.write_text("after!\n")
    assert [row.value for row in materialized_df.collect()] == ["before"]
    assert set(checkpoint_dir.glob("*/*")) - existing_paths


def test_cleanup_removes_only_temporary_tables(spark):
    persistent_df = workspace.as_table(spark.range(3))
    with workspace.temporary_tables(spark):
        files = workspace.as_table(persistent_df).inputFiles()
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert persistent_df.count() == 3


def make_text_writer(spark, value):
    return spark.range(1).select(F.lit(value).cast("string")).write.format("text")


def test_rerun_replaces_output_and_keeps_backup(spark, tmp_path):
    publish(spark, make_text_writer(spark, "first"), str(tmp_path / "out"))
    publish(spark, make_text_writer(spark, "second"), f"{tmp_path}/out/")
    (backup_dir,) = tmp_path.glob(".out.*")
    assert read_output_lines(tmp_path / "out") == ["second"]
    assert read_output_lines(backup_dir) == ["first"]
    assert spark.read.text(str(tmp_path), recursiveFileLookup=True).count() == 1


def test_failed_rerun_raises_and_preserves_output(spark, tmp_path):
    publish(spark, make_text_writer(spark, "first"), str(tmp_path / "out"))
    with pytest.raises(Exception, match="made-up failure"):
        publish(
            spark,
            make_text_writer(spark, F.raise_error("made-up failure")),
            str(tmp_path / "out"),
        )
    assert read_output_lines(tmp_path / "out") == ["first"]


def test_publish_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            publish(spark, make_text_writer(spark, "new"), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"
