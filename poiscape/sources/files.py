"""Shared I/O helpers for safely replacing existing output and decoding paths."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from poiscape.filesystem import FileSystem


def publish(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Save to ``path``, replacing the output of any previous run.

    Existing output stays in place until the new output is fully staged, so a failed run loses no
    data. It is then moved to a sibling backup directory, ``.<name>.replaced-<time>``, which Spark
    ignores. Backup retention is up to the storage owner. Raises ``FileExistsError`` if ``path``
    contains data that does not look like Spark output.
    """
    _publish(FileSystem(spark, path), writer.mode("append").save, path)


def publish_files(spark: SparkSession, write: Callable[[str], None], path: str) -> None:
    """Like :func:`publish`, but for a callback whose tasks write files directly to a directory."""
    fs = FileSystem(spark, path)

    def save(folder: str) -> None:
        fs.create_empty_file(f"{folder}/_temporary")
        write(fs.absolute(folder))
        fs.move(f"{folder}/_temporary", f"{folder}/_SUCCESS")

    _publish(fs, save, path)


def _publish(fs: FileSystem, save: Callable[[str], None], path: str) -> None:
    if not fs.exists(path) or fs.is_empty_folder(path):
        save(path)
        return
    if not fs.glob(f"{path}/{{_SUCCESS,_temporary}}"):
        raise FileExistsError(f"{path} exists and is not the output of an earlier run")
    parent, _, name = fs.absolute(path).rpartition("/")
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{parent}/.{name}.incoming-{suffix}"
    save(staging_path)
    fs.move(path, f"{parent}/.{name}.replaced-{suffix}")
    fs.move(staging_path, path)


def percent_decode(text: Column) -> Column:
    """Decode the ``%XX`` escapes that Spark uses in paths, preserving plus signs."""
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)
