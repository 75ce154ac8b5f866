"""Distributed directory traversal to find the hidden files that Spark's readers skip.

Each task lists a bounded number of directories and returns the unvisited ones, which are
repartitioned for the next iteration. A small dump needs only one task, while a large tree uses the
whole cluster. Each directory is listed once, and the full listing is never collected on one node.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce
from posixpath import basename

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.filesystem import FileSystem
from poiscape.operators.skew import get_shuffle_partitions
from poiscape.task_files import can_reach, get_file_size, list_folder
from poiscape.workspace import materialize

# Maximum number of directories that a task lists per input path.
FOLDERS_PER_WALK = 256

Batches = Iterator[pa.RecordBatch]


def list_hidden_files(
    spark: SparkSession, path: str, unless: Callable[[Column], Column]
) -> DataFrame | None:
    """Return ``path`` and ``size`` for hidden files at ``path`` or in its visible subdirectories.

    Excludes empty files and files whose name matches the ``unless`` predicate. Returns None if no
    files remain, which is the common case.
    """
    fs = FileSystem(spark, path)
    is_folder = F.col("size").isNull()
    is_wanted = ~unless(F.substring_index("path", "/", -1))
    roots = fs.glob(path)
    if not roots or not can_reach(roots[0]):
        _require_no_hidden_files(spark, path, is_wanted)
        return None

    file_dfs = []
    folders = spark.createDataFrame(pa.table({"path": roots}))
    n_folders = len(roots)
    while n_folders:
        if n_folders > 1:
            folders = folders.repartition(
                min(n_folders, get_shuffle_partitions(folders))
            )
        listing = folders.mapInArrow(_walk, "path string, size long")
        listing = materialize(listing.filter(is_folder | is_wanted))
        if listing.isEmpty():
            break
        n_folders, n_files = listing.agg(F.count_if(is_folder), F.count("size")).first()
        folders = listing.filter(is_folder)
        if n_files:
            file_dfs.append(listing.filter(~is_folder))
    return reduce(DataFrame.union, file_dfs) if file_dfs else None


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _walk(batches: Batches) -> Batches:
    """Yield the hidden files under each path, plus unvisited directories marked by a null size."""
    schema = pa.schema({"path": pa.string(), "size": pa.int64()})
    for root in (path for batch in batches for path in batch["path"].to_pylist()):
        size = get_file_size(root)
        pending = deque([root] if size is None else [])
        size_by_path = {root: size} if size and is_hidden(basename(root)) else {}
        for _ in range(FOLDERS_PER_WALK):
            if not pending:
                break
            for name, size in list_folder(folder := pending.popleft()):
                if size is None and not is_hidden(name):
                    pending.append(f"{folder}/{name}")
                elif size and is_hidden(name):
                    size_by_path[f"{folder}/{name}"] = size
        size_by_path |= dict.fromkeys(pending)
        yield pa.record_batch([list(size_by_path), list(size_by_path.values())], schema)


def _require_no_hidden_files(spark: SparkSession, path: str, is_wanted: Column) -> None:
    """Raise if a hidden file matches ``is_wanted``; it is unreadable on Hadoop-only storage."""
    fs, glob_pattern = FileSystem(spark, path), path
    while fs.has_match(glob_pattern):
        candidates = fs.glob(f"{glob_pattern}/[_.]*")
        hidden_paths = pa.array(
            [p for p in candidates if is_hidden(basename(p))], pa.string()
        )
        for row in (
            spark.createDataFrame(pa.table({"path": hidden_paths}))
            .filter(is_wanted)
            .collect()
        ):
            if fs.is_file(row.path):
                raise OSError(
                    f"Spark passes over {row.path}, and PyArrow cannot open it"
                )
        glob_pattern += "/[^_.]*"
