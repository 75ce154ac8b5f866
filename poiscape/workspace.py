"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from poiscape.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_THREADS = 4
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CREATED_TABLES: ContextVar[list[str]] = ContextVar("tables_made")
_TABLE_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        sc.setCheckpointDir(configured_dir or _get_local_folder(sc))
    return sc.getCheckpointDir()


def _get_local_folder(sc: SparkContext) -> str:
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="poiscape-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _CREATED_TABLES.get([]).append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables, checkpoints and scratch paths created in this context."""
    filesystem = FileSystem(spark, get_shared_folder(spark))
    created_paths = []
    token = _CREATED_TABLES.set(created_paths)
    try:
        yield
    finally:
        _CREATED_TABLES.reset(token)
        for path in created_paths:
            filesystem.delete(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _TABLE_PATHS[checkpointed] = (
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    _CREATED_TABLES.get([]).append(_TABLE_PATHS[checkpointed])
    return checkpointed


def as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but via Parquet, so that the planner has accurate size statistics.

    Spark then broadcasts the result in a join only if the files are below
    ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "table")
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _TABLE_PATHS[table] = path
    return table


def as_bucketed_table(
    rows: DataFrame, n_buckets: int, key: Sequence[str], *, is_partitioned: bool = False
) -> DataFrame:
    """Like :func:`as_table`, but bucketed by ``key``, so joins on it do not shuffle these rows.

    Spark reads bucketing metadata only from its catalog. The entry is needed just to open the
    table, and dropping it leaves the files in place. Set ``is_partitioned`` if each partition
    already holds one bucket's rows, so that they are written without a shuffle.
    """
    spark = rows.sparkSession
    table_name = f"poiscape_{uuid.uuid4().hex}"
    path = make_scratch_path(spark, "buckets")
    partitioned = rows if is_partitioned else rows.repartition(n_buckets, *key)
    writer = partitioned.write.bucketBy(n_buckets, *key).sortBy(*key)
    writer.saveAsTable(table_name, format="parquet", path=path)
    try:
        table = spark.table(table_name)
        _TABLE_PATHS[table] = path
        return table
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def staged(rows: DataFrame) -> DataFrame:
    """Write one step of a long job with :func:`as_table` and delete its shuffle files immediately.

    Spark otherwise keeps them until its next garbage collection, so a job would need disk space for
    all of its steps combined rather than just the largest.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return as_table(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def discard(*tables: DataFrame) -> None:
    """Delete tables and checkpoints created by this module. They must not be read afterwards."""
    for table in tables:
        path = _TABLE_PATHS.pop(table)
        FileSystem(table.sparkSession, path).delete(path)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent chains of Spark jobs concurrently to reduce executor idle time."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
        return [future.result() for future in futures]
