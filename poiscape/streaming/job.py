"""Base class for streaming jobs, and a helper that replays a stored table as a stream."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poiscape.filesystem import FileSystem
from poiscape.streaming.tables import StoredTable
from poiscape.workspace import make_scratch_path, temporary_tables

# These jobs accept arbitrarily late data, so their state has no watermark and must be kept on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

FILES_PER_BATCH = 1_000
# Default bucket count for hash-partitioned tables. A job can override it on its first run.
BUCKETS = 16

_MIN_FILES_PER_BATCH = 4


class StreamingJob(ABC):
    """A streaming job that incrementally updates the tables in one directory.

    The checkpoint is stored in the same directory, so restarting a job there resumes it. The
    result does not depend on arrival order, batch sizes or restarts.

    The number of ``buckets`` determines where a key is stored, so the first run persists it in the
    directory. Later runs can omit it, and fail if they pass a different value.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.buckets = _resolve_bucket_count(FileSystem(spark, folder), folder, buckets)

    def bucket_of(self, *columns: str) -> Column:
        """Return the bucket ID expression for a table that is hash-partitioned by ``columns``."""
        return F.pmod(F.xxhash64(*columns), self.buckets)

    def table(
        self, name: str, schema: str, part: Column, key: Sequence[str] = ()
    ) -> StoredTable:
        """Define a table in the job's directory."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, part, key)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the changes that each micro-batch has to store."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes. Implementations must be idempotent.

        In a stateful stream, ``batch_df`` belongs to a session with adaptive query execution
        disabled, so write it out before joining it.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an interval such as ``1 minute``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .foreachBatch(self._store_and_tidy)
            .trigger(**trigger)
        )
        with _apply_state_defaults(self.spark):
            return writer.start()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            self.store(batch_df, batch_id)

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return the result."""
        self.start(stream_df, every).awaitTermination()
        return self.result()


def _resolve_bucket_count(
    filesystem: FileSystem, folder: str, requested: int | None
) -> int:
    if requested is not None and requested < 1:
        raise ValueError("a table needs at least one bucket")
    if not (markers := filesystem.glob(f"{folder}/_buckets-*")):
        if filesystem.exists(f"{folder}/_checkpoint"):
            raise ValueError(
                f"{folder} has tables of an unknown layout; start in a new folder"
            )
        markers = [f"{folder}/_buckets-{requested or BUCKETS}"]
        filesystem.create_empty_file(markers[0])
    recorded = int(markers[0].rpartition("-")[2])
    if requested not in (None, recorded):
        raise ValueError(
            f"the tables in {folder} have {recorded} buckets, not {requested}"
        )
    return recorded


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the session config when it starts."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def replay(df: DataFrame, n_batches: int) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches, e.g. for a backfill.

    Each task splits its own partition into files, which avoids a shuffle. The files are read in
    write order, but no job's result depends on that order.
    """
    source_dir = make_scratch_path(df.sparkSession, "inbox")
    n_tasks = df.rdd.getNumPartitions()
    rows_per_file = math.ceil(
        df.count() / (n_batches * max(n_tasks, _MIN_FILES_PER_BATCH))
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
    n_files = len(FileSystem(df.sparkSession, source_dir).glob(f"{source_dir}/part-*"))
    return (
        df.sparkSession.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", math.ceil(n_files / n_batches))
        .parquet(source_dir)
    )
