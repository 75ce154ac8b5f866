"""Parquet tables with exactly-once micro-batch writes whose cost scales with affected partitions."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poiscape.filesystem import FileSystem
from poiscape.sources.files import publish

# A partition of a keyed table is compacted into a snapshot once this many batches have changed it.
BATCHES_PER_SNAPSHOT = 32
# Batch ID for a table's initial load, written before the stream starts.
INITIAL_BATCH = -1

_PARTITION_PATH_PATTERN = re.compile(
    r"(?P<commit>.*/(?P<kind>batch|snapshot)-(?P<batch>-?\d+))/part=(?P<part>-?\d+)"
)


class StoredTable:
    """A table with one directory per micro-batch, each with one subdirectory per partition.

    A batch writes only new or changed rows. A retried batch reads the same earlier batches and
    overwrites its own directory, so nothing is lost or double-counted. Rows are upserted if the
    table has a ``key``, and appended otherwise. ``part`` is an integer partition expression, which
    in a keyed table may only reference key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: Column,
        key: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(f"{schema}, batch_id long")
        self._columns = self._schema.names[:-1]
        self._part = part
        self._key = list(key)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, which must have at most one row per key, and return the stored rows."""
        batch_df = df.select(
            *self._columns, F.lit(batch_id).cast("long").alias("batch_id")
        )
        folder = self._commit(batch_df, f"batch-{batch_id}")
        existing_folders = self._folders(before=batch_id) if self._key else {}
        to_compact = [
            paths
            for paths in existing_folders.values()
            if len(paths) >= BATCHES_PER_SNAPSHOT
        ]
        if to_compact:
            self._commit(
                self._latest(self._scan(sum(to_compact, []))),
                f"snapshot-{batch_id - 1}",
            )
        return self._scan([folder]).select(*self._columns)

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Increment the table's counters (all non-key columns) by the materialized ``deltas``."""
        existing = self.matching(deltas.select(*self._key).distinct(), batch_id)
        sums = [
            F.sum(name).alias(name) for name in self._columns if name not in self._key
        ]
        combined = deltas.select(*self._columns).union(existing)
        self.write(combined.groupBy(*self._key).agg(*sums), batch_id)

    def parts(self) -> list[int]:
        """Return the IDs of the non-empty partitions."""
        return list(self._folders(math.inf))

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the IDs of the partitions that the rows of ``df`` belong to."""
        return df.agg(F.collect_set(self._part)).first()[0]

    def read(
        self, before: float = math.inf, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read all or selected partitions, optionally as they were ``before`` a given batch."""
        df = self._versions(before, partitions)
        return (self._latest(df) if self._key else df).select(*self._columns)

    def matching(self, wanted: DataFrame, before: float = math.inf) -> DataFrame:
        """Return the latest rows of a keyed table that match the key columns in ``wanted``."""
        df = self._versions(before, self.parts_of(wanted))
        return self._latest(df.join(wanted, wanted.columns, "left_semi")).select(
            *self._columns
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed, even an empty one."""
        return bool(self._glob("_SUCCESS"))

    def _commit(self, df: DataFrame, name: str) -> str:
        partitioned = df.withColumn("part", self._part).hint("rebalance", "part")
        folder = f"{self._path}/{name}"
        publish(
            self._spark, partitioned.write.format("parquet").partitionBy("part"), folder
        )
        return folder

    def _glob(self, name: str) -> list[str]:
        return FileSystem(self._spark, self._path).glob(f"{self._path}/[bs]*/{name}")

    def _folders(self, before: float) -> dict[int, list[str]]:
        """Map each partition to the paths of its latest snapshot, if any, and later commits."""
        success_markers = set(self._glob("_SUCCESS"))
        matches = filter(
            None, map(_PARTITION_PATH_PATTERN.fullmatch, self._glob("part=*"))
        )
        folders: dict[int, list[str]] = {}
        for match in sorted(
            matches, key=lambda match: (int(match["batch"]), match["kind"])
        ):
            if (
                int(match["batch"]) < before
                and f"{match['commit']}/_SUCCESS" in success_markers
            ):
                paths = folders.setdefault(int(match["part"]), [])
                paths[:] = (
                    [match[0]] if match["kind"] == "snapshot" else [*paths, match[0]]
                )
        return folders

    def _versions(self, before: float, partitions: Sequence[int] | None) -> DataFrame:
        folders = self._folders(before)
        selected = folders if partitions is None else folders.keys() & partitions
        return self._scan(
            [folder for partition in selected for folder in folders[partition]]
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(0).select(*nulls).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(F.desc("batch_id"))
        )
        return df.withColumn("age", row_num).filter(F.col("age") == 1).drop("age")
