"""Read and write text files with names that Spark's built-in text source does not support.

Spark's writer generates its own file names, and its reader skips names starting with ``_`` or
``.``. These helpers do the I/O in tasks, so the driver never opens or renames files one by one.

This module also unpacks dumps archived as tables, for jobs that expect a directory of files.
"""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.filesystem import FileSystem
from poiscape.operators.skew import get_shuffle_partitions, repartition_if_small
from poiscape.task_files import create_file, open_file
from poiscape.workspace import make_scratch_path

# Split size for uncompressed files. Each byte range is read by one task.
RANGE_BYTES = 64 << 20

_CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}

Batches = Iterator[pa.RecordBatch]

# Invalid file names, and names that Hadoop treats as checksums, compressed files or partial copies.
_UNSAFE_NAME_PATTERN = (
    r"(?i)\A\.*\z|\A\..*\.crc\z|\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)\z"
)
_ESCAPE_MARKER = "~"


def write_named_files(lines: DataFrame, folder: str, header: str = "") -> None:
    """Write each ``line`` to the file given by ``name``, after a header. Nulls become empty lines.

    Each task writes its part of a file to its own subdirectory, so large files need no shuffle and
    are not bottlenecked on a single task.
    """

    def write_partition(batches: Batches) -> Batches:
        task_folder = f"{folder}/task-{TaskContext.get().partitionId():05d}"
        for name, chunks in groupby(_iter_file_contents(batches), itemgetter(0)):
            with create_file(task_folder, name) as file:
                file.write(header.encode())
                file.writelines(map(itemgetter(1), chunks))
        return iter(())

    FileSystem(lines.sparkSession, folder).create_folder(folder)
    terminated_lines = lines.select(
        "name", F.concat_ws("", "line", F.lit("\n")).alias("line")
    )
    terminated_lines.sortWithinPartitions("name").mapInArrow(
        write_partition, "name string"
    ).collect()


def _iter_file_contents(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    for batch in batches:
        name_runs = pc.run_end_encode(batch["name"])
        lines_by_file = pa.ListArray.from_arrays(
            [0, *name_runs.run_ends.to_pylist()], batch["line"]
        )
        for name, content in zip(name_runs.values, pc.binary_join(lines_by_file, "")):
            yield name.as_py(), content.as_buffer()


def read_named_files(files: DataFrame) -> DataFrame:
    """Read the files listed by ``path`` and ``size`` into ``file_name`` and ``line`` rows."""
    is_compressed = F.regexp_extract("path", r"\.[^.]*\z", 0).isin(*_CODECS)
    max_offset = F.when(is_compressed, 0).otherwise(F.col("size") - 1)
    start = F.explode(F.sequence(F.lit(0), max_offset, F.lit(RANGE_BYTES))).alias(
        "start"
    )
    splits = files.select("path", start).repartition(get_shuffle_partitions(files))
    lines = splits.mapInArrow(_read_line_batches, "file_name string, line binary")
    return lines.withColumn("line", F.col("line").cast("string"))


def read_whole_files(files: DataFrame) -> DataFrame:
    """Read the full contents of the file at each ``path`` into a ``body`` column."""

    def read_partition(batches: Batches) -> Batches:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            codec = _CODECS.get(posixpath.splitext(path)[1])
            with open_file(*posixpath.split(path)) as raw:
                body = (pa.CompressedInputStream(raw, codec) if codec else raw).read()
            yield pa.record_batch({"path": [path], "body": [body]})

    bodies = repartition_if_small(files).mapInArrow(
        read_partition, "path string, body binary"
    )
    return bodies.withColumn("body", F.col("body").cast("string"))


def _read_line_batches(batches: Batches) -> Batches:
    for batch in batches:
        for path, start in zip(*batch.to_pydict().values()):
            folder, name = posixpath.split(path)
            for chunk_index, chunk in enumerate(_read_chunks(folder, name, start)):
                text = (
                    chunk
                    if start or chunk_index
                    else chunk.removeprefix(b"\xef\xbb\xbf")
                )
                lines = pa.array(text.splitlines(), pa.binary())
                yield pa.record_batch(
                    {"file_name": pa.repeat(name, len(lines)), "line": lines}
                )


def _read_chunks(folder: str, name: str, start: int) -> Iterator[bytes]:
    """Yield line-aligned chunks of an entire compressed file, or of the split at ``start``."""
    codec = _CODECS.get(posixpath.splitext(name)[1])
    with open_file(folder, name) as raw:
        file = io.BufferedReader(pa.CompressedInputStream(raw, codec) if codec else raw)
        if codec:
            yield from iter(lambda: file.read(RANGE_BYTES) + file.readline(), b"")
            return
        file.seek(start)
        skipped_bytes = len(file.readline()) if start else 0
        if skipped_bytes <= RANGE_BYTES:
            yield file.read(RANGE_BYTES - skipped_bytes) + file.readline()


def unpack_lines(lines: DataFrame) -> str:
    """Write ``file_name`` and ``line`` rows as text files and return their scratch directory.

    Safe file names are unchanged. Others are escaped; use :func:`decode_file_name` to restore them.
    """
    folder = make_scratch_path(lines.sparkSession, "lines")
    name = F.url_encode("file_name")
    marker = F.lit(_ESCAPE_MARKER)
    is_checksum = F.lower(name).endswith(".crc")
    escaped_name = F.when(is_checksum, F.concat(marker, name)).otherwise(
        F.concat(name, marker)
    )
    name = F.when(
        F.col("file_name").rlike(_UNSAFE_NAME_PATTERN), escaped_name
    ).otherwise(name)
    write_named_files(lines.select(name.alias("name"), "line"), folder)
    return folder


def decode_file_name(file_name: Column) -> Column:
    """Restore the original name of a file written by :func:`unpack_lines`."""
    return F.url_decode(F.btrim(file_name, F.lit(_ESCAPE_MARKER)))


def unpack_documents(documents: DataFrame, prefix: Column | str = "") -> str:
    """Write each ``body`` to a file named after its ``doc_id`` and return the scratch directory."""
    folder = make_scratch_path(documents.sparkSession, "documents")
    name = F.concat(F.lit(prefix), F.col("doc_id").cast("string"), F.lit(".json"))
    write_named_files(
        documents.select(name.alias("name"), F.col("body").alias("line")), folder
    )
    return folder


def extract_doc_id(document_path: Column) -> Column:
    """Extract the ``doc_id`` from the path of a file written by :func:`unpack_documents`."""
    return F.regexp_extract(document_path, r"/(-?[0-9]+)\.json\z", 1).cast("long")
