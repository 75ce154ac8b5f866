"""Read and write RDF graphs as N-Triples.

A graph is a DataFrame with six string columns: ``subject``, ``predicate``, ``object`` (decoded,
without brackets or quotes), ``object_kind`` (``iri``, ``blank`` or ``literal``), ``datatype`` and
``lang``. Triples are not deduplicated: duplicate lines produce duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from poiscape.functions.columns import evaluate_once
from poiscape.functions.ntriples import (
    parse_datatype_and_lang,
    is_side_file,
    classify_line,
    parse_object_and_kind,
    parse_object_term,
    parse_subject_and_predicate,
    format_triple,
)
from poiscape.sources.files import percent_decode, publish
from poiscape.sources.listing import list_hidden_files
from poiscape.sources.text_files import read_named_files


class MalformedLineError(ValueError):
    """Raised in strict mode when a line is neither a valid triple nor empty."""


def parse_lines(
    lines: DataFrame, *, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the ``line`` column into triples, preceded by the ``keep`` columns.

    Malformed lines are skipped by default. With ``strict``, all lines are validated eagerly and
    :class:`MalformedLineError` is raised before the job writes any output.
    """
    line, term = F.col("line"), F.col("term")
    if strict:
        malformed = lines.filter(classify_line(line) == "malformed").first()
        if malformed is not None:
            raise MalformedLineError(f"malformed N-Triples line: {malformed.asDict()}")
    datatype_and_lang = parse_datatype_and_lang(term)
    # Only the object needs the full grammar. This ordering lets Spark push down filters on subject
    # or predicate, so the full match runs only on the remaining lines.
    return (
        lines.select(*keep, line, evaluate_once(*parse_subject_and_predicate(line)))
        .withColumn("term", parse_object_term(line))
        .select(
            *keep,
            "subject",
            "predicate",
            evaluate_once(*parse_object_and_kind(term)),
            *datatype_and_lang,
        )
    )


def parse_dump(
    lines: DataFrame, *, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``file_name`` and ``line`` rows into triples, skipping marker and checksum files."""
    return parse_lines(
        lines.filter(~is_side_file(F.col("file_name"))), strict=strict, keep=keep
    )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read a file, or all files under a directory, as ``file_name`` and ``line`` rows.

    Spark skips files whose names start with ``_`` or ``.``. In a streaming source directory, these
    prefixes mark in-progress uploads.
    """
    lines = reader.option("recursiveFileLookup", True).schema("line string").text(path)
    return lines.select(
        percent_decode(F.col("_metadata.file_name")).alias("file_name"), "line"
    )


def read_ntriples(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    with_file_name: bool = False,
) -> DataFrame:
    """Load a file or a directory of N-Triples files as one graph.

    Reads all files except markers and checksums, even those starting with ``_`` or ``.``.
    Subdirectories with these prefixes hold incomplete or replaced output and are skipped.
    """
    lines = read_lines(spark.read, path)
    if (
        hidden_files := list_hidden_files(spark, path, unless=is_side_file)
    ) is not None:
        lines = lines.union(read_named_files(hidden_files))
    return parse_dump(
        lines, strict=strict, keep=["file_name"] if with_file_name else []
    )


def write_ntriples(
    triples: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write one canonical line per triple, partitioned by the ``partition_by`` columns."""
    lines = triples.select(*partition_by, format_triple().alias("line"))
    publish(
        triples.sparkSession,
        lines.write.format("text").partitionBy(*partition_by),
        path,
    )
