"""CSV exports of clustered POIs, clustering scores and reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from poiscape.functions.categories import format_category_set
from poiscape.sources.files import percent_decode, publish, publish_files
from poiscape.sources.text_files import write_named_files

# Standard CSV: escape quotes by doubling them, and preserve whitespace and line breaks in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task reads each file), so limit the file size.
_ROWS_PER_FILE = 2_000_000

# Export layouts, as (column name, CSV header, data type) tuples.
_POI_LAYOUT = (
    ("poi_id", "PoiID", "long"),
    ("latitude", "Latitude", "double"),
    ("longitude", "Longitude", "double"),
    ("categories", "Categories", "string"),
)
_SCORE_LAYOUT = (
    ("algorithm", "Algorithms", "string"),
    ("purity", "Purity", "double"),
    ("nmi", "NMI", "double"),
    ("rand_index", "RI", "double"),
    ("f_score", "F Score", "double"),
)

Layout = Sequence[tuple[str, str, str]]


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as standard CSV with its column names as the header."""
    writer = df.write.format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    publish(df.sparkSession, writer.partitionBy(*partition_by), path)


def write_clusters_csv(members: DataFrame, path: str) -> None:
    """Write cluster members with their coordinates and categories, partitioned by ``cluster_id``.

    The rebalance hint keeps a small cluster in one file and splits a large one across tasks.
    """
    _write_with_layout(
        _format_pois_for_csv(members.hint("rebalance", "cluster_id")),
        path,
        _POI_LAYOUT,
        ["cluster_id"],
    )


def read_clusters_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_clusters_csv`, including the ``cluster_id`` column."""
    return _read(spark.read, path, _POI_LAYOUT, ["cluster_id long"])


def write_documents_csv(entries: DataFrame, path: str) -> None:
    """Write POIs to CSV files named after their ``document``, in one subdirectory per task."""
    column_names, headers, _ = zip(*_POI_LAYOUT)
    lines = _format_pois_for_csv(entries).select(
        F.concat(F.lit("part-"), F.url_encode("document"), F.lit(".csv")).alias("name"),
        F.concat_ws(
            ",",
            *(_format_csv_field(F.col(name).cast("string")) for name in column_names),
        ).alias("line"),
    )
    write = partial(write_named_files, lines, header=",".join(headers) + "\n")
    publish_files(entries.sparkSession, write, path)


def read_documents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_documents_csv`, deriving ``document`` from the file name."""
    file_name = percent_decode(F.col("_metadata.file_name"))
    document = F.url_decode(F.regexp_extract(file_name, r"part-(.*)\.csv", 1))
    reader = spark.read.option("recursiveFileLookup", True)
    return _read(reader, path, _POI_LAYOUT).withColumn("document", document)


def _format_csv_field(text: Column) -> Column:
    """Quote and escape a field if needed. Unlike ``to_csv``, keep a line's trailing spaces."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(F.coalesce(text, F.lit("")))


def _format_pois_for_csv(pois: DataFrame) -> DataFrame:
    return pois.withColumnsRenamed({"lat": "latitude", "lon": "longitude"}).withColumn(
        "categories", F.nullif(format_category_set(F.col("categories")), F.lit(""))
    )


def write_scores_csv(scores: DataFrame, path: str) -> None:
    """Write one line per ``run_name`` with its purity, NMI, Rand index and F-score."""
    _write_with_layout(
        scores.withColumnRenamed("run_name", "algorithm"), path, _SCORE_LAYOUT
    )


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_scores_csv`, with the run name as ``algorithm``."""
    return _read(spark.read, path, _SCORE_LAYOUT).fillna({"algorithm": ""})


def _write_with_layout(
    df: DataFrame, path: str, layout: Layout, partition_by: Sequence[str] = ()
) -> None:
    aliased_columns = [F.col(name).alias(header) for name, header, _ in layout]
    write_csv(df.select(*aliased_columns, *partition_by), path, partition_by)


def _read(
    reader: DataFrameReader,
    path: str,
    layout: Layout,
    partition_fields: Sequence[str] = (),
) -> DataFrame:
    schema = ", ".join(
        [
            *(f"`{header}` {data_type}" for _, header, data_type in layout),
            *partition_fields,
        ]
    )
    df = reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        path, schema
    )
    return df.withColumnsRenamed({header: name for name, header, _ in layout})
