"""Read and write clustering results as JSON.

A *document* stores an entire clustering as a single JSON object::

    {"numOfClusters": 1, "clusterSizes": [1], "clusters": [{"cluster_id": 0, "poi_in_cluster": [
        {"poi_id": 7, "coordinate": {"longitude": 16.4, "latitude": 48.2},
         "categories": {"categories": ["Cafe"]}, "review": 4.5}]}]}

Each document must fit in one row, so the format only suits small datasets. An *export* has the
same structure but scales to any size: it is JSON Lines, with one page of a cluster's members per
line. Export files are stored in ``layout=pages`` partition directories, which is how
:func:`read_entries` distinguishes the two formats.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.filesystem import FileSystem
from poiscape.functions.categories import category_set
from poiscape.functions.columns import evaluate_once
from poiscape.operators.clusters import rank_clusters_by_size, explode_document_entries
from poiscape.operators.pois import POI_COLUMNS
from poiscape.operators.skew import lookup
from poiscape.sources.files import percent_decode, publish
from poiscape.sources.listing import list_hidden_files
from poiscape.sources.text_files import read_whole_files
from poiscape.workspace import materialize

PAGE_ENTRIES = 1_000
MAX_DOCUMENT_ENTRIES = 100_000

_MAX_FOLDER_NAME = 100
_PAGES_FOLDER = "layout=pages/"
_LOG = logging.getLogger(__name__)


def _build_entries_schema(label_type: str) -> str:
    return f"""array<struct<
        poi_id: long,
        coordinate: struct<longitude: double, latitude: double>,
        categories: struct<categories: array<{label_type}>>,
        review: double>>"""


# Spark ignores trailing content after the first JSON value and coerces any value to fit a string
# field. To detect both cases, wrap the body in an envelope and parse its labels as variants.
_ENVELOPE = ('{"documents": [', '], "closed": true}')
_ENVELOPE_SCHEMA = f"""
    documents array<struct<
        numOfClusters: int,
        clusterSizes: array<int>,
        clusters: array<struct<cluster_id: int, poi_in_cluster: {_build_entries_schema("variant")}>>>>,
    closed boolean,
    unparsed string"""
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

_EXPORT_SCHEMA = f"""
    run_name string,
    numOfClusters long,
    clusterSizes array<long>,
    clusters array<struct<
        cluster_pos: long, cluster_id: long, poi_in_cluster: {_build_entries_schema("string")}>>"""


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read POIs from all documents and exports at ``path``, with ``document`` and ``cluster_pos``.

    Each run in an export is treated as one document, named after its directory. Unreadable
    documents are skipped and their count is logged.
    """
    documents = materialize(read_documents(spark, path).select("document", "clusters"))
    if n_unreadable := documents.filter(F.col("clusters").isNull()).count():
        _LOG.warning(
            "skipped %d unreadable cluster documents in %s", n_unreadable, path
        )
    page_path = _get_relative_path(
        spark, path, percent_decode(F.col("_metadata.file_path"))
    )
    run_folder = F.regexp_extract(page_path, f"(?s)(.*)/{_PAGES_FOLDER}", 1)
    document_name = F.coalesce(F.nullif(run_folder, F.lit("")), "run_name")
    export_entries = _parse_page_members(
        _read_pages(spark, path).withColumn("document", document_name), "document"
    )
    columns = ["document", "cluster_pos", *POI_COLUMNS]
    return (
        explode_document_entries(documents, "document")
        .select(columns)
        .union(export_entries.select(columns))
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Parse a single JSON file, or all non-export files under a directory.

    ``document`` is the file's path relative to the directory, or its name for a single file. See
    :func:`parse_documents` for the other columns. Files starting with ``_`` or ``.`` are included;
    only ``_SUCCESS`` markers, checksum files and hidden subdirectories are skipped.
    """
    reader = spark.read.schema("body string").options(
        wholetext=True, recursiveFileLookup=True
    )
    visible_files = reader.format("text").load(path).filter(~_is_in_export())
    files = visible_files.select(
        percent_decode(F.col("_metadata.file_path")).alias("path"), "body"
    )
    if (
        hidden_files := list_hidden_files(spark, path, unless=_is_marker_or_checksum)
    ) is not None:
        files = files.union(read_whole_files(hidden_files))
    document_name = _get_relative_path(spark, path, F.col("path")).alias("document")
    return parse_documents(files.select(document_name, "body"))


def _is_marker_or_checksum(name: Column) -> Column:
    return (name == "_SUCCESS") | name.endswith(".crc")


def _is_in_export() -> Column:
    """Match export files by path only, so Spark can prune files without opening them."""
    return F.col("_metadata.file_path").contains(f"/{_PAGES_FOLDER}")


def _get_relative_path(spark: SparkSession, path: str, full_path: Column) -> Column:
    root = FileSystem(spark, path).absolute(path)
    return F.when(full_path == root, F.substring_index(full_path, "/", -1)).otherwise(
        F.replace(full_path, F.lit(f"{root}/"))
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with ``readable``, ``declared_count``, ``declared_sizes`` and ``clusters``.

    A body is readable if it is exactly one JSON object whose known fields are missing, null or of
    the expected type. Each element of ``clusters`` has a ``cluster_id`` and an ``entries`` array of
    POIs. Null clusters and entries are dropped. ``clusters`` is null for unreadable documents.
    """
    wrapped_body = F.concat(F.lit(_ENVELOPE[0]), F.col("body"), F.lit(_ENVELOPE[1]))
    parsed = F.from_json(wrapped_body, _ENVELOPE_SCHEMA, _STRICT_JSON)
    envelope = F.col("envelope")
    document = F.get(envelope["documents"], 0)
    clusters = _drop_null_elements(document["clusters"])
    is_readable = (
        envelope["closed"].isNotNull()
        & envelope["unparsed"].isNull()
        & document.isNotNull()
        & (F.size(envelope["documents"]) == 1)
        & F.forall(
            clusters,
            lambda c: F.forall(
                _drop_null_elements(c["poi_in_cluster"]), _has_text_labels
            ),
        )
    )
    document_fields = evaluate_once(
        document["numOfClusters"].alias("declared_count"),
        F.coalesce(document["clusterSizes"], F.array()).alias("declared_sizes"),
        F.when(is_readable, F.transform(clusters, _build_cluster_struct)).alias(
            "clusters"
        ),
    )
    passthrough_columns = documents.drop("body").columns
    return (
        documents.select(*passthrough_columns, evaluate_once(parsed.alias("envelope")))
        .select(*passthrough_columns, document_fields)
        .withColumn("readable", F.col("clusters").isNotNull())
    )


def _drop_null_elements(elements: Column) -> Column:
    return F.coalesce(F.array_compact(elements), F.array())


def _has_text_labels(entry: Column) -> Column:
    labels = _drop_null_elements(entry["categories"]["categories"])
    return F.forall(
        labels, lambda label: F.schema_of_variant(label).isin("STRING", "VOID")
    )


def _build_cluster_struct(cluster: Column) -> Column:
    entries = F.transform(
        _drop_null_elements(cluster["poi_in_cluster"]),
        lambda e: F.struct(_extract_poi_columns(e)),
    )
    return F.struct(cluster["cluster_id"].alias("cluster_id"), entries.alias("entries"))


def _extract_poi_columns(entry: Column) -> list[Column]:
    return [
        entry["poi_id"].alias("poi_id"),
        entry["coordinate"]["longitude"].alias("lon"),
        entry["coordinate"]["latitude"].alias("lat"),
        category_set(entry["categories"]["categories"].cast("array<string>")).alias(
            "categories"
        ),
        entry["review"].alias("rating"),
    ]


def _collect_entries() -> Column:
    entry = F.struct(
        "poi_id",
        F.struct(F.col("lon").alias("longitude"), F.col("lat").alias("latitude")).alias(
            "coordinate"
        ),
        F.struct("categories").alias("categories"),
        F.col("rating").alias("review"),
    )
    return F.sort_array(F.collect_list(entry)).alias("poi_in_cluster")


def write_export(members: DataFrame, path: str, sizes: DataFrame | None = None) -> None:
    """Write an export partitioned by run, with clusters in ascending order of size.

    Clusters are split by hash into pages of about ``PAGE_ENTRIES`` members, so no line or task has
    to hold an entire cluster. Each line includes the run's cluster count and its cluster's size.
    Pass a precomputed :func:`rank_clusters_by_size` result as ``sizes`` to avoid an extra scan.
    """
    if sizes is None:
        members = materialize(members)
        sizes = rank_clusters_by_size(members)
    members_with_sizes = lookup(members, sizes, ["run_name", "cluster_id"])
    page = F.pmod(F.xxhash64("poi_id"), F.ceil(F.col("cluster_size") / PAGE_ENTRIES))
    pages = members_with_sizes.groupBy(
        "run_name",
        (F.col("size_rank") - 1).alias("cluster_pos"),
        page.alias("page"),
        "cluster_id",
        "cluster_size",
        "n_clusters",
    ).agg(_collect_entries(), _build_run_folder_name())
    lines = pages.orderBy("run", "run_name", "cluster_pos", "page").select(
        "run",
        "run_name",
        F.col("n_clusters").alias("numOfClusters"),
        F.array("cluster_size").alias("clusterSizes"),
        F.array(F.struct("cluster_pos", "cluster_id", "poi_in_cluster")).alias(
            "clusters"
        ),
    )
    _write_runs(lines.withColumn("layout", F.lit("pages")), path, ["run", "layout"])


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, or one of its subdirectories, as one row per run and cluster member."""
    return _parse_page_members(_read_pages(spark, path), "run_name")


def _read_pages(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.json(
        path, _EXPORT_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )
    return lines.filter(_is_in_export())


def _parse_page_members(lines: DataFrame, key: str) -> DataFrame:
    pages = lines.select(
        key,
        F.col("numOfClusters").alias("n_clusters"),
        F.col("clusterSizes")[0].alias("cluster_size"),
        F.inline("clusters"),
    )
    members = pages.withColumn("entry", F.explode("poi_in_cluster"))
    poi_id, *poi_attributes = _extract_poi_columns(F.col("entry"))
    cluster_columns = ["n_clusters", "cluster_pos", "cluster_id", "cluster_size"]
    return members.select(key, poi_id, *cluster_columns, *poi_attributes)


def write_documents(
    members: DataFrame, path: str, max_entries: int = MAX_DOCUMENT_ENTRIES
) -> None:
    """Write each run as a single document, for consumers that expect that format.

    Raises ``ValueError`` if a run has more than ``max_entries`` members. Use :func:`write_export`
    for larger runs.
    """
    members = materialize(members)
    oversized = (
        members.groupBy("run_name").count().filter(F.col("count") > max_entries).first()
    )
    if oversized is not None:
        raise ValueError(
            f"run {oversized.run_name!r} has more than {max_entries} members"
        )
    clusters = members.groupBy("run_name", "cluster_id").agg(_collect_entries())
    cluster_with_size = F.struct(
        F.size("poi_in_cluster").alias("size"),
        F.struct("cluster_id", "poi_in_cluster").alias("cluster"),
    )
    sorted_clusters = F.sort_array(F.collect_list(cluster_with_size))
    documents = clusters.groupBy("run_name").agg(
        _build_run_folder_name(),
        F.count("*").alias("numOfClusters"),
        sorted_clusters["size"].alias("clusterSizes"),
        sorted_clusters["cluster"].alias("clusters"),
    )
    _write_runs(documents, path, ["run"], maxRecordsPerFile=1)


def _build_run_folder_name() -> Column:
    """Sanitize the run name for any file system, appending a hash if the conversion is lossy."""
    name = F.col("run_name")
    sanitized = F.regexp_replace(
        F.substring(name, 1, _MAX_FOLDER_NAME), "[^A-Za-z0-9-]", "_"
    )
    is_lossless = (F.replace(sanitized, F.lit("_"), F.lit(" ")) == name) & (name != "")
    return (
        F.when(is_lossless, sanitized)
        .otherwise(F.concat_ws(".", sanitized, F.md5(name)))
        .alias("run")
    )


def _write_runs(
    lines: DataFrame, path: str, partition_by: list[str], **options: int
) -> None:
    writer = lines.write.format("json").options(ignoreNullFields=False, **options)
    publish(lines.sparkSession, writer.partitionBy(*partition_by), path)
