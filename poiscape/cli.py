"""Command-line interface with one subcommand per job. Run ``python -m poiscape --help``."""

from __future__ import annotations

import argparse
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.functions.columns import number_array
from poiscape.functions.geo import Box
from poiscape.jobs import chains, clustering, features, graphs, mobility, places
from poiscape.operators.label_vectors import TrainingConfig
from poiscape.operators.triples import parse_requested_ids
from poiscape.session import build_session
from poiscape.sources.csv_files import write_csv
from poiscape.sources.files import publish
from poiscape.streaming.graphs import assemble_visits, ingest_triples, upsert_reviews
from poiscape.streaming.mobility import (
    answer_targets,
    count_footfall,
    update_stay_points,
)
from poiscape.vocabulary import Vocabulary
from poiscape.workspace import temporary_tables

_PREVIEW_ROWS = 50

# Each option is passed to its job as the keyword argument named by ``dest``. Omitted options are
# not passed, so the job's own defaults apply.
_FLAG = {"action": "store_true"}
_CLUSTER_PARAMS_OPTION = {
    "type": int,
    "nargs": 2,
    "metavar": ("CLUSTERS", "ITERATIONS"),
}
_OPTIONS: dict[str, dict[str, Any]] = {
    "--pois": {"dest": "pois_path", "help": "N-Triples file or folder of POIs"},
    "--reviews": {
        "dest": "reviews_path",
        "help": "N-Triples file or folder of reviews",
    },
    "--visits": {"dest": "visits_path", "help": "N-Triples file or folder of visits"},
    "--map": {"dest": "map_path", "help": "N-Triples file or folder of map nodes"},
    "--feed": {"dest": "feed_path", "help": "folder of Parquet files of visits"},
    "--targets": {"dest": "targets_path", "help": "Parquet table of candidate sites"},
    "--venues": {"dest": "venues_path", "help": "Parquet table of venues"},
    "--assignments": {
        "dest": "assignments_path",
        "help": "Parquet table of clustered venues",
    },
    "--clusters": {
        "dest": "clusters_path",
        "help": "JSON file or folder of documents or exports",
    },
    "--data": {"dest": "data_dir", "help": "folder of Parquet tables"},
    "--output": {"dest": "output_path", "help": "folder to write to"},
    "--name": {
        "help": "module and function in poiscape.plans, such as sites.site_verdicts"
    },
    "--vocabulary": {
        "type": Vocabulary.from_json,
        "help": "JSON file of prefixes and predicates",
    },
    "--strict": {
        **_FLAG,
        "help": "fail at a malformed line, id or value instead of skipping it",
    },
    "--keep-datatypes": {**_FLAG, "help": "keep the datatypes of literals"},
    "--ids": {"type": int, "nargs": "+", "help": "POI ids"},
    "--ids-file": {"help": "text file with one POI id per line"},
    "--box": {"type": float, "nargs": 4, "metavar": ("WEST", "EAST", "SOUTH", "NORTH")},
    "--lon": {"type": float, "help": "longitude of the site"},
    "--lat": {"type": float, "help": "latitude of the site"},
    "--amenity": {"help": "the planned business, in the map's words"},
    "--category": {"help": "text that a competitor's label contains"},
    "--radius": {"dest": "radius_m", "type": float, "help": "metres around a site"},
    "--min-minutes": {"type": float, "help": "a long visit lasts longer than this"},
    "--max-metres": {
        "type": float,
        "help": "greatest distance between two paired visits",
    },
    "--consecutive": {**_FLAG, "help": "pair each visit with the next one only"},
    "--max-rival-rating": {
        "type": float,
        "help": "a competitor rated above this spoils a site",
    },
    "--half-width": {
        "type": float,
        "help": "degrees that a site's box reaches each way",
    },
    "--regex": {**_FLAG, "help": "the category is a regular expression"},
    "--n-clusters": {"type": int, "help": "how many clusters to look for"},
    "--iterations": {"type": int, "help": "how many iterations to run"},
    "--multi-hot": _CLUSTER_PARAMS_OPTION,
    "--word2vec": _CLUSTER_PARAMS_OPTION,
    "--pic": _CLUSTER_PARAMS_OPTION,
    "--mds": _CLUSTER_PARAMS_OPTION,
    "--mds-dimensions": {"type": int},
    "--mds-add-constant": {
        "action": argparse.BooleanOptionalAction,
        "help": "make the distances Euclidean before scaling them, which is the default",
    },
    "--word2vec-training": {"type": int, "nargs": 2, "metavar": ("PASSES", "STEPS")},
    "--single-documents": {**_FLAG, "help": "write one JSON document per algorithm"},
    "--cluster-pos": {
        "type": int,
        "help": "which cluster of each document, counted from 0",
    },
    "--run": {"help": "the name of the clustering to compare with"},
    "--min-pois": {
        "type": int,
        "help": "how many venues within the radius make a place dense",
    },
    "--predicate": {"help": "the IRI that links a POI to its node"},
    "--penalty": {
        "type": float,
        "help": "how strongly the model's weights are drawn to zero",
    },
    "--buckets": {
        "type": int,
        "help": "parts per stored table; fixed by the first run",
    },
    "--files-per-batch": {"type": int, "help": "most files in one micro-batch"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; else stop when done"
    },
    "--report": {
        "help": "folder to write the whole result to, instead of printing its start"
    },
    "--report-format": {
        "choices": ["csv", "parquet", "json"],
        "help": "csv unless given",
    },
}


def _compare_clusterings(spark: SparkSession, **options: Any) -> None:
    settings = {
        name: clustering.AlgorithmParams(*options.pop(name))
        for name in ("multi_hot", "word2vec", "pic", "mds")
        if name in options
    }
    for name in {"mds_dimensions", "mds_add_constant"} & options.keys():
        settings[name] = options.pop(name)
    if "word2vec_training" in options:
        passes, steps = options.pop("word2vec_training")
        settings["training"] = TrainingConfig(passes=passes, steps=steps)
    options.setdefault("reviews_path", None)
    members = clustering.compare_clusterings(
        spark, settings=clustering.ClusteringSettings(**settings), **options
    )
    members.select("algorithm", *clustering.SCORES).distinct().orderBy(
        "algorithm"
    ).show()


def _extract_pois(
    spark: SparkSession,
    ids: list[int] | None = None,
    ids_file: str | None = None,
    **options: Any,
) -> None:
    if (ids is None) == (ids_file is None):
        raise SystemExit("give either --ids or --ids-file")
    if ids is None:
        ids_df = parse_requested_ids(spark.read.text(ids_file), "value")
    else:
        ids_df = spark.range(1).select(F.explode(number_array(ids)).alias("poi_id"))
    graphs.extract_poi_subgraph(spark, ids=ids_df, **options)


def _extract_region(spark: SparkSession, box: list[float], **options: Any) -> None:
    graphs.extract_region_subgraph(spark, box=Box(*box), **options)


def _run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    return pkgutil.resolve_name(f"poiscape.plans.{name}")(spark, data_dir)


class _Command(NamedTuple):
    job: Callable
    summary: str
    required: str
    optional: str


_RDF_FLAGS = "--vocabulary --strict"
_REPORT_FLAGS = "--report --report-format"
_THRESHOLD_FLAGS = "--min-minutes --max-metres"
_STREAM_FLAGS = f"--files-per-batch --every {_REPORT_FLAGS}"
_ALGORITHM_FLAGS = "--multi-hot --word2vec --pic --mds"
_ENCODER_FLAGS = "--word2vec-training --mds-dimensions --mds-add-constant"

_COMMANDS = {
    "compare-clusterings": _Command(
        _compare_clusterings,
        "cluster POIs by category in four ways, then score and export each",
        required="--pois --output",
        optional=f"--reviews {_ALGORITHM_FLAGS} {_ENCODER_FLAGS} --single-documents {_RDF_FLAGS}",
    ),
    "export-features": _Command(
        features.export_poi_features,
        "store the multi-hot, learned and scaled vectors of POIs as tables",
        required="--pois --output",
        optional=f"--reviews --mds-dimensions {_RDF_FLAGS}",
    ),
    "align-clusters": _Command(
        clustering.align_clusters,
        "match stored clusters to the most alike ones of a catalogue-wide clustering",
        required="--clusters --venues --assignments --run",
        optional=_REPORT_FLAGS,
    ),
    "find-dense-areas": _Command(
        places.find_dense_areas,
        "cluster venues by position into areas of any shape, and export those",
        required="--venues --output",
        optional=f"--radius --min-pois {_REPORT_FLAGS}",
    ),
    "link-to-map": _Command(
        places.link_pois_to_map,
        "link POIs to the map nodes of the same places, and publish the links",
        required="--pois --map --output",
        optional=f"--radius --predicate {_RDF_FLAGS}",
    ),
    "predict-footfall": _Command(
        places.predict_site_footfall,
        "learn and validate how the surroundings of sites predict their visits",
        required="--map --targets --feed --output",
        optional=f"--radius --min-minutes --penalty {_RDF_FLAGS} {_REPORT_FLAGS}",
    ),
    "detect-stay-points": _Command(
        mobility.detect_stay_points,
        "find the spots where people linger repeatedly",
        required="--visits",
        optional=f"{_THRESHOLD_FLAGS} --consecutive {_RDF_FLAGS} {_REPORT_FLAGS}",
    ),
    "recommend-sites": _Command(
        mobility.recommend_sites,
        "judge stay points as sites by the competitors near them",
        required="--visits --clusters --category",
        optional=f"{_THRESHOLD_FLAGS} --max-rival-rating --half-width --regex {_RDF_FLAGS} {_REPORT_FLAGS}",
    ),
    "neighbourhood": _Command(
        mobility.neighbourhood_report,
        "describe the surroundings of one site",
        required="--map --lon --lat --amenity",
        optional=f"--radius {_RDF_FLAGS} {_REPORT_FLAGS}",
    ),
    "neighbourhoods": _Command(
        mobility.target_reports,
        "describe the surroundings of a table of sites",
        required="--map --targets",
        optional=f"--radius {_RDF_FLAGS} {_REPORT_FLAGS}",
    ),
    "merge-reviews": _Command(
        graphs.merge_review_graph,
        "merge review categories and ratings into a POI dump",
        required="--pois --reviews --output",
        optional=f"--keep-datatypes {_RDF_FLAGS}",
    ),
    "extract-pois": _Command(
        _extract_pois,
        "cut listed POIs out of a dump",
        required="--pois --output",
        optional=f"--ids --ids-file {_RDF_FLAGS}",
    ),
    "extract-region": _Command(
        _extract_region,
        "cut the POIs inside a box out of a dump",
        required="--pois --box --output",
        optional=_RDF_FLAGS,
    ),
    "clusters-to-csv": _Command(
        clustering.cluster_json_to_csv,
        "convert a cluster of each JSON document to CSV",
        required="--clusters --output",
        optional="--cluster-pos",
    ),
    "cluster-and-list": _Command(
        chains.cluster_dumps_to_csv,
        "cluster POIs, export the clusters and list the smallest as CSV",
        required="--pois --reviews --output",
        optional=f"--n-clusters --iterations {_RDF_FLAGS}",
    ),
    "cluster-and-advise": _Command(
        chains.advise_sites_from_dumps,
        "cluster POIs, export the clusters and judge stay points by a category expression",
        required="--pois --reviews --visits --output --category",
        optional=f"--n-clusters {_THRESHOLD_FLAGS} --max-rival-rating --half-width {_RDF_FLAGS} {_REPORT_FLAGS}",
    ),
    "stream-triples": _Command(
        ingest_triples,
        "load arriving POI files into a table without repeats",
        required="--pois --output",
        optional=f"--buckets {_STREAM_FLAGS}",
    ),
    "stream-visits": _Command(
        assemble_visits,
        "assemble visits from arriving triples",
        required="--visits --output",
        optional=f"--vocabulary --buckets {_STREAM_FLAGS}",
    ),
    "stream-reviews": _Command(
        upsert_reviews,
        "merge arriving reviews into a POI table",
        required="--pois --reviews --output",
        optional=f"--vocabulary --buckets {_STREAM_FLAGS}",
    ),
    "stream-stay-points": _Command(
        update_stay_points,
        "keep stay points up to date as visits arrive",
        required="--feed --output",
        optional=f"{_THRESHOLD_FLAGS} --buckets {_STREAM_FLAGS}",
    ),
    "stream-footfall": _Command(
        count_footfall,
        "count daily visitors near sites as visits arrive",
        required="--feed --targets --output",
        optional=f"--min-minutes --radius {_STREAM_FLAGS}",
    ),
    "stream-neighbourhoods": _Command(
        answer_targets,
        "describe the surroundings of sites as they arrive",
        required="--map --targets --output",
        optional=f"--radius --vocabulary {_STREAM_FLAGS}",
    ),
    "query": _Command(
        _run_query,
        "run a ready-made query on a folder of tables",
        required="--name --data",
        optional=_REPORT_FLAGS,
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "poiscape", description="POI and mobility analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, summary, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job, reports=_REPORT_FLAGS in optional)
        for option in required.split():
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, print or write its report if any, and clean up temporary tables."""
    options = dict(vars(args))
    job = options.pop("job")
    has_report = options.pop("reports")
    path = options.pop("report", None)
    file_format = options.pop("report_format", "csv")
    with temporary_tables(spark):
        result = job(spark, **options)
        if has_report:
            _write_report(result, path, file_format)


def _write_report(result: DataFrame, path: str | None, file_format: str) -> None:
    if path is None:
        result.show(_PREVIEW_ROWS, truncate=False)
    elif file_format == "csv":
        write_csv(result, path)
    else:
        publish(result.sparkSession, result.write.format(file_format), path)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job in its own Spark session."""
    args = build_parser().parse_args(argv)
    with build_session() as spark:
        run(spark, args)
