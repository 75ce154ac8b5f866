"""Job that exports POI encodings as feature tables for downstream model training."""

from __future__ import annotations

from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from poiscape.jobs.graphs import read_pois
from poiscape.operators.encoders import get_dimension_labels, multi_hot
from poiscape.operators.label_vectors import LabelVectors, TrainingConfig
from poiscape.operators.mds import DIMENSIONS, encode_mds
from poiscape.operators.similarity import build_category_sets, spread_to_pois
from poiscape.sources.files import publish_files
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from poiscape.workspace import as_table, run_concurrently


def export_poi_features(
    spark: SparkSession,
    pois_path: str,
    output_path: str,
    *,
    reviews_path: str | None = None,
    mds_dimensions: int = DIMENSIONS,
    training: TrainingConfig = TrainingConfig(),
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build POIs from RDF, write three encodings as Parquet tables and return the joined features.

    Under ``output_path``, ``multi_hot``, ``mean_vectors`` and ``scaled_points`` have one row per POI.
    ``dimensions`` and ``label_vectors`` have one row per label and can be used to encode new POIs.
    A rerun overwrites all five tables together. If ``reviews_path`` is None, reviews are assumed to
    be merged into the POI dump already.
    """
    pois = read_pois(spark, pois_path, reviews_path, strict, vocabulary)
    category_sets = build_category_sets(pois)
    join_to_pois = partial(spread_to_pois, pois.select("poi_id", "categories"))

    def write_multi_hot(output_dir: str) -> None:
        encoded = as_table(multi_hot(category_sets).drop("features"))
        join_to_pois(encoded).write.parquet(f"{output_dir}/multi_hot")
        get_dimension_labels(encoded).write.parquet(f"{output_dir}/dimensions")

    def write_embeddings(output_dir: str) -> None:
        model = LabelVectors(category_sets, training)
        encoded = model.encode(category_sets).withColumn(
            "features", vector_to_array("features")
        )
        join_to_pois(encoded).drop("categories").write.parquet(
            f"{output_dir}/mean_vectors"
        )
        model.table().write.parquet(f"{output_dir}/label_vectors")

    def write_mds_points(output_dir: str) -> None:
        encoded = encode_mds(category_sets, mds_dimensions, add_constant=True).drop(
            "features"
        )
        join_to_pois(encoded).drop("categories").write.parquet(
            f"{output_dir}/scaled_points"
        )

    def write_tables(output_dir: str) -> None:
        writers = write_multi_hot, write_embeddings, write_mds_points
        run_concurrently(spark, *(partial(writer, output_dir) for writer in writers))

    publish_files(spark, write_tables, output_path)
    return read_poi_features(spark, output_path)


def read_poi_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the features written by :func:`export_poi_features`, joined into one row per POI."""
    tables = ("multi_hot", "mean_vectors", "scaled_points")
    multi_hot_df, embeddings_df, mds_df = (
        spark.read.parquet(f"{path}/{name}") for name in tables
    )
    return multi_hot_df.join(embeddings_df, "poi_id").join(mds_df, "poi_id")
