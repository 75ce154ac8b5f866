"""Encode category sets as multi-hot ``features`` vectors for k-means."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from poiscape.operators.skew import lookup, with_row_index

SEED = 1


def multi_hot(sets: DataFrame) -> DataFrame:
    """Add a multi-hot ``features`` vector, its size ``n_dims`` and its non-zero ``indices``.

    Labels are indexed in sorted order. The vocabulary stays distributed, so it can be of any size.
    """
    exploded = sets.withColumn("label", F.explode_outer("categories"))
    vocabulary = with_row_index(exploded.select("label").dropna().distinct(), ["label"])
    encoded = (
        lookup(exploded, vocabulary, ["label"], "left")
        .groupBy(*sets.columns)
        .agg(
            F.lit(vocabulary.count()).alias("n_dims"),
            F.sort_array(F.collect_list(F.col("position").cast("int"))).alias(
                "indices"
            ),
        )
    )
    # Spark has no function that builds a sparse vector, but it can parse one from JSON.
    sparse = F.struct(
        F.lit(0).alias("type"),
        F.col("n_dims").alias("size"),
        "indices",
        F.array_repeat(F.lit(1.0), F.size("indices")).alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    features = F.from_json(F.to_json(F.struct(sparse.alias("vector"))), schema)[
        "vector"
    ]
    return encoded.withColumn("features", features)


def get_dimension_labels(encoded: DataFrame) -> DataFrame:
    """Return the ``label`` for each ``dimension`` in the output of :func:`multi_hot`."""
    dimension_labels = F.inline(F.arrays_zip("indices", "categories")).alias(
        "dimension", "label"
    )
    return encoded.select(dimension_labels).distinct()
