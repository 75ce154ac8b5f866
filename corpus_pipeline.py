"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns. See each stage's operator for how it handles null ids and texts,
duplicate rows, extra columns and empty tables. Every stage processes texts of any length without
truncation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from poiscape.llm.decontamination import ContainmentConfig, drop_contaminated
from poiscape.llm.pieces import PIECE_MODEL, encode_pieces
from poiscape.llm.quality import drop_low_quality
from poiscape.llm.secret_scan import (
    fit_randomness,
    generate_labelled_samples,
    redact_secrets,
)
from poiscape.llm.simhash import drop_near_duplicates
from poiscape.workspace import discard, staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(
        docs, benchmark_df, ContainmentConfig(shingle_words=5, threshold=0.8)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for modified texts. No rows are dropped."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return redact_secrets(
        docs,
        fit_randomness(generate_labelled_samples(docs)),
        length_column=length_column,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids using the model in ``TOKENIZER_DIR``. Null texts have no tokens."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and reading it back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    staged_dfs = []
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
        discard(*staged_dfs)
        staged_dfs = [docs]
    return docs
