"""Streaming jobs for N-Triples files. Input streams have ``file_name`` and ``line`` columns.

Each job stores its tables and checkpoint under ``output_path`` and resumes from there. By default
it processes all available input and returns the stored result, which suits scheduled runs. Set
``every`` to keep the job running with that trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.functions.categories import category_set, empty_category_set
from poiscape.functions.geo import has_valid_coordinates
from poiscape.functions.ntriples import TRIPLE_FIELDS
from poiscape.operators.pois import (
    REVIEW_KINDS,
    apply_review,
    build_pois,
    aggregate_reviews,
    extract_poi_facts,
)
from poiscape.operators.triples import filter_review_triples
from poiscape.operators.visits import pivot_visit_triples
from poiscape.sources.ntriples import parse_dump, read_lines, read_ntriples
from poiscape.streaming.job import FILES_PER_BATCH, StreamingJob
from poiscape.streaming.tables import INITIAL_BATCH
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from poiscape.workspace import as_table, materialize


def ingest_triples(
    spark: SparkSession,
    pois_path: str,
    output_path: str,
    *,
    buckets: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest incoming N-Triples files into a deduplicated table."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return TripleIngest(spark, output_path, buckets).run(
        read_lines(reader, pois_path), every
    )


def assemble_visits(
    spark: SparkSession,
    visits_path: str,
    output_path: str,
    *,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    buckets: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Assemble visits from incoming N-Triples files."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    job = VisitAssembly(spark, output_path, vocabulary, buckets)
    return job.run(read_lines(reader, visits_path), every)


def upsert_reviews(
    spark: SparkSession,
    pois_path: str,
    reviews_path: str,
    output_path: str,
    *,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    buckets: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Build a POI table from a dump on the first run, and merge incoming review files into it."""
    job = ReviewUpsert(spark, output_path, vocabulary, buckets)
    job.initialize(read_ntriples(spark, pois_path))
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return job.run(read_lines(reader, reviews_path), every)


class TripleIngest(StreamingJob):
    """Ingest dump files into a triples table, dropping duplicates no matter how late they arrive.

    The stream is stateless. Each batch is anti-joined on digest against the buckets it affects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, folder, buckets)
        schema = ", ".join(f"{field} string" for field in TRIPLE_FIELDS)
        self._triples = self.table(
            "triples", f"{schema}, digest binary", self.bucket_of("subject")
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        digest = F.unhex(F.sha2(F.to_json(F.struct(*TRIPLE_FIELDS)), 256))
        return parse_dump(stream).withColumn("digest", digest)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        incoming = as_table(batch.distinct())
        existing = self._triples.read(batch_id, self._triples.parts_of(incoming))
        self._triples.write(incoming.join(existing, "digest", "left_anti"), batch_id)

    def result(self) -> DataFrame:
        return self._triples.read().drop("digest")


class VisitAssembly(StreamingJob):
    """Assemble visits from triples. A visit's four facts may arrive many batches apart.

    Incomplete visits are held in the state store. A greater value that arrives later overwrites the
    stored one. If that makes the coordinates invalid, the visit is excluded from the result.
    """

    _SCHEMA = (
        "subject string, user_id string, lat double, lon double, "
        "start_ts timestamp, end_ts timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, folder, buckets)
        self._vocabulary = vocabulary
        self._visits = self.table(
            "visits", self._SCHEMA, self.bucket_of("subject"), ["subject"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return pivot_visit_triples(parse_dump(stream), self._vocabulary).dropna()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._visits.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self._visits.read().filter(has_valid_coordinates())


class ReviewUpsert(StreamingJob):
    """Merge incoming review categories and ratings into a stored POI table.

    Call :meth:`initialize` before the first run. Each POI row stores its accumulated review, which
    is applied once it has both a category and a rating. Reviews of unknown POIs are ignored.
    """

    _SCHEMA = (
        "poi_id long, lon double, lat double, categories array<string>, rating double, "
        "reviewed boolean, review struct<categories: array<string>, rating: double>"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, folder, buckets)
        self._vocabulary = vocabulary
        self._pois = self.table(
            "pois", self._SCHEMA, self.bucket_of("poi_id"), key=["poi_id"]
        )

    def initialize(self, poi_triples: DataFrame) -> None:
        """Seed the POI table from a dump, including any review facts. No-op if the table exists."""
        if self._pois.exists():
            return
        facts = materialize(extract_poi_facts(poi_triples, self._vocabulary))
        empty_review = F.struct(
            empty_category_set().alias("categories"), F.lit(None).alias("rating")
        )
        pois = build_pois(facts).withColumn("review", empty_review)
        self._pois.write(self._merged(pois, aggregate_reviews(facts)), INITIAL_BATCH)

    def changes(self, stream: DataFrame) -> DataFrame:
        triples = filter_review_triples(parse_dump(stream), self._vocabulary)
        return extract_poi_facts(triples, self._vocabulary, REVIEW_KINDS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        updates = as_table(aggregate_reviews(batch))
        matched_pois = self._pois.matching(updates.select("poi_id"), batch_id)
        self._pois.write(self._merged(matched_pois, updates), batch_id)

    @staticmethod
    def _merged(pois: DataFrame, updates: DataFrame) -> DataFrame:
        updates = updates.select(
            "poi_id", F.struct("categories", "rating").alias("news")
        )
        labels = F.concat(
            "review.categories", F.coalesce("news.categories", empty_category_set())
        )
        review = F.struct(
            category_set(labels).alias("categories"),
            F.greatest("review.rating", "news.rating").alias("rating"),
        )
        return apply_review(
            pois.join(updates, "poi_id", "left").withColumn("review", review)
        )

    def result(self) -> DataFrame:
        return self._pois.read().drop("review")
