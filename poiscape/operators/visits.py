"""Parse, clean and summarize visits.

A visit records a ``user_id`` at ``lat``, ``lon`` from ``start_ts`` to ``end_ts``, in whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.geo import degree_cell, has_valid_coordinates
from poiscape.functions.literals import parse_number, parse_time, anchor_pattern
from poiscape.functions.ntriples import literal_text
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary

VISIT_COLUMNS = ("user_id", "lat", "lon", "start_ts", "end_ts")
MIN_DWELL_MINUTES = 5

_PERCENTILES = (25, 50, 90)
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def dwell_seconds() -> Column:
    """Return the visit duration in seconds, which is negative if it ends before it starts."""
    return F.unix_seconds("end_ts") - F.unix_seconds("start_ts")


def pivot_visit_triples(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Pivot triples into one row per visit ``subject``, with null for fields not yet received.

    If a field has several values, the maximum is used so that arrival order does not matter.
    """
    fields = {
        "lat": (vocabulary.visit_latitude, parse_number),
        "lon": (vocabulary.visit_longitude, parse_number),
        "start_ts": (vocabulary.visit_start, parse_time),
        "end_ts": (vocabulary.visit_end, parse_time),
    }
    predicate = F.col("predicate")
    subject_pattern = anchor_pattern(vocabulary.visit_subject)
    max_values = [
        F.max(F.when(predicate == iri, parse(literal_text()))).alias(name)
        for name, (iri, parse) in fields.items()
    ]
    visit_triples = triples.filter(
        predicate.isin([iri for iri, _ in fields.values()])
        & F.col("subject").rlike(subject_pattern)
    )
    user_id = F.regexp_extract("subject", subject_pattern, 1).alias("user_id")
    return visit_triples.groupBy("subject").agg(user_id, *max_values)


def visits_from_triples(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract the visits that have all four fields and valid coordinates from a graph."""
    return (
        pivot_visit_triples(triples, vocabulary)
        .dropna()
        .filter(has_valid_coordinates())
    )


def filter_valid_visits(raw_visits: DataFrame) -> DataFrame:
    """Return the visits with a user, valid coordinates and both timestamps, keeping duplicates."""
    truncated_timestamps = [
        F.timestamp_seconds(F.unix_seconds(ts)).alias(ts)
        for ts in ("start_ts", "end_ts")
    ]
    valid_visits = raw_visits.filter(has_valid_coordinates())
    for required_column in ("user_id", "start_ts", "end_ts"):
        valid_visits = valid_visits.filter(F.col(required_column).isNotNull())
    return valid_visits.select(
        "visit_id", "user_id", "lat", "lon", *truncated_timestamps
    )


def clean_visits(raw_visits: DataFrame) -> DataFrame:
    """Drop invalid visits and deduplicate, since the feed may deliver a row more than once."""
    return filter_valid_visits(raw_visits).distinct()


def filter_long_visits(
    visits: DataFrame, min_minutes: float | Column = MIN_DWELL_MINUTES
) -> DataFrame:
    """Return the visits that last strictly longer than ``min_minutes``."""
    return visits.filter(dwell_seconds() > min_minutes * 60)


def compute_dwell_quantiles(visits: DataFrame) -> DataFrame:
    """Compute the visit count and approximate dwell percentiles (seconds) per one-degree cell."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    estimates = F.percentile_approx(dwell_seconds(), quantiles, _PERCENTILE_ACCURACY)
    cell_columns = degree_cell()
    return (
        visits.filter(dwell_seconds() >= 0)
        .withColumns(cell_columns)
        .groupBy(*cell_columns)
        .agg(
            F.count("*").alias("n_visits"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )
    )
