"""Streaming jobs over a feed of visits, and over candidate sites as they are submitted.

Visits can arrive late, out of order and more than once. A duplicate has the same timestamps as the
original, so each batch is deduplicated against the stored visits in its own time range. This works
for arbitrarily late data and keeps the stream itself stateless.

Each job stores its tables and checkpoint under ``output_path`` and resumes from there. By default
it processes the available data and returns the stored result, which suits scheduled runs. If
``every`` is set, it keeps running with that trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.functions.geo import has_valid_coordinates
from poiscape.operators.neighbourhoods import (
    METRIC_COLUMNS,
    RADIUS_M,
    AmenityIndex,
    count_map_pois,
)
from poiscape.operators.skew import skew_aware_join
from poiscape.operators.spatial import radius_join
from poiscape.operators.stay_points import filter_stay_points
from poiscape.operators.visit_pairs import (
    MAX_STEP_M,
    ROUTE_KEY,
    PairFilter,
    count_pairs,
)
from poiscape.operators.visits import (
    MIN_DWELL_MINUTES,
    VISIT_COLUMNS,
    filter_long_visits,
    filter_valid_visits,
)
from poiscape.sources.ntriples import read_ntriples
from poiscape.sources.tables import SITE_TARGETS_SCHEMA, VISITS_SCHEMA
from poiscape.streaming.job import FILES_PER_BATCH, StreamingJob
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from poiscape.workspace import as_table, materialize, run_concurrently

_DAY_SECONDS = 86_400
# Visits are partitioned by end period, numbered backwards from a period beyond any timestamp.
_PERIOD_SECONDS = 28 * _DAY_SECONDS
_LAST_PERIOD = 2**22

# Visits in the current batch are _NEW, or _LONE if they are the only visit to their position.
# Earlier visits are _COUNTED, _WOKEN (activated by this batch) or _WAITING (still pending).
_NEW, _LONE, _COUNTED, _WOKEN, _WAITING = range(5)
# Newly eligible pairs: those that include a visit to a repeated position for the first time.
_DUE_PAIR_KINDS = [(_NEW, kind) for kind in (_NEW, _LONE, _COUNTED, _WOKEN, _WAITING)]
_DUE_PAIR_KINDS += [
    (_COUNTED, _LONE),
    (_WOKEN, _LONE),
    (_WOKEN, _WOKEN),
    (_WOKEN, _WAITING),
]


def update_stay_points(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    *,
    min_minutes: float = MIN_DWELL_MINUTES,
    max_metres: float = MAX_STEP_M,
    buckets: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update stay points from incoming Parquet files of visits."""
    visit_stream = (
        spark.readStream.schema(VISITS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_path)
    )
    return StayPointUpdates(spark, output_path, min_minutes, max_metres, buckets).run(
        visit_stream, every
    )


def count_footfall(
    spark: SparkSession,
    feed_path: str,
    targets_path: str,
    output_path: str,
    *,
    min_minutes: float = MIN_DWELL_MINUTES,
    radius_m: float = RADIUS_M,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Count daily visits and visitors near fixed sites from incoming Parquet files of visits."""
    targets = spark.read.schema(SITE_TARGETS_SCHEMA).parquet(targets_path)
    visit_stream = (
        spark.readStream.schema(VISITS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_path)
    )
    return TargetFootfall(spark, output_path, targets, min_minutes, radius_m).run(
        visit_stream, every
    )


def answer_targets(
    spark: SparkSession,
    map_path: str,
    targets_path: str,
    output_path: str,
    *,
    radius_m: float = RADIUS_M,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Compute neighbourhood metrics for incoming Parquet files of sites, using a static map."""
    amenity_index = AmenityIndex(
        count_map_pois(read_ntriples(spark, map_path), vocabulary), radius_m
    )
    target_stream = (
        spark.readStream.schema(SITE_TARGETS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(targets_path)
    )
    return TargetReports(spark, output_path, amenity_index).run(target_stream, every)


class StayPointUpdates(StreamingJob):
    """Incrementally update a stay point table as visits arrive.

    Support never decreases, so a batch only adds newly eligible pairs. It reads a user's individual
    visits only as far back as that user's earliest new visit. Visits that ended before then are
    represented by a running count per place. Visits are partitioned by user bucket and period, so a
    batch prunes earlier periods, and a late visit extends the lookback only for its own bucket.

    A route between two positions that were each visited once has at most one pair, so it cannot be
    a stay point. The first visit to a position is therefore *pending*: it is not paired with other
    pending visits until a second visit to that position, by any user, *activates* it. As a result,
    no routes are stored for a raw GPS track.
    """

    _POSITION = ("lat", "lon")
    _PLACE = ("user_id", *_POSITION)
    _PLACE_SCHEMA = "user_id string, lat double, lon double"
    _ROUTE_SCHEMA = ", ".join(f"{name} double" for name in ROUTE_KEY)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_minutes: float = MIN_DWELL_MINUTES,
        max_metres: float = MAX_STEP_M,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, folder, buckets)
        self._min_minutes = min_minutes
        self._max_metres = max_metres
        time_schema = "start_ts timestamp, end_ts timestamp, end_second long"
        user_bucket = self.bucket_of("user_id")
        position_bucket = self.bucket_of(*self._POSITION)
        visits_schema = f"visit_id long, {self._PLACE_SCHEMA}, {time_schema}"
        period_age = _LAST_PERIOD - F.floor(F.col("end_second") / _PERIOD_SECONDS)
        self._visits = self.table(
            "visits", visits_schema, period_age * self.buckets + user_bucket
        )
        # Every position seen so far, with the user who has a pending visit there, if any.
        self._positions = self.table(
            "positions", self._PLACE_SCHEMA, position_bucket, self._POSITION
        )
        # Counted and pending visits per user and position, plus any pending visit's epoch seconds.
        places_schema = (
            f"{self._PLACE_SCHEMA}, n long, n_waiting long, start long, end long"
        )
        self._places = self.table("places", places_schema, user_bucket, self._PLACE)
        routes_schema = f"{self._ROUTE_SCHEMA}, support long"
        self._points = self.table(
            "stay_points", routes_schema, self.bucket_of(*ROUTE_KEY), ROUTE_KEY
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        visits = filter_long_visits(filter_valid_visits(stream_df), self._min_minutes)
        # Spark writes no Parquet statistics for timestamps, so use epoch seconds for data skipping.
        return visits.withColumn("end_second", F.unix_seconds("end_ts"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        cutoffs = batch_df.groupBy("user_id").agg(
            F.min(F.unix_seconds("start_ts")).alias("since")
        )
        cutoffs = as_table(cutoffs)
        recent_visits = self._recent_visits(cutoffs, batch_id)
        new_visits = self._visits.write(
            batch_df.distinct().join(recent_visits, "visit_id", "left_anti"), batch_id
        )

        changed_positions = as_table(self._changed_positions(new_visits, batch_id))
        history = self._history(cutoffs, recent_visits, changed_positions, batch_id)
        visits = materialize(self._with_kinds(new_visits, history, changed_positions))
        run_concurrently(
            self.spark,
            lambda: self._add_pairs(visits, batch_id),
            lambda: self._places.add(self._place_gains(visits), batch_id),
            lambda: self._positions.write(
                changed_positions.withColumnRenamed("waits", "user_id"), batch_id
            ),
        )

    def _recent_visits(self, cutoffs: DataFrame, batch_id: int) -> DataFrame:
        """Return each user's stored visits that ended at or after that user's ``since`` cutoff."""
        cutoff_partitions = self._visits.parts_of(
            cutoffs.withColumnRenamed("since", "end_second")
        )
        oldest_by_bucket = {p % self.buckets: p for p in sorted(cutoff_partitions)}
        partitions = [
            p
            for p in self._visits.parts()
            if p <= oldest_by_bucket.get(p % self.buckets, -1)
        ]
        min_cutoff = cutoffs.agg(F.min("since")).first()[0] or 0
        stored_visits = self._visits.read(batch_id, partitions).filter(
            F.col("end_second") >= min_cutoff
        )
        user_visits = skew_aware_join(stored_visits, cutoffs, ["user_id"])
        return user_visits.filter(F.col("end_second") >= F.col("since"))

    def _changed_positions(self, new_visits: DataFrame, batch_id: int) -> DataFrame:
        """Return the positions that received their first or second visit in this batch.

        ``waits`` is the user whose visit is now pending, ``woken`` the one whose visit is activated.
        """
        batch_positions = new_visits.groupBy(*self._POSITION).agg(
            F.when(F.count("*") == 1, F.max("user_id")).alias("only_visitor")
        )
        existing = self._positions.matching(
            new_visits.select(*self._POSITION).distinct(), batch_id
        )
        existing = existing.withColumnRenamed("user_id", "woken").withColumn(
            "is_known", F.lit(True)
        )
        is_new = F.col("is_known").isNull()
        return (
            batch_positions.join(existing, list(self._POSITION), "left")
            .filter(is_new | F.col("woken").isNotNull())
            .select(
                *self._POSITION,
                F.when(is_new, F.col("only_visitor")).alias("waits"),
                "woken",
            )
        )

    def _history(
        self,
        cutoffs: DataFrame,
        recent_visits: DataFrame,
        changed_positions: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return the earlier visits needed to count this batch's pairs.

        Pending and recent visits get one row each. The rest are aggregated per place into ``n``.
        """
        affected_users = cutoffs.select("user_id").union(
            changed_positions.select("woken").dropna().distinct()
        )
        places = as_table(self._places.matching(affected_users, batch_id))
        pending = places.filter(F.col("n_waiting") > 0).select(
            *self._PLACE,
            F.timestamp_seconds("start").alias("start_ts"),
            F.timestamp_seconds("end").alias("end_ts"),
            F.col("n_waiting").alias("n"),
        )
        recent_visits = skew_aware_join(
            recent_visits, pending, self._PLACE, "left_anti"
        )
        before_cutoff = F.timestamp_seconds(F.max("since") - 1)
        older_counts = (
            skew_aware_join(places.select(*self._PLACE, "n"), cutoffs, ["user_id"])
            .union(recent_visits.select(*self._PLACE, F.lit(-1), "since"))
            .groupBy(*self._PLACE)
            .agg(
                F.sum("n").alias("n"),
                before_cutoff.alias("start_ts"),
                before_cutoff.alias("end_ts"),
            )
            .filter(F.col("n") > 0)
        )
        counted = older_counts.unionByName(
            recent_visits.select(*VISIT_COLUMNS, F.lit(1).alias("n"))
        )
        counted = counted.withColumn("kind", F.lit(_COUNTED))
        return counted.unionByName(pending.withColumn("kind", F.lit(_WAITING)))

    def _with_kinds(
        self, new_visits: DataFrame, history: DataFrame, changed_positions: DataFrame
    ) -> DataFrame:
        incoming = new_visits.withColumns({"n": F.lit(1), "kind": F.lit(_NEW)}).select(
            history.columns
        )
        transitions = changed_positions.select(
            F.coalesce("waits", "woken").alias("user_id"), "*"
        )
        kind = (
            F.when(F.col("waits").isNotNull(), _LONE)
            .when(F.col("woken").isNotNull() & (F.col("kind") == _WAITING), _WOKEN)
            .otherwise(F.col("kind"))
        )
        joined = skew_aware_join(
            incoming.union(history), transitions, self._PLACE, "left"
        )
        return joined.withColumn("kind", kind).select(history.columns)

    def _add_pairs(self, visits: DataFrame, batch_id: int) -> None:
        pair_filter = PairFilter(F.col("kind"), _DUE_PAIR_KINDS)
        pairs = count_pairs(
            visits, self._max_metres, weight=F.col("n"), wanted=pair_filter
        )
        support_deltas = pairs.groupBy(*ROUTE_KEY).agg(
            F.sum("n_pairs").alias("support")
        )
        self._points.add(materialize(support_deltas), batch_id)

    def _place_gains(self, visits: DataFrame) -> DataFrame:
        newly_pending, activated = (
            (F.col("kind") == kind).cast("long") for kind in (_LONE, _WOKEN)
        )
        return visits.filter(F.col("kind").isin(_NEW, _LONE, _WOKEN)).select(
            *self._PLACE,
            (1 - newly_pending).alias("n"),
            (newly_pending - activated).alias("n_waiting"),
            (newly_pending * F.unix_seconds("start_ts")).alias("start"),
            (newly_pending * F.unix_seconds("end_ts")).alias("end"),
        )

    def result(self) -> DataFrame:
        return filter_stay_points(self._points.read())


class TargetFootfall(StreamingJob):
    """Count nearby long visits and their distinct users per candidate site and UTC day.

    Distinct counts are exact: a second table tracks the users seen per position and day, and a
    batch reads only the weekly partitions it affects. Targets at one position share that work.
    """

    _SITE_DAY = ("lat", "lon", "visit_date")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        targets: DataFrame,
        min_minutes: float = MIN_DWELL_MINUTES,
        radius_m: float = RADIUS_M,
    ) -> None:
        super().__init__(spark, folder)
        self._targets = targets.filter(has_valid_coordinates()).select(
            "target_id", "lat", "lon"
        )
        self._sites = as_table(self._targets.select("lat", "lon").distinct())
        self._min_minutes = min_minutes
        self._radius_m = radius_m
        week = F.floor(F.unix_date("visit_date") / 7)
        visitor_schema = "lat double, lon double, visit_date date, user_id string"
        counts_schema = "target_id long, visit_date date, n_visits long, n_users long"
        self._visits = self.table("visits", f"visit_id long, {visitor_schema}", week)
        self._seen = self.table("seen", visitor_schema, week)
        self._days = self.table(
            "days", counts_schema, week, key=["target_id", "visit_date"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        visits = filter_long_visits(filter_valid_visits(stream_df), self._min_minutes)
        day = F.date_from_unix_date(
            F.floor(F.unix_seconds("start_ts") / _DAY_SECONDS).cast("int")
        )
        return visits.select(
            "visit_id", "user_id", "lat", "lon", day.alias("visit_date")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        weeks = self._visits.parts_of(batch_df)
        stored_visits = self._visits.read(batch_id, weeks)
        seen_users = self._seen.read(batch_id, weeks)
        new_visits = self._visits.write(
            batch_df.distinct().join(stored_visits, "visit_id", "left_anti"), batch_id
        )
        visit_counts = materialize(new_visits.groupBy(*seen_users.columns).count())
        site_visitors = materialize(
            radius_join(self._sites, visit_counts, self._radius_m)
            .groupBy(*seen_users.columns)
            .agg(F.sum("count").alias("n_visits"))
            .join(
                seen_users.withColumn("is_known", F.lit(True)),
                seen_users.columns,
                "left",
            )
        )
        is_new = F.col("is_known").isNull()
        site_deltas = site_visitors.groupBy(*self._SITE_DAY).agg(
            F.sum("n_visits").alias("n_visits"), F.count_if(is_new).alias("n_users")
        )
        target_deltas = site_deltas.join(self._targets, ["lat", "lon"])
        run_concurrently(
            self.spark,
            lambda: self._seen.write(site_visitors.filter(is_new), batch_id),
            lambda: self._days.add(materialize(target_deltas), batch_id),
        )

    def result(self) -> DataFrame:
        return self._days.read()


class TargetReports(StreamingJob):
    """Append each incoming target's density, diversity and competition from a static map index."""

    def __init__(
        self, spark: SparkSession, folder: str, amenity_index: AmenityIndex
    ) -> None:
        super().__init__(spark, folder)
        self._amenities = amenity_index
        schema = ", ".join(f"{name} long" for name in ("target_id", *METRIC_COLUMNS))
        self._reports = self.table("reports", schema, part=F.lit(0))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("target_id", "lat", "lon", "amenity")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._reports.write(self._amenities.report(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._reports.read()
