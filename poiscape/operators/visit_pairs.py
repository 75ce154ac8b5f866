"""Find and count visit pairs, where a user stays at one location and later at another nearby.

Two visits by the same user form a *pair* if the first ends strictly before the second starts,
their latitudes differ and they are at most a given distance apart. A *route* is the ordered pair
of their exact coordinates.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiscape.functions.geo import distance_m
from poiscape.operators.skew import lookup, with_next_row
from poiscape.operators.spatial import radius_join
from poiscape.operators.timelines import with_n_pairs, with_running_counts
from poiscape.operators.visits import VISIT_COLUMNS
from poiscape.workspace import materialize

ROUTE_KEY = ("lat1", "lon1", "lat2", "lon2")
MAX_STEP_M = 1_500
# Distances between visits use a slightly larger Earth radius than other distances.
STEP_EARTH_RADIUS_M = 6_372_800.0

# Users with more visits than this are "busy", and their timelines are split by day.
BUSY_VISITS = 4_096
# If a user has more locations than this, it is worth identifying locations visited only once.
MANY_PLACES = 512

_USER_KEY = ("user_id",)
_DEFAULT_KIND_PAIRS = ((0, 0),)
_USER_BUCKETS = 2**22
_DAY_SECONDS = 86_400
_ALL_TIME_PERIOD = -(2**62)


class PairFilter(NamedTuple):
    """Restrict counting to visit pairs whose ``kind`` values match an entry in ``couples``."""

    kind: Column
    couples: Collection[tuple[int, int]]


def count_pairs(
    visits: DataFrame,
    max_metres: float = MAX_STEP_M,
    *,
    per: Sequence[str] = _USER_KEY,
    weight: Column | int = 1,
    wanted: PairFilter | None = None,
    heavy_users: DataFrame | None = None,
) -> DataFrame:
    """Count the pairs on each route without enumerating them.

    Works per location rather than per visit: a user's nearby locations are joined, and a timeline
    search counts the ends at the origin that precede each start at the destination. The output
    has the ``per`` columns, the route key, ``distance_m`` and ``n_pairs``. A user's route can span
    several rows, so callers must sum ``n_pairs``.

    Each row of ``visits`` represents ``weight`` visits, and the input is scanned more than once.
    Kind combinations excluded by ``wanted`` are never joined, so they add no cost. Pass
    ``heavy_users`` to save a scan if the users have already been profiled.
    """
    visits = _with_is_busy(visits, per, heavy_users or _find_heavy_users(visits, per))
    kind, kind_pairs = wanted or PairFilter(F.lit(0), _DEFAULT_KIND_PAIRS)
    timelines = materialize(_build_timelines(visits, per, F.lit(weight), kind))
    routes = _count_route_pairs(timelines, max_metres, per, kind_pairs)
    return routes.select(*per, *ROUTE_KEY, "distance_m", "n_pairs")


def _count_route_pairs(
    timelines: DataFrame,
    max_metres: float,
    per: Sequence[str],
    kind_pairs: Collection[tuple[int, int]] = _DEFAULT_KIND_PAIRS,
) -> DataFrame:
    """Return the routes that have at least one pair, with the count in ``n_pairs``.

    The ``lane`` join key enforces ``kind_pairs``. Origins use their own kind as the lane, and
    destinations are replicated for every kind they can pair with.
    """
    symmetric_pairs = sorted(
        {*kind_pairs, *((right, left) for left, right in kind_pairs)}
    )
    compatible_kinds = F.array(
        *(
            F.when(F.col("kind") == kind, other_kind)
            for kind, other_kind in symmetric_pairs
        )
    )
    origins = timelines.filter(F.size("ends") > 0).withColumnRenamed("kind", "lane")
    destinations = timelines.filter(F.size("starts") > 0).withColumn(
        "lane", F.explode(compatible_kinds)
    )
    routes = radius_join(
        origins.drop("starts", "n_started", "has_last_start"),
        destinations.dropna(subset="lane").drop(
            "kind", "ends", "n_ended", "has_first_end"
        ),
        max_metres,
        on=[*per, "lane", "period"],
        inclusive=True,
        earth_radius=STEP_EARTH_RADIUS_M,
    ).withColumnsRenamed(dict(zip(("lat", "lon", "other_lat", "other_lon"), ROUTE_KEY)))
    has_pairs = F.get("ends", 0) < F.get("starts", F.size("starts") - 1)
    routes_with_pairs = routes.filter((F.col("lat1") != F.col("lat2")) & has_pairs)
    return with_n_pairs(routes_with_pairs.drop("lane", "period"))


def _find_heavy_users(visits: DataFrame, per: Sequence[str]) -> DataFrame:
    """Find the few users flagged ``is_busy`` or ``has_many_places``, in a single pass."""
    n_locations = F.approx_count_distinct(F.xxhash64("lat", "lon"), rsd=0.2)
    users = visits.groupBy(*per).agg(
        (F.count("*") > BUSY_VISITS).alias("is_busy"),
        (n_locations > MANY_PLACES).alias("has_many_places"),
    )
    return materialize(users.filter(F.col("is_busy") | F.col("has_many_places")))


def _with_is_busy(
    visits: DataFrame, per: Sequence[str], heavy_users: DataFrame
) -> DataFrame:
    """Flag the visits of busy users without shuffling the visits by user.

    Users are matched by hash bucket, so at most ``_USER_BUCKETS`` values are broadcast. A user
    whose bucket collides with a busy user's is also flagged, which does not affect the results.
    """
    bucket = F.pmod(F.xxhash64(*per), _USER_BUCKETS).alias("bucket")
    busy_buckets = (
        heavy_users.filter(F.col("is_busy")).select(bucket, "is_busy").distinct()
    )
    flagged_visits = visits.select("*", bucket).join(
        F.broadcast(busy_buckets), "bucket", "left"
    )
    return flagged_visits.fillna({"is_busy": False})


def _build_timelines(
    visits: DataFrame, per: Sequence[str], weight: Column, kind: Column
) -> DataFrame:
    """Build bounded ``ends`` and ``starts`` timelines per user, ``kind``, location and ``period``.

    Most users have a single period. A busy user has one per day at second granularity, for
    same-day pairs, plus one at day granularity, for cross-day pairs. This keeps the arrays from
    growing with the number of visits.
    """
    group_keys = [*per, "kind", "lat", "lon"]
    all_time_period = F.lit(_ALL_TIME_PERIOD).alias("period")
    times = {"end": F.unix_seconds("end_ts"), "start": F.unix_seconds("start_ts")}
    visits = visits.withColumns({"kind": kind, "n": weight.cast("long")}).filter(
        F.col("n") > 0
    )

    def build_tick_structs(name: str) -> list[Column]:
        day = F.floor(times[name] / _DAY_SECONDS)
        is_end = F.lit(name == "end").alias("is_end")
        return [
            F.struct(day.alias("period"), times[name].alias("tick"), is_end),
            F.struct(all_time_period, day.alias("tick"), is_end),
        ]

    event_columns = (
        F.struct(time.alias("tick"), "n").alias(name) for name, time in times.items()
    )
    regular_user_events = visits.filter(~F.col("is_busy")).select(
        *group_keys, all_time_period, *event_columns
    )
    event = F.struct("tick", "n")
    is_end = F.col("is_end")
    busy_user_events = (
        visits.filter(F.col("is_busy"))
        .select(
            *group_keys,
            "n",
            F.inline(F.array(*build_tick_structs("end"), *build_tick_structs("start"))),
        )
        .groupBy(*group_keys, "period", "tick", "is_end")
        .agg(F.sum("n").alias("n"))
        .select(*group_keys, "period", F.when(is_end, event), F.when(~is_end, event))
    )
    grouped_events = regular_user_events.union(busy_user_events).groupBy(
        *group_keys, "period"
    )
    return with_running_counts(
        grouped_events.agg(
            F.collect_list("end").alias("ends"), F.collect_list("start").alias("starts")
        )
    )


def materialize_visits(visits: DataFrame) -> DataFrame:
    """Materialize only the columns needed for pairing, which scans them several times."""
    return materialize(visits.select(*VISIT_COLUMNS))


def count_candidate_pairs(
    visits: DataFrame, max_metres: float, per: Sequence[str] = _USER_KEY
) -> DataFrame:
    """Count pairs on a superset of the routes that can become stay points.

    A route between two locations that are each visited once has at most one pair. Pruning these
    routes avoids a self-join of a long raw GPS track whose coordinates never repeat.
    """
    heavy_users = _find_heavy_users(visits, per)
    if heavy_users.filter(F.col("has_many_places")).isEmpty():
        return count_pairs(visits, max_metres, per=per, heavy_users=heavy_users)
    location_keys = [name for name in (*per, "lat", "lon") if name != "user_id"]
    repeated_locations = (
        visits.groupBy(*location_keys).count().filter(F.col("count") > 1)
    )
    flagged_visits = materialize(
        lookup(visits, repeated_locations, location_keys, "left")
    )
    repeat_filter = PairFilter(F.col("count").isNotNull().cast("int"), [(1, 1), (1, 0)])
    return count_pairs(
        flagged_visits,
        max_metres,
        per=per,
        wanted=repeat_filter,
        heavy_users=heavy_users,
    )


def aggregate_user_routes(pair_counts: DataFrame) -> DataFrame:
    """Sum pair counts into one row per user and route."""
    return pair_counts.groupBy("user_id", *ROUTE_KEY).agg(
        F.sum("n_pairs").alias("n_pairs"), F.max("distance_m").alias("distance_m")
    )


def count_visit_pairs(visits: DataFrame, max_metres: float = MAX_STEP_M) -> DataFrame:
    """Count all pairs of long visits, returning one row per user and route with ``n_pairs``."""
    return aggregate_user_routes(count_pairs(materialize_visits(visits), max_metres))


def summarize_user_pairs(
    visits: DataFrame, max_metres: float = MAX_STEP_M
) -> DataFrame:
    """Compute each user's long visit, pair and distinct route counts, and mean pair distance.

    Routes are aggregated within the tasks that produce them and are never materialized or
    shuffled. A route with pairs in several periods is counted once, in the period containing both
    the earliest end at its origin and the latest start at its destination.
    """
    visits = materialize_visits(visits)
    flagged_visits = _with_is_busy(
        visits, _USER_KEY, _find_heavy_users(visits, _USER_KEY)
    )
    period = F.col("period")
    n_pairs = F.col("n_pairs")
    location_window = Window.partitionBy(
        "user_id", "lat", "lon", period == _ALL_TIME_PERIOD
    )
    boundary_flags = {
        "has_first_end": period
        == F.min(F.when(F.size("ends") > 0, period)).over(location_window),
        "has_last_start": period
        == F.max(F.when(F.size("starts") > 0, period)).over(location_window),
    }
    timelines = materialize(
        _build_timelines(flagged_visits, _USER_KEY, F.lit(1), F.lit(0)).withColumns(
            boundary_flags
        )
    )
    pair_stats = (
        _count_route_pairs(timelines, max_metres, _USER_KEY)
        .groupBy("user_id")
        .agg(
            F.sum(n_pairs).alias("n_pairs"),
            F.count_if(F.col("has_first_end") & F.col("has_last_start")).alias(
                "n_routes"
            ),
            (F.sum(n_pairs * F.col("distance_m")) / F.sum(n_pairs)).alias(
                "mean_distance_m"
            ),
        )
    )
    visit_counts = visits.groupBy("user_id").agg(F.count("*").alias("n_long_visits"))
    return visit_counts.join(pair_stats, "user_id", "left").fillna(
        0, ["n_pairs", "n_routes"]
    )


def find_consecutive_pairs(
    visits: DataFrame, max_metres: float = MAX_STEP_M
) -> DataFrame:
    """Return the pairs formed by each user's consecutive long visits. Requires ``visit_id``."""
    visits_with_next = with_next_row(
        visits.select("visit_id", *VISIT_COLUMNS),
        ["user_id"],
        ["start_ts", "end_ts", "visit_id"],
    )
    coordinates = [F.col(name) for name in ("lat", "lon", "next.lat", "next.lon")]
    candidates = visits_with_next.filter(
        F.col("end_ts") < F.col("next.start_ts")
    ).select(
        "visit_id",
        F.col("next.visit_id").alias("next_visit_id"),
        "user_id",
        *(coordinate.alias(name) for coordinate, name in zip(coordinates, ROUTE_KEY)),
        distance_m(*coordinates, STEP_EARTH_RADIUS_M).alias("distance_m"),
    )
    return candidates.filter(
        (F.col("lat1") != F.col("lat2")) & (F.col("distance_m") <= max_metres)
    )
