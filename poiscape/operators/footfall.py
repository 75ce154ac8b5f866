"""Predict a site's footfall from the map features of its neighbourhood.

The model is a ridge regression of ln(1 + visits) on density, diversity and competition. It needs
only their means and covariances, computed in a single aggregation over the sites. It is evaluated
with leave-one-out cross-validation, which has a closed form and needs no refitting (Allen 1974).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.operators.neighbourhoods import RADIUS_M
from poiscape.operators.point_tree import PointTree
from poiscape.operators.skew import lookup

FEATURES = ("n_neighbours", "n_kinds", "competitor_pct")
L2_PENALTY = 1.0


def with_visit_counts(
    sites: DataFrame, visits: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """Add ``n_visits``, the number of visits strictly within the radius of each site.

    ``sites`` must be materialized and have valid coordinates.
    """
    visit_counts = visits.groupBy("lat", "lon").agg(F.count("*").alias("n_visits"))
    nearby = PointTree(visit_counts, radius_m).totals(
        sites.select("lat", "lon").distinct(), ["n_visits"]
    )
    return lookup(sites, nearby, ["lat", "lon"], "left").fillna(0, ["n_visits"])


def target_column() -> Column:
    """Return the regression target, ln(1 + ``n_visits``)."""
    return F.log1p("n_visits")


def _feature_columns() -> list[Column]:
    return [F.zeroifnull(name).cast("double") for name in FEATURES]


def _dot(weights: np.ndarray, columns: list[Column]) -> Column:
    return sum(float(weight) * column for weight, column in zip(weights, columns))


@dataclass(frozen=True)
class FootfallModel:
    """A fitted ``intercept`` and feature ``weights``, with the statistics for cross-validation."""

    intercept: float
    weights: np.ndarray
    n_sites: int
    means: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(cls, sites: DataFrame, penalty: float = L2_PENALTY) -> FootfallModel:
        """Minimise the sum of squared errors plus ``penalty`` times the sum of squared weights.

        Null features are treated as 0.
        """
        if penalty <= 0:
            raise ValueError("the penalty must be positive")
        columns = [*_feature_columns(), target_column()]
        covariances = (F.covar_pop(x, y) for x in columns for y in columns)
        moments = F.count("*"), F.array(*map(F.avg, columns)), F.array(*covariances)
        n_sites, *stats = sites.agg(*moments).first()
        means, flat_covariances = (
            np.nan_to_num(np.array(stat, float)) for stat in stats
        )
        scatter = n_sites * flat_covariances.reshape(len(columns), -1)
        precision = np.linalg.inv(scatter[:-1, :-1] + penalty * np.eye(len(FEATURES)))
        weights = precision @ scatter[:-1, -1]
        return cls(
            float(means[-1] - weights @ means[:-1]),
            weights,
            n_sites,
            means[:-1],
            precision,
        )

    def fitted(self) -> Column:
        """Return the predicted value of :func:`target_column` for any site."""
        return self.intercept + _dot(self.weights, _feature_columns())

    def held_out(self) -> Column:
        """Return a training site's leave-one-out prediction, or null with fewer than two sites."""
        if self.n_sites < 2:
            return F.lit(None).cast("double")
        centred = [
            feature - float(mean)
            for feature, mean in zip(_feature_columns(), self.means)
        ]
        quadratic_form = sum(
            x * _dot(row, centred) for x, row in zip(centred, self.precision)
        )
        leverage = 1 / self.n_sites + quadratic_form
        return target_column() - (target_column() - self.fitted()) / (1 - leverage)
