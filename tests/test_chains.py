"""Tests for jobs that cluster a dump and read their export back, using hard-to-serialize labels."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from poiscape.plans import clustering, sites
from poiscape.plans.mobility_sql import DETECT_STAY_POINTS
from poiscape.plans.pois_sql import ENRICH_POIS
from poiscape.plans.sites import PLANNED_CATEGORY
from tests import dense
from tests.support import assert_same_rows, run_sql, collect_tuples


def test_csv_matches_smallest_exported_cluster(spark, awkward_dir, crowded):
    pois = collect_tuples(run_sql(awkward_dir, ENRICH_POIS))
    result = clustering.cluster_dumps_to_csv(spark, awkward_dir).toArrow()
    cluster_by_poi = {poi_id: cluster for poi_id, cluster, *_ in collect_tuples(result)}
    sizes = Counter(cluster_by_poi.values())
    clusters_by_size = sorted(sizes, key=lambda cluster: (sizes[cluster], cluster))

    expected = []
    for poi_id, lon, lat, labels, *_ in pois:
        size_rank = clusters_by_size.index(cluster_by_poi[poi_id])
        csv_fields = (None,) * 3 if size_rank else (lat, lon, ";".join(labels) or None)
        expected.append((poi_id, cluster_by_poi[poi_id], size_rank, *csv_fields))
    assert_same_rows(result, expected)
    scores = dense.power_iteration(dense.jaccard_matrix([poi[3] for poi in pois]))
    assert (
        dense.unexplained_variance_ratio(
            scores, np.array([cluster_by_poi[poi[0]] for poi in pois])
        )
        < 0.05
    )


def test_site_recommendations_match_returned_clusters(spark, sample_dir):
    pois = collect_tuples(run_sql(sample_dir, ENRICH_POIS))
    rows = collect_tuples(sites.advise_sites_from_dumps(spark, sample_dir))
    result_by_poi = {row[1]: row[2:5] for row in rows if row[0] == "poi"}
    points, clusters = np.hsplit(np.array([result_by_poi[poi[0]] for poi in pois]), [2])
    assert dense.category_scaling_quality([poi[3] for poi in pois], points) > 0.99
    assert (
        len(result_by_poi) == len(pois)
        and dense.nearest_centroid_fraction(points, clusters.ravel()) >= 0.85
    )

    def evaluate_site(*lat_lon):
        precision = Decimal("0.001")
        lat, lon = (
            float(Decimal(repr(value)).quantize(precision, ROUND_HALF_UP))
            for value in lat_lon
        )
        nearby_pois = (
            p
            for p in pois
            if lat - 0.05 <= p[2] < lat + 0.05 and lon - 0.05 < p[1] < lon + 0.05
        )
        nearby_clusters = {result_by_poi[poi[0]][2] for poi in nearby_pois}
        competitor_ratings = [
            p[4]
            for p in pois
            if result_by_poi[p[0]][2] in nearby_clusters
            and PLANNED_CATEGORY in str(p[3])
        ]
        max_rating = max(competitor_ratings, default=None)
        return (
            len(nearby_clusters),
            len(competitor_ratings),
            max_rating,
            (max_rating or 0) <= 3 if nearby_clusters else None,
        )

    stay_points = collect_tuples(run_sql(sample_dir, DETECT_STAY_POINTS))
    expected = {
        (*point[:4], point[6], *evaluate_site(*point[4:6])) for point in stay_points
    }
    assert Counter(row[5:] for row in rows if row[0] == "site") == Counter(expected)
