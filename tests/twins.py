"""Map each query that has a single correct result to its reference SQL."""

from poiscape.plans import (
    clustering,
    clustering_sql,
    clusters,
    clusters_sql,
    mobility,
    mobility_sql,
    pois,
    pois_sql,
    rdf,
    rdf_sql,
    scores,
    scores_sql,
    similarity,
    similarity_sql,
    sites,
    sites_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    rdf.read_ntriples: rdf_sql.READ_NTRIPLES,
    rdf.read_ntriples_dir: rdf_sql.READ_NTRIPLES_DIR,
    rdf.validate_ntriples: rdf_sql.VALIDATE_NTRIPLES,
    rdf.write_ntriples: rdf_sql.WRITE_NTRIPLES,
    rdf.match_triples: rdf_sql.MATCH_TRIPLES,
    rdf.distinct_triples: rdf_sql.DISTINCT_TRIPLES,
    rdf.merge_review_graph: rdf_sql.MERGE_REVIEW_GRAPH,
    rdf.extract_poi_subgraph: rdf_sql.EXTRACT_POI_SUBGRAPH,
    rdf.extract_region_subgraph: rdf_sql.EXTRACT_REGION_SUBGRAPH,
    pois.poi_coordinates: pois_sql.POI_COORDINATES,
    pois.pois_in_box: pois_sql.POIS_IN_BOX,
    pois.category_links: pois_sql.CATEGORY_LINKS,
    pois.term_labels: pois_sql.TERM_LABELS,
    pois.poi_term_ids: pois_sql.POI_TERM_IDS,
    pois.build_pois: pois_sql.BUILD_POIS,
    pois.poi_reviews: pois_sql.POI_REVIEWS,
    pois.enrich_pois: pois_sql.ENRICH_POIS,
    pois.poi_build_audit: pois_sql.POI_BUILD_AUDIT,
    pois.dataset_counts: pois_sql.DATASET_COUNTS,
    pois.node_coordinates: pois_sql.NODE_COORDINATES,
    pois.node_amenities: pois_sql.NODE_AMENITIES,
    pois.build_map_pois: pois_sql.BUILD_MAP_POIS,
    pois.link_pois_to_map: pois_sql.MAP_LINKS,
    mobility.visits_from_triples: mobility_sql.VISITS_FROM_TRIPLES,
    mobility.detect_stay_points: mobility_sql.DETECT_STAY_POINTS,
    mobility.long_visits: mobility_sql.LONG_VISITS,
    mobility.visit_pairs: mobility_sql.VISIT_PAIRS,
    mobility.visit_pairs_per_user: mobility_sql.VISIT_PAIRS_PER_USER,
    mobility.consecutive_visit_pairs: mobility_sql.CONSECUTIVE_VISIT_PAIRS,
    mobility.stay_points: mobility_sql.STAY_POINTS,
    mobility.stay_points_consecutive: mobility_sql.STAY_POINTS_CONSECUTIVE,
    mobility.top_stay_points: mobility_sql.TOP_STAY_POINTS,
    mobility.stay_point_threshold_sweep: mobility_sql.STAY_POINT_THRESHOLD_SWEEP,
    mobility.stay_regions: mobility_sql.STAY_REGIONS,
    sites.neighbourhood_report: sites_sql.NEIGHBOURHOOD_REPORT,
    sites.neighbourhood_report_targets: sites_sql.NEIGHBOURHOOD_REPORT_TARGETS,
    sites.rank_candidate_sites: sites_sql.RANK_CANDIDATE_SITES,
    sites.stay_point_neighbourhoods: sites_sql.STAY_POINT_NEIGHBOURHOODS,
    sites.venue_neighbourhoods: sites_sql.VENUE_NEIGHBOURHOODS,
    sites.venues_within_radius: sites_sql.VENUES_WITHIN_RADIUS,
    sites.interesting_venues: sites_sql.INTERESTING_VENUES,
    sites.venue_footfall: sites_sql.VENUE_FOOTFALL,
    sites.match_category: sites_sql.MATCH_CATEGORY,
    sites.nearest_competitor: sites_sql.NEAREST_COMPETITOR,
    sites.clusters_near: sites_sql.CLUSTERS_NEAR,
    sites.site_verdicts: sites_sql.SITE_VERDICTS,
    sites.recommend_sites: sites_sql.RECOMMEND_SITES,
    similarity.jaccard_pairs: similarity_sql.JACCARD_PAIRS,
    similarity.approx_similar_sets: similarity_sql.SIMILAR_SETS,
    similarity.jaccard_distance_matrix: similarity_sql.JACCARD_DISTANCE_MATRIX,
    similarity.similar_venues_top_k: similarity_sql.SIMILAR_VENUES_TOP_K,
    similarity.similar_venues_nearby: similarity_sql.SIMILAR_VENUES_NEARBY,
    similarity.similarity_components: similarity_sql.SIMILARITY_COMPONENTS,
    similarity.power_iteration_scores: similarity_sql.POWER_ITERATION_SCORES,
    similarity.category_power_scores: similarity_sql.CATEGORY_POWER_SCORES,
    clustering.encode_multi_hot: clustering_sql.ENCODE_MULTI_HOT,
    clustering.find_dense_areas: clustering_sql.DENSE_AREAS,
    clusters.attach_clusters: clusters_sql.ATTACH_CLUSTERS,
    clusters.cluster_members: clusters_sql.CLUSTER_MEMBERS,
    clusters.clusters_by_size: clusters_sql.CLUSTERS_BY_SIZE,
    clusters.cluster_profiles: clusters_sql.CLUSTER_PROFILES,
    clusters.assign_new_venues: clusters_sql.ASSIGN_NEW_VENUES,
    clusters.read_cluster_docs: clusters_sql.READ_CLUSTER_DOCS,
    clusters.validate_cluster_docs: clusters_sql.VALIDATE_CLUSTER_DOCS,
    clusters.cluster_json_to_csv: clusters_sql.CLUSTER_JSON_TO_CSV,
    clusters.write_clusters_json: clusters_sql.WRITE_CLUSTERS_JSON,
    clusters.write_clusters_csv: clusters_sql.WRITE_CLUSTERS_CSV,
    clusters.clusters_to_triples: clusters_sql.CLUSTERS_TO_TRIPLES,
    scores.cluster_contingency: scores_sql.CLUSTER_CONTINGENCY,
    scores.cluster_purity: scores_sql.CLUSTER_PURITY,
    scores.cluster_nmi: scores_sql.CLUSTER_NMI,
    scores.cluster_pair_scores: scores_sql.CLUSTER_PAIR_SCORES,
    scores.cluster_f_score_majority: scores_sql.CLUSTER_F_SCORE_MAJORITY,
    scores.write_metrics_csv: scores_sql.WRITE_METRICS_CSV,
    scores.score_cluster_docs: scores_sql.SCORE_CLUSTER_DOCS,
    scores.run_agreement: scores_sql.RUN_AGREEMENT,
    streams.stream_ingest_triples: streams_sql.INGESTED_TRIPLES,
    streams.stream_visit_assembly: mobility_sql.VISITS_FROM_TRIPLES,
    streams.stream_review_upsert: streams_sql.POIS_WITH_REVIEWS,
    streams.stream_stay_points: mobility_sql.STAY_POINTS,
    streams.stream_target_footfall: streams_sql.TARGET_FOOTFALL,
    streams.stream_neighbourhood_report: sites_sql.NEIGHBOURHOOD_REPORT_TARGETS,
}
