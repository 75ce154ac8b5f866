"""Schemas for the tables in a data directory, each stored as ``<name>.parquet``.

Passing an explicit schema to the reader avoids a schema inference job.
"""

LINES_SCHEMA = "line_id long, file_name string, line string"
CLUSTER_DOCS_SCHEMA = "doc_id long, file_name string, body string"
POI_REQUESTS_SCHEMA = "request_id long, poi_ref string"
SITE_TARGETS_SCHEMA = (
    "target_id long, lon double, lat double, amenity string, category string"
)
VISITS_SCHEMA = (
    "visit_id long, user_id string, lat double, lon double, "
    "start_ts timestamp, end_ts timestamp, received_ts timestamp"
)
VENUES_SCHEMA = (
    "poi_id long, lon double, lat double, categories array<string>, rating double"
)
VENUE_CLUSTERS_SCHEMA = "poi_id long, run_name string, cluster_id long"
VENUE_PAIRS_SCHEMA = "src long, dst long, similarity double"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"

LINE_TABLES = ("poi_lines", "review_lines", "map_lines", "visit_lines")

SCHEMAS = {
    **dict.fromkeys(LINE_TABLES, LINES_SCHEMA),
    "cluster_docs": CLUSTER_DOCS_SCHEMA,
    "poi_requests": POI_REQUESTS_SCHEMA,
    "site_targets": SITE_TARGETS_SCHEMA,
    "visits": VISITS_SCHEMA,
    "venues": VENUES_SCHEMA,
    "venue_clusters": VENUE_CLUSTERS_SCHEMA,
    "venue_pairs": VENUE_PAIRS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}
