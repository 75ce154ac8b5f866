"""The RDF vocabulary: IRIs used to interpret the triples in a dump."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Vocabulary:
    """Prefixes and predicates of the input graphs and of the published clusters.

    Predicate spelling varies by provider. ``geometry``, ``category``, ``term_label`` and
    ``review_category`` therefore match case-insensitively (ASCII only), and ``rating`` and
    ``amenity`` match as substrings. The visit predicates match exactly.
    """

    poi_prefix: str = "http://poi.example/id/poi/"
    poi_geometry_suffix: str = "/geometry"
    # Sub-resources to include when extracting a POI from a dump.
    poi_parts: tuple[str, ...] = (
        "/address",
        "/phone",
        "/geometry",
        "/name",
        "/accuracy_info",
        "/brandname",
    )
    term_prefix: str = "http://poi.example/id/term/"
    geometry: str = "http://geo.example/ont#asWKT"
    category: str = "http://poi.example/def#category"
    term_label: str = "http://poi.example/def#termValue"

    review_category: str = "http://poi.example/hasReviewCategory"
    rating: str = "http://poi.example/hasRating"

    node_prefix: str = "http://map.example/node/"
    node_geometry_suffix: str = "/geom"
    way_prefix: str = "http://map.example/way/"
    relation_prefix: str = "http://map.example/relation/"
    amenity: str = "http://map.example/wiki/Key:amenity"

    # Regex matching the full subject of a visit. The first group captures the user ID.
    visit_subject: str = r"http://track\.example/user/([^/]+)/visit/[0-9]{1,18}"
    visit_latitude: str = "http://track.example/def#latitude"
    visit_longitude: str = "http://track.example/def#longitude"
    visit_start: str = "http://track.example/def#startTime"
    visit_end: str = "http://track.example/def#endTime"

    cluster_poi_prefix: str = "http://clustering.example/poi/"
    cluster_categories: str = "http://clustering.example/hasCategories"
    cluster_coordinate: str = "http://clustering.example/hasCoordinate/"

    @classmethod
    def from_json(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a local JSON file whose fields override the defaults."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        if "poi_parts" in overrides:
            overrides["poi_parts"] = tuple(overrides["poi_parts"])
        return cls(**overrides)


DEFAULT_VOCABULARY = Vocabulary()
