"""A small test dataset with a high density of edge cases.

All data, including the malformed lines and documents, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from poiscape.sources.tables import SCHEMAS
from poiscape.vocabulary import DEFAULT_VOCABULARY as WORDS
from tests.support import make_arrow_table

COMMON_LABELS = [
    "Bar",
    "Barber",
    "bar",
    "Wine Bar",
    "Beer,Garden",
    "Indian Resturant",
    "Shop",
]
EDGE_CASE_LABELS = [
    *(
        "",
        " padded ",
        "a;b",
        "a",
        "b",
        'say "hi"',
        "back\\slash\\",
        "tab\there",
        "#hash",
    ),
    *(
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "Caf\u00e9",
        "Cafe\u0301",
        "\uff21",
        "\U0001f37a",
    ),
]
LABELS = COMMON_LABELS + EDGE_CASE_LABELS
AMENITIES = ["bar", "barber", "Bar", "cafe", "", "b.r", "bar;pub", "caf\u00e9"]
RUN_NAMES = [
    "sector",
    "trade_area",
    "one",
    "singles",
    "",
    'odd/"name", \u00fc',
    "#first",
]
FILE_NAMES = [
    *(
        "a.nt",
        "b_success.nt",
        "c.crc.nt",
        "_extra.nt",
        ".hidden.nt",
        "x y+z%20:[1]*.nt",
    ),
    *("plain.nt.gz", "\u00fc.nt", "_SUCCESS", ".a.nt.crc", "b.CRC"),
]
IDS = [0, *range(1, 40), 2**31, 2**32 + 5, 999_999_999_999_999_999]

# (lat, lon): a city centre, both sides of the date line, both poles and the origin.
BASE_COORDINATES = [
    (48.20817, 16.37383),
    (-17.0, 179.9995),
    (-17.0, -179.9995),
    (89.999, 0),
    (-90, 0),
    (0, 0),
]
INVALID_COORDINATES = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 1.0),
    (91.0, 0.0),
    (0.0, -180.5),
]

MALFORMED_LINES = [
    "",
    " \t# only a comment",
    "<a> <b> .",
    "<a> <b> <c>",
    "<a b> <c> <d> .",
    '<a> <b> "bad \\q" .',
    '<a> <b> "surrogate \\uD83D\\uDE00" .',
    '<a> <b> "too high \\U00110000" .',
    '<a> <b> "x"@ .',
    '"literal" <b> <c> .',
    "<a> _:b <c> .",
]
EDGE_CASE_LINES = [
    '_:a<b>"no spaces".# comment \u2028 with a separator',
    "\t_:a_1 <b> _:c.",
    '<a> <b> ""^^<t> .',
    '<a#x> <b> "^^<t> . # @en \\" \\\\n \\\' \\b\\f \\u0000 \\uFEFF \\U0001F600"@de-AT .',
    '<a> <b> "' + "long \\t\u00e9" * 30_000 + '" .',
]
UNREADABLE_DOCUMENTS = [
    *(
        None,
        "",
        "null",
        "[]",
        '[{"clusters": []}]',
        '{"clusters": [',
        "{} trailing",
        "{}{}",
    ),
    *("{}, {}", "{'clusters': []}", '{"numOfClusters": "1"}', '{"numOfClusters": 1.5}'),
    '{"clusters": {}}',
    '{"clusters": [{"poi_in_cluster": [{"review": "4"}]}]}',
    '{"clusters": [{"poi_in_cluster": [{"categories": {"categories": ["a", 1]}}]}]}',
]
SPARSE_DOCUMENTS = [
    "{}",
    '{"numOfClusters": 0, "unknown": [1]}',
    '{"numOfClusters": 1, "clusterSizes": [null], "clusters": [{}]}',
    '{"numOfClusters": 2, "clusterSizes": [2, 0], "clusters": [null, {"poi_in_cluster": '
    '[null, {}, {"categories": {}, "coordinate": {"latitude": 1}}]}, {"poi_in_cluster": null}]}',
]


class EdgeCaseGenerator:
    """Generates the rows of each table in a method named after that table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.places = [
            self._near(centre) for centre in BASE_COORDINATES for _ in range(5)
        ]
        self.venue_ids = [*IDS, -7, *range(100, 330)]

    def _near(self, centre: tuple[float, float]) -> tuple[float, float]:
        lat, lon = (self.random.gauss(degrees, 0.001) for degrees in centre)
        if abs(centre[0]) > 89:
            lat = math.copysign(90 - abs(90 - abs(lat)), lat)
            lon = self.random.uniform(-180, 180)
        return round(lat, 6), round((lon + 180) % 360 - 180, 6)

    def _position(self) -> tuple[float | None, float | None]:
        draw = self.random.random()
        if draw < 0.07:
            return self.pick(INVALID_COORDINATES)
        if draw < 0.3:
            return self.pick(self.places)
        if draw < 0.5:
            # Points on, or half a step from, the edges of each other's bounding boxes.
            lat, lon = (
                self.pick([-0.1, -0.05, 0, 0.0005, 0.001, 0.05, 0.051])
                for _ in range(2)
            )
            return round(-33.3 + lat, 4), round(1.1 + lon, 4)
        return self._near(self.pick(BASE_COORDINATES))

    def _labels(self) -> list[str | None] | None:
        size = self.pick([0, 1, 1, 2, 2, 2, 3, 3, 4, 6, 14, 20])
        pool = self.pick([COMMON_LABELS, [*LABELS, None]])
        return (
            self.random.choices(pool, k=size) if self.random.random() > 0.03 else None
        )

    def _literal(self, value: object) -> str:
        quoted = json.dumps(str(value), ensure_ascii=False)
        return quoted + self.pick(["", "", "@en", "^^<http://types.example/t>"])

    def _point(self) -> str:
        lat, lon = self._position()
        return self._literal(
            self.pick([f"POINT({lon} {lat})", f"POINT ({lon} {lat})"] * 8 + ["?"])
        )

    def _times(self, *counts: int) -> range:
        return range(self.pick(counts))

    def _id(self, number: int) -> str:
        return self.pick([str(number)] * 20 + [f"00{number}", f"x{number}"])

    def _spelled(self, iri: str) -> str:
        return self.pick(
            [iri] * 12 + [iri.upper(), f"{iri}Count", iri.replace("K", "\u212a")]
        )

    def _dump(self, triples: list[tuple[str, str, str]]) -> list[tuple]:
        lines = [
            f"<{subject}> <{predicate}> {term} ."
            for subject, predicate, term in triples
        ]
        lines += (
            self.random.sample(lines, len(lines) // 10)
            + MALFORMED_LINES
            + EDGE_CASE_LINES * 2
        )
        self.random.shuffle(lines)
        file_names = FILE_NAMES + FILE_NAMES[:1] * 30
        return [
            (line_id, self.pick(file_names), line) for line_id, line in enumerate(lines)
        ]

    def _reviews(self, poi_ids: list[int]) -> list[tuple[str, str, str]]:
        ratings = [1, "4.5", "+3.0", "1e1", "-2", "NaN", "4,5", "1e999", " 5", ".5"]
        return [
            (
                WORDS.poi_prefix + self._id(poi),
                self._spelled(iri),
                self._literal(self.pick(values)),
            )
            for poi in poi_ids
            for iri, values in (
                (WORDS.review_category, LABELS),
                (WORDS.rating, ratings),
            )
            for _ in self._times(0, 1, 2, 3)
        ]

    def poi_lines(self) -> list[tuple]:
        triples = self._reviews(IDS[:8])
        for poi in IDS:
            subject = WORDS.poi_prefix + self._id(poi)
            triples += [
                (f"{subject}/{part}", "has", '"x"') for part in ("name", "hours")
            ]
            for _ in self._times(0, 1, 1, 1, 2, 3):
                predicate = self._spelled(WORDS.geometry)
                triples.append((f"{subject}/geometry", predicate, self._point()))
            for _ in self._times(0, 1, 2, 3, 4):
                term = WORDS.term_prefix + self._id(self.random.randrange(15))
                term_ref = self.pick([f"<{term}>"] * 9 + [f'"{term}"'])
                triples.append((subject, self._spelled(WORDS.category), term_ref))
        for term in range(14):
            for _ in self._times(1, 1, 2, 3):
                label = self._literal(self.pick(LABELS))
                predicate = self._spelled(WORDS.term_label)
                triples.append((f"{WORDS.term_prefix}{term}", predicate, label))
        return self._dump(triples)

    def review_lines(self) -> list[tuple]:
        return self._dump(self._reviews([*IDS, 500, 501]))

    def map_lines(self) -> list[tuple]:
        triples = []
        for node in range(260):
            subject = self.pick(
                [WORDS.node_prefix] * 9 + [WORDS.way_prefix]
            ) + self._id(node)
            for _ in self._times(0, 1, 1, 1, 2):
                triples.append(
                    (f"{subject}/geom", self._spelled(WORDS.geometry), self._point())
                )
            for _ in self._times(0, 1, 1, 1, 2):
                amenity = self._literal(self.pick(AMENITIES))
                triples.append((subject, self._spelled(WORDS.amenity), amenity))
        return self._dump(triples)

    def _stays(self, count: int) -> list[tuple]:
        """Generate visits on a coarse time grid so many are adjacent, overlap or end at midnight."""
        visits = []
        for _ in range(count):
            user = self.pick(
                ["id0"] * 4 + ["id1", "id10", "id100", "ID1", "\u00fc", "rare"]
            )
            start = datetime(2024, 2, 28, 22, tzinfo=UTC) + timedelta(
                days=self.pick([0, 0, 1, 2, -20_000]),
                minutes=5 * self.random.randrange(40),
                milliseconds=self.pick([0, 0, 999]),
            )
            duration = self.pick(
                [-60, 0, 300, 300.5, 301, 600, 600, 900, 1200, 1800, 2400, 90_000]
            )
            position = (
                self.pick(self.places)
                if self.random.random() < 0.9
                else self._position()
            )
            visits.append((user, *position, start, start + timedelta(seconds=duration)))
        return visits

    def visit_lines(self) -> list[tuple]:
        predicates = (
            WORDS.visit_latitude,
            WORDS.visit_longitude,
            WORDS.visit_start,
            WORDS.visit_end,
        )
        conflicting_values = [
            "95",
            "n/a",
            "2024-02-30T00:00:00",
            "2024-03-01T24:00:00",
            "2025-01-01T00:00:00",
        ]
        triples = []
        for visit_id, (user, lat, lon, *times) in enumerate(self._stays(500)):
            subject = f"http://track.example/user/{user}/visit/{self._id(visit_id)}"
            iso_times = [
                time.isoformat().replace("+00:00", self.pick(["", "Z"]))
                for time in times
            ]
            for predicate, value in zip(
                predicates, (lat, lon, *iso_times), strict=True
            ):
                values = self.pick(
                    [[value]] * 30 + [[], [value, self.pick(conflicting_values)]]
                )
                triples += [
                    (subject, predicate, self._literal(text)) for text in values
                ]
        return self._dump(triples)

    def visits(self) -> list[tuple]:
        rows = []
        for visit_id, visit in enumerate(self._stays(700)):
            fields = [value if self.random.random() > 0.01 else None for value in visit]
            received_at = datetime(2024, 4, 1, tzinfo=UTC) + timedelta(
                hours=self.random.random()
            )
            rows += [(visit_id, *fields, received_at)] * self.pick([1, 1, 1, 2])
        return rows

    def _document(self) -> str:
        def make_poi() -> dict:
            lat, lon = self.pick(
                [
                    self.pick(self.places),
                    self._near(self.pick(BASE_COORDINATES)),
                    (95, None),
                ]
            )
            return {
                "poi_id": self.pick([*self.venue_ids, None]),
                "coordinate": {"longitude": lon, "latitude": lat},
                "categories": {"categories": self._labels()},
                "review": self.pick([None, 1, 3.0, 3.0, 3.5]),
            }

        sizes = sorted(self.pick([0, 1, 2, 3, 6]) for _ in self._times(1, 1, 2, 3))
        sizes = self.pick([sizes, sizes, sizes[::-1]])
        clusters = [
            {
                "cluster_id": self.pick([0, 1, None]),
                "poi_in_cluster": [make_poi() for _ in range(size)],
            }
            for size in sizes
        ]
        document = {
            "numOfClusters": len(sizes),
            "clusterSizes": sizes,
            "clusters": clusters,
        }
        return json.dumps(
            document, indent=self.pick([None, 2]), ensure_ascii=self.pick([0, 1])
        )

    def cluster_docs(self) -> list[tuple]:
        bodies = (
            UNREADABLE_DOCUMENTS
            + SPARSE_DOCUMENTS
            + [self._document() for _ in range(12)]
        )
        return [(i - 1, "same name.json", body) for i, body in enumerate(bodies)]

    def poi_requests(self) -> list[tuple]:
        raw_ids = [
            None,
            "",
            "x",
            " 3",
            "4\n",
            "0",
            "007",
            "7",
            "12",
            "555",
            "2147483648",
        ]
        return list(enumerate(raw_ids))

    def site_targets(self) -> list[tuple]:
        categories = [None, "", "Bar", "ar", "a", "Indian Resturant"]
        categories += [";", "o\nl", "\U0001f37a", "Unknown"]
        return [
            (
                i,
                *self._position()[::-1],
                self.pick([*AMENITIES, None]),
                self.pick(categories),
            )
            for i in range(150)
        ]

    def venues(self) -> list[tuple]:
        ratings = [None, math.nan, math.inf, 0.0, 1.0, 3.0, 3.0, 3.5, 5.0]
        return [
            (poi, *self._position()[::-1], self._labels(), self.pick(ratings))
            for poi in self.venue_ids
        ]

    def venue_clusters(self) -> list[tuple]:
        rows = [(0, "alone", 3)]
        for run in RUN_NAMES:
            for poi in self.random.choices([*self.venue_ids, 9_999], k=260):
                cluster_ids = {"one": [5], "singles": [poi], "trade_area": range(60)}
                rows.append(
                    (
                        poi,
                        run,
                        self.pick(cluster_ids.get(run, [None, -1, 0, 1, 2, 2**40])),
                    )
                )
        return rows

    def venue_pairs(self) -> list[tuple]:
        weights = [None, math.nan, -0.1, 1.5, 0.0, 0.1, 0.3, 0.5, 0.79, 0.8, 1.0]
        chain = self.random.sample(range(1_000, 1_200), 200)
        return [
            *((*self.random.choices(IDS, k=2), self.pick(weights)) for _ in range(150)),
            *((-7, dst, self.pick(weights)) for dst in range(100, 200)),
            *((src, dst, 0.9) for src, dst in zip(chain, chain[1:])),
            (5_000, 5_001, 0.0),
        ]

    def embeddings(self) -> list[tuple]:
        vectors = [
            [self.random.gauss(i % 12, 0.3) for _ in range(64)] for i in range(150)
        ]
        invalid_vectors = [None, [], [1.0] * 63]
        invalid_vectors += [
            [value] + [1.0] * 63 for value in (None, math.nan, math.inf)
        ]
        return list(enumerate(vectors + vectors[:5] + invalid_vectors))


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    generator = EdgeCaseGenerator(seed)
    return write_tables(
        data_dir, {name: getattr(generator, name)() for name in SCHEMAS}
    )
