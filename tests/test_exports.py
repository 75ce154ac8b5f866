"""Tests for exported file formats, as read by downstream consumers."""

import csv
import gzip
import json
import math
from itertools import groupby

import pytest

from poiscape.jobs.clustering import align_clusters, cluster_json_to_csv
from poiscape.operators.clusters import explode_document_entries, validate_documents
from poiscape.operators.triples import clusters_to_triples
from poiscape.sources import cluster_json, csv_files
from tests.awkward import (
    EDGE_CASE_LABELS,
    SPARSE_DOCUMENTS,
    UNREADABLE_DOCUMENTS,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_tuples,
    write_lines,
    read_output_lines,
)

MEMBERS_SCHEMA = (
    "run_name string, cluster_id long, poi_id long, lon double, lat double, "
    "categories array<string>, rating double"
)
TWO_CLUSTERS = [
    ("a run", 1, 1, 1.0, 1.5, ["test1", "test2"], 1.0),
    ("a run", 1, 2, 2.0, 2.5, ["test1", "test2"], 1.0),
    ("a run", 7, 2**40, None, None, [], None),
]


def make_entry(poi_id, lon, lat, categories, rating):
    return {
        "poi_id": poi_id,
        "coordinate": {"longitude": lon, "latitude": lat},
        "categories": {"categories": categories},
        "review": rating,
    }


def read_csv_rows(directory, header):
    rows = []
    for path in directory.glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            actual_header, *data_rows = csv.reader(file, strict=True)
        assert actual_header == header
        rows += data_rows
    return sorted(rows)


def test_clusters_are_written_as_standard_csv(spark, tmp_path):
    lon, lat = 1e-7, 48.123456789012344
    rows = [
        ("r", 3, i, lon, lat, [label], None) for i, label in enumerate(EDGE_CASE_LABELS)
    ]
    csv_files.write_clusters_csv(
        make_df(spark, MEMBERS_SCHEMA, rows), str(tmp_path / "csv")
    )
    header = ["PoiID", "Latitude", "Longitude", "Categories"]
    actual = read_csv_rows(tmp_path / "csv/cluster_id=3", header)
    assert actual == sorted(
        [str(i), "48.123456789012344", "1.0E-7", label]
        for i, label in enumerate(EDGE_CASE_LABELS)
    )


def test_scores_are_written_as_standard_csv(spark, tmp_path):
    schema = (
        "run_name string, purity double, nmi double, rand_index double, f_score double"
    )
    csv_files.write_scores_csv(
        make_df(spark, schema, [("a, b", 1, 0.5, 0.25, None)]), str(tmp_path)
    )
    actual = read_csv_rows(tmp_path, ["Algorithms", "Purity", "NMI", "RI", "F Score"])
    assert actual == [["a, b", "1.0", "0.5", "0.25", ""]]


def test_single_document_sorts_clusters_by_size_and_round_trips(spark, tmp_path):
    output_dir = tmp_path / "with space+%41"
    cluster_json.write_documents(
        make_df(spark, MEMBERS_SCHEMA, TWO_CLUSTERS), str(output_dir)
    )
    (line,) = read_output_lines(output_dir)
    assert json.loads(line) == {
        "run_name": "a run",
        "numOfClusters": 2,
        "clusterSizes": [1, 2],
        "clusters": [
            {"cluster_id": 7, "poi_in_cluster": [make_entry(*TWO_CLUSTERS[2][2:])]},
            {
                "cluster_id": 1,
                "poi_in_cluster": [make_entry(*row[2:]) for row in TWO_CLUSTERS[:2]],
            },
        ],
    }
    (path,) = output_dir.rglob("part-*")
    documents = cluster_json.read_documents(spark, str(output_dir))
    assert_same_rows(
        validate_documents(documents, "document"),
        [(f"run=a_run/{path.name}", 2, 3, "ok")],
    )
    entries = explode_document_entries(
        cluster_json.read_documents(spark, str(path)), "document"
    )
    assert_same_rows(
        entries.drop("cluster_pos", "entry_pos"),
        [(path.name, *row[1:]) for row in TWO_CLUSTERS],
    )


def test_write_documents_rejects_run_over_size_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="a run"):
        cluster_json.write_documents(
            make_df(spark, MEMBERS_SCHEMA, TWO_CLUSTERS), str(tmp_path), 2
        )


def test_export_paginates_large_clusters_in_size_order(spark, crowded, tmp_path):
    rows = [("r", (poi < 3) + (poi < 30), poi, 0.0, 0.0, [], 1.0) for poi in range(200)]
    cluster_json.write_export(make_df(spark, MEMBERS_SCHEMA, rows), str(tmp_path))
    pages = [json.loads(line) for line in read_output_lines(tmp_path)]
    assert {page["numOfClusters"] for page in pages} == {3}
    cluster_sizes = [
        size for size, _ in groupby(page["clusterSizes"] for page in pages)
    ]
    assert cluster_sizes == [[3], [27], [170]]
    page_sizes = [len(page["clusters"][0]["poi_in_cluster"]) for page in pages]
    assert sum(page_sizes) == 200 and max(page_sizes) < 20


def test_readable_document_must_be_a_single_well_typed_object(spark):
    expected = dict.fromkeys(UNREADABLE_DOCUMENTS, False) | dict.fromkeys(
        SPARSE_DOCUMENTS, True
    )
    documents = make_df(spark, "text string, body string", zip(expected, expected))
    parsed = cluster_json.parse_documents(documents)
    assert_same_rows(parsed.select("text", "readable"), expected.items())


def test_similar_run_names_do_not_collide_in_either_layout(spark, tmp_path, caplog):
    names = ["a b", "a/b", "a_b", "", "x" * 300, "x" * 301]
    members = make_df(
        spark,
        MEMBERS_SCHEMA,
        [(run, 0, i, 0.0, 0.0, [], 1.0) for i, run in enumerate(names)],
    )
    cluster_json.write_documents(members, str(tmp_path / "single"))
    cluster_json.write_export(members, str(tmp_path / "paged"))
    assert {
        json.loads(line)["run_name"] for line in read_output_lines(tmp_path / "single")
    } == {*names}
    assert len(list(tmp_path.glob("*/run=*"))) == 12

    write_lines(tmp_path / "cut off.json", ['{"clusters": ['])
    entries = collect_tuples(cluster_json.read_entries(spark, str(tmp_path)))
    assert len(entries) == len({document for document, *_ in entries}) == 12
    assert "skipped 1 unreadable" in caplog.text


def document(*clusters):
    entry_lists = [
        [make_entry(1, 0.0, 0.0, labels, 1.0) for labels in cluster]
        for cluster in clusters
    ]
    return json.dumps(
        {"clusters": [{"poi_in_cluster": entries} for entries in entry_lists]}, indent=1
    )


def test_reads_documents_with_hidden_or_special_file_names(spark, tmp_path, caplog):
    names = ["a.json", "_b.json", ".c.json", "in side/_d%41+.json"]
    for name in [*names, "_SUCCESS", ".x.replaced/old.json"]:
        write_lines(tmp_path / name, [document([["é"]])])
    (tmp_path / "_e.json.gz").write_bytes(gzip.compress(document([["é"]]).encode()))
    entries = cluster_json.read_entries(spark, str(tmp_path)).select(
        "document", "categories"
    )
    assert_same_rows(entries, [(name, ["é"]) for name in [*names, "_e.json.gz"]])
    assert "unreadable" not in caplog.text
    written = cluster_json_to_csv(
        spark, str(tmp_path / "_b.json"), str(tmp_path / "csv")
    )
    assert [row.document for row in written.collect()] == ["_b.json"]


def test_stored_clusters_are_aligned_by_label_cosine_similarity(spark, tmp_path):
    labels = {7: ["a"], 5: ["b"], 9: ["a", "c"], 2: []}
    venues = [(poi, 0.0, 0.0, categories, 1.0) for poi, categories in labels.items()]
    assignments = [*((poi, "all", poi) for poi in labels), (7, "another", 0)]
    write_tables(tmp_path, {"venues": venues, "venue_clusters": assignments})
    clusters = [["a"], ["b"]], [], [["c"]] * 3 + [["x"]] * 4, [["A"], []]
    write_lines(tmp_path / "districts" / "_1.json", [document(*clusters)])
    write_lines(tmp_path / "districts" / ".2.json", ["a made-up, unreadable document"])
    names = "districts", "venues.parquet", "venue_clusters.parquet"
    aligned = align_clusters(
        spark, *(f"{tmp_path}/{name}" for name in names), run="all"
    )
    expected = [(0, 2, 5, 0.5**0.5), (2, 7, 9, 0.6 * 0.5**0.5), (3, 2, None, None)]
    assert_same_rows(aligned, [("_1.json", *row) for row in expected])


def test_documents_are_converted_to_standard_csv(spark, tmp_path):
    entries = [
        make_entry(i, 1.0, None, [label], 1.0)
        for i, label in enumerate(EDGE_CASE_LABELS)
    ]
    write_lines(
        tmp_path / "a b+%.json",
        [json.dumps({"clusters": [{"poi_in_cluster": entries}]})],
    )
    written = cluster_json_to_csv(
        spark, str(tmp_path / "a b+%.json"), str(tmp_path / "csv")
    )
    assert {row.document for row in written.collect()} == {"a b+%.json"}
    (output_dir,) = tmp_path.glob("csv/task-*")
    actual = read_csv_rows(output_dir, ["PoiID", "Latitude", "Longitude", "Categories"])
    assert actual == sorted(
        [str(i), "", "1.0", label] for i, label in enumerate(EDGE_CASE_LABELS)
    )


def test_exported_literals_use_shortest_decimal_representation(spark):
    def format_scientific(value):
        mantissa, exponent = repr(value).split("e")
        return f"{mantissa}{'' if '.' in mantissa else '.0'}E{int(exponent)}"

    values = [1e-7, *(math.ldexp(1, -power) for power in range(14, 1_000))]
    rows = [
        ("r", 0, 0, 16.37, 48.0, ["a,b", "c"], None),
        ("r", 0, 1, 0.001, 0.00015, [], None),
    ]
    rows += [("r", 0, 2, -value, value, [], None) for value in values]
    actual = {
        row.object
        for row in clusters_to_triples(make_df(spark, MEMBERS_SCHEMA, rows)).collect()
    }
    expected = {
        f"({format_scientific(value)},{format_scientific(-value)})" for value in values
    }
    assert actual == {"a,b,c", "", "(48.0,16.37)", "(1.5E-4,0.001)", *expected}
