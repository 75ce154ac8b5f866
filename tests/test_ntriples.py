"""Tests for reading and writing N-Triples. The malformed lines are synthetic test data."""

import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poiscape.filesystem import FileSystem
from poiscape.functions.ntriples import TRIPLE_FIELDS
from poiscape.operators.facts import InvalidFactError
from poiscape.operators.triples import profile_predicates
from poiscape.plans import rdf
from poiscape.plans.rdf_sql import EXACT_GRAPH_PROFILE
from poiscape.sources import listing, text_files
from poiscape.sources.ntriples import (
    MalformedLineError,
    parse_lines,
    read_ntriples,
    write_ntriples,
)
from poiscape.vocabulary import DEFAULT_VOCABULARY as WORDS
from tests.awkward import MALFORMED_LINES, write_tables
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    collect_tuples,
    write_lines,
    read_output_lines,
)

TRIPLE_SCHEMA = ", ".join(f"{field} string" for field in TRIPLE_FIELDS)

PARSE_CASES = {
    "<s> <p> <o> .": ("s", "p", "o", "iri", None, None),
    "\t_:a<p>_:b.# done": ("_:a", "p", "_:b", "blank", None, None),
    '<s> <p> "" .': ("s", "p", "", "literal", None, None),
    '<s> <p> "4"^^<int> .': ("s", "p", "4", "literal", "int", None),
    '<s> <p> "x"@de-AT . # "y"@en .': ("s", "p", "x", "literal", None, "de-AT"),
    '<s> <p> "a\\"^^<t> . #" .': ("s", "p", 'a"^^<t> . #', "literal", None, None),
    r'<s> <p> "\\n\n\\\t\'" .': ("s", "p", "\\n\n\\\t'", "literal", None, None),
    r'<s> <p> "\u005Cn\uFEFF" .': ("s", "p", "\\n\ufeff", "literal", None, None),
    r'<s> <p> "\U0001F600" .': ("s", "p", "\U0001f600", "literal", None, None),
}


def parse(spark, lines, **options):
    return parse_lines(
        make_df(spark, "line string", [(line,) for line in lines]), **options
    )


def test_parses_valid_lines_and_drops_malformed_lines(spark):
    assert_same_rows(
        parse(spark, [*PARSE_CASES, *MALFORMED_LINES]), PARSE_CASES.values()
    )


def test_large_escaped_literal_is_not_truncated(spark):
    (row,) = parse(spark, ['<s> <p> "' + r"a\n\u00e9" * 200_000 + '" .']).collect()
    assert row.object == "a\n\u00e9" * 200_000


def test_strict_mode_allows_empty_lines_but_not_malformed_ones(spark):
    assert parse(spark, ["<s> <p> <o> .", "", " # note"], strict=True).count() == 1
    with pytest.raises(MalformedLineError, match="<s> <p> oops"):
        parse(spark, ["<s> <p> <o> .", "<s> <p> oops ."], strict=True)


def test_reads_directory_as_one_graph_and_skips_sidecar_files(spark, tmp_path):
    for name in (
        "a b.nt",
        "success.nt",
        "x.crc.nt",
        "_SUCCESS",
        "run_SUCCESS.log",
        "a.CrC",
    ):
        write_lines(tmp_path / name, ["<s> <p> <o> ."])
    (tmp_path / "windows.nt.gz").write_bytes(gzip.compress(b"<s> <p> <o> .\r\n"))
    write_lines(tmp_path / "stale.crc", ["not a triple"])

    graph = read_ntriples(spark, str(tmp_path), strict=True, with_file_name=True)
    expected = [("a b.nt",), ("success.nt",), ("x.crc.nt",), ("windows.nt.gz",)]
    assert_same_rows(graph.select("file_name"), expected)


@pytest.mark.parametrize("range_bytes", [7, 16, 1 << 20])
def test_reads_data_files_that_spark_treats_as_hidden(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(text_files, "RANGE_BYTES", range_bytes)
    lines = [f'<s> <p> "{"é" * i}" .' for i in range(12)]
    names = [
        "a.nt",
        "_extra.nt",
        ".hidden.nt",
        "deep/er/_x y.nt",
        "_k=v.nt",
        "_metadata",
    ]
    for name in [*names, "_SUCCESS", "_temporary/a.nt", ".replaced/_old.nt"]:
        write_lines(tmp_path / name, lines)
    (tmp_path / "_packed.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode("utf-8-sig"))
    )
    (tmp_path / "_empty.nt").touch()

    graph = read_ntriples(spark, str(tmp_path), strict=True, with_file_name=True)
    basenames = [name.split("/")[-1] for name in [*names, "_packed.gz"]]
    expected = [(name, "é" * i) for name in basenames for i in range(12)]
    assert_same_rows(graph.select("file_name", "object"), expected)
    assert read_ntriples(spark, str(tmp_path / "_extra.nt")).count() == 12


def test_large_directory_tree_is_listed_on_executors_in_batches(
    spark, tmp_path, monkeypatch
):
    for i in range(60):
        for name in ("a.nt", "_b.nt", ".old/_c.nt"):
            write_lines(
                tmp_path / f"{i % 3}/{i % 12}/{i}" / name, [f"<{i}> <p> <{name}> ."]
            )
    glob, driver_paths = FileSystem.glob, []
    monkeypatch.setattr(
        FileSystem,
        "glob",
        lambda *args: driver_paths.extend(glob(*args)) or glob(*args),
    )
    monkeypatch.setattr(listing, "FOLDERS_PER_WALK", 2)
    graph = read_ntriples(spark, str(tmp_path)).select("subject", "object")
    assert_same_rows(
        graph, [(str(i), name) for i in range(60) for name in ("a.nt", "_b.nt")]
    )
    assert driver_paths == [f"file:{tmp_path}"]


def test_raises_when_executors_cannot_open_hidden_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "can_reach", lambda path: False)
    for name in ("a.nt", "_SUCCESS", "_temporary/_b.nt"):
        write_lines(tmp_path / name, ["<s> <p> <o> ."])
    assert read_ntriples(spark, str(tmp_path)).count() == 1
    write_lines(tmp_path / "deep" / "_c.nt", ["<s> <p> <o> ."])
    with pytest.raises(OSError, match="_c.nt"):
        read_ntriples(spark, str(tmp_path))


def test_preserves_names_and_lines_of_thousands_of_archived_files(spark, tmp_path):
    lines = [(i, f"{i % 2_000}.nt", f"<{i}> <p> <o> .") for i in range(5_000)]
    graph = rdf.read_ntriples_dir(spark, write_tables(tmp_path, {"poi_lines": lines}))
    assert_same_rows(
        graph.select("file_name", "subject"), [(name, str(i)) for i, name, _ in lines]
    )


def test_invalid_facts_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    poi = WORDS.poi_prefix
    node = WORDS.node_prefix
    visit = "http://track.example/user/u/visit/1"
    tables = {
        "poi_lines": [
            (f"{poi}1/geometry", WORDS.geometry.upper(), '"POINT(1 2)"', None),
            (
                f"{poi}1/geometry",
                WORDS.geometry,
                '"POINT(1 91)"',
                "location bad_object",
            ),
            (f"{poi}x/geometry", WORDS.geometry, '"none"', "location bad_subject"),
            (
                f"{poi}1",
                WORDS.category,
                f'"{WORDS.term_prefix}1"',
                "category link bad_object",
            ),
            (
                f"{WORDS.term_prefix}1",
                WORDS.term_label,
                "<iri>",
                "term label bad_object",
            ),
            (f"{poi}1", WORDS.rating + "Count", '"many"', "rating bad_object"),
        ],
        "review_lines": [
            ("other", WORDS.review_category, '"Bar"', "review category bad_subject"),
            ("other", WORDS.geometry, '"none"', None),
        ],
        "map_lines": [
            (f"{node}1", WORDS.geometry, '"POINT(1 2)"', "node location bad_subject"),
            (f"{node}1", WORDS.amenity, "_:b", "amenity bad_object"),
            (f"{WORDS.way_prefix}1/geom", WORDS.geometry, '"LINESTRING"', None),
        ],
        "visit_lines": [
            (visit, WORDS.visit_latitude, '"95"', None),
            (visit, WORDS.visit_longitude, '"1e999"', "visit position bad_object"),
            (visit, WORDS.visit_end, '"2023-02-29T00:00:00"', "visit time bad_object"),
        ],
    }
    lines = {
        name: [(i, "a.nt", "<{}> <{}> {} .".format(*row)) for i, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    data_dir = write_tables(tmp_path, lines)
    quarantine_dir = str(tmp_path / "bad")
    invalid_facts = rdf.validate_facts(spark, data_dir, quarantine_path=quarantine_dir)
    assert_same_rows(
        invalid_facts.selectExpr("source", "line_id", "concat_ws(' ', fact, reason)"),
        [
            (name, i, row[3])
            for name in tables
            for i, row in enumerate(tables[name])
            if row[3]
        ],
    )
    assert_same_rows(spark.read.parquet(quarantine_dir), collect_tuples(invalid_facts))
    with pytest.raises(InvalidFactError, match="line_id"):
        rdf.validate_facts(spark, data_dir, strict=True)


def test_strict_mode_error_names_the_malformed_file(spark, tmp_path):
    write_lines(tmp_path / "first.nt", ["<s> <p> <o> ."])
    write_lines(tmp_path / "second.nt", ["<s> <p> <o> .", "<s> <p> ."])
    assert read_ntriples(spark, str(tmp_path)).count() == 2
    with pytest.raises(MalformedLineError, match="second.nt"):
        read_ntriples(spark, str(tmp_path), strict=True)


def test_lines_are_written_in_canonical_form(spark, tmp_path):
    graph = parse(spark, [r' _:a<p>"\t\u00E9\"\\\n\r"@en.# note'])
    write_ntriples(graph, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [
        '_:a <p> "\t\u00e9\\"\\\\\\n\\r"@en .'
    ]


iris = st.text(
    st.characters(codec="utf-8", min_codepoint=0x21, exclude_characters='<>"{}|^`\\'),
    min_size=1,
)
blank_nodes = st.from_regex(r"_:[A-Za-z0-9_]{1,5}", fullmatch=True)
texts = st.text(
    st.one_of(st.sampled_from('\\"\n\r\t^@#<>. un'), st.characters(codec="utf-8"))
)
objects = st.one_of(
    st.tuples(iris, st.just("iri"), st.none(), st.none()),
    st.tuples(blank_nodes, st.just("blank"), st.none(), st.none()),
    st.tuples(texts, st.just("literal"), st.none() | iris, st.none()),
    st.tuples(texts, st.just("literal"), st.none(), st.sampled_from(["en", "de-AT"])),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(iris | blank_nodes, iris, objects), min_size=40, max_size=60))
def test_arbitrary_graph_round_trips(spark, tmp_path_factory, statements):
    rows = [(subject, predicate, *fields) for subject, predicate, fields in statements]
    path = str(tmp_path_factory.mktemp("graph"))
    write_ntriples(make_df(spark, TRIPLE_SCHEMA, rows), path)
    assert_same_rows(read_ntriples(spark, path, strict=True), rows)


def test_quarantines_malformed_lines_only_from_rejected_files(spark, tmp_path):
    lines = [
        (1, "a.nt", "<s> <p> <o> ."),
        (2, "a.nt", "bad"),
        (3, "a.crc", "bad"),
        (4, "b.nt", ""),
    ]
    data_dir = write_tables(tmp_path, {"map_lines": lines})
    quarantine_dir = str(tmp_path / "bad")
    report = rdf.validate_ntriples(spark, data_dir, quarantine_path=quarantine_dir)
    statuses = [("a.nt", "rejected"), ("a.crc", "ignored"), ("b.nt", "accepted")]
    assert_same_rows(report.select("file_name", "status"), statuses)
    assert_same_rows(
        spark.read.parquet(quarantine_dir), [("map_lines", "a.nt", 2, "bad")]
    )


def test_approx_profile_is_close_to_exact_counts(spark, sample_dir):
    approx_rows = sorted(collect_tuples(rdf.approx_graph_profile(spark, sample_dir)))
    exact_rows = sorted(collect_tuples(run_sql(sample_dir, EXACT_GRAPH_PROFILE)))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_high_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    graph = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "string(id) AS subject", "'p' AS predicate", "string(id % 70000) AS object"
    )
    baseline = profile_predicates(graph).first()
    with_duplicates = profile_predicates(graph.union(graph).repartition(7)).first()
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((200_000, 70_000), rel=0.03)
    )
