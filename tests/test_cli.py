"""CLI tests using a small synthetic dataset with a custom RDF vocabulary."""

import inspect
import json
import shlex
from pathlib import Path

import pytest

from poiscape import cli
from poiscape.operators.facts import InvalidFactError
from poiscape.sources import cluster_json
from poiscape.sources.ntriples import MalformedLineError
from tests.awkward import write_tables
from tests.support import write_lines, read_output_lines

VOCABULARY = {
    "poi_prefix": "poi/",
    "poi_parts": ["/geometry"],
    "term_prefix": "term/",
    "node_prefix": "node/",
    "geometry": "at",
    "category": "is",
    "term_label": "label",
    "review_category": "tag",
    "rating": "stars",
    "amenity": "amenity",
    "visit_subject": r"(\w+)/\d+",
    "visit_latitude": "lat",
    "visit_longitude": "lon",
    "visit_start": "from",
    "visit_end": "to",
}


@pytest.fixture
def run(spark, tmp_path):
    """Write the synthetic input files and return a function that runs a CLI command on them."""
    pois = ['<term/0> <label> "Curry" .', '<term/1> <label> "Shoes" .']
    reviews = ['<poi/0> <text> "not merged" .', "a malformed line"]
    nodes = []
    visits = []
    for i in range(4):
        pois += [
            f'<poi/{i}/geometry> <at> "POINT(1 1)" .',
            f"<poi/{i}> <is> <term/{i // 3}> .",
        ]
        reviews += [
            f'<poi/{i}> <tag> "Open" .',
            f'<poi/{i}> <stars> "{i + 2}"^^<int> .',
        ]
        nodes += [
            f'<node/{i}/geom> <at> "POINT (1 1.00{i})" .',
            f'<node/{i}> <amenity> "bar{i}" .',
        ]
        times = {"from": f"2024-03-01T0{i}:00:00", "to": f"2024-03-01T0{i}:10:00"}
        facts = {"lat": 1 + i % 2 / 128, "lon": 1, **times}
        visits += [
            f'<ann/{i}> <{predicate}> "{value}" .' for predicate, value in facts.items()
        ]
    for name, lines in {
        "pois": pois,
        "reviews": reviews,
        "map": nodes,
        "visits": visits,
    }.items():
        write_lines(tmp_path / name / "all.nt", lines)
    (tmp_path / "words.json").write_text(json.dumps(VOCABULARY))

    def run_command(command: str, output_dir: str = "out") -> list[str]:
        argv = shlex.split(command.replace("@", f"{tmp_path}/"))
        cli.run(spark, cli.build_parser().parse_args(argv))
        return read_output_lines(tmp_path / output_dir)

    return run_command


def test_merge_reviews(run):
    command = "merge-reviews --pois @pois --reviews @reviews --output @out --vocabulary @words.json"
    assert '<poi/0> <stars> "2"^^<int> .' in run(f"{command} --keep-datatypes")
    merged = run(command)
    assert len(merged) == 18 and '<poi/0> <stars> "2" .' in merged
    with pytest.raises(MalformedLineError):
        run(f"{command} --strict")


def test_extract_commands(run, tmp_path):
    common_args = "--pois @pois --output @out --vocabulary @words.json"
    write_lines(tmp_path / "ids.txt", ["003", "junk"])
    assert len(run(f"extract-region --box 0 2 -1 1 {common_args}")) == 10
    assert len(run(f"extract-pois --ids 0 1 {common_args}")) == 5
    terms = run(f"extract-pois --ids-file @ids.txt {common_args}", "out/section=term")
    assert terms == ['<term/1> <label> "Shoes" .']


def test_neighbourhoods(run, tmp_path):
    common_args = "--map @map --radius 250 --report @out --vocabulary @words.json"
    assert run(f"neighbourhood --lon 1 --lat 1 --amenity bar1 {common_args}")[1:] == [
        "4,3,3,1,33"
    ]
    write_tables(tmp_path, {"site_targets": [(9, 1.0, 1.0, "bar", None)]})
    assert run(f"neighbourhoods --targets @site_targets.parquet {common_args}")[1:] == [
        "9,3,3,3,100"
    ]


def test_detect_stay_points(run):
    command = (
        "detect-stay-points --visits @visits --report @out --vocabulary @words.json"
    )
    assert run(command)[1:] == ["1.0,1.0,1.0078125,1.0,1.00390625,1.0,3"]
    assert run(f"{command} --consecutive")[1].endswith(",2")
    assert run(f"{command} --consecutive --max-metres 800")[1:] == []


def test_recommend_sites_and_clusters_to_csv_read_exported_clusters(run, monkeypatch):
    monkeypatch.setattr(cluster_json, "PAGE_ENTRIES", 1)
    cluster_command = (
        "compare-clusterings --pois @pois --reviews @reviews --vocabulary @words.json "
        "--pic 2 1 --mds 2 2 --mds-dimensions 1"
    )
    recommend_command = "recommend-sites --visits @visits --category Curry --report @out --vocabulary @words.json"
    pages = run(f"{cluster_command} --output @export", "export/clusters/run=MDS_KM")
    assert len(pages) > 2
    run(
        f"{cluster_command} --output @single --single-documents --mds-add-constant --word2vec-training 1 1"
    )
    for layout in ("export", "single"):
        clusters_arg = f"--clusters @{layout}/clusters/run=MDS_KM"
        assert run(f"{recommend_command} {clusters_arg}")[1].endswith(",2,3,4.0,false")
        csv_lines = run(
            f"clusters-to-csv {clusters_arg} --output @csv --cluster-pos 1", "csv"
        )
        rows = sorted(
            line for line in csv_lines if line != "PoiID,Latitude,Longitude,Categories"
        )
        assert rows == [f"{poi_id},1.0,1.0,Curry;Open" for poi_id in range(3)]
    assert run(f"{recommend_command} {clusters_arg} --max-rival-rating 4")[1].endswith(
        ",2,3,4.0,true"
    )
    all_runs_lines = run(
        "clusters-to-csv --clusters @export/clusters --output @csv", "csv"
    )
    assert all_runs_lines[1::2] == ["3,1.0,1.0,Open;Shoes"] * 4


def test_chained_jobs_read_their_own_export(run):
    common_args = "--pois @pois --reviews @reviews --output @both --vocabulary @words.json --n-clusters 2"
    assert run(f"cluster-and-list {common_args}", "both/csv")[1:] == [
        "3,1.0,1.0,Open;Shoes"
    ]
    report_lines = run(
        f"cluster-and-advise {common_args} --visits @visits --category ^S.oes$ --report @out"
    )
    assert sum(line.startswith("poi,") for line in report_lines) == 4
    assert "site,,,,,1.0,1.0,1.0078125,1.0,3,2,1,5.0,false" in report_lines


def test_strict_mode_raises_on_wrong_prefix_instead_of_empty_output(run, tmp_path):
    (tmp_path / "wrong.json").write_text(
        json.dumps(VOCABULARY | {"poi_prefix": "place/"})
    )
    command = "extract-region --box 0 2 -1 1 --pois @pois --output @out --vocabulary"
    assert run(f"{command} @words.json --strict") and not run(f"{command} @wrong.json")
    with pytest.raises(InvalidFactError, match="bad_subject"):
        run(f"{command} @wrong.json --strict")


def test_job_cleans_up_checkpoint_dir(spark, run, sample_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    assert run(f"query --name sites.recommend_sites --data {sample_dir} --report @out")
    assert set(checkpoint_dir.glob("*/*")) <= existing_paths


def test_named_query_prints_result(run, sample_dir, capsys):
    run(f"query --name scores.cluster_purity --data {sample_dir}")
    assert "trade_area" in capsys.readouterr().out


def test_all_options_bind_to_job_parameters():
    (subparsers,) = cli.build_parser()._subparsers._group_actions
    for parser in subparsers.choices.values():
        options = {action.dest for action in parser._actions} - {
            "help",
            "report",
            "report_format",
        }
        inspect.signature(parser.get_default("job")).bind(
            None, **dict.fromkeys(options)
        )
