"""The streaming jobs under restarts, crashes and late input."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from poiscape.plans import mobility_sql, sites_sql, streams_sql
from poiscape.sources.tables import LINES_SCHEMA, VISITS_SCHEMA
from poiscape.sources.text_files import unpack_lines
from poiscape.streaming import tables
from poiscape.streaming.graphs import (
    ReviewUpsert,
    TripleIngest,
    VisitAssembly,
    assemble_visits,
    ingest_triples,
    upsert_reviews,
)
from poiscape.streaming.job import BUCKETS
from poiscape.streaming.mobility import (
    StayPointUpdates,
    TargetFootfall,
    TargetReports,
    answer_targets,
    count_footfall,
    update_stay_points,
)
from tests.awkward import write_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    run_sql,
    write_lines,
)

# Per job: the table that arrives, its final result, and how to run it on an inbox and a folder.
JOBS = {
    TripleIngest: (
        "poi_lines",
        streams_sql.INGESTED_TRIPLES,
        lambda spark, fixed, inbox, out: ingest_triples(spark, inbox, out),
    ),
    VisitAssembly: (
        "visit_lines",
        mobility_sql.VISITS_FROM_TRIPLES,
        lambda spark, fixed, inbox, out: assemble_visits(spark, inbox, out),
    ),
    ReviewUpsert: (
        "review_lines",
        streams_sql.POIS_WITH_REVIEWS,
        lambda spark, fixed, inbox, out: upsert_reviews(
            spark, fixed["pois"], inbox, out
        ),
    ),
    StayPointUpdates: (
        "visits",
        mobility_sql.STAY_POINTS,
        lambda spark, fixed, inbox, out: update_stay_points(spark, inbox, out),
    ),
    TargetFootfall: (
        "visits",
        streams_sql.TARGET_FOOTFALL,
        lambda spark, fixed, feed, out: count_footfall(
            spark, feed, fixed["targets"], out
        ),
    ),
    TargetReports: (
        "site_targets",
        sites_sql.NEIGHBOURHOOD_REPORT_TARGETS,
        lambda spark, fixed, inbox, out: answer_targets(
            spark, fixed["map"], inbox, out
        ),
    ),
}


@pytest.fixture(scope="module")
def fixed(spark, awkward_dir):
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{awkward_dir}/poi_lines.parquet"
    )
    map_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{awkward_dir}/map_lines.parquet"
    )
    return {
        "pois": unpack_lines(poi_lines),
        "map": unpack_lines(map_lines),
        "targets": f"{awkward_dir}/site_targets.parquet",
    }


def write_input_batch(table, inbox, half):
    """Put every second row into the inbox: lines as text files, other rows as Parquet."""
    rows = table.take(list(range(half, table.num_rows, 2)))
    inbox.mkdir(exist_ok=True)
    if "line" not in rows.column_names:
        pq.write_table(rows, inbox / f"{half}.parquet")
        return
    for number, (name, lines) in enumerate(rows.to_pandas().groupby("file_name").line):
        is_side_file = "SUCCESS" in name or name.lower().endswith(".crc")
        write_lines(inbox / f"{half}-{number}.{'crc' if is_side_file else 'nt'}", lines)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_batch_that_crashes_after_storing_is_not_counted_twice(
    spark, awkward_dir, fixed, tmp_path, monkeypatch, job
):
    name, sql, run = JOBS[job]
    table = pq.read_table(f"{awkward_dir}/{name}.parquet")
    store = job.store
    paths = (str(tmp_path / "inbox"), str(tmp_path / "out"))

    def store_and_crash(self, batch, batch_id):
        store(self, batch, batch_id)
        raise RuntimeError("made-up crash")

    write_input_batch(table, tmp_path / "inbox", half=0)
    run(spark, fixed, *paths)
    write_input_batch(table, tmp_path / "inbox", half=1)
    with monkeypatch.context() as patch:
        patch.setattr(job, "store", store_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run(spark, fixed, *paths)
    assert_same_rows(run(spark, fixed, *paths), run_sql(awkward_dir, sql))


def test_a_visit_waits_for_its_facts_and_can_be_withdrawn(spark, tmp_path):
    def after(**facts):
        subject = "<http://track.example/user/u/visit/1>"
        lines = [
            f'{subject} <http://track.example/def#{k}> "{v}" .'
            for k, v in facts.items()
        ]
        write_lines(tmp_path / "inbox" / f"{'-'.join(facts)}.nt", lines)
        visits = assemble_visits(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
        return [row.lat for row in visits.collect()]

    assert after(latitude=1, longitude=2, startTime="2024-03-01T00:00:00") == []
    assert after(endTime="2024-03-01T01:00:00", latitude=0) == [1]
    assert after(latitude=95) == []


def test_a_keyed_table_reads_the_same_through_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    schema = "key long, value long"
    table = tables.StoredTable(spark, str(tmp_path), schema, F.col("key"), key=["key"])
    for batch in [0, 1, 2, 3, 4, 4]:
        table.write(make_df(spark, schema, [(batch, batch), (-1, batch)]), batch)
    (tmp_path / "batch-5" / "part=0").mkdir(parents=True)

    assert table.read(before=0).isEmpty()
    assert_same_rows(table.read(before=3), [(-1, 2), (0, 0), (1, 1), (2, 2)])
    wanted = table.matching(make_df(spark, "key long", [(-1,), (0,)]))
    assert_same_rows(wanted, [(-1, 4), (0, 0)])
    folders = {"/".join(path.split("/")[-3:-1]) for path in wanted.inputFiles()}
    assert folders == {"batch-0/part=0", "snapshot-3/part=-1", "batch-4/part=-1"}
    assert {path.name for path in tmp_path.glob("snapshot-*/part=*")} == {"part=-1"}


@pytest.mark.parametrize(
    "job", [StayPointUpdates, TargetFootfall], ids=lambda job: job.__name__
)
def test_a_small_late_batch_reads_only_its_own_parts(spark, tmp_path, monkeypatch, job):
    def visit(number, user, day):
        start = datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=day)
        return (
            number,
            user,
            number % 2 / 1_000,
            0.0,
            start,
            start + timedelta(hours=1),
            start,
        )

    _, sql, run = JOBS[job]
    rows = [
        *(visit(i, f"user {i % 25}", i) for i in range(100)),
        visit(101, "user 4", 20.5),
    ]
    data_dir = write_tables(
        tmp_path, {"visits": rows, "site_targets": [(1, 0.0, 0.0, "", "")]}
    )
    feed = pq.read_table(f"{data_dir}/visits.parquet")
    scan, scanned = tables.StoredTable._scan, []
    paths = (
        {"targets": f"{data_dir}/site_targets.parquet"},
        f"{tmp_path}/in",
        f"{tmp_path}/out",
    )
    (tmp_path / "in").mkdir()
    pq.write_table(feed[:100], tmp_path / "in" / "early.parquet")
    run(spark, *paths)

    def recording(self, folders):
        scanned.extend(folders)
        return scan(self, folders)

    pq.write_table(feed[100:], tmp_path / "in" / "late.parquet")
    monkeypatch.setattr(tables.StoredTable, "_scan", recording)
    assert_same_rows(run(spark, *paths), run_sql(data_dir, sql))
    assert len(list(tmp_path.glob("out/visits/batch-0/part=*"))) > 10
    parts = {
        int(folder.rpartition("=")[2])
        for folder in scanned
        if "/visits/batch-0" in folder
    }
    assert (
        len({part % BUCKETS for part in parts} if job is StayPointUpdates else parts)
        == 1
    )


def test_a_late_visit_reaches_back_only_in_its_own_bucket(spark, tmp_path, monkeypatch):
    def visit(number, user, day, days=0.1):
        start = datetime(1969, 1, 1, tzinfo=UTC) + timedelta(days=day)
        return (
            number,
            user,
            number % 3 / 1_000,
            0.0,
            start,
            start + timedelta(days=days),
            start,
        )

    history = [
        visit(i, user, 30 * (i // 2)) for i, user in enumerate(["ann", "bo"] * 20)
    ]
    history.append(visit(40, "ann", 1, days=900))
    arriving = [visit(41, "ann", 600), visit(42, "bo", 301), history[21]]
    scan, scanned = tables.StoredTable._scan, set()

    def recording(self, folders):
        scanned.update(
            folder for folder in folders if "/visits/batch-0/part=" in folder
        )
        return scan(self, folders)

    monkeypatch.setattr(tables.StoredTable, "_scan", recording)
    (tmp_path / "in").mkdir()
    for number, rows in enumerate([history, arriving]):
        pq.write_table(
            make_arrow_table(VISITS_SCHEMA, rows), tmp_path / "in" / f"{number}.parquet"
        )
        points = update_stay_points(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    whole_feed = write_tables(tmp_path, {"visits": history + arriving})
    assert_same_rows(points, run_sql(whole_feed, mobility_sql.STAY_POINTS))
    opened = spark.read.parquet(*scanned, recursiveFileLookup=True).select("visit_id")
    assert_same_rows(opened, [(40,), *((number,) for number in range(21, 40, 2))])


def test_a_track_stores_no_routes_until_its_positions_are_visited_again(
    spark, tmp_path
):
    def visit(number, user, step, hour):
        start = datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hour)
        return (
            number,
            user,
            step / 1e6,
            0.0,
            start,
            start + timedelta(minutes=10),
            start,
        )

    track = [visit(step, "courier", step, step) for step in range(400)]
    others = [
        visit(500, "ann", 7, 1),
        visit(501, "ann", 300, 2),
        visit(502, "courier", 8, 450),
    ]
    others += [visit(503, "courier", 900, -1), visit(504, "bo", 901, 1), track[9]]
    batches = [
        track[::2],
        track[1::2],
        others,
        [visit(505, "bo", 900, 0), visit(506, "bo", 7, 3)],
    ]
    (tmp_path / "in").mkdir()
    n_stored = []
    for number, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(VISITS_SCHEMA, rows), tmp_path / "in" / f"{number}.parquet"
        )
        points = update_stay_points(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", buckets=2
        )
        so_far = write_tables(tmp_path, {"visits": sum(batches[: number + 1], [])})
        assert_same_rows(points, run_sql(so_far, mobility_sql.STAY_POINTS))
        written = tmp_path.glob(f"out/stay_points/batch-{number}/*/*.parquet")
        n_stored.append(sum(pq.read_metadata(path).num_rows for path in written))
    assert n_stored[:2] == [0, 0] and 0 < max(n_stored) < 4 * len(track)


def test_the_number_of_buckets_is_stored_with_the_tables(spark, tmp_path):
    paths = f"{tmp_path}/in", f"{tmp_path}/out"
    for number, options in enumerate([{"buckets": 3}, {}]):
        write_lines(
            tmp_path / "in" / f"{number}.nt", [f"<{i}> <p> <o> ." for i in range(50)]
        )
        assert ingest_triples(spark, *paths, **options).count() == 50
    assert len({path.name for path in tmp_path.glob("out/triples/*/part=*")}) == 3
    with pytest.raises(ValueError, match="3 buckets, not 16"):
        ingest_triples(spark, *paths, buckets=16)
    (tmp_path / "other" / "_checkpoint").mkdir(parents=True)
    with pytest.raises(ValueError, match="unknown layout"):
        TripleIngest(spark, f"{tmp_path}/other")
