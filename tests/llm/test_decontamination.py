import random

import pytest
from pyspark.sql import functions as F

from poiscape.llm import decontamination
from poiscape.llm.decontamination import (
    BENCHMARK_LEAKS_SQL,
    ContainmentConfig,
    benchmark_leaks,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    make_documents_df,
    generate_prose,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def brute_force_contamination(docs, items):
    def get_shingles(text):
        return set(zip(*(text.split()[k:] for k in range(5))))

    doc_shingles = {doc_id: get_shingles(text) for doc_id, text in docs}
    item_shingles = {item_id: get_shingles(text) for item_id, text in items}
    containments = (
        (d, i, len(doc_shingles[d] & item_shingles[i]) / len(item_shingles[i]))
        for d in doc_shingles
        for i in item_shingles
    )
    return [row for row in containments if row[2] >= 0.8]


@pytest.mark.parametrize("sizes, broadcast_rows", [((5, 70), 10**6), ((300, 600), 0)])
def test_find_leaks_matches_brute_force(spark, monkeypatch, sizes, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", broadcast_rows)
    rng = random.Random(3)
    prefix = generate_prose(9, 12) + " "
    items = [
        (i, prefix * (i % 2) + generate_prose(100 + i, rng.randint(*sizes)))
        for i in range(40)
    ]
    docs = [(-1, prefix + generate_prose(8, 50))]
    for doc_id in range(120):
        leaked_words = [
            "edited" if rng.random() < 0.035 else w
            for w in rng.choice(items)[1].split()
        ]
        filler = generate_prose(1_000 + doc_id, rng.choice([0, 30, 300, 5_000]))
        docs.append((doc_id, " ".join([filler, *leaked_words, "end"])))
    expected = brute_force_contamination(docs, items)
    assert 40 < len(expected) < 115
    assert_same_rows(
        find_leaks(make_documents_df(spark, docs), make_benchmark_df(spark, items)),
        expected,
    )


def test_finds_items_shorter_than_a_shingle_in_long_documents(spark):
    items = list(
        enumerate(["Ishmael", "Call me", "the white whale!", "Who wrote Moby-Dick?"])
    )
    snippets = [text for _, text in items] + [
        "who wrote moby",
        "Ishmaels",
        "white the whale call",
    ]
    rows = [
        (i, f"{generate_prose(i, 100)} {text} {generate_prose(50, 100)}")
        for i, text in enumerate(snippets)
    ]
    docs = make_documents_df(spark, [*rows, (9, "call me Ishmael")])
    leaks = [(i, i, 1.0) for i in range(4)] + [(9, 0, 1.0), (9, 1, 1.0)]
    benchmark = make_benchmark_df(spark, items)
    assert_same_rows(find_leaks(docs, benchmark), leaks)
    assert_same_rows(
        find_leaks(docs, benchmark, ContainmentConfig(min_words=3)), leaks[2:4]
    )


def test_short_item_does_not_lengthen_signatures_in_other_partitions(spark):
    rows = [(1, generate_prose(1, 5_000)), (2, generate_prose(2, 100))]
    docs = make_documents_df(spark, rows).select(F.col("doc_id").alias("key"), "text")
    items = [(i, generate_prose(100 + i, 1_000)) for i in range(5)] + [
        (8, generate_prose(8, 5)),
        (9, "two words"),
    ]
    index = decontamination._build_shingle_index(
        make_benchmark_df(spark, items), ContainmentConfig()
    )
    partitions = decontamination._collect_partition_stats(index, ContainmentConfig())
    signatures = decontamination._build_document_signatures(docs, partitions, [2, 5])
    long_item_signatures = signatures.filter(
        F.col("partition") == max(partitions).partition
    )
    ((key, length),) = long_item_signatures.groupBy("key").count().collect()
    assert len(partitions) == 3 and key == 1 and length < 0.3 * 5_000


def test_threshold_is_inclusive_and_edge_case_rows_are_reported(spark):
    item = generate_prose(7, 14)
    items = [
        (1, item),
        (1, item),
        (None, generate_prose(4, 20)),
        (2, None),
        (3, " "),
        (4, "one!"),
    ]
    prefixes = [" ".join(item.split()[:n]) for n in (12, 11)]
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, prefixes[0].upper().replace(" ", ",\n")),
            (21, prefixes[1]),
        ],
    )
    report = collect_tuples(contamination_report(docs, make_benchmark_df(spark, items)))
    assert len(report) == len(EDGE_CASE_ROWS) + 2
    leaks = {(3, True, 1, 1.0), (20, True, 1, 0.8), (None, True, 1, 1.0)}
    assert {row for row in report if row[1:] != (False, 0, 0.0)} == leaks
    clean_rows = [
        row
        for row in collect_tuples(docs)
        if row[0] not in (3, 20) and row[1] != generate_prose(4, 90)
    ]
    assert_same_rows(
        drop_contaminated(docs, make_benchmark_df(spark, items)), clean_rows
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_prose(1, 20))]
    assert (
        contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, BENCHMARK_LEAKS_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_leaks(spark, sample_dir), expected)
