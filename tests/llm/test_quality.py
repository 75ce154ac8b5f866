from collections import Counter

import pytest

from poiscape.llm.quality import Rule, drop_low_quality, quality_report, quality_rules
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    generate_prose,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows, collect_tuples

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_reference_counts(doc_id, text):
    found = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = list(zip(found, found[1:], found[2:]))
    uses = Counter(windows)
    repeated = {
        i + k for i, window in enumerate(windows) if uses[window] > 1 for k in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    size = sum(map(len, found))
    return (
        doc_id,
        len(found),
        size,
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_equal_a_plain_count(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "a a a"),
        (11, "a a a a"),
        (12, "a b c x a b c"),
        (13, "a b"),
    ]
    rows += [(14, "x\n\n \n \nx\nx \nx\r\n#*|<&>"), (15, "A b c a b c")]
    report = quality_report(make_documents_df(spark, rows)).select(COUNT_COLUMNS)
    assert_same_rows(report, [compute_reference_counts(*row) for row in rows])


def test_each_rule_catches_its_own_kind_of_junk(spark):
    good = generate_prose(1, 60)
    lines = [generate_prose(seed, 12) for seed in range(10)]
    junk = {
        "n_words": generate_prose(1, 49),
        "mean_word_length": good + " " + "x" * 900,
        "symbol_ratio": good + " a#######",
        "letterless_word_ratio": good + " " + " ".join(map(str, range(1000, 1020))),
        "capital_ratio": good.upper(),
        "stop_word_ratio": good.replace("the", "thy").replace("and", "ant"),
        "repeat_word_ratio": f"{good} {good}",
        "dup_line_ratio": good + "\nagain" * 6,
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "... \n".join(lines),
    }
    report = quality_report(
        make_documents_df(spark, enumerate([generate_prose(1, 50), *junk.values()]))
    )
    verdicts = sorted(collect_tuples(report.select("doc_id", "failed_rules", "kept")))
    assert [row[1:] for row in verdicts] == [
        ([], True),
        *(([name], False) for name in junk),
    ]


@pytest.mark.parametrize(
    "rules, kept", [([Rule("n_words", 2, 3)], [2, 3]), ([], [1, 2, 3, 4])]
)
def test_thresholds_are_inclusive_and_the_filter_keeps_all_columns(spark, rules, kept):
    docs = make_documents_df(spark, [(n, "w " * n) for n in range(1, 5)])
    assert_same_rows(
        drop_low_quality(docs, rules),
        collect_tuples(docs.filter(docs.doc_id.isin(kept))),
    )


def test_an_empty_table_gives_no_rows(spark):
    assert quality_report(make_documents_df(spark, [])).collect() == []


def test_the_query_agrees_with_the_labels_without_python_or_a_shuffle(
    spark, sample_dir
):
    report = quality_rules(spark, sample_dir)
    assert not any(
        node in get_physical_plan(report) for node in ("Python", "Arrow", "Exchange")
    )
    found = {row.doc_id: row for row in report.collect()}
    for doc_id, text, *_ in read_sample_rows(sample_dir):
        row = found[doc_id]
        assert row[: len(COUNT_COLUMNS)] == compute_reference_counts(doc_id, text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    for doc_id, quality, _ in read_sample_rows(sample_dir, "labels"):
        assert found[doc_id].kept == (quality == 1 and not found[doc_id].base_failed)
