import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from poiscape.llm import substrings
from poiscape.llm.substrings import SUBSTRING_DEDUP_SQL, remove_repeats, substring_dedup
from poiscape.operators import skew
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    make_documents_df,
    generate_prose,
    words,
)
from tests.support import (
    NO_BROADCAST_OR_AQE,
    assert_same_rows,
    sql_settings,
    collect_tuples,
)


def brute_force_deduplicate(rows, ngram_size):
    def get_ngrams(doc_id, text):
        return (
            []
            if doc_id is None
            else list(zip(*(words(text)[k:] for k in range(ngram_size))))
        )

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        duplicate_starts = (
            i
            for i, ngram in enumerate(get_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        )
        removed_indices = {
            start + k for start in duplicate_starts for k in range(ngram_size)
        }
        retained_words = [
            word for i, word in enumerate(words(text)) if i not in removed_indices
        ]
        yield doc_id, len(words(text)), len(removed_indices), retained_words


@pytest.mark.parametrize(
    "size, seed_words, stretch, salt_rows",
    [(13, 6, 128, skew.SALT_ROWS), (9, 2, 5, skew.SALT_ROWS), (13, 6, 128, 3)],
)
def test_remove_repeats_matches_brute_force(
    spark, monkeypatch, size, seed_words, stretch, salt_rows
):
    monkeypatch.setattr(substrings, "STRETCH_WORDS", stretch)
    monkeypatch.setattr(skew, "SALT_ROWS", salt_rows)
    rng = random.Random(size)
    original = generate_prose(6, 400).split()
    texts = [" ".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(25)]
    texts += [
        " ".join(w if rng.random() > 0.06 else "x" for w in original[n:])
        for n in range(30)
    ]
    texts += ["la " * 300, "la " * 12, "la " * 500, "la di " * 90, "di la " * 70]
    rng.shuffle(texts)
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    result = collect_tuples(
        remove_repeats(make_documents_df(spark, rows), size, seed_words).drop("repeats")
    )
    actual = [(*row[:3], words(row[3])) for row in result]
    assert sorted(actual, key=repr) == sorted(
        brute_force_deduplicate(rows, size), key=repr
    )


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    passage = generate_prose(1, 300)
    short_passage = generate_prose(2, 12)
    rows = [
        (1, f"{passage} x {short_passage}"),
        (2, f"Intro:\n\n{passage}\n\tthen\t{short_passage}"),
    ]
    first, second = sorted(
        collect_tuples(remove_repeats(make_documents_df(spark, rows)))
    )
    assert first == (1, 313, 0, [], rows[0][1])
    assert second == (
        2,
        314,
        300,
        [{"start": 1, "end": 301}],
        f"Intro:\n\nthen\t{short_passage}",
    )


def test_passage_shared_by_all_documents_does_not_skew_any_stage(spark, monkeypatch):
    original_staged = substrings.staged
    max_file_fractions = []

    def stage_and_record_skew(df):
        staged_df = original_staged(df)
        row_counts = [
            count
            for _, count in staged_df.groupBy(F.input_file_name()).count().collect()
        ]
        if sum(row_counts) > 1_000:
            max_file_fractions.append(max(row_counts) / sum(row_counts))
        return staged_df

    monkeypatch.setattr(skew, "SALT_ROWS", 50)
    monkeypatch.setattr(substrings, "staged", stage_and_record_skew)
    docs_df = make_documents_df(spark, list(enumerate([generate_prose(1, 13)] * 3_000)))
    with sql_settings(spark, NO_BROADCAST_OR_AQE):
        removal_counts_df = remove_repeats(docs_df).groupBy("n_removed").count()
        assert_same_rows(removal_counts_df, [(0, 1), (13, 2_999)])
    assert max(max_file_fractions) < 0.4


def test_digest_normalises_whitespace_between_retained_words(spark, tmp_path):
    rng = random.Random(5)
    separators = [" ", " ", "  ", "\t", "\n", "\x0b", "\x0c", " \r\n", "\n "]
    passage = [*generate_prose(3, 20).split(), "no\u00a0break", "\x1c\x85"]
    rows = [*EDGE_CASE_ROWS]
    for doc_id in range(100, 130):
        words = rng.choice(
            [[*passage, f"w{doc_id}"], [f"w{doc_id}", *passage], passage]
        )
        text = "".join(rng.choice(separators) + word for word in words)
        rows.append(
            (doc_id, rng.choice([text, text.lstrip(), text + rng.choice(separators)]))
        )
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (*row[:3], sha256(" ".join(row[3]).encode()).hexdigest())
        for row in brute_force_deduplicate(rows, 13)
    ]
    assert_same_rows(substring_dedup(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, SUBSTRING_DEDUP_SQL)
    assert_same_rows(substring_dedup(spark, sample_dir), expected)
