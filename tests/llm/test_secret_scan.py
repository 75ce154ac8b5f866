"""All keys, tokens and passwords in this file are fake test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from poiscape.llm.secret_scan import (
    ALPHABET,
    MIN_LOG_RATIO,
    find_secrets,
    fit_randomness,
    generate_labelled_samples,
    redact_secrets,
    secret_report,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    read_sample_rows,
)
from tests.support import assert_same_rows, make_df, collect_tuples

HEX = "9f86d081884c7d659a2feaa0c55ad015"
PATTERNS = {
    "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": "(AKIA[A-Z0-9]+)",
    "hex": "([0-9a-f]+)",
}
LENGTHS = {"assign": 12, "access": 18, "hex": 16}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= LENGTHS[kind]
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_randomness(
        generate_labelled_samples(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )


def test_pattern_spans_match_reference_regex_search(spark, model):
    texts = [
        f'😀é token = "{HEX}" and {HEX}',
        "token=secret: abcdefghijklmnop",
        "PassWord:'elevenchars' API_KEY=twelve.chars apikey\"  :  x",
        "AKIA" + "A" * 13 + " xAKIA" + "7" * 14 + " AKIA" + "1" * 16,
        f"{HEX[:15]} {HEX[:16]}",
        "\n".join([HEX] * 5_000),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    actual = [
        (doc_id, [tuple(span.values()) for span in spans if span["kind"] != "random"])
        for doc_id, spans in collect_tuples(
            find_secrets(make_documents_df(spark, rows), model)
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        ((i, find_reference_spans(text)) for i, text in rows), key=repr
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [string.ascii_letters + string.digits, string.hexdigits[:16]]
    alphabets += [
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(500)
    ]
    names = {
        name
        for source in (F, spark, spark.range(1), pytest, random)
        for name in dir(source)
    }
    rows = [(key, True) for key in keys] + [
        (name, False) for name in names if len(name) >= 16
    ]
    tokens_df = make_df(spark, "token string, is_random boolean", rows)
    flagged = (model.score(F.col("token")) > MIN_LOG_RATIO).cast("int")
    rates = dict(tokens_df.groupBy("is_random").agg(F.avg(flagged)).collect())
    assert rates[True] > 0.97 and rates[False] < 0.02


def test_low_false_positive_rate_on_unseen_dates_isbns_versions_and_paths(spark, model):
    rng, rows = random.Random(2), []
    nouns = "invoice photo blog news release wiki kernel sports travel archive firmware".split()
    for _ in range(500):
        noun, other, (a, b, c) = *rng.sample(nouns, 2), rng.choices(range(30), k=3)
        time = datetime(1990, 1, 1) + timedelta(seconds=rng.randrange(10**9))
        digits = f"{rng.randrange(10**10):010d}"
        tokens_by_kind = {
            "date": [
                f"{time:%Y-%m-%dT%H-%M-%S}",
                f"{time:%d-%m-%Y_%H%M%S}",
                f"{noun}_{time:%F}",
            ],
            "isbn": [
                f"978-{a}-{digits[2:6]}-{digits[6:9]}-{digits[9]}",
                f"ISBN978{digits}",
            ],
            "version": [f"{noun}-{other}-{a}-{b}-{c}", f"{noun}_v{a}_{b}_{c}-alpha{a}"],
            "path": [
                f"net/{noun}/{time:%Y/%m}/{other}-{digits[:5]}",
                f"/{noun}/{digits}/{other}",
            ],
        }
        rows += [(kind, rng.choice(tokens)) for kind, tokens in tokens_by_kind.items()]
    flagged = (model.score(F.col("token")) > MIN_LOG_RATIO).cast("int")
    rates_df = (
        make_df(spark, "kind string, token string", rows)
        .groupBy("kind")
        .agg(F.avg(flagged))
    )
    assert max(rate for _, rate in rates_df.collect()) < 0.01


def test_scores_match_reference_markov_log_likelihood_ratio(spark):
    samples = [
        ("getName", False),
        ("get_id_2", False),
        ("x9Q/e2", True),
        ("9Qx9ge", True),
    ]

    def log_likelihood(token, label):
        counts = Counter(
            pair for t, kind in samples if kind == label for pair in pairwise(f"^{t}")
        )
        totals = Counter(prev_char for prev_char, _ in counts.elements())
        smoothing_mass = 0.5 * (len(ALPHABET) + 1)
        bigrams = pairwise(f"^{token}")
        return sum(
            math.log((counts[pair] + 0.5) / (totals[pair[0]] + smoothing_mass))
            for pair in bigrams
        )

    samples_df = make_df(spark, "token string, is_random boolean", samples)
    tokens = ["get9Q", "x", "get_id_2", "unseen+"]
    score = fit_randomness(samples_df).score(F.col("token"))
    actual = dict(
        make_df(spark, "token string", zip(tokens)).select("token", score).collect()
    )
    expected = {
        token: log_likelihood(token, True) - log_likelihood(token, False)
        for token in tokens
    }
    assert actual == pytest.approx(expected, abs=0.005)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    benign_text = "2024-03-01T10-15-00 978-3-16-148410-0 example.com/2024/03/01/12345"
    cases = {
        f'\ufeff😀 token = "{HEX}"\ufeff!': '\ufeff😀 token = "[REDACTED]"\ufeff!',
        "password=xK9mQ2vLp8ZrT4wYb7Nc3HdJ now": "password=[REDACTED] now",
        benign_text: benign_text,
        f"{HEX} or xK9mQ2vLp8ZrT4wYb7Nc3HdJ": "[REDACTED] or [REDACTED]",
        "call getElementByIdentifier now": "call getElementByIdentifier now",
    }
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *enumerate(cases, 100)]
    ).withColumn("n", F.lit(-1))
    redacted_df = redact_secrets(docs_df, model, length_column="n")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(*row, -1) for row in EDGE_CASE_ROWS]
    for doc_id, (before, after) in enumerate(cases.items(), 100):
        expected.append((doc_id, after, -1 if after == before else len(after)))
    assert_same_rows(redacted_df.select("doc_id", "text", "n"), expected)


def test_empty_input_fits_model_and_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        find_secrets(
            docs_df, fit_randomness(generate_labelled_samples(docs_df, 100))
        ).collect()
        == []
    )


def test_query_reports_pattern_spans_without_flagging_prose(spark, sample_dir):
    report_df = secret_report(spark, sample_dir)
    assert not any(
        node in get_physical_plan(report_df) for node in ("Python", "Arrow", "Exchange")
    )
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    for doc_id, text, *_ in read_sample_rows(sample_dir):
        spans, row = find_reference_spans(text), rows_by_id[doc_id]
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row[1:4] == tuple(serialised_spans.count(kind) for kind in PATTERNS)
        assert bool(row.spans) == bool(spans)
