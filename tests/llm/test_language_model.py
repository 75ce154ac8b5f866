import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from poiscape.llm import array_files, batches, language_model, parcels
from poiscape.llm.array_files import map_arrays
from poiscape.llm.language_model import (
    PROBABILITIES,
    EliasFano,
    LanguageModel,
    encode_corpus,
    language_model_scores,
    quantise,
    score_corpus,
    train_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    make_flaky_create_file,
    generate_prose,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows, sql_settings, collect_tuples


def compute_reference_scores(rows, is_held_out, order):
    def iter_word_contexts(text):
        padded = [None, *words(ascii_lower(text)), None]
        for i in range(1, len(padded)):
            yield padded[i], [
                tuple(padded[i - n : i]) for n in range(min(i + 1, order))
            ]

    def quantise_prob(p):
        return p and PROBABILITIES[quantise(np.float64(p))]

    counts, totals = defaultdict(Counter), Counter()
    for doc_id, text in rows:
        for word, contexts in () if is_held_out(doc_id) else iter_word_contexts(text):
            for context in contexts:
                counts[context][word] += 1
                totals[context] += 1
    for doc_id, text in rows:
        n_known, base_scores, scores = 0, [], []
        for word, (_, bigram_context, *higher_order_contexts) in iter_word_contexts(
            text
        ):
            n_known += counts[()][word] > 0
            unigram_prob = (counts[()][word] + 0.5) / (
                totals[()] + 0.5 * (len(counts[()]) + 1)
            )
            total = totals[bigram_context] + 500
            prob = (
                quantise_prob(counts[bigram_context][word] / total)
                + 500 * unigram_prob / total
            )
            for context in filter(totals.get, higher_order_contexts):
                discounted_prob = quantise_prob(
                    max(counts[context][word] - 0.75, 0) / totals[context]
                )
                prob = (
                    discounted_prob
                    + quantise_prob(0.75 * len(counts[context]) / totals[context])
                    * prob
                )
            base_scores.append(math.log10(unigram_prob))
            scores.append(math.log10(min(prob, 1)))
        yield doc_id, is_held_out(doc_id), len(base_scores), n_known, totals[()], sum(
            base_scores
        ), sum(scores)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**55), min_size=1),
    st.integers(0, 2**56),
)
def test_elias_fano_round_trips_values_and_finds_successors(values, extra_target):
    values = np.sort(values)
    sequence = EliasFano(EliasFano.encode(values))
    targets = np.concatenate([values, values + 1, values // 2, [extra_target]])
    assert (sequence[np.arange(len(values))] == values).all()
    assert (sequence.successor(targets) == values.searchsorted(targets)).all()


def test_elias_fano_meets_space_bound():
    values = np.sort(np.random.default_rng(1).integers(2**26, size=2**16))
    assert 8 * EliasFano.encode(values).nbytes / len(values) < 2 + 10 + 0.1


def test_quantisation_error_is_bounded():
    exact = np.geomspace(1e-6, 1, 10_000)
    assert np.abs(np.log10(PROBABILITIES[quantise(exact)] / exact)).max() < 0.04


@pytest.mark.parametrize("order, shard_tokens", [(2, 10**6), (4, 300)])
def test_scores_match_reference_model(
    spark, tmp_path, monkeypatch, order, shard_tokens
):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    monkeypatch.setattr(batches, "BLOCK_BYTES", 4_000)
    rows = [
        *EDGE_CASE_ROWS,
        *((i, generate_prose(i, i, kinds=6)) for i in range(10, 90)),
        (92, "of the " * 900),
    ]
    corpus = encode_corpus(
        make_documents_df(spark, rows), F.pmod("doc_id", F.lit(3)) == 1
    )
    scores = score_corpus(corpus, train_model(corpus, str(tmp_path / "model"), order))
    expected = compute_reference_scores(
        rows, lambda i: i is not None and i % 3 == 1, order
    )
    assert_same_rows(scores, expected)


def test_multi_stage_shuffle_and_skewed_bigram_preserve_scores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 400)
    monkeypatch.setattr(parcels, "LANE_RECORDS", 400)
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    rows = [(i, " of the ".join(words(generate_prose(i, 60)))) for i in range(120)]
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        corpus = encode_corpus(make_documents_df(spark, rows), F.col("doc_id") % 3 == 1)
    model = train_model(corpus, str(tmp_path / "model"))
    expected = compute_reference_scores(rows, lambda i: i % 3 == 1, order=3)
    assert_same_rows(score_corpus(corpus, model), expected)
    sizes = [
        len(map_arrays(*model.shard_file(shard))["own 3"])
        for shard in range(model.n_shards)
    ]
    assert (
        corpus.blocks.count() > 16
        and model.n_shards > 16
        and max(sizes) < 1.5 * np.mean(sizes)
    )


def test_saved_model_scores_fluent_unseen_text_higher(spark, tmp_path):
    sentences = ["the cat sat on the mat", "the dog sat on the rug"]
    training_docs = make_documents_df(spark, enumerate(sentences * 50))
    train_model(encode_corpus(training_docs), str(tmp_path / "a model"))
    model = LanguageModel.open(str(tmp_path / "a model"))
    texts = [
        "The cat sat on the rug",
        "rug the on sat cat the",
        "The cat sat on the moon",
    ]
    corpus = encode_corpus(
        make_documents_df(spark, enumerate(texts)), vocabulary=model.vocabulary(spark)
    )
    fluent, reversed_, with_oov = sorted(score_corpus(corpus, model).collect())
    assert fluent.base_score == pytest.approx(reversed_.base_score)
    assert fluent.score > reversed_.score + 4 and fluent.score > with_oov.score
    assert (with_oov.n_tokens, with_oov.n_known) == (7, 6)


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_handles_empty_training_set(spark, tmp_path, rows):
    corpus = encode_corpus(make_documents_df(spark, rows), held_out=True)
    scores = score_corpus(corpus, train_model(corpus, str(tmp_path / "model")))
    assert collect_tuples(scores) == [(1, True, 3, 0, 0, 0.0, 0.0)] * len(rows)


@pytest.mark.parametrize("loses_tasks", [False, True])
def test_query_matches_reference_model(
    spark, sample_dir, tmp_path, monkeypatch, loses_tasks
):
    if loses_tasks:
        monkeypatch.setattr(
            array_files, "create_file", make_flaky_create_file(tmp_path)
        )
    small_sample_dir = sample_dir.replace("sf0.01", "sf0.001")
    rows = [row[:2] for row in read_sample_rows(small_sample_dir)]
    expected = compute_reference_scores(
        rows, lambda i: zlib.crc32(b"%d" % i) % 5 == 1, order=3
    )
    assert_same_rows(language_model_scores(spark, small_sample_dir), expected)
    assert bool(list(tmp_path.glob("lost-*"))) == loses_tasks
