"""All test words in this file are synthetic or intentionally misspelled."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from poiscape.llm import spelling
from poiscape.llm.spelling import KdTree, find_spelling_variants
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    read_sample_rows,
)
from tests.support import assert_same_rows


def brute_force_variants(texts, min_letters=6, min_count=5, dominance=5):
    """Compute the expected variants by enumerating single-character edits of every word."""
    tokens = (
        token
        for text in texts
        for token in re.findall("[a-z\xc0-\xff]+", ascii_lower(text))
    )
    counts = {
        w: k
        for w, k in Counter(tokens).items()
        if len(w) >= min_letters and k >= min_count
    }
    alphabet = {"", *"".join(counts)}
    neighbours = {word: set() for word in counts}
    for word in counts:
        edits = (
            word[:i] + char + word[i + 1 :]
            for i in range(len(word))
            for char in alphabet
        )
        for neighbour in counts.keys() & set(edits) - {word}:
            neighbours[word].add(neighbour)
            neighbours[neighbour].add(word)
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            w,
            forms.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(forms.get(w)),
        )
        for w in counts
    ]


def check(spark, texts, **options):
    variants_df = find_spelling_variants(
        make_documents_df(spark, enumerate(texts)), **options
    )
    assert variants_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert_same_rows(variants_df, brute_force_variants(texts, **options))


@pytest.fixture
def small_cells(monkeypatch):
    for name, value in {
        "SAMPLE_WORDS": 500,
        "CELL_WORDS": 100,
        "TILE_LETTERS": 2_000,
    }.items():
        monkeypatch.setattr(spelling, name, value)


@pytest.mark.parametrize("drops, adds", [(0, 0), (1, 0), (1, 1)])
def test_range_search_finds_all_neighbours_and_prunes_most_leaves(drops, adds):
    rng = np.random.default_rng(1)
    points = np.unique(rng.multinomial(8, [1 / 12] * 12, 3_000), axis=0)
    queries = rng.multinomial(8 + drops - adds, [1 / 12] * 12, 200)
    tree = KdTree(points, 4)
    in_range = np.abs(queries[:, None] - points).sum(axis=2) <= drops + adds
    assert sorted(zip(*tree.within(queries, drops, adds))) == list(
        zip(*in_range.nonzero())
    )
    assert 4 * len(tree.leaves(queries, drops, adds)[0]) < 0.1 * in_range.size


def test_resolves_dominant_forms_ties_and_chains(spark):
    counts = {"Harbour": 3_125, "harbor": 625, "harbol": 125, "harbal": 25, "herbal": 5}
    counts |= {
        "façade": 25,
        "facade": 25,
        "faxade": 5,
        "faxades": 6,
        "fcaade": 9,
        "facad": 99,
    }
    docs_df = make_documents_df(
        spark, enumerate(f"{word}," * n for word, n in counts.items())
    )
    assert_same_rows(
        find_spelling_variants(docs_df),
        [
            ("harbour", None, "harbour", 3_125, 1, None),
            ("harbor", "harbour", "harbour", 625, 2, 3_125),
            ("harbol", "harbor", "harbour", 125, 2, 625),
            ("harbal", "harbol", "harbour", 25, 2, 125),
            ("herbal", "harbal", "harbour", 5, 1, 25),
            ("façade", None, "façade", 25, 2, None),
            ("facade", None, "facade", 25, 2, None),
            ("faxade", "facade", "facade", 5, 3, 25),
            ("faxades", None, "faxades", 6, 1, None),
            ("fcaade", None, "fcaade", 9, 0, None),
        ],
    )


def test_handles_dense_vocabulary_across_cells_and_tiles(spark, small_cells):
    rng = random.Random(2)
    letters = "abcde" * 30 + "".join(map(chr, range(0xC0, 0x100)))
    words = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(6_000)]
    texts = [f"{word} " * int(rng.paretovariate(1)) for word in words]
    check(spark, texts, min_letters=1, min_count=1, dominance=1.5)


def test_handles_anagrams_that_kd_tree_cannot_split(spark, small_cells):
    words = [
        "".join(letters) for size in (5, 6) for letters in permutations("abcdef", size)
    ]
    check(spark, words, min_letters=5, min_count=1)


def test_handles_edge_case_rows_and_long_words(spark):
    long_word = "ab" * 200
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        f"{long_word} " * 25,
        f"{long_word}a ÉCOLES écoles×" * 5,
    ]
    check(spark, texts)


def test_handles_million_letter_words(spark):
    word = "a" * 1_000_000
    docs_df = make_documents_df(spark, [(1, word), (1, word), (None, word + "b")])
    variants_df = find_spelling_variants(docs_df, min_count=1, dominance=2).select(
        "n", "n_near", "form_n"
    )
    assert_same_rows(variants_df, [(2, 1, None), (1, 1, 2)])


def test_empty_input_returns_no_rows(spark):
    check(spark, [])


def test_rejects_dominance_ratio_of_one(spark):
    with pytest.raises(ValueError, match="more frequent"):
        find_spelling_variants(make_documents_df(spark, []), dominance=1)


def test_variants_match_brute_force_on_sample(spark, sample_dir):
    check(spark, [text for _, text, *_ in read_sample_rows(sample_dir)])
