import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from poiscape.llm import array_files, batches, token_store, word_cache
from poiscape.llm.token_store import TokenStore, token_files, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_flaky_create_file,
    generate_prose,
    read_sample_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, make_df, collect_tuples

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def encode_texts(name, texts, end_id=2):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("n", [1, 64, 20_000])
def test_hash_is_minimal_perfect_and_detects_unknown_keys(n):
    hashes = token_store.hash_keys(map(str, range(n + 5_000)))
    table = token_store.build_hash_table(hashes[:n], {"value": np.arange(n)})
    slots = token_store.find_slots(table, hashes)
    assert (
        sorted(slots[:n]) == list(range(n))
        and (table["value"][slots[:n]] == range(n)).all()
    )
    assert (slots[n:] == token_store.NOT_FOUND).all()
    assert 8 * (table["bits"].nbytes + table["ranks"].nbytes) < 5.5 * n + 500


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        token_store.build_hash_table(token_store.hash_keys("aba"), {})


@pytest.mark.parametrize(
    "name, by_word, end_id", [(WORDS, True, 2), (BYTES, False, 70_000)]
)
def test_edge_case_rows_round_trip_by_key_and_as_stream(
    spark, tmp_path, monkeypatch, name, by_word, end_id
):
    monkeypatch.setattr(batches, "BLOCK_BYTES", 300)
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 500)
    rows = [
        *EDGE_CASE_ROWS,
        (8, "it's <|endoftext|>x 12 \u0301a"),
        *[(9, "again")] * 40,
    ]
    store_dir = tmp_path / "a store"
    write_token_store(
        make_documents_df(spark, rows),
        str(store_dir),
        get_tokenizer_path(name),
        end_id,
        by_word,
    )
    store = TokenStore.open(str(store_dir))
    fetched = sorted(
        store.fetch(store.keys(spark)).collect(), key=lambda row: row.start
    )

    expected_ids = encode_texts(name, [text for _, text in rows], end_id)
    expected_counts = Counter(
        (doc_id, *ids) for (doc_id, _), ids in zip(rows, expected_ids)
    )
    assert Counter((row.doc_id, *row.ids) for row in fetched) == expected_counts
    assert [row.doc_id for row in fetched[3:]] == sorted(
        i for i, _ in rows if i is not None
    )
    assert [row.start for row in fetched[1:]] == list(
        accumulate(len(row.ids) for row in fetched[:-1])
    )
    shards = [
        np.fromfile(path, store.dtype)
        for path in sorted(store_dir.glob("payload/*.bin"))
    ]
    assert np.concatenate(shards).tolist() == [
        token_id for row in fetched for token_id in row.ids
    ]
    assert all(
        store.get(row.doc_id, row["copy"]).tolist() == row.ids for row in fetched
    )

    assert store.get(1234) is None and store.get(3, copy=1) is None
    keys_df = make_df(
        spark, "doc_id long, copy long", [(3, 0), (3, 0), (3, 1), (1234, 0), (1, None)]
    )
    assert [row[:2] for row in collect_tuples(store.fetch(keys_df))] == [(3, 0)]


def test_empty_input_writes_empty_store_and_rejects_overwrite(spark, tmp_path):
    args = (
        make_documents_df(spark, []),
        str(tmp_path / "store"),
        get_tokenizer_path(WORDS),
        2,
    )
    store = write_token_store(*args)
    assert store.fetch(store.keys(spark)).collect() == [] and store.get(1) is None
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_shards_are_size_balanced_and_complete_after_task_failures(
    spark, tmp_path, monkeypatch
):
    for module in (token_store, array_files):
        monkeypatch.setattr(module, "create_file", make_flaky_create_file(tmp_path))
    rows = [(i, generate_prose(i, 300 if i < 400 else 2)) for i in range(4_000)]
    store_dir = str(tmp_path / "store")
    tokenizer_path = get_tokenizer_path(WORDS)
    store = write_token_store(
        make_documents_df(spark, rows), store_dir, tokenizer_path, 2, shard_bytes=80_000
    )
    fetched_df = store.fetch(store.keys(spark)).select("doc_id", "ids")
    assert_same_rows(
        fetched_df, enumerate(encode_texts(WORDS, [text for _, text in rows]))
    )
    sizes = np.diff(store.starts)
    assert len(list(tmp_path.glob("lost-shard-*"))) == len(sizes) > 8
    assert list(tmp_path.glob("lost-part-*")) and sizes.max() < 1.2 * sizes.mean()


@pytest.mark.parametrize("text", ["two words", "one"])
def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path, text):
    docs = make_documents_df(spark, [(1, text)])
    with pytest.raises(PySparkException, match="word by word"):
        write_token_store(
            docs, str(tmp_path / "store"), get_tokenizer_path(BYTES), 2, by_word=True
        )


def test_token_files_query_matches_tokenizer_output(spark, sample_dir):
    doc_ids, texts, *_ = zip(*sorted(read_sample_rows(sample_dir)))
    encoded_docs = encode_texts(WORDS, texts)
    offsets = accumulate(map(len, encoded_docs), initial=0)
    checksums = (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in encoded_docs)
    expected = zip(doc_ids, offsets, map(len, encoded_docs), checksums)
    assert_same_rows(token_files(spark, sample_dir), expected)
