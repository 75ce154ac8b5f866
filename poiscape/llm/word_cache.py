"""Per-word token id cache for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from poiscape.llm.batches import TokenizedTexts

# Per-task size limit for cached words and their token ids.
CACHE_BYTES = 48 << 20

ID_LISTS = pa.list_(pa.int32())

# Bounds memory: the tokenizers library uses on the order of 100 bytes per token during a call.
_ENCODE_BATCH_SIZE = 8_192


def set_tokenizer_threads(n_threads: int) -> None:
    """Set the size of the tokenizers library's thread pool, which uses all cores by default."""
    os.environ["RAYON_NUM_THREADS"] = str(n_threads)
    os.environ["TOKENIZERS_PARALLELISM"] = str(n_threads > 1).lower()


def encode_batch(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
    ]


class WordTokenCache:
    """Cache of token ids by word. Most words repeat, so this avoids most tokenization work."""

    def __init__(self, encode: Callable[[Sequence[str]], list[list[int]]]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LISTS)

    def encode(self, words: TokenizedTexts) -> pa.ListArray:
        """Encode each text by concatenating the token ids of its words."""
        while self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        vocab = words.distinct.cast(pa.string())
        slots = np.array(pc.index_in(vocab, self._words).fill_null(-1))
        uncached_words = vocab.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(uncached_words))
        batches = batched(
            uncached_words.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE
        )
        encoded = [pa.array(self._encode(batch), ID_LISTS) for batch in batches]
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        ids_per_word = self._ids.take(slots[words.codes])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.bounds), ids_per_word.values
        )
