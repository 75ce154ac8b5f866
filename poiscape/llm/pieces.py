"""Shuffle-free SentencePiece encoding and decoding using the tokenizers library.

The model file is shipped in the task closure, and each task converts it to a tokenizer. That
tokenizer's output is verified against the SentencePiece library, and any mismatch fails the job.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from io import BytesIO
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from poiscape.llm.batches import Batches, TokenizedTexts, rebatch_by_text_size
from poiscape.llm.columns import select_texts
from poiscape.llm.word_cache import (
    ID_LISTS,
    WordTokenCache,
    encode_batch,
    set_tokenizer_threads,
)

PIECE_MODEL = "piece_bpe_32k.model"
METASPACE = "▁"
THREADS = 2

_ENCODE_BATCH_SIZE = 64
# Split on the space after a word. The next segment's dummy prefix replaces that space.
_WORD_BREAK = re.compile(f" (?<=[^ {METASPACE}] )(?=.)", re.DOTALL)

# Enum values from the SentencePiece model format.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Payload size in bytes by protobuf wire type. Type 0 is a varint, and type 2 is length-delimited.
_FIXED_WIDTHS = {1: 8, 5: 4}


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return encode_pieces(docs, model_file)


class PieceCodec:
    """Per-task encoder and decoder. Batches are encoded using ``threads`` threads."""

    def __init__(self, model_bytes: bytes, threads: int = THREADS) -> None:
        set_tokenizer_threads(threads)
        model = PieceModel.parse(model_bytes)
        self._tokenizer = model.tokenizer()
        self._map = CharacterMap(model.character_map) if model.character_map else None
        self._original = SentencePieceProcessor(model_proto=model_bytes)
        self._cache = (
            WordTokenCache(self._verified) if model.words_are_independent else None
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode a non-empty batch of texts into token ids."""
        if self._cache is None:
            chunks = batched(texts, _ENCODE_BATCH_SIZE)
            return pa.concat_arrays(
                [pa.array(self._verified(chunk), ID_LISTS) for chunk in chunks]
            )
        words = pa.array(map(_WORD_BREAK.split, texts), pa.list_(pa.string()))
        encoded = words.flatten().dictionary_encode()
        ids = self._cache.encode(
            TokenizedTexts(
                encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
            )
        )
        self._require_parity(texts[:1], ids[:1].to_pylist())
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        rows = (row.values.to_numpy().tolist() for row in ids)
        return pa.array(map(self._tokenizer.decode, rows), pa.string())

    def _verified(self, texts: Sequence[str]) -> list[list[int]]:
        normalized = list(map(self._map.apply, texts)) if self._map else texts
        ids = encode_batch(self._tokenizer, normalized)
        self._require_parity(texts, ids)
        return ids

    def _require_parity(self, texts: Sequence[str], ids: list[list[int]]) -> None:
        expected = self._original.encode(list(texts), num_threads=1)
        if ids != expected:
            text = next(
                text for text, got, want in zip(texts, ids, expected) if got != want
            )
            raise ValueError(
                f"the rebuilt tokenizer departs from SentencePiece on {text[:200]!r}"
            )


def encode_pieces(
    docs: DataFrame, model_file: str, threads: int = THREADS
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    Unigram and BPE models are supported. No BOS or EOS token is added, so null or empty text has
    no ids. ``round_trip`` is true if the ids decode to the original text, which is not the case
    when normalization changes the text or it contains a literal metaspace character. Duplicate rows
    and null document ids are encoded as usual, and long texts are not truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    model_bytes = _read_validated_model(model_file)

    def encode_partition(batches: Batches) -> Batches:
        codec = None
        for batch in rebatch_by_text_size(batches):
            codec = codec or PieceCodec(model_bytes, threads)
            ids = codec.encode(batch["text"].to_pylist())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "round_trip": pc.equal(codec.decode(ids), batch["text"]),
                }
            )

    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return select_texts(docs).mapInArrow(encode_partition, schema)


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Control, null and out-of-vocabulary ids are skipped. A null list decodes to an empty string.
    """
    model_bytes = _read_validated_model(model_file)

    def decode_partition(batches: Batches) -> Batches:
        codec = None
        for batch in batches:
            codec = codec or PieceCodec(model_bytes)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids = F.filter(
        F.coalesce("ids", F.array()).cast("array<int>"), lambda token_id: token_id >= 0
    )
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), ids.alias("ids")
    )
    return ids_df.mapInArrow(decode_partition, "doc_id long, text string")


def _read_validated_model(model_file: str) -> bytes:
    """Read the model file, failing before the job starts if it is invalid or unsupported."""
    model_bytes = Path(model_file).read_bytes()
    PieceModel.parse(model_bytes)
    return model_bytes


class CharacterMap:
    """A model's normalization rules, such as NFKC, applied with leftmost-longest matching.

    The rules are stored as a double-array trie over UTF-8 bytes, followed by the replacement
    strings. The tokenizers library also reads this format, but drops a combining mark that follows
    a replaced character.
    """

    _CACHED_WORDS, _CACHED_LETTERS = 200_000, 40

    def __init__(self, charmap_bytes: bytes) -> None:
        trie_end = 4 + int.from_bytes(charmap_bytes[:4], "little")
        self._units = [
            unit for (unit,) in struct.iter_unpack("<I", charmap_bytes[4:trie_end])
        ]
        self._outputs = charmap_bytes[trie_end:]
        self._remembered = lru_cache(self._CACHED_WORDS)(self._replaced)

    def apply(self, text: str) -> str:
        return " ".join(
            (
                self._remembered(word)
                if len(word) <= self._CACHED_LETTERS
                else self._replaced(word)
            )
            for word in text.split(" ")
        )

    def _replaced(self, word: str) -> str:
        raw, result, pos = word.encode(), bytearray(), 0
        while pos < len(raw):
            pos, replacement = self._longest_match(raw, pos)
            result += replacement
        return result.decode()

    def _longest_match(self, raw: bytes, start: int) -> tuple[int, bytes]:
        """Return the match's end offset and replacement. With no match, pass one byte through."""
        match = (start + 1, raw[start : start + 1])
        node = 0
        for pos in range(start, len(raw)):
            node = self._children(node) ^ raw[pos]
            if self._units[node] & 0x800000FF != raw[pos]:
                break
            if self._units[node] & 0x100:
                offset = self._units[self._children(node)] & 0x7FFFFFFF
                match = pos + 1, self._outputs[offset : self._outputs.index(0, offset)]
        return match

    def _children(self, node: int) -> int:
        """Return the base index of a node's children.

        A unit stores its label in the low byte, followed by a match bit and a long-offset bit.
        """
        unit = self._units[node]
        return node ^ (unit >> 10 << (8 if unit & 0x200 else 0))


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and encoding settings from a model file. A piece's id is its list index."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse the protobuf message, rejecting models that cannot be converted exactly."""
        fields = list(_iter_protobuf_fields(model_bytes))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (2, 3)
        )
        pieces = [
            _parse_piece(dict(_iter_protobuf_fields(value)))
            for number, value in fields
            if number == 1
        ]
        algorithm = trainer_spec.get(3, UNIGRAM)
        kinds = {piece.kind for piece in pieces}
        if algorithm not in (UNIGRAM, BPE) or UNKNOWN not in kinds:
            raise ValueError("not a unigram or BPE model")
        whitespace_as_suffix = trainer_spec.get(24, False)
        escape_whitespace = normalizer_spec.get(5, True)
        if (
            whitespace_as_suffix
            or not escape_whitespace
            or kinds & {USER_DEFINED, UNUSED}
        ):
            raise ValueError(
                "user-defined pieces and unusual space handling are not supported"
            )
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(2, b""),
            add_dummy_prefix=bool(normalizer_spec.get(3, True)),
            remove_extra_spaces=bool(normalizer_spec.get(4, True)),
        )

    @property
    def words_are_independent(self) -> bool:
        """Whether text can be split at the space after any word without changing its token ids."""
        spans_words = any(
            METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces
        )
        normalizes = self.character_map or self.remove_extra_spaces
        return (
            self.add_dummy_prefix
            and self.byte_fallback
            and not spans_words
            and not normalizes
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer. Callers must first apply the model's :class:`CharacterMap`, if any."""
        tokenizer = Tokenizer(self._segmenter())
        tokenizer.normalizer = normalizers.Sequence(list(self._normalisers()))
        tokenizer.decoder = decoders.Sequence(list(self._decoders()))
        control_tokens = (
            self._name(piece) for piece in self.pieces if piece.kind == CONTROL
        )
        tokenizer.add_special_tokens(
            [AddedToken(token, special=True) for token in control_tokens]
        )
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _normalisers(self) -> Iterator[normalizers.Normalizer]:
        if self.remove_extra_spaces:
            yield normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {METASPACE}]+\z"), "")
        if self.add_dummy_prefix:
            yield normalizers.Prepend(METASPACE)
        yield normalizers.Replace(" ", METASPACE)

    def _decoders(self) -> Iterator[decoders.Decoder]:
        yield from (
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Replace(METASPACE, " "),
        )
        if self.remove_extra_spaces:
            yield decoders.Replace(Regex(r"\A +"), "")
        elif self.add_dummy_prefix:
            yield decoders.Strip(" ", left=1)

    def _name(self, piece: Piece) -> str:
        """Return the vocabulary token for a piece.

        Normalization replaces every space, so a token containing one never matches input text.
        """
        special_tokens = {UNKNOWN: self.unknown_surface, CONTROL: f" {piece.text}"}
        return special_tokens.get(piece.kind, piece.text)

    def _segmenter(self) -> models.Model:
        tokens = [self._name(piece) for piece in self.pieces]
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        if self.algorithm == UNIGRAM:
            # Literal text such as "<0x41>" must score higher as characters than as a byte piece.
            penalty_score = 10 * (min(scores.values(), default=0) - 10)
            vocab = [(token, scores.get(token, penalty_score)) for token in tokens]
            return models.Unigram(
                vocab, tokens.index(self.unknown_surface), self.byte_fallback
            )
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        # SentencePiece breaks score ties by merging leftmost first, so prefer longer left pieces.
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            unk_token=self.unknown_surface,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, fields.get(3, NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield number, _read_varint(stream)
        else:
            yield number, _read_exactly(
                stream, _FIXED_WIDTHS.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := _read_exactly(stream, 1)[0]) >= 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift


def _read_exactly(stream: BytesIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise ValueError("the model file is cut off")
    return content
