"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Schema of the struct returned by row_key().
ROW_KEY_SCHEMA = "struct<doc_id: long, digest: long>"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def row_key() -> Column:
    """Build a document key from the id and a text hash, since ids may be null or duplicated.

    Structs compare null fields as equal, so joins on this key need no null-safe condition.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(sanitize_text()).alias("digest"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``key`` and sanitized ``text``."""
    return docs.select(row_key().alias("key"), sanitize_text().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key`` and a ``row`` struct of all columns; ``select("row.*")`` restores them."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(word: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        translated
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def shingles(words: Column, size: int) -> Column:
    """Build space-joined n-grams of ``size`` words. Shorter input yields one, or none if empty."""

    def build_shingles(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - size, F.lit(0)))
        ngrams = F.transform(
            starts,
            lambda i: F.concat_ws(" ", *(F.get(tokens, i + k) for k in range(size))),
        )
        return F.when(F.size(tokens) > 0, ngrams).otherwise(F.array())

    return bind(words, build_shingles)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in log2(n) passes over the array.

    Appending to an accumulator would copy the array once per element.
    """
    last_pass = F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    strides = F.transform(
        F.sequence(F.lit(0), last_pass), lambda k: F.pow(2, k).cast("int")
    )

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda value, i: combine(value, F.zeroifnull(F.get(acc, i - stride)))
        )

    return F.aggregate(strides, values, apply_stride)
