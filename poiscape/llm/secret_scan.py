"""Shuffle-free credential detection and redaction using only native Spark expressions.

Three regexes detect known secret formats. Any other long token is reported with kind ``random`` if
a :class:`RandomnessModel` scores it as much more likely to be a random string than an identifier.

The classifier is a pair of character-level Markov models trained on labelled samples. The fitted
model stores one log-likelihood ratio per character bigram.
"""

from __future__ import annotations

import math
import operator
import string
from codecs import BOM_UTF32_BE
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.functions.columns import evaluate_once
from poiscape.llm.columns import (
    bind,
    find_all,
    prefix_scan,
    sanitize_text,
    select_texts,
)

# Known secret formats: assignments to credential-like names, cloud access keys and hex strings.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_RUN = "[0-9a-f]{16,}"
# Candidate tokens for the model. "=" matches only as padding, so name=value is never one token.
LONG_TOKEN = "[A-Za-z0-9+/_-]{16,}={0,2}"

# Most long tokens are not random, so require a likelihood ratio above e^10 (about 22,000).
MIN_LOG_RATIO = 10.0
MASK = "[REDACTED]"

# Characters used in keys and identifiers. State 0 represents the start and any other character.
ALPHABET = string.ascii_letters + string.digits + "+/=_-"
_STATES = len(ALPHABET) + 1

# Common source code words, so the model learns identifiers even from a prose-only corpus.
_CODE_WORDS = """
    abstract access account adapter address application array async attribute authentication backup
    base buffer builder by cache callback check class client column command component config
    connection content context controller count create current customer data database date default
    delete development directory document download element environment error event exception
    execute export factory field file filter find first format from function get global group
    handler header helper http id image import index initialize input instance interface internal
    item java job json key language length library limit list listener load local log manager map
    max message method model module name network next node null number object of option output
    package page parameter parse path pointer policy pool process production project property
    provider proxy public query queue read record request resource response result retry row runtime
    schema security serialize server service session set size source state status stream string
    system table task template test thread timeout to type update url user util validate value
    version view window with worker write zone
""".split()

# Templates for non-secret tokens with digits: timestamps, ISBNs, versions, serial numbers and
# paths. Each placeholder is a word, or a number with the range and zero-padded width given below.
_NUMBERED_FORMS = """
    {year}-{month}-{day}T{hour}-{minute}-{minute} {year}{month}{day}T{hour}{minute}{minute}Z
    {word}_{year}{month}{day}_{hour}{minute}{minute} {word}-{year}-{month}-{day}
    {day}/{month}/{year}-{day}/{month}/{year} 978-{digit}-{minute}-{serial}-{digit}
    ISBN-979-{digit}-{serial}-{minute}-{digit} {word}-v{digit}_{small}_{small}-rc{digit}
    {word}-{digit}-{small}-{digit}-beta{digit} {word}-{serial}-{serial} {word}_{serial}{serial}
    +{small}-{serial}-{serial} com/{year}/{month}/{day}/{serial} org/{word}/{serial}/{word}-{word}
    /api/v{digit}/{word}/{serial} {word}/{word}{digit}/{word}_{small}
""".split()
_NUMBER_FIELDS = {
    "year": (range(1950, 2050), 4),
    "month": (range(1, 13), 2),
    "day": (range(1, 32), 2),
    "hour": (range(24), 2),
    "minute": (range(60), 2),
    "digit": (range(10), 1),
    "small": (range(100), 1),
    "serial": (range(10**6), 6),
}


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, with counts per kind.

    ``base_sha256`` is a digest of the spans found by the three known-format regexes.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    regex_kinds = ("assign", "access", "hex")
    return find_secrets(docs, fit_randomness(generate_labelled_samples(docs))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        F.sha2(format_spans(filter_spans(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("random")).cast("long").alias("n_random"),
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    Each span covers a full match, using zero-based code point offsets with an exclusive end. Spans
    of different kinds may overlap. They are sorted by start, then in the order ``assign``,
    ``access``, ``hex``, ``random``. Null or empty text has no spans. Duplicate rows and null ids
    are scanned as usual, and long texts are not truncated. Other columns are ignored, and empty
    input returns no rows.
    """
    return select_texts(docs).select(
        "doc_id", _find_secret_spans(F.col("text"), model, min_log_ratio).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    length_column: str | None = None,
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns.

    Overlapping spans share one mask, and only the value of an assignment is masked. If given,
    ``length_column`` is updated with the new length of each redacted text. Rows without secrets,
    including those with null text, are unchanged.
    """

    def redact(text: Column) -> Column:
        return bind(
            _find_secret_spans(text, model, min_log_ratio, values_only=True),
            lambda spans: F.when(
                F.size(spans) > 0, F.array_join(_split_around_spans(text, spans), MASK)
            ),
        )

    scanned_df = docs.select(
        evaluate_once(
            F.struct("*").alias("row"), bind(sanitize_text(), redact).alias("masked")
        )
    )
    row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    if length_column:
        length = F.length("masked").cast(docs.schema[length_column].dataType)
        row = row.withField(
            length_column, F.coalesce(length, F.col("row")[length_column])
        )
    return scanned_df.select(row.alias("row")).select("row.*")


def _find_secret_spans(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float,
    values_only: bool = False,
) -> Column:
    def get_assignment_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, ASSIGNMENT, 2))
        return F.when(
            length >= ASSIGNED_LENGTH, length if values_only else F.length(match)
        )

    def get_length_if_random(token: Column) -> Column:
        return F.when(model.score(token) > min_log_ratio, F.length(token))

    detectors = [
        ("assign", ASSIGNMENT, get_assignment_length),
        ("access", ACCESS_KEY, F.length),
        ("hex", HEX_RUN, F.length),
        ("random", LONG_TOKEN, get_length_if_random),
    ]
    span_arrays = (
        _find_match_spans(text, rank, *detector)
        for rank, detector in enumerate(detectors)
    )
    return F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _find_match_spans(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return spans covering the last ``length_fn(match)`` characters of each match.

    Matches with a null length are skipped. Spark does not return the match offsets, so they are
    computed from a cumulative sum of gap and match lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length_fn(match),
            "rank": rank,
            "end": end,
            "kind": kind,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, prefix_scan(lengths, operator.add), build_span)
        secret_spans = F.filter(spans, lambda span: span["start"].isNotNull())
        return F.when(F.size(matches) > 0, secret_spans).otherwise(F.array())

    return bind(find_all(text, pattern), locate_matches)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the spans.

    Segments are sliced from fixed-width UTF-32 to avoid scanning the text for each offset.
    """
    starts = F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))
    ends = F.concat(spans["start"], F.array(F.length(text)))

    def extract_segments(utf32: Column) -> Column:
        def slice_segment(start: Column, end: Column) -> Column:
            raw = F.concat(
                F.lit(BOM_UTF32_BE), F.substr(utf32, 4 * start + 1, 4 * (end - start))
            )
            return F.when(start <= end, F.decode(raw, "UTF-32"))

        return F.zip_with(starts, ends, slice_segment)

    return bind(F.encode(text, "UTF-32"), extract_segments)


@dataclass(frozen=True)
class RandomnessModel:
    """Character bigram classifier that distinguishes random strings from ordinary tokens.

    Stores ln P(char | previous, random) - ln P(char | previous, ordinary) for each transition.
    """

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in nats. Positive means random is more likely."""
        # A single string literal needs one JVM call, and is constant-folded into an array.
        table = F.split(F.lit(" ".join(map(str, self.log_ratios))), " ").cast(
            "array<double>"
        )
        return F.aggregate(
            _transitions(token), F.lit(0.0), lambda acc, bigram: acc + table[bigram]
        )


def fit_randomness(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Fit both Markov models on ``token`` and ``is_random``. Rows with a null are skipped."""
    bigrams_df = samples.select(
        "is_random", F.explode(_transitions(F.col("token"))).alias("step")
    )
    counts, totals = Counter(), Counter()
    for label, bigram, count in (
        bigrams_df.groupBy("is_random", "step").count().collect()
    ):
        counts[label, bigram] = count
        totals[label, bigram // _STATES] += count

    def estimate_prob(label: bool, bigram: int) -> float:
        total = totals[label, bigram // _STATES]
        return (counts[label, bigram] + smoothing) / (total + smoothing * _STATES)

    log_ratios = (
        math.log(estimate_prob(True, bigram) / estimate_prob(False, bigram))
        for bigram in range(_STATES**2)
    )
    return RandomnessModel(tuple(round(log_ratio, 3) for log_ratio in log_ratios))


def generate_labelled_samples(docs: DataFrame, per_source: int = 20_000) -> DataFrame:
    """Generate up to ``4 * per_source`` synthetic training rows for use when no labels exist.

    The sources are identifiers built from corpus phrases, identifiers built from programming words,
    non-secret tokens with digits, and keys in common encodings. Sampling is hash-based, so the
    output is deterministic.
    """
    ids_df = docs.sparkSession.range(per_source)
    code_words = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = (
        _choose_by_hash(code_words, F.col("id"), F.lit(pos)) for pos in range(3)
    )
    phrases_df = _sample_corpus_phrases(docs, per_source).union(
        ids_df.select(F.concat_ws(" ", *sampled_words))
    )
    negative_df = phrases_df.select(_generate_identifier(F.col("phrase")), F.lit(False))
    negative_df = negative_df.union(
        _generate_numbered_tokens(ids_df, code_words).select("*", F.lit(False))
    )
    positive_df = ids_df.select(_generate_random_key(F.col("id")), F.lit(True))
    return negative_df.union(positive_df).toDF("token", "is_random")


def _sample_corpus_phrases(docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct three-word phrases from about ``limit / 10`` documents."""
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(docs.count(), 1))) <= limit // 10
    )
    phrases = find_all(F.col("text"), r"(?<![A-Za-z])[A-Za-z]++ [A-Za-z]++ [A-Za-z]++")
    phrases_df = (
        select_texts(docs).filter(is_sampled).select(F.explode(phrases).alias("phrase"))
    )
    return phrases_df.distinct().orderBy(F.xxhash64("phrase")).limit(limit)


def _choose_by_hash(options: Column, *seeds: Column) -> Column:
    return bind(options, lambda arr: arr[F.pmod(F.hash(*seeds), F.size(arr))])


def _generate_identifier(phrase: Column) -> Column:
    lower = F.lower(phrase)
    upper = F.upper(phrase)
    title = F.initcap(phrase)
    numbered = F.concat_ws(" ", lower, F.pmod(F.crc32(phrase), F.lit(2100)))
    styles = [
        (lower, ""),
        (lower, "_"),
        (lower, "-"),
        (lower, "/"),
        (title, ""),
        (title, ""),
    ]
    styles += [(upper, ""), (upper, "_"), (numbered, "_")]
    variants = (
        F.replace(words, F.lit(" "), F.lit(separator)) for words, separator in styles
    )
    return _choose_by_hash(F.array(*variants), phrase)


def _generate_numbered_tokens(ids_df: DataFrame, words: Column) -> DataFrame:
    """Generate one token per ``id`` by choosing a template and filling in its placeholders."""

    def fill_placeholder(part: Column, pos: Column) -> Column:
        value = F.when(part == "word", _choose_by_hash(words, F.col("id"), pos))
        for field, (choices, width) in _NUMBER_FIELDS.items():
            number = choices.start + F.pmod(F.hash("id", pos), len(choices))
            value = value.when(part == field, F.format_string(f"%0{width}d", number))
        return value.otherwise(part)

    parts = F.split(_choose_by_hash(F.lit(_NUMBERED_FORMS), F.col("id")), "[{}]")
    return ids_df.select(
        F.array_join(F.transform(parts, fill_placeholder), "").alias("token")
    )


def _generate_random_key(seed: Column) -> Column:
    hex_digest = F.sha2(seed.cast("string"), 384)
    base64 = F.base64(F.unhex(hex_digest))
    base62 = F.translate(base64, "+/", "")
    encodings = [
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
    ]
    encodings += [base62, F.lower(base62), F.upper(base62)]
    return F.left(_choose_by_hash(F.array(*encodings), seed), F.lit(32))


def _transitions(token: Column) -> Column:
    states = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char)
    )

    def encode_bigrams(arr: Column) -> Column:
        return F.transform(
            arr,
            lambda state, i: F.coalesce(F.get(arr, i - 1), F.lit(0)) * _STATES + state,
        )

    return bind(states, encode_bigrams)
