"""Rule-based quality filtering, with all thresholds compiled into a single Spark expression.

Words are delimited by ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
No shuffle is needed and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.llm.columns import bind, find_all, shingles, sanitize_text, select_texts

# The most common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have not or
    de la le et les en des un du une que est pour par dans avec qui pas sur au
    der die und den von zu das sich mit auf für ist im nicht dem ein eine als
    el y los las se del por con no una su para es al lo
    """.split())

# Ratios that rules can reference, mapped to their (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

_REPEAT_WINDOW = 3


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and rule results.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    failed = F.col("failed_rules")
    return quality_report(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap(failed, F.lit(["n_words", "repeat_word_ratio"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join(failed, ",").alias("failed_rules"),
    )


@dataclass(frozen=True)
class Rule:
    """Inclusive lower and upper bounds for a count or one of the :data:`RATIOS`."""

    signal: str
    least: float = -inf
    most: float = inf


# Based on Rae et al. 2021. The duplicate-line limit is relaxed because it penalizes short texts.
PROSE_RULES = (
    Rule("n_words", least=50),
    Rule("mean_word_length", least=3, most=10),
    Rule("symbol_ratio", most=0.1),
    Rule("letterless_word_ratio", most=0.2),
    Rule("capital_ratio", most=0.5),
    Rule("stop_word_ratio", least=0.02),
    Rule("repeat_word_ratio", most=0.5),
    Rule("dup_line_ratio", most=0.5),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
)


def quality_report(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all counts, ``failed_rules`` (signal names) and ``kept`` for each row.

    Null or empty text has zero counts and ratios. Thresholds are inclusive. Duplicate rows and null
    ids are evaluated as usual, and long texts are not truncated. Other columns are ignored, and
    empty input returns no rows.
    """
    result = compile_rules(F.col("text"), rules, stop_words)
    return (
        select_texts(docs)
        .select("doc_id", result.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that :func:`quality_report` marks as ``kept``, preserving all columns."""
    return docs.filter(compile_rules(sanitize_text(), rules, stop_words)["kept"])


def compile_rules(
    text: Column, rules: Sequence[Rule], stop_words: Collection[str]
) -> Column:
    """Build a struct column containing the text's counts, ``failed_rules`` and ``kept``."""

    def evaluate_rules(counts: Column) -> Column:
        violations = (
            F.when(
                ~_compute_signal(counts, rule.signal).between(rule.least, rule.most),
                rule.signal,
            )
            for rule in rules
        )
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    def compute_counts(doc_text: Column) -> Column:
        lines = F.filter(F.split(doc_text, "\n"), lambda line: line.rlike(r"\S"))
        parts = F.struct(
            find_all(doc_text, r"\S+").alias("words"), lines.alias("lines")
        )
        return bind(
            parts, lambda p: _counts(doc_text, p["words"], p["lines"], stop_words)
        )

    return bind(bind(text, compute_counts), evaluate_rules)


def _compute_signal(counts: Column, name: str) -> Column:
    if name not in RATIOS:
        return counts[name]
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matches(items: Column, pattern: str) -> Column:
        return F.size(F.filter(items, lambda item: item.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless_words": F.regexp_count(text, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(*stop_words))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matches(lines, r"\A\s*[-*•‣◦▪]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_in_ellipsis(line: Column) -> Column:
    return bind(
        F.rtrim(line, F.lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes duplicate n-grams adjacent."""
    ngrams = F.transform(
        shingles(words, _REPEAT_WINDOW),
        lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start")),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        positions = F.transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda entry: F.sequence(
                entry["start"], entry["start"] + _REPEAT_WINDOW - 1
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return bind(F.sort_array(ngrams), count_covered_words)
