"""Column expressions for parsing and serializing N-Triples lines."""

from __future__ import annotations

import string
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from poiscape.functions.literals import anchor_pattern

TRIPLE_FIELDS = ("subject", "predicate", "object", "object_kind", "datatype", "lang")

# Repeated groups must not backtrack, or a long literal would overflow the JVM stack.
_SPACE = r"[ \t]*+"
_COMMENT = r"(?:#(?s:.*+))?"
_IRI_FORBIDDEN_CHARS = r'\x00-\x20<>"{}|^`\\'
# Java matches an enumerated character class much faster, so try common ASCII characters first.
_IRI_COMMON_CHARS = f"{string.ascii_letters}{string.digits}:/#._-"
_IRI = rf"<(?>[{_IRI_COMMON_CHARS}]+>|[^{_IRI_FORBIDDEN_CHARS}]++>)"
_BLANK = r"_:[A-Za-z0-9_]++"
_NO_SURROGATE = "(?![dD][89a-fA-F])"
_CODE_POINT = rf"(?:(?:u|U0000){_NO_SURROGATE}|U000[1-9a-fA-F]|U0010)[0-9a-fA-F]{{4}}"
_QUOTED = rf'"(?>[^"\\\n\r]+|\\[tbnrf"\'\\]|\\{_CODE_POINT})*+"'
_LITERAL = rf"{_QUOTED}(?:@[A-Za-z]++(?:-[A-Za-z0-9]++)*+|\^\^{_IRI})?"
_TERMS = [
    f"(?:{_IRI}|{_BLANK})",
    _IRI,
    f"({_IRI}|{_BLANK}|{_LITERAL})",
    r"\.",
    _COMMENT,
]
_TRIPLE_LINE = anchor_pattern(_SPACE + _SPACE.join(_TERMS))
_EMPTY_LINE = anchor_pattern(_SPACE + _COMMENT)

_TEXT_OR_ESCAPE = r"[^\\]++|\\u.{4}|\\U.{8}|\\."
_OUTPUT_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}
_BYTE_ORDER_MARK = "0000FEFF"


def classify_line(line: Column) -> Column:
    """Classify a line as ``well_formed``, ``empty`` (blank or comment-only) or ``malformed``."""
    return (
        F.when(line.rlike(_TRIPLE_LINE), "well_formed")
        .when(line.rlike(_EMPTY_LINE), "empty")
        .otherwise("malformed")
    )


def is_side_file(file_name: Column) -> Column:
    """Check whether a file is a success marker or a checksum rather than data."""
    checksum_suffixes = ["".join(chars) for chars in product(".", "cC", "rR", "cC")]
    return file_name.contains("SUCCESS") | F.substring(file_name, -4, 4).isin(
        checksum_suffixes
    )


def parse_subject_and_predicate(line: Column) -> list[Column]:
    """Extract ``subject`` and ``predicate`` without regexes. Assumes a well-formed line."""
    blank_subject = F.btrim(F.substring_index(line, "<", 1), F.lit(" \t"))
    has_iri_subject = line.startswith("<") | (blank_subject == "")

    def extract_iri(position: int) -> Column:
        return F.substring_index(F.substring_index(line, ">", position), "<", -1)

    return [
        F.when(has_iri_subject, extract_iri(1))
        .otherwise(blank_subject)
        .alias("subject"),
        F.when(has_iri_subject, extract_iri(2))
        .otherwise(extract_iri(1))
        .alias("predicate"),
    ]


def parse_object_term(line: Column) -> Column:
    """Explode a well-formed line into its unescaped object term. Other lines produce no rows."""
    return F.explode(
        F.transform(F.regexp_extract_all(line, F.lit(_TRIPLE_LINE), 1), _unescape)
    )


def parse_object_and_kind(term: Column) -> list[Column]:
    """Extract ``object`` and ``object_kind`` from an unescaped object term."""
    is_literal = term.startswith('"')
    is_iri = term.startswith("<")
    text = F.substr(
        term, F.lit(2), F.length(term) - F.length(F.substring_index(term, '"', -1)) - 2
    )
    return [
        F.when(is_literal, text)
        .when(is_iri, _extract_last_iri(term))
        .otherwise(term)
        .alias("object"),
        F.when(is_literal, "literal")
        .when(is_iri, "iri")
        .otherwise("blank")
        .alias("object_kind"),
    ]


def parse_datatype_and_lang(term: Column) -> list[Column]:
    """Extract ``datatype`` and ``lang`` from an unescaped object term."""
    has_suffix = term.startswith('"') & ~term.endswith('"')
    is_typed = term.endswith(">")
    return [
        F.when(has_suffix & is_typed, _extract_last_iri(term)).alias("datatype"),
        F.when(has_suffix & ~is_typed, F.substring_index(term, "@", -1)).alias("lang"),
    ]


def _extract_last_iri(term: Column) -> Column:
    return F.substring_index(F.substring_index(term, "<", -1), ">", 1)


def _unescape(text: Column) -> Column:
    def decode(token: Column) -> Column:
        escape_char = F.substring(token, 2, 1)
        # Prepend a BOM so the decoder does not strip an escaped U+FEFF.
        utf32 = F.concat(
            F.lit(_BYTE_ORDER_MARK), F.lpad(F.substring(token, 3, 8), 8, "0")
        )
        return (
            F.when(~token.startswith("\\"), token)
            .when(escape_char.isin("u", "U"), F.decode(F.unhex(utf32), "UTF-32"))
            .otherwise(F.translate(escape_char, "tbnrf", "\t\b\n\r\f"))
        )

    tokens = F.regexp_extract_all(text, F.lit(_TEXT_OR_ESCAPE), 0)
    decoded = F.array_join(F.transform(tokens, decode), "")
    return F.when(text.contains("\\"), decoded).otherwise(text)


def literal_text() -> Column:
    """Return a triple's object if it is a literal, otherwise null."""
    return F.when(F.col("object_kind") == "literal", F.col("object"))


def object_iri() -> Column:
    """Return a triple's object if it is an IRI, otherwise null."""
    return F.when(F.col("object_kind") == "iri", F.col("object"))


def format_triple() -> Column:
    """Serialize a row's six triple fields as a canonical N-Triples line."""

    def format_iri(col_name: str) -> Column:
        return F.concat(F.lit("<"), F.col(col_name), F.lit(">"))

    text = F.col("object")
    for character, escape in _OUTPUT_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    suffix = F.coalesce(
        F.concat(F.lit("@"), F.col("lang")),
        F.concat(F.lit("^^"), format_iri("datatype")),
        F.lit(""),
    )
    subject = F.col("subject")
    kind = F.col("object_kind")
    return F.concat_ws(
        " ",
        F.when(
            subject.startswith("_:") & subject.rlike(anchor_pattern(_BLANK)), subject
        ).otherwise(format_iri("subject")),
        format_iri("predicate"),
        F.when(kind == "literal", F.concat(F.lit('"'), text, F.lit('"'), suffix))
        .when(kind == "iri", format_iri("object"))
        .otherwise(F.col("object")),
        F.lit("."),
    )
