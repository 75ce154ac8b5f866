"""Find triples that match a known predicate but fail to parse and would be silently dropped."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.columns import evaluate_once
from poiscape.functions.literals import (
    equals_ignoring_case,
    parse_id,
    parse_number,
    parse_point,
    parse_time,
    anchor_pattern,
)
from poiscape.functions.ntriples import literal_text, object_iri
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# The fact types in each kind of dump.
REVIEW_FACTS = ("review category", "rating")
POI_FACTS = ("location", "category link", "term label", *REVIEW_FACTS)
MAP_FACTS = ("node location", "amenity")
VISIT_FACTS = ("visit position", "visit time")


class InvalidFactError(ValueError):
    """Raised when a strict read finds a triple with an invalid id, geometry or value."""


class _FactRule(NamedTuple):
    """A fact type's match condition and its parsed subject and object, each null if invalid."""

    fact: str
    is_made: Column
    subject: Column
    value: Column


def find_invalid_facts(
    triples: DataFrame,
    facts: Collection[str],
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return the invalid triples that match one of ``facts``, adding ``fact`` and ``reason``.

    The reason is ``bad_subject`` if the subject cannot be parsed, and ``bad_object`` otherwise.
    Missing facts, conflicting facts and references to unknown ids are not treated as errors.
    """
    rules = [rule for rule in _build_fact_rules(vocabulary) if rule.fact in facts]

    def apply_rule(rule: _FactRule) -> Column:
        reason = F.when(rule.subject.isNull(), "bad_subject")
        reason = reason.when(rule.value.isNull(), "bad_object").alias("reason")
        return F.when(rule.is_made, F.struct(F.lit(rule.fact).alias("fact"), reason))

    checked = triples.select(
        "*", evaluate_once(F.coalesce(*map(apply_rule, rules)).alias("verdict"))
    )
    return checked.filter(F.col("verdict.reason").isNotNull()).select(
        *triples.columns, "verdict.*"
    )


def raise_on_invalid_facts(invalid_facts: DataFrame) -> None:
    """Raise :class:`InvalidFactError` for the first row from :func:`find_invalid_facts`, if any."""
    invalid_row = invalid_facts.first()
    if invalid_row is not None:
        raise InvalidFactError(f"unusable triple: {invalid_row.asDict()}")


def _build_fact_rules(vocab: Vocabulary) -> list[_FactRule]:
    subject = F.col("subject")
    predicate = F.col("predicate")
    text = literal_text()
    poi = parse_id(subject, vocab.poi_prefix)
    node = parse_id(subject, vocab.node_prefix)
    term, linked_term = (
        parse_id(iri, vocab.term_prefix) for iri in (subject, object_iri())
    )
    poi_geometry = parse_id(subject, vocab.poi_prefix, vocab.poi_geometry_suffix)
    node_geometry = parse_id(subject, vocab.node_prefix, vocab.node_geometry_suffix)
    visit = F.when(subject.rlike(anchor_pattern(vocab.visit_subject)), subject)
    maybe_node = ~subject.contains(vocab.way_prefix) & ~subject.contains(
        vocab.relation_prefix
    )
    is_position = predicate.isin(vocab.visit_latitude, vocab.visit_longitude)
    is_time = predicate.isin(vocab.visit_start, vocab.visit_end)

    def has_predicate(iri: str) -> Column:
        return equals_ignoring_case(predicate, iri)

    return [
        _FactRule(
            "location", has_predicate(vocab.geometry), poi_geometry, parse_point(text)
        ),
        _FactRule("category link", has_predicate(vocab.category), poi, linked_term),
        _FactRule("term label", has_predicate(vocab.term_label), term, text),
        _FactRule("review category", has_predicate(vocab.review_category), poi, text),
        _FactRule("rating", predicate.contains(vocab.rating), poi, parse_number(text)),
        _FactRule(
            "node location",
            maybe_node & has_predicate(vocab.geometry),
            node_geometry,
            parse_point(text),
        ),
        _FactRule(
            "amenity", maybe_node & predicate.contains(vocab.amenity), node, text
        ),
        _FactRule("visit position", is_position, visit, parse_number(text)),
        _FactRule("visit time", is_time, visit, parse_time(text)),
    ]
