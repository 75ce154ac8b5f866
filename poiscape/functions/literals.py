"""Parse typed values from IRIs and literals. Parsers return null for invalid input."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from poiscape.functions.geo import WORLD

_ID = "[0-9]{1,18}"
_NUMBER = r"[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_POINT = rf"POINT ?\({_NUMBER} {_NUMBER}\)"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = rf"{_DATE}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]++)?Z?"


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern at both ends. Unlike ``$``, this does not allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def equals_ignoring_case(text: Column, expected: str) -> Column:
    """Compare strings ignoring ASCII case only; ``lower`` would also map the Kelvin sign to k."""
    same_length = F.octet_length(text) == len(expected.encode())
    return same_length & text.rlike("(?i)" + anchor_pattern(re.escape(expected)))


def parse_id(text: Column, prefix: str = "", suffix: str = "") -> Column:
    """Parse the 1 to 18 digits between ``prefix`` and ``suffix`` as a long."""
    is_valid = text.rlike(anchor_pattern(re.escape(prefix) + _ID + re.escape(suffix)))
    digits = F.substr(
        text, F.lit(len(prefix) + 1), F.length(text) - len(prefix + suffix)
    )
    return F.when(is_valid, digits.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent as a double."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(anchor_pattern(_NUMBER)) & (F.abs(value) < math.inf), value
    )


def parse_point(text: Column) -> Column:
    """Parse a WKT point with valid coordinates into a struct that sorts by ``lon``, then ``lat``."""
    coords = F.substring_index(F.substring_index(text, "(", -1), ")", 1)
    lon = F.substring_index(coords, " ", 1).try_cast("double")
    lat = F.substring_index(coords, " ", -1).try_cast("double")
    is_valid = text.rlike(anchor_pattern(_POINT)) & WORLD.holds(lat, lon)
    return F.when(is_valid, F.struct(lon.alias("lon"), lat.alias("lat")))


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp as UTC regardless of the session time zone, truncating to seconds."""
    utc_text = F.concat(F.substring(text, 1, len("YYYY-MM-DDThh:mm:ss")), F.lit("Z"))
    return F.when(text.rlike(anchor_pattern(_TIME)), utc_text.try_cast("timestamp"))


def shortest_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, e.g. ``48.0`` or ``1.5E-4``.

    Before Java 19, casting to string adds an extra digit for some numbers in scientific notation.
    As a workaround, try shorter mantissas rounded in both directions, nearest first.
    """
    text = number.cast("string")
    mantissa = F.substring_index(text, "E", 1).try_cast("decimal(20, 18)")

    def format_scientific(rounded_mantissa: Column) -> Column:
        digits = F.regexp_replace(rounded_mantissa.cast("string"), r"(?<!\.)0+\z", "")
        return F.concat_ws("E", digits, F.substring_index(text, "E", -1))

    rounded = (
        round_fn(mantissa, n)
        for n in (14, 15)
        for round_fn in (F.bround, F.ceil, F.floor)
    )
    candidates = F.transform(F.array(*rounded), format_scientific)
    exact_matches = F.filter(
        candidates, lambda candidate: candidate.cast("double") == number
    )
    return F.coalesce(F.when(text.contains("E"), F.get(exact_matches, 0)), text)
