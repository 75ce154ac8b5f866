"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(*columns: Column) -> Column:
    """Project named columns so each is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a column's expression into every filter that references it. This
    repeats any parsing and can make the generated code too large for the JVM to compile.
    A single-row generator acts as an optimization barrier. Use at most once per select.
    """
    return F.inline(F.array(F.struct(*columns)))


def number_array(values: list[int]) -> Column:
    """Build a constant array of longs from a non-empty list.

    Sending one string avoids a Py4J call per value; the optimizer constant-folds it into an array.
    """
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def hash_columns(*columns: Column | str) -> Column:
    """Compute a 16-byte MD5 hash of values of any type, independent of the column names."""
    exprs = (F.col(column) if isinstance(column, str) else column for column in columns)
    fields = (expr.alias(f"value{index}") for index, expr in enumerate(exprs))
    return F.unhex(F.md5(F.to_json(F.struct(*fields))))
