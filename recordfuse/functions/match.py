"""Null-tolerant match rules.

Write x ~ y ("compatible") for x = y OR x IS NULL OR y IS NULL: a missing value is unknown
and agrees with anything. Unlike null-safe equality, NULL against a value passes. The
predicate is never NULL and is not transitive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def compatible(x: Column, y: Column) -> Column:
    """x ~ y: equal, or either side missing."""
    return F.coalesce(x == y, F.lit(True))


def any_compatible(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Passes when at least one pair is compatible (one missing value is enough)."""
    terms = [compatible(x, y) for x, y in pairs]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def strict_any(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Passes when some pair has both values present and equal, or no pair can be compared.

    This is the stricter form of `any_compatible`: one missing value no longer hides a
    conflict on the other pair.
    """
    pairs = list(pairs)
    equal = [F.coalesce(x == y, F.lit(False)) for x, y in pairs]
    comparable = [x.isNotNull() & y.isNotNull() for x, y in pairs]
    some_equal = equal[0]
    for e in equal[1:]:
        some_equal = some_equal | e
    any_comparable = comparable[0]
    for c in comparable[1:]:
        any_comparable = any_comparable | c
    return some_equal | ~any_comparable
