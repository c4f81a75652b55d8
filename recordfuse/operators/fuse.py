"""Field survivorship: each output field takes the first present candidate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FieldSpec = Sequence[tuple[str, Sequence[str]]]


def first_present(candidates: Sequence[str]) -> Column:
    """The first non-NULL candidate column (an empty string is a value and wins)."""
    cols = [F.col(c) for c in candidates]
    return cols[0] if len(cols) == 1 else F.coalesce(*cols)


def survive(spec: FieldSpec) -> list[Column]:
    """One column per `(output, candidates)` of `spec`, in order."""
    return [first_present(cands).alias(out) for out, cands in spec]


def winner(candidates: Sequence[str], labels: Sequence[str] | None = None) -> Column:
    """The label of the candidate that survives, or 'none' when all are NULL."""
    labels = list(labels or candidates)
    expr = None
    for c, label in zip(candidates, labels):
        expr = F.when(F.col(c).isNotNull(), F.lit(label)) if expr is None else expr.when(
            F.col(c).isNotNull(), F.lit(label)
        )
    return expr.otherwise(F.lit("none"))
