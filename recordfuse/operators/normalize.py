"""Project a raw source onto a fixed list of normalised string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfuse.functions.text import blank_as_null, folded, trimmed

FOLD = "fold"
TRIM = "trim"


def normalize(df: DataFrame, spec: Sequence[tuple[str, str]], blanks_as_null: bool = False) -> DataFrame:
    """Select each `(column, rule)` of `spec` in order: `fold` trims and lower-cases,
    `trim` only trims. Every other input column is dropped. With `blanks_as_null`, values
    that are empty after trimming become NULL. Applying it twice changes nothing."""
    cols = []
    for name, rule in spec:
        if rule == FOLD:
            c = folded(name)
        elif rule == TRIM:
            c = trimmed(name)
        else:
            raise ValueError(f"unknown normalisation rule {rule!r} for {name}")
        if blanks_as_null:
            c = blank_as_null(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to `<prefix><column>` so sources never collide after linking."""
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])
