"""Cleaning rules that remove unusable records before linking.

Rules, in the order they are reported:
  missing_domain          the blocking key is NULL;
  nameless_shared_domain  the identifier (name) is NULL and the key is carried by more than
                          one row of the same source, so the row cannot be told apart;
  invalid_domain          the key contains no '.', so it cannot be a web domain.

The nameless rule needs the number of rows per key only for nameless rows. Row counts per
key are a partial-then-final aggregate, and only nameless rows are shuffled to be checked
against keys carried once; named rows never move. Tables collapsed into distinct rows with
copy counts pass `count_col`, and the rule then sums copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfuse.session import materialize

MISSING_KEY = "missing_domain"
NAMELESS_SHARED = "nameless_shared_domain"
INVALID_KEY = "invalid_domain"


def has_dot(c: str | Column) -> Column:
    """A usable domain: present and containing a literal '.'."""
    c = F.col(c) if isinstance(c, str) else c
    return c.contains(".")


def require_present(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose `column` is NULL."""
    return df.where(F.col(column).isNotNull())


def keep_valid_domains(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose `column` contains a '.'; NULL fails too."""
    return df.where(has_dot(column))


def key_frequency(df: DataFrame, key: str, name: str = "number", count_col: str | None = None) -> DataFrame:
    """Rows per non-NULL key as `(key, name)`. With `count_col`, copies are summed."""
    counted = F.sum(count_col) if count_col else F.count(F.lit(1))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(counted.cast("long").alias(name))


def with_key_frequency(df: DataFrame, key: str, name: str = "number") -> DataFrame:
    """Attach to each row with a non-NULL key the number of rows sharing its key (rows with
    a NULL key are dropped). Counts are aggregated and stored first, and joined back on the key;
    adaptive execution can split the partitions of hot keys because neither side is an aggregate."""
    return df.where(F.col(key).isNotNull()).join(materialize(key_frequency(df, key, name)), key, "inner")


def _single_keys(df: DataFrame, key: str, count_col: str | None) -> DataFrame:
    return key_frequency(df, key, "_rows", count_col).where(F.col("_rows") == 1).select(key)


def drop_ambiguous(df: DataFrame, key: str, identifier: str, count_col: str | None = None) -> DataFrame:
    """Drop rows whose key is NULL, and rows whose identifier is NULL while their key is
    carried by more than one row. A lone nameless row stays; two nameless rows on one key
    both go."""
    named = df.where(F.col(key).isNotNull() & F.col(identifier).isNotNull())
    nameless = df.where(F.col(key).isNotNull() & F.col(identifier).isNull())
    lone = nameless.join(materialize(_single_keys(df, key, count_col)), key, "left_semi")
    return named.unionByName(lone)


def ambiguous_rows(df: DataFrame, key: str, identifier: str, name: str = "number") -> DataFrame:
    """The rows `drop_ambiguous` removes for sharing their key, with the key's row count."""
    nameless = df.where(F.col(key).isNotNull() & F.col(identifier).isNull())
    shared = materialize(key_frequency(df, key, name).where(F.col(name) > 1))
    return nameless.join(shared, key, "inner").select(
        *df.columns, name
    )


def clean_keyed(
    df: DataFrame, key: str, identifier: str | None = None, count_col: str | None = None
) -> DataFrame:
    """Apply the cleaning rules: drop NULL keys, then (with an identifier) nameless rows on
    shared keys, then keys without a dot."""
    if identifier is not None:
        df = drop_ambiguous(df.where(has_dot(key)), key, identifier, count_col)
    return keep_valid_domains(df, key)


def quarantine(
    df: DataFrame,
    key: str,
    identifier: str | None = None,
    reported_name: str | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """Rows the cleaning rules remove, as `(reason, domain, name)` plus `count_col` when
    given, with the first rule each row fails. Cleaned rows plus these rows are the input."""
    name_col = reported_name or identifier
    name_expr = F.col(name_col) if name_col else F.lit(None).cast("string")
    extra = [F.col(count_col)] if count_col else []

    def shaped(part: DataFrame, reason: str) -> DataFrame:
        return part.select(
            F.lit(reason).alias("reason"), F.col(key).alias("domain"), name_expr.alias("name"), *extra
        )

    missing = shaped(df.where(F.col(key).isNull()), MISSING_KEY)
    present = df.where(F.col(key).isNotNull())
    if identifier is None:
        return missing.unionByName(shaped(present.where(~has_dot(key)), INVALID_KEY))
    named_invalid = present.where(F.col(identifier).isNotNull() & ~has_dot(key))
    nameless = present.where(F.col(identifier).isNull())
    # Stored, so that one count serves both joins and the nameless rows of a hot key can be split.
    counts = materialize(nameless.select(key).distinct().join(key_frequency(df, key, "_rows", count_col), key))
    shared = nameless.join(counts.where("_rows > 1"), key, "left_semi")
    lone_invalid = nameless.where(~has_dot(key)).join(counts.where("_rows = 1"), key, "left_semi")
    return (
        missing.unionByName(shaped(shared, NAMELESS_SHARED))
        .unionByName(shaped(named_invalid, INVALID_KEY))
        .unionByName(shaped(lone_invalid, INVALID_KEY))
    )
