"""Data-quality profiling operators. Each returns a small DataFrame of counts computed with
partial aggregation, so the cost is one pass over the input plus a shuffle of group counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_if(cond: Column) -> Column:
    """Rows where `cond` is true, as a long (0 when none)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def null_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: for each `(output name, column)`, the number of NULL values."""
    return df.agg(*[count_if(F.col(c).isNull()).alias(out) for out, c in columns.items()])


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: rows, NULLs, blanks (empty strings) and distinct non-NULL values.

    Values are unpivoted into (column, value) pairs and counted per distinct pair first, so
    each column's distinct count is a count of groups and no column needs its own pass.
    Pairs are grouped on a 128-bit hash of the value rather than the value itself, so long
    free-text values are not shuffled; two different values share a group only if both
    64-bit hashes collide.
    """
    columns = list(columns or df.columns)
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("p")
    ).select(
        "p.column",
        F.col("p.value").isNull().alias("is_null"),
        (F.col("p.value") == "").alias("is_blank"),
        F.xxhash64(F.lit("profile-a"), F.col("p.value")).alias("h1"),
        F.xxhash64(F.lit("profile-b"), F.col("p.value")).alias("h2"),
    )
    per_value = pairs.groupBy("column", "is_null", "is_blank", "h1", "h2").agg(F.count(F.lit(1)).alias("n"))
    # a row of no values for each column, so that an empty table has a profile too
    none = df.sparkSession.createDataFrame([(c, True, 0) for c in columns], "column string, is_null boolean, n long")
    per_value = per_value.select("column", "is_null", "is_blank", "n").unionByName(none, allowMissingColumns=True)
    return per_value.groupBy("column").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("is_null"), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("is_blank"), F.col("n"))), F.lit(0)).cast("long").alias("blanks"),
        count_if(~F.col("is_null")).alias("distinct_values"),
    )


def cooccurrence(df: DataFrame, columns: Sequence[str], name: str = "number") -> DataFrame:
    """Rows per distinct combination of `columns` (NULL is its own group)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def domain_forms(c: Column) -> list[Column]:
    """Counts of domain spellings: missing, without a dot, www prefix, URL scheme, path."""
    after_scheme = F.element_at(F.split(c, "://", 2), -1)
    return [
        F.count(F.lit(1)).alias("rows"),
        count_if(c.isNull()).alias("missing"),
        count_if(c.isNotNull() & ~c.contains(".")).alias("dotless"),
        count_if(c.startswith("www.")).alias("www"),
        count_if(c.contains("://")).alias("scheme"),
        count_if(after_scheme.contains("/")).alias("path"),
    ]


def keyed_value_counts(df: DataFrame, key: str, values: Sequence[str], weight: str | None = None) -> DataFrame:
    """(key, value, n): for each row, each distinct non-NULL value among `values` counts once
    under the row's key. Used to count pairs that agree on a value without forming pairs."""
    vals = F.array_distinct(F.filter(F.array(*[F.col(v) for v in values]), lambda x: x.isNotNull()))
    w = F.col(weight) if weight else F.lit(1)
    return (
        df.where(F.col(key).isNotNull())
        .select(F.col(key).alias("_key"), F.explode(vals).alias("_value"), w.alias("_w"))
        .groupBy("_key", "_value")
        .agg(F.sum("_w").alias("n"))
    )


def agreeing_pairs(left: DataFrame, lkey: str, lvalues: Sequence[str], right: DataFrame, rkey: str, rvalues: Sequence[str]) -> DataFrame:
    """One row `pairs`: the number of (left row, right row) pairs with equal keys where some
    left value equals some right value (each pair counted once). Computed from per-(key,
    value) counts, so no pair is ever formed."""
    lc = keyed_value_counts(left, lkey, lvalues).withColumnRenamed("n", "ln")
    rc = keyed_value_counts(right, rkey, rvalues).withColumnRenamed("n", "rn")
    joined = lc.join(rc, ["_key", "_value"], "inner")
    return joined.agg(F.coalesce(F.sum(F.col("ln") * F.col("rn")), F.lit(0)).cast("long").alias("pairs"))
