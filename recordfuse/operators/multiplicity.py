"""Collapse exact copies into one row with a count, and expand counts back into rows.

Exact repeated rows are common in crawled sources, and one group of copies may hold a large
share of a table. Linking and fusing each distinct row once and carrying the number of
copies keeps that work independent of how many copies there are. Aggregates consume the
counts directly (a weighted count); only row-level outputs expand them at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies expanded by a single task at most; larger counts are split into chunks that are
# spread over partitions before expansion.
EXPAND_CHUNK_ROWS = 50_000


def content_id(columns: Sequence[str]) -> Column:
    """A 128-bit identifier of a row's content: two 64-bit hashes over every value and its
    NULL flag (so `('a', NULL)` and `(NULL, 'a')` differ). Equal rows get equal ids."""
    parts: list[Column] = []
    for c in columns:
        parts.extend([F.col(c).isNull(), F.col(c)])
    return F.struct(
        F.xxhash64(F.lit("recordfuse-row-a"), *parts).alias("a"),
        F.xxhash64(F.lit("recordfuse-row-b"), *parts).alias("b"),
    )


def collapse(df: DataFrame, id_col: str, count_col: str) -> DataFrame:
    """One row per distinct row of `df` with `count_col` = number of copies and `id_col` =
    the content id. Map-side partial aggregation folds copies before the shuffle."""
    cols = df.columns
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(count_col))
        .withColumn(id_col, content_id(cols))
    )


def expand(df: DataFrame, count_col: str, spread: bool = True) -> DataFrame:
    """Replace each row by `count_col` copies of itself and drop the count column.

    Counts are first cut into chunks of at most EXPAND_CHUNK_ROWS; with `spread` the
    chunks are dealt to tasks of even size before expansion, so a huge group of copies, or very
    many equal rows with small counts, is written by many tasks rather than one. Rows that stand
    for themselves alone, usually nearly all, stay where they are.
    """
    data_cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    repeated = df.where(n != 1) if spread else df
    chunked = repeated.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / EXPAND_CHUNK_ROWS).cast("long")))
    ).withColumn("_take", F.least(F.lit(EXPAND_CHUNK_ROWS).cast("long"), n - F.col("_chunk") * EXPAND_CHUNK_ROWS))
    if spread:
        chunked = chunked.hint("rebalance", *map(F.col, data_cols), F.col("_chunk"))
    copies = chunked.select(
        *data_cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_take"))).alias("_copy")
    ).drop("_copy")
    return df.where(n == 1).select(*data_cols).unionByName(copies) if spread else copies


def weighted_count(count_col: str) -> Column:
    """The number of represented rows in a collapsed table: the sum of copy counts."""
    return F.coalesce(F.sum(count_col), F.lit(0)).cast("long")
