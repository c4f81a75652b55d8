"""Picking or removing rows by a list of ids without shuffling the other rows.

The ids are marked in a bitmap of fixed size, which is small enough to broadcast however long the list
is. Rows whose bit isn't set are certainly not listed; only the others take part in the exact join. With
far more listed ids than bits the filter lets everything through, and the join alone decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfuse.llm.columns import free_name

#: Bits of the bitmap, 8 MB in all.
BITS = 1 << 26


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(column)), F.lit(BITS)) + 1


def _marked(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """`rows` with one more column at the end: whether the id may be among `ids`."""
    bucket, bits = (free_name(rows.columns, name) for name in ("_bucket", "_bits"))
    bitmap = ids.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(_slot(column)).alias(bucket))
    bitmap = bitmap.agg(F.bitmap_construct_agg(F.bitmap_bit_position(_slot(column))).alias(bits))
    at = F.bitmap_bit_position(_slot(column))
    byte = F.conv(F.hex(F.substring(F.col(bits), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0
    joined = rows.withColumn(bucket, F.bitmap_bucket_number(_slot(column))).join(F.broadcast(bitmap), bucket, "left")
    return joined.select(*rows.columns, F.coalesce(bit & F.col(column).isNotNull(), F.lit(False)).alias(free_name(rows.columns, "_marked")))


def only(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows that may be listed in `ids`: all listed ones and few others."""
    marked = _marked(rows, ids, column)
    return marked.where(F.col(marked.columns[-1])).select(rows.columns)


def without(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows whose id isn't listed in `ids`; rows without an id stay."""
    marked = _marked(rows, ids, column)
    flag = F.col(marked.columns[-1])
    left = marked.where(flag).join(ids.select(column), column, "left_anti").select(rows.columns)
    return marked.where(~flag).select(rows.columns).unionByName(left)
