"""Checks that a source carries the columns a job reads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """Raised when a source lacks columns that a job reads."""


def schema_report(spark: SparkSession, sources: dict[str, tuple[DataFrame, Iterable[str]]]) -> DataFrame:
    """One row per (source, column) the job reads, with `present` true when the raw table
    has a column of exactly that name (case-sensitive). Only the schemas are inspected."""
    rows = []
    for source, (df, wanted) in sources.items():
        have = set(df.schema.fieldNames())
        rows.extend((source, c, c in have) for c in wanted)
    schema = T.StructType(
        [
            T.StructField("source", T.StringType(), False),
            T.StructField("column", T.StringType(), False),
            T.StructField("present", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def require_columns(sources: dict[str, tuple[DataFrame, Iterable[str]]]) -> None:
    """Stop with one error that names the missing columns of all sources."""
    faults = []
    for source, (df, wanted) in sources.items():
        have = set(df.schema.fieldNames())
        missing = [c for c in wanted if c not in have]
        if missing:
            faults.append(f"{source} lacks column(s): {', '.join(missing)}")
    if faults:
        raise MissingColumnsError("; ".join(faults))
