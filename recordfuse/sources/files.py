"""File sources and sinks.

Sources arrive as headed delimited text (comma or semicolon, double quote, backslash escape)
or as Parquet. Columns are always selected by name afterwards, so extra columns are ignored
and the file's column order does not matter.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from recordfuse.session import replacing


@dataclass(frozen=True)
class CSVDialect:
    """How a delimited source is written."""

    sep: str = ","
    quote: str = '"'
    escape: str = "\\"
    header: bool = True
    multi_line: bool = False


COMMA = CSVDialect(sep=",")
SEMICOLON = CSVDialect(sep=";")


def read_delimited(
    spark: SparkSession,
    path: str,
    dialect: CSVDialect = COMMA,
    infer_types: bool = False,
) -> DataFrame:
    """Read a headed delimited file or folder.

    With `infer_types=False` (the default) every column stays a string, so phone numbers
    and postal codes keep leading plus signs and zeros. `infer_types=True` lets Spark pick
    column types from the values, which can damage all-numeric text columns.
    """
    return spark.read.csv(
        path,
        header=dialect.header,
        sep=dialect.sep,
        quote=dialect.quote,
        escape=dialect.escape,
        multiLine=dialect.multi_line,
        inferSchema=infer_types,
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def write_csv(df: DataFrame, path: str, dialect: CSVDialect = COMMA, keep_blanks: bool = True) -> None:
    """Write `df` as a headed CSV folder, replacing any previous output at `path`.

    The new output takes the target's place only once it is complete (see `session.replacing`, also
    for where the previous output goes), so readers never see a part of it. With `keep_blanks`, empty
    strings are written as `""` and NULL as an empty field, so the two stay distinguishable, and outer
    spaces are kept.
    """
    writer = (
        df.write.option("header", dialect.header)
        .option("sep", dialect.sep)
        .option("quote", dialect.quote)
        .option("escape", dialect.escape)
    )
    if keep_blanks:
        writer = (
            writer.option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    with replacing(df.sparkSession, path) as folder:
        writer.csv(folder)
