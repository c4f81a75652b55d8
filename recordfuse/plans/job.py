"""The company job as a program: read the three sources, fuse, preview and export.

Sources are read by column name (extra columns are ignored, a missing one stops the job
with an error naming it). The directory and social files are comma-separated and the
website file semicolon-separated, all headed, double-quoted and backslash-escaped; Parquet
folders are read as they are. The fused table is computed once into a stage table, then a
preview is printed and the export is written as a headed CSV folder, replacing the target.

The export is written beside the target and takes its place once it is complete, so a run stopped
part-way leaves the earlier output readable and rerunning the job yields exactly one complete copy.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfuse.functions.arrays import render_array, render_json_array
from recordfuse.operators.multiplicity import expand
from recordfuse.plans import company as C
from recordfuse.session import apply_adaptive_settings, materialize, stage_scope
from recordfuse.sources.files import COMMA, SEMICOLON, CSVDialect, read_delimited, write_csv
from recordfuse.sources.schema import require_columns


@dataclass(frozen=True)
class SourcePaths:
    """Where the three sources live and how they are written. With `infer_types`, delimited sources are
    loaded with the column types that Spark infers, which strips leading zeros and plus signs from
    columns that hold only numbers (`reports.inferred_type_losses` shows which)."""

    directory: str
    social: str
    website: str
    format: str = "csv"
    directory_dialect: CSVDialect = COMMA
    social_dialect: CSVDialect = COMMA
    website_dialect: CSVDialect = SEMICOLON
    infer_types: bool = False


def read_sources(spark: SparkSession, paths: SourcePaths) -> C.Sources:
    """Read and check the three sources."""

    def read(path: str, dialect: CSVDialect) -> DataFrame:
        if paths.format == "parquet":
            return spark.read.parquet(path)
        return read_delimited(spark, path, dialect, paths.infer_types)

    d = read(paths.directory, paths.directory_dialect)
    s = read(paths.social, paths.social_dialect)
    w = read(paths.website, paths.website_dialect)
    specs = {"directory": (d, C.DIRECTORY_SPEC), "social": (s, C.SOCIAL_SPEC), "website": (w, C.WEBSITE_SPEC)}
    require_columns({source: (df, [c for c, _ in spec]) for source, (df, spec) in specs.items()})
    return C.Sources(d, s, w)


def export_rows(weighted: DataFrame, categories_as_json: bool = False) -> DataFrame:
    """The fused table as written to a flat file: categories rendered as '[a, b]'
    (`categories_array`), or as a JSON array text (`categories_json`)."""
    if categories_as_json:
        rendered = render_json_array(F.col("categories")).alias("categories_json")
    else:
        rendered = render_array(F.col("categories")).alias("categories_array")
    return expand(weighted.select(*C.SCALAR_COLUMNS, rendered, C.COUNT), C.COUNT)


def run_company_job(
    spark: SparkSession,
    paths: SourcePaths,
    output: str,
    opts: C.CompanyOptions = C.DEFAULT,
    preview_rows: int = 20,
    categories_as_json: bool = False,
) -> None:
    """Build the fused company table, print a preview and write the export to `output`
    (categories as '[a, b]', or as JSON array text with `categories_as_json`). The job's
    stage tables are removed when it ends."""
    apply_adaptive_settings(spark)
    with stage_scope(spark):
        weighted = materialize(C.company_master_weighted(read_sources(spark, paths), opts))
        expand(weighted.limit(preview_rows), C.COUNT, spread=False).limit(preview_rows).show(preview_rows, truncate=40)
        write_csv(export_rows(weighted, categories_as_json), output)


def run_cleaning_job(spark: SparkSession, paths: SourcePaths, output: str, opts: C.CompanyOptions = C.DEFAULT) -> None:
    """Write the cleaned sources and, next to them, the quarantine of removed rows with the
    first rule each fails, as Parquet folders under `output`: directory_cleaned,
    social_cleaned, website_cleaned and quarantine (each replaced)."""
    sources = read_sources(spark, paths)
    tables = {
        "directory_cleaned": C.cleaned_directory(C.normalized_directory(sources.directory, opts)),
        "social_cleaned": C.cleaned_social(C.normalized_social(sources.social, opts)),
        "website_cleaned": C.cleaned_website(C.normalized_website(sources.website, opts)),
        "quarantine": C.quarantined(sources, opts),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(output, name))


def read_export(spark: SparkSession, output: str) -> DataFrame:
    """Read a written export back exactly: every column a string, a quoted empty field an
    empty string and an unquoted empty field NULL, outer spaces and line breaks kept."""
    return spark.read.csv(
        output,
        header=True,
        sep=",",
        quote='"',
        escape="\\",
        inferSchema=False,
        multiLine=True,
        nullValue="\u0000",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
