"""Normalisation laws and delimited-file round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recordfuse.functions.text import folded, trimmed
from recordfuse.operators.normalize import normalize
from recordfuse.plans import company as C
from recordfuse.plans.job import SourcePaths, export_rows, read_export, run_company_job
from recordfuse.sources.files import COMMA, SEMICOLON, read_delimited, write_csv
from recordfuse.sources.schema import MissingColumnsError
from tests.helpers import assert_same, multiset


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("  a\t ",), (" B ",), ("   ",), (None,)], "v string")
    got = [tuple(r) for r in df.select(trimmed("v"), folded("v")).collect()]
    assert got == [("a\t", "a\t"), (" B", " b"), ("", ""), (None, None)]


def test_normalisation_is_idempotent(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/directory_listings.parquet")
    once = normalize(raw, C.DIRECTORY_SPEC)
    twice = normalize(once, C.DIRECTORY_SPEC)
    assert multiset(once.collect()) == multiset(twice.collect())


def test_csv_dialects_and_blanks(spark):
    folder = tempfile.mkdtemp(prefix="recordfuse-test-")
    comma = os.path.join(folder, "d.csv")
    with open(comma, "w") as f:
        f.write('a,b,c\n1,"x \\"q\\", y",z\n2,"   ",\n3,,w\n')
    semi = os.path.join(folder, "w.csv")
    with open(semi, "w") as f:
        f.write("a;b\n1;+14165550100\n2;02134\n")
    rows = read_delimited(spark, comma, COMMA).collect()
    assert [tuple(r) for r in rows] == [("1", 'x "q", y', "z"), ("2", "   ", None), ("3", None, "w")]
    rows = read_delimited(spark, semi, SEMICOLON).collect()
    assert [tuple(r) for r in rows] == [("1", "+14165550100"), ("2", "02134")]
    inferred = read_delimited(spark, semi, SEMICOLON, infer_types=True)
    assert dict(inferred.dtypes)["b"] in ("int", "bigint")


def test_written_csv_reads_back_exactly(spark):
    folder = tempfile.mkdtemp(prefix="recordfuse-test-")
    df = spark.createDataFrame([("[a, b]", "", None, " p ", 'q"r', "l1\nl2", "c\\d")], "a string, b string, c string, d string, e string, f string, g string")
    write_csv(df, os.path.join(folder, "out"))
    write_csv(df, os.path.join(folder, "out"))  # replacing, not adding to, the previous output
    assert [tuple(r) for r in read_export(spark, os.path.join(folder, "out")).collect()] == [tuple(df.collect()[0])]


def test_job_reads_csv_by_column_name_and_writes_export(spark, data_root):
    folder = tempfile.mkdtemp(prefix="recordfuse-test-")
    sf = f"{data_root}/sf0.001"
    paths, frames = {}, {}
    for table, dialect in ((C.DIRECTORY, COMMA), (C.SOCIAL, COMMA), (C.WEBSITE, SEMICOLON)):
        df = spark.read.parquet(f"{sf}/{table}.parquet")
        # An empty field of a delimited file reads as NULL, so empty strings cannot arrive
        # through one; the expected table is built from the same rows with them as NULL.
        df = df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])
        frames[table] = df
        # Reverse the column order and add a column the job does not read.
        shuffled = df.select(*reversed(df.columns), F.lit("x").alias("unused"))
        path = os.path.join(folder, table)
        write_csv(shuffled, path, dialect)
        paths[table] = path
    out = os.path.join(folder, "export")
    run_company_job(spark, SourcePaths(paths[C.DIRECTORY], paths[C.SOCIAL], paths[C.WEBSITE]), out)
    got = multiset(read_export(spark, out).collect())
    expected = C.company_master_weighted(C.Sources(frames[C.DIRECTORY], frames[C.SOCIAL], frames[C.WEBSITE]))
    want = multiset(export_rows(expected).collect())
    assert_same(got, want, "export")


def test_missing_column_stops_the_job(spark, data_root):
    folder = tempfile.mkdtemp(prefix="recordfuse-test-")
    sf = f"{data_root}/sf0.001"
    d = os.path.join(folder, "d")
    spark.read.parquet(f"{sf}/{C.DIRECTORY}.parquet").drop("raw_phone").write.parquet(d)
    paths = SourcePaths(d, f"{sf}/{C.SOCIAL}.parquet", f"{sf}/{C.WEBSITE}.parquet", format="parquet")
    try:
        run_company_job(spark, paths, os.path.join(folder, "out"))
    except MissingColumnsError as e:
        assert "raw_phone" in str(e)
    else:
        raise AssertionError("the job ran without raw_phone")


def test_cleaning_job_writes_cleaned_sources_and_quarantine(spark, data_root):
    from recordfuse.plans import reports
    from recordfuse.plans.job import run_cleaning_job

    folder = tempfile.mkdtemp(prefix="recordfuse-test-")
    sf = f"{data_root}/odd"
    paths = SourcePaths(f"{sf}/{C.DIRECTORY}.parquet", f"{sf}/{C.SOCIAL}.parquet", f"{sf}/{C.WEBSITE}.parquet", format="parquet")
    run_cleaning_job(spark, paths, folder)
    for name in ("directory_cleaned", "social_cleaned", "website_cleaned"):
        got = multiset(spark.read.parquet(os.path.join(folder, name)).collect())
        assert_same(got, multiset(getattr(reports, name)(spark, sf).collect()), name)
    got = multiset(spark.read.parquet(os.path.join(folder, "quarantine")).collect())
    assert_same(got, multiset(reports.quarantined_records(spark, sf).collect()), "quarantine")


def test_json_export_parses_back_to_the_lists(spark, data_root):
    import json

    from recordfuse.plans import reports

    folder = tempfile.mkdtemp(prefix="recordfuse-test-")
    sf = f"{data_root}/sf0.001"
    paths = SourcePaths(f"{sf}/{C.DIRECTORY}.parquet", f"{sf}/{C.SOCIAL}.parquet", f"{sf}/{C.WEBSITE}.parquet", format="parquet")
    out = os.path.join(folder, "export")
    run_company_job(spark, paths, out, categories_as_json=True)
    got = [tuple(r[:-1]) + (None if r[-1] is None else tuple(json.loads(r[-1])),) for r in read_export(spark, out).collect()]
    assert multiset(got) == multiset(reports.company_master(spark, sf).collect())


def test_stopped_write_leaves_the_earlier_output(spark, tmp_path):
    out = str(tmp_path / "out")
    write_csv(spark.range(3).selectExpr("cast(id AS string) AS id"), out)
    stops = spark.range(0, 100, 1, 4).selectExpr("if(id = 60, raise_error('stopped'), cast(id AS string)) AS id")
    with pytest.raises(PySparkException):
        write_csv(stops, out)
    assert sorted(r.id for r in read_export(spark, out).collect()) == ["0", "1", "2"]
    assert [p.name for p in tmp_path.iterdir()] == ["out"]

    write_csv(spark.range(5, 7).selectExpr("cast(id AS string) AS id"), out)
    assert sorted(r.id for r in read_export(spark, out).collect()) == ["5", "6"]
    (earlier,) = [p for p in tmp_path.iterdir() if p.name != "out"]
    assert read_export(spark, str(earlier)).count() == 3
