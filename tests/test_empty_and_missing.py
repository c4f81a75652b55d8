"""Empty sources still have full profiles, hot keys can be split, and one error names all missing columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recordfuse.operators.clean import quarantine, with_key_frequency
from recordfuse.operators.graph import component_labels
from recordfuse.plans import reports
from recordfuse.plans.entities import _star_edges
from recordfuse.plans.job import SourcePaths, read_sources
from recordfuse.sources.schema import MissingColumnsError
from tests.helpers import TABLES


@pytest.fixture(scope="module")
def empty_folder(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_profiles_of_empty_sources(spark, empty_folder):
    rates = reports.fused_field_fill_rates(spark, empty_folder).collect()
    assert len(rates) == 13 and {(r["rows"], r.filled, r.fill_rate) for r in rates} == {(0, 0, None)}
    profile = reports.column_profile(spark, empty_folder).collect()
    assert len(profile) == 42 and {(r["rows"], r.nulls, r.blanks, r.distinct_values) for r in profile} == {(0, 0, 0, 0)}
    assert reports.approx_heavy_domains(spark, empty_folder).collect() == []


def test_error_names_missing_columns_of_all_sources(spark, empty_folder, tmp_path):
    for name, gone in (("directory_listings", "phone"), ("social_pages", "city")):
        spark.read.parquet(f"{empty_folder}/{name}.parquet").drop(gone).write.parquet(str(tmp_path / name))
    paths = SourcePaths(str(tmp_path / "directory_listings"), str(tmp_path / "social_pages"), f"{empty_folder}/website_profiles.parquet", format="parquet")
    with pytest.raises(MissingColumnsError, match="directory lacks.*phone; social lacks.*city"):
        read_sources(spark, paths)


def test_hot_key_partitions_are_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 60_000, 1, 16).selectExpr("if(id % 3 = 0, 'hot', concat('k', id)) AS key", "uuid() AS filler")
        nameless = rows.select("key", F.when(F.col("key") != "hot", F.col("filler")).alias("name"), F.col("filler").alias("note"))
        for split in (with_key_frequency(rows, "key"), _star_edges(rows, "key", "filler"), quarantine(nameless, "key", "name", "note")):
            split.collect()
            assert "skew=true" in split._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_components_of_a_long_chain(spark):
    edges = spark.range(0, 3000).selectExpr("(id * 7919) % 3001 AS src", "((id + 1) * 7919) % 3001 AS dst")
    rows = component_labels(edges).collect()
    assert len(rows) == 3001 and {r.component for r in rows} == {0}
