"""The null-pattern keyed link finds exactly the pairs of the direct join condition."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from recordfuse.operators.link import link_pairs, plain_link
from recordfuse.operators.multiplicity import expand
from recordfuse.plans import company as C
from recordfuse.plans import reports
from recordfuse.session import materialize
from tests.helpers import multiset

VALUES = [None, None, "a", "b", "", "A"]


def _random_rows(rng, n, cols, key):
    rows = []
    for i in range(n):
        row = {c: rng.choice(VALUES) for c in cols}
        row[key] = rng.choice(["x.example", "y.example", "x.example", None])
        row["id"] = i
        rows.append(row)
    return rows


def _frame(spark, rows, cols, key, prefix):
    names = [key] + cols
    data = [(r["id"],) + tuple(r[c] for c in names) for r in rows]
    schema = "id long, " + ", ".join(f"{prefix}{c} string" for c in names)
    return spark.createDataFrame(data, schema)


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pattern_link_equals_direct_condition(spark, seed, strict):
    rng = random.Random(seed)
    dcols = ["name", "zip_code", "address", "phone", "city", "country_name", "country_code", "region_name", "region_code"]
    left = _frame(spark, _random_rows(rng, 60, dcols, "domain"), dcols, "domain", "d_").withColumnRenamed("id", "l")
    right = _frame(spark, _random_rows(rng, 50, dcols, "domain"), dcols, "domain", "s_").withColumnRenamed("id", "r")
    rules = replace(C.DIRECTORY_SOCIAL_RULES, strict_either=strict)
    got = multiset(link_pairs(left, right, rules, "l", "r").collect())
    want = multiset(plain_link(left, right, rules, "inner").select("l", "r").collect())
    assert got == want
    assert sum(want.values()) > 0


@pytest.mark.parametrize("direct_rows", [0, 5, 1000])
def test_hot_and_rare_keys_give_the_same_pairs(spark, direct_rows):
    rng = random.Random(4)
    dcols = ["name", "zip_code", "address", "phone", "city", "country_name", "country_code", "region_name", "region_code"]
    left_rows, right_rows = _random_rows(rng, 60, dcols, "domain"), _random_rows(rng, 50, dcols, "domain")
    for row in left_rows[:12] + right_rows[:4]:
        row["domain"] = "rare.example"
    left = _frame(spark, left_rows, dcols, "domain", "d_").withColumnRenamed("id", "l")
    right = _frame(spark, right_rows, dcols, "domain", "s_").withColumnRenamed("id", "r")
    got = multiset(link_pairs(left, right, C.DIRECTORY_SOCIAL_RULES, "l", "r", direct_rows).collect())
    assert got == multiset(plain_link(left, right, C.DIRECTORY_SOCIAL_RULES, "inner").select("l", "r").collect())


def test_rows_without_a_side_do_not_meet_in_one_task(spark):
    ids = spark.range(2000).select(
        F.struct(F.col("id").alias("a"), F.col("id").alias("b")).alias("d_id"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("w_id")
    )
    table = ids.limit(500).select(F.col("d_id").alias("w_id"), F.lit("x").alias("w_tld"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        rows = C._attach(ids, table, "w_id").groupBy(F.spark_partition_id(), "w_tld").count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in rows) == 2000 and all(r["w_tld"] is None for r in rows)
    assert max(r["count"] for r in rows) < 1000


def test_rows_without_copies_stay_in_their_task(spark):
    rows = spark.range(0, 400, 1, 4).select("id", F.spark_partition_id().alias("task"), F.when(F.col("id") == 7, 3).otherwise(1).alias("n"))
    got = expand(rows, "n").select("id", "task", F.spark_partition_id().alias("now")).collect()
    assert sorted(r["id"] for r in got) == sorted([*range(400), 7, 7])
    assert all(r["task"] == r["now"] for r in got if r["id"] != 7)


def test_website_rules_equal_direct_condition(spark):
    rng = random.Random(7)
    acols = ["city", "phone", "country_name", "region_name", "name"]
    wcols = ["main_city", "phone", "main_country", "main_region", "site_name", "legal_name"]
    left = _frame(spark, _random_rows(rng, 60, acols, "domain"), acols, "domain", "a_").withColumnRenamed("id", "l")
    right = _frame(spark, _random_rows(rng, 60, wcols, "root_domain"), wcols, "root_domain", "w_").withColumnRenamed("id", "r")
    got = multiset(link_pairs(left, right, C.WEBSITE_RULES, "l", "r").collect())
    want = multiset(plain_link(left, right, C.WEBSITE_RULES, "inner").select("l", "r").collect())
    assert got == want and sum(want.values()) > 0


def test_linked_plan_has_no_pairwise_or_python_nodes(spark, data_root):
    df = C.company_master(C.Sources.from_folder(spark, f"{data_root}/sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_no_social_and_website_only_rows_link(spark, data_root):
    linked = C.linked_rows(C.collapsed_sources(C.Sources.from_folder(spark, f"{data_root}/sf0.01")))
    sw = linked.where(F.col("d_domain").isNull() & F.col("s_domain").isNotNull() & F.col("w_root_domain").isNotNull())
    assert sw.count() == 0


def test_every_cleaned_record_is_in_a_linked_row(spark, data_root):
    c = C.collapsed_sources(C.Sources.from_folder(spark, f"{data_root}/odd"))
    linked = C.linked_rows(c)
    for table, id_col in ((c.directory, "d_id"), (c.social, "s_id"), (c.website, "w_id")):
        missing = table.select(id_col).join(linked.select(id_col).where(F.col(id_col).isNotNull()), id_col, "left_anti")
        assert missing.count() == 0


@pytest.mark.parametrize("option", [None, "blanks_as_null", "strict_either", "website_anchor_fallback"])
def test_busy_and_other_domains_link_alike(spark, data_root, monkeypatch, option):
    opts = C.CompanyOptions(**({option: True} if option else {}))
    sources = C.Sources.from_folder(spark, f"{data_root}/odd")
    want = multiset(expand(C.linked_rows(C.collapsed_sources(sources, opts), opts), C.COUNT).collect())
    for rows in (2, 10**6):
        monkeypatch.setattr(C, "DIRECT_ROWS", rows)
        assert multiset(expand(C.linked_sources(sources, opts), C.COUNT).collect()) == want


def test_texts_are_stored_for_busy_domains_only(spark, data_root, monkeypatch):
    stored = []

    def storing(df):
        if "d_text" in df.columns:
            stored.extend(r["d_domain"] for r in df.where("d_domain IS NOT NULL").select("d_domain").collect())
        return materialize(df)

    monkeypatch.setattr(C, "materialize", storing)
    sources = C.Sources.from_folder(spark, f"{data_root}/sf0.01")
    assert C.company_master(sources).count() > 0
    rows = C.normalized_directory(sources.directory).groupBy("domain").count()
    assert 0 < len(set(stored)) < rows.where("count > 20").count() + 1


def test_pairs_of_a_hot_domain_are_made_by_several_tasks(spark, monkeypatch):
    def table(side, rows):
        domain = F.when(F.col("id") < rows - 3, F.lit("hot.example")).otherwise(F.lit("rare.example"))
        return spark.range(rows).select(F.col("id").alias(f"{side}_id"), domain.alias(f"{side}_domain"))

    d, s = table("d", 60), table("s", 40)
    monkeypatch.setattr(reports, "PAIRED_ROWS", 10)
    monkeypatch.setattr(reports, "materialize", lambda df: df)
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        pairs = reports._domain_pairs(d, s).select("d_id", "s_id", "d_domain", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert multiset((p.d_id, p.s_id) for p in pairs) == multiset(d.join(s, F.col("d_domain") == F.col("s_domain")).select("d_id", "s_id").collect())
    assert len({p.task for p in pairs if p.d_domain == "hot.example"}) > 1


def test_result_does_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = multiset(C.company_master(C.Sources.from_folder(spark, folder)).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        src = C.Sources.from_folder(spark, folder)
        reshuffled = C.Sources(src.directory.repartition(5), src.social.repartition(5), src.website.repartition(5))
        many = multiset(C.company_master(reshuffled).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
