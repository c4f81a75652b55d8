"""Reports whose results are not fixed exactly: checked against exact or brute-force values."""

from __future__ import annotations

import collections
import math

import duckdb
from pyspark.sql import functions as F

from recordfuse.plans import company as C
from recordfuse.plans import entities, prediction, reports
from recordfuse.session import materialize
from tests.helpers import multiset


def _folder(data_root, name="sf0.01"):
    return f"{data_root}/{name}"


def test_preview_is_part_of_the_fused_table(spark, data_root):
    folder = _folder(data_root)
    preview = multiset(reports.company_master_preview(spark, folder).collect())
    full = multiset(reports.company_master(spark, folder).collect())
    assert sum(preview.values()) == min(20, sum(full.values()))
    assert not (preview - full)


def _exact_block_sizes(folder):
    con = duckdb.connect()
    sql = f"""
        WITH d AS (SELECT lower(trim(domain, ' ')) AS domain, trim(name, ' ') AS name
                   FROM read_parquet('{folder}/directory_listings.parquet')),
             c AS (SELECT domain, count(*) AS n FROM d WHERE domain IS NOT NULL GROUP BY domain),
             k AS (SELECT d.domain FROM d JOIN c USING (domain)
                   WHERE contains(d.domain, '.') AND NOT (c.n > 1 AND d.name IS NULL))
        SELECT domain, count(*) FROM k GROUP BY domain"""
    return dict(con.execute(sql).fetchall())


def test_block_size_quantiles_within_one_percent_rank(spark, data_root):
    folder = _folder(data_root)
    sizes = sorted(_exact_block_sizes(folder).values())
    row = reports.approx_block_size_quantiles(spark, folder).collect()[0]
    assert row["max_rows"] == sizes[-1] and row["domains"] == len(sizes)
    n = len(sizes)
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        lo = sizes[max(0, math.floor((q - 0.01) * n) - 1)]
        hi = sizes[min(n - 1, math.ceil((q + 0.01) * n))]
        assert lo <= v <= hi, (q, v, lo, hi)


def test_heavy_domains_cover_the_threshold(spark, data_root):
    folder = _folder(data_root)
    exact = _exact_block_sizes(folder)
    total = sum(exact.values())
    got = {r["domain"]: r for r in reports.approx_heavy_domains(spark, folder).collect()}
    for d, n in exact.items():
        if n >= 0.01 * total:
            assert d in got and abs(got[d]["est_rows"] - n) <= 0.1 * n
        if n < 0.005 * total:
            assert d not in got
    assert got


def test_distinct_domains_exact_for_small_counts(spark, data_root):
    folder = _folder(data_root)
    got = {r["source"]: r["distinct_domains"] for r in reports.approx_distinct_domains(spark, folder).collect()}
    assert got["directory"] == float(len(_exact_block_sizes(folder)))


class _UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_phone_components_match_union_find(spark, data_root):
    folder = _folder(data_root, "odd")
    src = C.Sources.from_folder(spark, folder)
    rows = (
        C.cleaned_directory(C.normalized_directory(src.directory)).select("domain", "phone")
        .unionByName(C.cleaned_social(C.normalized_social(src.social)).select("domain", "phone"))
        .unionByName(C.cleaned_website(C.normalized_website(src.website)).select(F.col("root_domain").alias("domain"), "phone"))
        .collect()
    )
    uf = _UnionFind()
    by_phone = collections.defaultdict(list)
    for r in rows:
        uf.find(r["domain"])
        digits = "".join(ch for ch in (r["phone"] or "") if "0" <= ch <= "9")
        if len(digits) >= 7:
            by_phone[digits].append(r["domain"])
    for ds in by_phone.values():
        for d in ds[1:]:
            uf.union(ds[0], d)
    members = collections.Counter(uf.find(d) for d in uf.parent)
    got = {r["domain"]: (r["component"], r["size"]) for r in entities.domain_phone_components(spark, folder).collect()}
    assert len(got) == len(uf.parent)
    for d in uf.parent:
        root = uf.find(d)
        assert got[d] == (root, members[root])
    assert any(size > 1 for _, size in got.values())


def test_clusters_hold_every_link_and_golden_records_cover_them(spark, data_root):
    folder = _folder(data_root, "sf0.001")
    clusters = entities.entity_clusters(spark, folder).collect()
    assert all(r["cluster_records"] >= 1 for r in clusters)
    c = C.collapsed_sources(C.Sources.from_folder(spark, folder))
    linked = C.linked_rows(c).select("d_id", "s_id", "w_id").collect()
    rec = entities.record_clusters(c).collect()
    cluster_of = {r["record"]: r["cluster"] for r in rec}

    keys = entities._records(c).select("record").collect()
    assert len(keys) == len(cluster_of)
    uf = _UnionFind()
    for k in cluster_of:
        uf.find(k)
    ids = spark.createDataFrame(linked, C.linked_rows(c).select("d_id", "s_id", "w_id").schema).select(
        C.record_key("d").alias("d"), C.record_key("s").alias("s"), C.record_key("w").alias("w")
    ).collect()
    for r in ids:
        present = [x for x in (r["d"], r["s"], r["w"]) if x]
        for x in present[1:]:
            uf.union(present[0], x)
    for k, cl in cluster_of.items():
        assert cl == uf.find(k)
    golden = entities.golden_records(spark, folder).collect()
    assert len(golden) == len(set(cluster_of.values()))
    assert len({g["cluster_id"] for g in golden}) == len(golden)
    assert all(g["domain"] is not None for g in golden)


def test_category_prediction_beats_the_majority_on_held_out_rows(spark, data_root):
    folder = _folder(data_root)
    weighted = C.company_master_weighted(C.Sources.from_folder(spark, folder))
    known = weighted.where(F.size(prediction.known_categories()) > 0).select(
        "name", "description", "categories", C.COUNT, prediction.known_categories().alias("cats")
    )
    # A fixed fifth of the companies, chosen by content hash, is held out.
    held_out = F.pmod(F.xxhash64("name", "description", "cats"), F.lit(5)) == 0
    train, test = known.where(~held_out), known.where(held_out)
    model, labels = prediction.fit_category_model(prediction.labelled_companies(train))
    scored = prediction.predict_categories(
        model, labels, test.withColumn("text", F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("description", F.lit(""))))
    ).select("cats", "predicted_category").collect()
    hits = sum(r["predicted_category"] in r["cats"] for r in scored) / len(scored)
    top = collections.Counter(c for r in train.collect() for c in r["cats"]).most_common(1)[0][0]
    baseline = sum(top in r["cats"] for r in scored) / len(scored)
    assert hits > baseline
    rows = prediction.category_prediction(spark, f"{data_root}/sf0.001").collect()
    assert all(r["predicted_category"] for r in rows)


def test_words_stay_apart_with_many_labels(spark):
    companies = spark.range(10_000).select(
        F.concat(F.lit("shop word"), "id").alias("text"), F.array(F.concat(F.lit("label"), "id")).alias("labels"), F.lit(1).alias(C.COUNT)
    )
    rows = companies.where("id % 20 = 7").select("text")
    found = prediction.predict_categories(*prediction.fit_category_model(companies), rows).collect()
    # one word in four shares its place of the vector with another label's
    assert len(found) == 500 and sum(r.predicted_category == r.text.replace("shop word", "label") for r in found) > 400


def test_scoring_stores_no_row_for_each_text_and_label(spark, monkeypatch):
    sizes = []

    def counting(df):
        stored = materialize(df)
        sizes.append(stored.count())
        return stored

    monkeypatch.setattr(prediction, "materialize", counting)
    companies = spark.range(200).select(
        F.concat(F.lit("shop word"), "id").alias("text"), F.array(F.concat(F.lit("label"), "id")).alias("labels"), F.lit(1).alias(C.COUNT)
    )
    model, labels = prediction.fit_category_model(companies)
    texts = ["", "shop", "shop shop word7", "word7 word8 other", *[f"shop word{i}" for i in range(100)]]
    found = prediction.predict_categories(model, labels, spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert max(sizes) <= 400

    gains, known = {}, labels.collect()
    for r in model.collect():
        gains[r.word, r.label] = r.gain
    places = {r.text: r.words for r in spark.createDataFrame([(t,) for t in texts], "text string").select("text", prediction._words().alias("words")).collect()}
    for row in found:
        scores = {r.label: r.prior + sum(gains.get((w, r.label), 0.0) - r.cost for w in places[row.text]) for r in known}
        best = max(scores.values())
        assert abs(scores[row.predicted_category] - best) < 1e-9
        assert abs(row.confidence - 1 / sum(math.exp(s - best) for s in scores.values())) < 1e-9


def test_lineage_rows_are_the_fused_rows_with_their_records(spark, data_root):
    folder = _folder(data_root, "odd")
    lineage = reports.linked_record_lineage(spark, folder)
    fused = multiset(lineage.select(*C.MASTER_COLUMNS).collect())
    assert fused == multiset(reports.company_master(spark, folder).collect())
    rows = lineage.collect()
    assert all(r["directory_record"] or r["social_record"] or r["website_record"] for r in rows)
    assert not any(r["social_record"] and r["website_record"] and not r["directory_record"] for r in rows)


def test_connected_components_on_a_long_chain(spark):
    from recordfuse.operators.graph import connected_components

    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(120)]
    edges = spark.createDataFrame(chain[::-1] + [("x1", "x2")], "src string, dst string")
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(121)] + [("x1",), ("x2",), ("lonely",)], "node string")
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(nodes, edges).collect()}
    assert all(got[f"n{i:03d}"] == ("n000", 121) for i in range(121))
    assert got["x1"] == got["x2"] == ("x1", 2)
    assert got["lonely"] == ("lonely", 1)


def test_rounds_for_a_long_chain_grow_slowly(spark, monkeypatch):
    from recordfuse.operators import graph

    written = []
    monkeypatch.setattr(graph, "materialize", lambda df: written.append(df) or materialize(df))
    edges = spark.range(2000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    rows = graph.component_labels(edges).collect()
    assert sorted(r["node"] for r in rows) == list(range(2001))
    assert {r["component"] for r in rows} == {0}
    assert len(written) < 3 * 25  # three tables a round
