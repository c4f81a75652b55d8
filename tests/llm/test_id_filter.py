"""Rows picked and removed by id."""

from __future__ import annotations

from recordfuse.llm import id_filter


def test_only_and_without(spark, monkeypatch):
    rows = spark.range(5000).selectExpr("if(id % 50 = 7, null, id) AS doc_id", "id AS _bucket_of")
    ids = spark.range(0, 6000, 7).selectExpr("id AS doc_id")
    listed = {i for i in range(5000) if i % 7 == 0 and i % 50 != 7}
    for bits in (1 << 26, 1 << 12):
        monkeypatch.setattr(id_filter, "BITS", bits)
        found = {r.doc_id for r in id_filter.only(rows, ids).collect()}
        assert listed <= found and (bits < 1 << 20 or len(found) < len(listed) + 10)
        left = [r._bucket_of for r in id_filter.without(rows, ids).collect()]
        assert sorted(left) == [i for i in range(5000) if i not in listed]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert id_filter.without(spark.range(3).toDF("doc_id"), none).count() == 3
    assert id_filter.only(none, none).collect() == [] and id_filter.without(none, none).collect() == []
