"""The bucketed store: batches replace the results of the domains they touch."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from recordfuse.plans import company as C
from recordfuse.plans import reports
from recordfuse.plans import store as store_module
from recordfuse.plans.store import CompanyStore
from recordfuse.session import checkpoint_dir, materialize, stage_scope
from recordfuse.streaming.company import run_company_stream
from tests.helpers import multiset


def _frame(spark, spec, rows, key):
    schema = T.StructType([T.StructField(c, T.StringType()) for c, _ in spec])
    return spark.createDataFrame([tuple(dict({key: "a.example"}, **r).get(c) for c, _ in spec) for r in rows], schema)


def _sources(spark, d=(), s=(), w=()):
    return C.Sources(
        _frame(spark, C.DIRECTORY_SPEC, list(d), "domain"),
        _frame(spark, C.SOCIAL_SPEC, list(s), "domain"),
        _frame(spark, C.WEBSITE_SPEC, list(w), "root_domain"),
    )


def _row(**values):
    values.setdefault("domain", "a.example")
    return tuple(values.get(c) for c in C.MASTER_COLUMNS)


def test_a_later_row_replaces_earlier_results_of_its_domain(spark):
    store = CompanyStore(spark, os.path.join(tempfile.mkdtemp(prefix="recordfuse-test-"), "store"), buckets=8)
    assert store.apply(_sources(spark, d=[{"city": "x"}], s=[{"domain": "b.example", "name": "B"}]), "first", quarantine=True)
    assert multiset(store.master().collect()) == multiset([_row(city="x"), _row(domain="b.example", name="B")])

    # A named listing on the same domain makes the nameless one ambiguous.
    assert store.apply(_sources(spark, d=[{"name": "A"}]), "second", log_changes=True, quarantine=True)
    assert multiset(store.master().collect()) == multiset([_row(name="A"), _row(domain="b.example", name="B")])
    assert [tuple(r) for r in store.quarantine().collect()] == [("directory", "nameless_shared_domain", "a.example", None)]
    changes = multiset(store.changes("second").collect())
    assert changes == multiset([_row(city="x") + ("removed", 1), _row(name="A") + ("added", 1)])

    # Applying the same batch again changes nothing.
    assert not store.apply(_sources(spark, d=[{"name": "A"}]), "second")
    assert multiset(store.master().collect()) == multiset([_row(name="A"), _row(domain="b.example", name="B")])
    reopened = CompanyStore(spark, store.path)
    assert reopened.buckets == 8


def test_linked_rows_are_not_stored_with_the_columns_of_all_sides(spark, tmp_path, monkeypatch):
    stored = []
    for module in (C, store_module):
        monkeypatch.setattr(module, "materialize", lambda df: stored.append(set(df.columns)) or materialize(df))
    store = CompanyStore(spark, str(tmp_path / "store"), buckets=4)
    assert store.apply(_sources(spark, d=[{"city": "x"}], s=[{"name": "B"}]), "first", quarantine=True, link_types=True)
    assert stored and not any({"d_text", "s_description"} <= columns for columns in stored)
    assert multiset(store.link_type_counts().collect()) == multiset([("D+S", 1)])


def test_source_rows_are_not_moved_to_be_stored_or_picked_by_batch(spark, tmp_path):
    store = CompanyStore(spark, str(tmp_path / "store"), buckets=4)
    batch = _sources(spark, d=[{"domain": f"{i}.example"} for i in range(40)])
    batch.directory = batch.directory.coalesce(1)
    picked = store._stored_rows("directory", "first")  # no batch is recorded yet
    assert store.apply(batch, "first", link_types=True)
    for rows in (picked, store._stored_rows("directory")):
        assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    files = [os.path.join(folder, f) for folder, _, names in os.walk(tmp_path / "store" / "sources" / "directory") for f in names if f.endswith(".parquet")]
    assert len(files) == 1
    buckets = [r[0] for r in spark.read.parquet(files[0]).select("bucket").collect()]
    assert len(buckets) == 40 and len(set(buckets)) > 1 and buckets == sorted(buckets)


def test_a_stopped_batch_changes_nothing_until_it_is_repeated(spark, tmp_path, monkeypatch):
    store = CompanyStore(spark, str(tmp_path / "store"), buckets=4)
    store.apply(_sources(spark, d=[{"city": "x"}]), "first")

    def stop(self, batch_id):
        raise RuntimeError("stopped")

    later = _sources(spark, d=[{"name": "A"}])
    with monkeypatch.context() as m:
        m.setattr(CompanyStore, "_record", stop)
        with pytest.raises(RuntimeError):
            store.apply(later, "second", log_changes=True)
    assert multiset(store.master().collect()) == multiset([_row(city="x")])

    assert store.apply(later, "second", log_changes=True)
    assert multiset(store.master().collect()) == multiset([_row(name="A")])
    assert multiset(store.changes("second").collect()) == multiset([_row(city="x") + ("removed", 1), _row(name="A") + ("added", 1)])


def test_streams_whose_checkpoints_share_a_name_both_count(spark, tmp_path):
    store_path = str(tmp_path / "store")
    for domain in ("a.example", "b.example"):
        folder = tmp_path / domain
        sources = _sources(spark, d=[{"domain": domain}])
        paths = {name: str(folder / name) for name in ("directory", "social", "website")}
        for name, path in paths.items():
            getattr(sources, name).write.parquet(path)
        run_company_stream(spark, paths, store_path, str(folder / "checkpoint"), max_files_per_trigger=100).awaitTermination()
    assert multiset(CompanyStore(spark, store_path).master().collect()) == multiset([_row(), _row(domain="b.example")])


def test_reports_leave_no_stage_tables_behind_a_scope(spark, data_root, tmp_path):
    stages = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "recordfuse-stages")
    before = set(os.listdir(stages)) if os.path.isdir(stages) else set()
    with stage_scope(spark):
        reports.company_master(spark, os.path.join(data_root, "odd")).write.parquet(str(tmp_path / "out"))
        assert set(os.listdir(stages)) > before
    assert set(os.listdir(stages)) == before
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
