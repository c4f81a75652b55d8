"""The history over crawls after a run that was stopped before its crawl was recorded."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from recordfuse.plans import company as C
from recordfuse.plans.history import CompanyHistory
from tests.helpers import assert_same, spark_rows


def test_changes_of_a_stopped_crawl_do_not_count(spark, data_root, tmp_path):
    every = C.Sources.from_folder(spark, os.path.join(data_root, "odd"))

    def crawl(i):
        return C.Sources(*(t.where(F.coalesce(F.length("phone"), F.lit(0)) % 4 != i) for t in (every.directory, every.social, every.website)))

    history = CompanyHistory(spark, str(tmp_path / "history"))
    assert history.add(crawl(1), 1)
    recorded, history._crawls_path = history._crawls_path, str(tmp_path / "elsewhere")
    history.at_last_crawl = CompanyHistory(spark, str(tmp_path / "history")).at_last_crawl
    history.add(crawl(2), 2)  # leaves its changes, but no record where the history looks
    history = CompanyHistory(spark, str(tmp_path / "history"))
    assert history._crawls_path == recorded and history.last_crawl() == 1
    assert history.add(crawl(3), 3)
    want = C.company_master_weighted(crawl(3)).select(*C.MASTER_COLUMNS).distinct()
    assert_same(spark_rows(history.at_last_crawl()), spark_rows(want))


def test_vanished_rows_are_stored_as_ids(spark, data_root, tmp_path):
    every = C.Sources.from_folder(spark, os.path.join(data_root, "odd"))
    history = CompanyHistory(spark, str(tmp_path / "history"))
    assert history.add(every, 1)
    held = history.at_last_crawl().count()
    assert history.add(C.Sources(every.directory.limit(0), every.social.limit(0), every.website.limit(0)), 2)
    vanished = spark.read.parquet(history._changes_path).where("change = 'removed'").select(*C.MASTER_COLUMNS).collect()
    assert len(vanished) == held > 0 and all(v is None for row in vanished for v in row)
    assert history.at_last_crawl().count() == 0
    assert history.history().where("valid_from = 1 AND valid_to = 2").count() == held
