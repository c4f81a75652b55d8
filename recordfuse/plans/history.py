"""The fused company table as it stood at each full crawl.

Only changes are stored: for each crawl the distinct fused rows that appeared, and the content ids of those
that vanished.
A crawl counts once it is recorded, after its changes are complete, so a stopped run can be repeated."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordfuse.operators.multiplicity import content_id
from recordfuse.plans import company as C
from recordfuse.session import path_exists, stage_scope

_CHANGES = T.StructType(
    [T.StructField(c, T.StringType()) for c in C.SCALAR_COLUMNS]
    + [T.StructField("categories", T.ArrayType(T.StringType())), T.StructField("change", T.StringType()), T.StructField("crawl", T.IntegerType())]
    + [T.StructField("row", T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))]
)


class CompanyHistory:
    """The stored history under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._changes_path = os.path.join(path, "changes")
        self._crawls_path = os.path.join(path, "crawls")

    def _recorded(self) -> list[int]:
        """The recorded crawls, one for each complete `add`."""
        if not path_exists(self.spark, self._crawls_path):
            return []
        return [r.crawl for r in self.spark.read.schema("crawl int").parquet(self._crawls_path).distinct().collect()]

    def last_crawl(self) -> int | None:
        """The newest recorded crawl."""
        return max(self._recorded(), default=None)

    def _changes(self) -> DataFrame:
        """The changes of recorded crawls; a stopped run may have left others."""
        recorded = self._recorded()
        if not recorded:
            return self.spark.createDataFrame([], _CHANGES)
        return self.spark.read.schema(_CHANGES).parquet(self._changes_path).where(F.col("crawl").isin(recorded))

    def add(self, sources: C.Sources, crawl: int, opts: C.CompanyOptions = C.DEFAULT) -> bool:
        """Add a full crawl of the three sources. Crawls are numbered upwards; one that is not newer than
        the last recorded crawl changes nothing, and False is returned."""
        last = self.last_crawl()
        if last is not None and crawl <= last:
            return False
        with stage_scope(self.spark):
            now = C.company_master_weighted(sources, opts).select(*C.MASTER_COLUMNS, content_id(C.MASTER_COLUMNS).alias("row"))
            now = now.dropDuplicates(["row"]).withColumn("change", F.lit("added"))
            both = now.join(self._held().withColumnRenamed("row", "held"), F.col("row") == F.col("held"), "full")
            changes = both.where(F.col("row").isNull() | F.col("held").isNull()).select(
                *C.MASTER_COLUMNS, F.coalesce("change", F.lit("removed")).alias("change"), F.coalesce("row", "held").alias("row")
            )
            changes.write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(self._changes_path, f"crawl={crawl}"))
            self.spark.createDataFrame([(crawl,)], "crawl int").write.mode("append").parquet(self._crawls_path)
        return True

    def _held(self) -> DataFrame:
        """The content ids (`row`) of the newest crawl's rows."""
        newest = self._changes().groupBy("row").agg(F.max_by("change", "crawl").alias("change"))
        return newest.where(F.col("change") == "added").select("row")

    def at_last_crawl(self) -> DataFrame:
        """The distinct fused rows of the newest crawl."""
        return self.history().where(F.col("valid_to").isNull()).select(*C.MASTER_COLUMNS)

    def history(self) -> DataFrame:
        """One row per distinct fused row and unbroken run of crawls that held it: valid_from, its first
        crawl, and valid_to, the crawl after its last one (NULL while it lasts)."""
        changes_of_row = Window.partitionBy("row").orderBy("crawl")
        runs = self._changes().withColumn("valid_to", F.lead("crawl").over(changes_of_row))
        return runs.where(F.col("change") == "added").select(*C.MASTER_COLUMNS, F.col("crawl").alias("valid_from"), "valid_to")
