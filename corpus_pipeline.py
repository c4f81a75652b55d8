"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder): the documents its predecessor kept, and the folder of the
tables, and returns a DataFrame. Between stages the documents are written as Parquet and read again,
so a lost executor costs one stage at most. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfuse.llm import jaccard_join, language, packing, pseudonyms, quality
from recordfuse.llm.columns import free_name
from recordfuse.llm.queries import EXAMPLE_KEY
from recordfuse.session import materialize


#: Documents that Spark hands to Python at once. Its default of 10,000 whole texts takes much memory on both sides.
BATCH_ROWS = 1000


def _small_batches(spark: SparkSession) -> None:
    """Set the session to batches of BATCH_ROWS documents."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those unlike every language that the corpus names."""
    _small_batches(spark)
    return language.in_known_language(docs)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a base rule or look unlike those labelled as good."""
    _small_batches(spark)
    return quality.only_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    _small_batches(spark)
    return jaccard_join.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    count = free_name(docs.columns, "changed")
    changed = pseudonyms.pseudonymize(docs, EXAMPLE_KEY, count=count)
    length = F.when(F.col(count) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", length).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    _small_batches(spark)
    return packing.pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the table `documents` of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
