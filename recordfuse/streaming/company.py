"""Streaming versions of the company job.

The three raw sources are read as file streams and unioned into one stream tagged with the
source name. Every micro-batch is applied to a `CompanyStore`, which recomputes the results of
the domains it mentions. A later row can change earlier results of its domain (a new link, or
a nameless row becoming ambiguous), and the recomputed results take their place.

Progress is kept in the query's checkpoint location. Micro-batches are named by the id that Spark
keeps there and their number, so a query restarted after a stop resumes without losing or repeating
rows, and several streams can feed one store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recordfuse.functions.text import folded
from recordfuse.plans import company as C
from recordfuse.plans.store import DEFAULT_BUCKETS, CompanyStore, write_partitions

SOURCE_COLUMN = "_source"
DOMAIN_COUNTS_SCHEMA = T.StructType(
    [T.StructField("domain", T.StringType()), T.StructField("number", T.LongType()), T.StructField("epoch", T.LongType())]
)


def source_stream(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int = 1) -> DataFrame:
    """One stream of all raw source rows, tagged with the source name. Each source's schema
    is taken from the files already present."""
    streams = []
    for source, path in paths.items():
        schema = spark.read.parquet(path).schema
        s = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
        streams.append(s.withColumn(SOURCE_COLUMN, F.lit(source)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def _query_id(batch: DataFrame) -> str:
    """The id that Spark keeps in a streaming query's checkpoint, read inside `foreachBatch`."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _batch_sources(batch: DataFrame) -> C.Sources:
    def part(source: str, spec) -> DataFrame:
        return batch.where(F.col(SOURCE_COLUMN) == source).select(*[F.col(c) for c, _ in spec])

    return C.Sources(part("directory", C.DIRECTORY_SPEC), part("social", C.SOCIAL_SPEC), part("website", C.WEBSITE_SPEC))


def run_company_stream(
    spark: SparkSession,
    paths: dict[str, str],
    store_path: str,
    checkpoint_location: str,
    quarantine: bool = False,
    link_types: bool = False,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start the stream that keeps a `CompanyStore` at `store_path` current.

    `paths` maps 'directory', 'social' and 'website' to folders of Parquet files. With
    `available_now`, the query processes what is present (in several micro-batches) and
    stops; otherwise it keeps running.
    """
    store = CompanyStore(spark, store_path, buckets=buckets)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        store.apply(_batch_sources(batch), f"{_query_id(batch)}-{epoch_id}", quarantine=quarantine, link_types=link_types)

    writer = source_stream(spark, paths, max_files_per_trigger).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_domain_count_stream(
    spark: SparkSession,
    directory_path: str,
    sink_path: str,
    checkpoint_location: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start a stream of running directory row counts per normalised domain.

    The counts are streaming state (an aggregate keyed by domain). Each micro-batch adds the domains
    whose counts changed to `sink_path`, in a partition of its own that a repeated micro-batch
    replaces; `read_domain_counts` takes the newest count of each domain. A sink belongs to one
    checkpoint.
    """
    schema = spark.read.parquet(directory_path).schema
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(directory_path)
    counts = (
        rows.select(folded("domain").alias("domain"))
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("number"))
    )

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        write_partitions(batch.withColumn("epoch", F.lit(epoch_id).cast("long")), sink_path, "epoch")

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_domain_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The running counts written by `run_domain_count_stream`."""
    rows = spark.read.schema(DOMAIN_COUNTS_SCHEMA).parquet(sink_path)
    return rows.groupBy("domain").agg(F.max_by("number", "epoch").alias("number"))
