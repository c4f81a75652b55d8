"""A stored company table kept current batch by batch.

Links, the nameless-row rule and fusion only involve rows with the same normalised domain, so a
batch of new source rows can only change the results of the domains it mentions. The store never
rewrites anything. Applying a batch
  1. adds the batch's normalised source rows, each file sorted by a hash bucket of the domain, and the
     list of its domains;
  2. recomputes the results of the batch's domains from all stored source rows of those domains,
     reading only the pages of the files that hold their buckets;
  3. adds these results under the batch's id;
  4. records the id with the next version number.
Readers take each domain's rows from the newest recorded batch that mentions it. The record of step 4
is one small write that makes the whole batch visible at once: a run stopped before it leaves every
result as it was, and repeating the batch replaces what the stopped run wrote. Repeating a recorded
batch changes nothing. One writer at a time may apply batches.

Source rows without a domain take part in no result; the quarantine reports them from the stored
sources.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordfuse.operators.multiplicity import expand
from recordfuse.plans import company as C
from recordfuse.session import materialize, path_exists, stage_scope

DEFAULT_BUCKETS = 64
NO_DOMAIN = -1
SOURCE_KEYS = {"directory": "domain", "social": "domain", "website": "root_domain"}
SPECS = {"directory": C.DIRECTORY_SPEC, "social": C.SOCIAL_SPEC, "website": C.WEBSITE_SPEC}
CLEANED = {"directory": C.cleaned_directory, "social": C.cleaned_social, "website": C.cleaned_website}

KEY = "_key"
BATCH = "batch"
VERSION = "version"


def change_log(before: DataFrame, after: DataFrame, columns=C.MASTER_COLUMNS, count_col: str = C.COUNT) -> DataFrame:
    """Distinct rows whose count differs between two weighted tables: the columns, change
    ('added' or 'removed') and rows (the absolute difference). Computed as one grouped
    sum of signed counts, so no join on nullable columns is needed."""
    signed = before.select(*columns, (-F.col(count_col)).alias("_d")).unionByName(after.select(*columns, F.col(count_col).alias("_d")))
    diff = signed.groupBy(*columns).agg(F.sum("_d").alias("_d")).where(F.col("_d") != 0)
    return diff.select(
        *columns,
        F.when(F.col("_d") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("_d")).cast("long").alias("rows"),
    )


def write_partitions(df: DataFrame, path: str, *partitions: str, spread: bool = True) -> None:
    """Replace the partitions present in `df` under `path`, leaving others as they are. With `spread`, rows
    are rebalanced on the partition columns first, so each partition is written as a few files while
    adaptive execution still splits a large one over several tasks. Rows of a single partition need no
    such move."""
    (
        (df.hint("rebalance", *partitions) if spread else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _strings(columns) -> list[T.StructField]:
    return [T.StructField(c, T.StringType()) for c in columns]


def _source_columns(source: str) -> list[str]:
    return [c for c, _ in SPECS[source]]


_MASTER = _strings(C.SCALAR_COLUMNS) + [T.StructField("categories", T.ArrayType(T.StringType())), T.StructField(C.COUNT, T.LongType())]
_CHANGES = _MASTER[:-1] + [T.StructField("change", T.StringType()), T.StructField("rows", T.LongType())]


class CompanyStore:
    """The stored sources and fused table under one folder."""

    def __init__(self, spark: SparkSession, path: str, opts: C.CompanyOptions = C.DEFAULT, buckets: int = DEFAULT_BUCKETS):
        """Open the store at `path`. A new store spreads source rows over `buckets` domain buckets
        (choose more for larger tables, so that a batch reads a smaller share); an existing store
        keeps the number it was created with."""
        self.spark = spark
        self.path = path
        self.opts = opts
        if path_exists(spark, self._at("meta", "_SUCCESS")):
            buckets = spark.read.parquet(self._at("meta")).first()["buckets"]
        self.buckets = buckets

    def _at(self, *names: str) -> str:
        return os.path.join(self.path, *names)

    # ------------------------------------------------------------ reading

    def _read(self, fields: list[T.StructField], *names: str) -> DataFrame:
        """A stored table with its known schema; one that no batch has written yet is empty."""
        schema = T.StructType(fields)
        path = self._at(*names)
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _applied(self) -> DataFrame:
        """The recorded batches with their version numbers, one row each. Joins send this short list to the
        other rows, which stay where they are."""
        return F.broadcast(self._read([T.StructField(BATCH, T.StringType()), T.StructField(VERSION, T.LongType())], "batches"))

    def is_applied(self, batch_id: str) -> bool:
        return not self._applied().where(F.col(BATCH) == batch_id).isEmpty()

    def _newest(self) -> DataFrame:
        """For each domain the newest batch that mentions it. Stored, so that the joins with rows of
        hot domains can be split."""
        mentioned = self._read(_strings([KEY, BATCH]), "domains").join(self._applied(), BATCH)
        return materialize(mentioned.groupBy(KEY).agg(F.max_by(BATCH, VERSION).alias(BATCH)))

    def _current(self, fields: list[T.StructField], *names: str, newest: DataFrame | None = None) -> DataFrame:
        """The rows of a result table that no later batch has replaced. All rows of the last batch are
        current, so only those of earlier ones are looked up."""
        columns = [f.name for f in fields]
        rows = self._read(fields + _strings([KEY, BATCH]), *names)
        last = F.lit(self._applied().agg(F.max_by(BATCH, VERSION)).first()[0])
        earlier = rows.where(F.col(BATCH) != last).join(self._newest() if newest is None else newest, [KEY, BATCH], "left_semi")
        return rows.where(F.col(BATCH) == last).select(*columns).unionByName(earlier.select(*columns))

    def _stored_rows(self, source: str, batch_id: str | None = None) -> DataFrame:
        """Normalised rows of the recorded batches, and of `batch_id` while it is being applied."""
        rows = self._read(_strings(_source_columns(source)) + [T.StructField("bucket", T.LongType())] + _strings([BATCH]), "sources", source)
        batches = self._applied().select(BATCH)
        if batch_id is not None:
            batches = batches.unionByName(self.spark.range(1).select(F.lit(batch_id).alias(BATCH)))
        return rows.join(F.broadcast(batches), BATCH, "left_semi")

    def master_weighted(self) -> DataFrame:
        """The stored fused table with copy counts; equal rows may still occur several times."""
        return self._current(_MASTER, "master")

    def master(self) -> DataFrame:
        """The stored fused table, one row per fused row."""
        return expand(self.master_weighted(), C.COUNT)

    def quarantine(self) -> DataFrame:
        """Rows that cleaning removed, with the first rule each fails, as kept by batches that were
        applied with `quarantine=True`."""
        without_domain = C.Sources(
            *[self._stored_rows(s).where(F.col("bucket") == NO_DOMAIN).select(*_source_columns(s)) for s in SPECS]
        )
        columns = ["source", "reason", "domain", "name"]
        return self._current(_strings(columns), "quarantine").unionByName(C.quarantined(without_domain, self.opts).select(*columns))

    def kept(self, source: str) -> DataFrame:
        """The kept (cleaned) rows of one source, as written when batches are applied with
        `quarantine=True`."""
        return self._current(_strings(_source_columns(source)), "kept", source)

    def link_type_counts(self) -> DataFrame:
        """Linked rows by contributing sources, as counted by batches applied with `link_types=True`."""
        counts = self._current(_strings(["link_type"]) + [T.StructField("rows", T.LongType())], "link_types")
        return counts.groupBy("link_type").agg(F.sum("rows").cast("long").alias("rows"))

    def changes(self, batch_id: str) -> DataFrame:
        """What a batch applied with `log_changes=True` changed in the fused table."""
        return self._read(_CHANGES + _strings([BATCH]), "changes").where(F.col(BATCH) == batch_id).drop(BATCH)

    # ------------------------------------------------------------ applying batches

    def apply(
        self,
        batch: C.Sources,
        batch_id: str,
        log_changes: bool = False,
        quarantine: bool = False,
        link_types: bool = False,
    ) -> bool:
        """Apply a batch of raw source rows. Returns False when it was applied before.
        Stage tables written while applying are removed when it ends."""
        if self.is_applied(batch_id):
            return False
        with stage_scope(self.spark):
            self._write_results(batch, batch_id, log_changes, quarantine, link_types)
            self._record(batch_id)
        return True

    def _record(self, batch_id: str) -> None:
        """Make the results of a batch visible."""
        last = self._applied().agg(F.coalesce(F.max(VERSION), F.lit(0)).alias(VERSION)).first()[VERSION]
        self.spark.createDataFrame([(batch_id, last + 1)], f"{BATCH} string, {VERSION} long").coalesce(1).write.mode("append").parquet(self._at("batches"))

    def _bucket(self, key: str) -> F.Column:
        return F.when(F.col(key).isNull(), F.lit(NO_DOMAIN)).otherwise(F.pmod(F.xxhash64(key), F.lit(self.buckets)))

    def _add_sources(self, batch: C.Sources, batch_id: str) -> DataFrame:
        """Store the batch's source rows and the list of its domains; returns that list."""
        normalized = {
            "directory": C.normalized_directory(batch.directory, self.opts),
            "social": C.normalized_social(batch.social, self.opts),
            "website": C.normalized_website(batch.website, self.opts),
        }
        mentioned = self.spark.createDataFrame([], f"{KEY} string")
        for source, rows in normalized.items():
            key = SOURCE_KEYS[source]
            rows = rows.withColumn("bucket", self._bucket(key)).withColumn(BATCH, F.lit(batch_id))
            write_partitions(rows.sortWithinPartitions("bucket"), self._at("sources", source), BATCH, spread=False)
            stored = self._stored_rows(source, batch_id).where((F.col(BATCH) == batch_id) & (F.col("bucket") != NO_DOMAIN))
            mentioned = mentioned.unionByName(stored.select(F.col(key).alias(KEY)))
        write_partitions(mentioned.distinct().withColumn(BATCH, F.lit(batch_id)), self._at("domains"), BATCH, spread=False)
        return self._read(_strings([KEY, BATCH]), "domains").where(F.col(BATCH) == batch_id).select(KEY)

    def _write_results(self, batch: C.Sources, batch_id: str, log_changes: bool, quarantine: bool, link_types: bool) -> None:
        if not path_exists(self.spark, self._at("meta", "_SUCCESS")):
            self.spark.createDataFrame([(self.buckets,)], "buckets int").write.mode("overwrite").parquet(self._at("meta"))
        first = self._applied().isEmpty()
        domains = self._add_sources(batch, batch_id)
        buckets = [r[0] for r in domains.select(self._bucket(KEY)).distinct().collect()]  # `self.buckets` numbers at most

        def of_domains(rows: DataFrame, key: str) -> DataFrame:
            return rows.join(domains.select(F.col(KEY).alias(key)), key, "left_semi")

        def concerned(source: str) -> DataFrame:
            """The stored rows of the batch's domains: all that have one in a first batch. Others are picked
            once, since several results are made from them."""
            rows = self._stored_rows(source, batch_id).where(F.col("bucket").isin(buckets)).select(*_source_columns(source))
            return rows if first else materialize(of_domains(rows, SOURCE_KEYS[source]))

        def add(rows: DataFrame, *names: str) -> None:
            write_partitions(rows.withColumn(BATCH, F.lit(batch_id)), self._at(*names), BATCH, spread=False)

        sources = C.Sources(*[concerned(s) for s in SPECS])
        linked = C.linked_sources(sources, self.opts)
        extra = ("link_type",) if link_types else ()  # stored with the rows, so that they are counted without a copy
        fresh = C.fused(linked.withColumn("link_type", C.link_type(linked)), self.opts, extra)
        add(fresh.withColumn(KEY, F.col("domain")), "master")
        written = self._read(_MASTER + _strings([*extra, KEY, BATCH]), "master").where(F.col(BATCH) == batch_id)
        if link_types:
            add(written.groupBy(KEY, "link_type").agg(F.sum(C.COUNT).cast("long").alias("rows")), "link_types")
        if log_changes:
            add(change_log(of_domains(self.master_weighted(), "domain"), written), "changes")
        if quarantine:
            for source, table in zip(SPECS, (sources.directory, sources.social, sources.website)):
                add(CLEANED[source](table).withColumn(KEY, F.col(SOURCE_KEYS[source])), "kept", source)
            add(C.quarantined(sources, self.opts).withColumn(KEY, F.col("domain")), "quarantine")
