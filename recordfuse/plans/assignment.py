"""Links that give every directory row at most one social page, and every page at most one row.

The rules of the company job link many to many. Here all candidate pairs are ranked by how well they agree, and a
pair is linked if neither side has a better one that is free, which makes the choice stable. Pairs only compete
within a connected group of rows and pages, so groups are worked on independently, each in the order of rank:
a task reads its pairs sorted and remembers only how many rows and pages of each kind are taken. Equal rows
are one candidate with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfuse.operators.graph import component_labels
from recordfuse.operators.multiplicity import content_id, expand
from recordfuse.plans import company as C
from recordfuse.plans.company import COUNT
from recordfuse.plans.matching import FIELDS, prepared
from recordfuse.session import materialize

_PAGE = ("link", *FIELDS)


def _key(side: str, columns: tuple[str, ...]) -> Column:
    content = content_id(columns)
    return F.concat(F.lit(side), F.hex(content.getField("a")), F.lit(":"), F.hex(content.getField("b")))


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the pairs of each group, which come sorted by rank, as far as both sides have free copies."""
    group, taken = None, {}
    for batch in batches:
        chosen = []
        for own, d, s, d_copies, s_copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != group:
                group, taken = own, {}
            n = min(d_copies - taken.get(d, 0), s_copies - taken.get(s, 0))
            if n > 0:
                taken[d], taken[s] = taken.get(d, 0) + n, taken.get(s, 0) + n
                chosen.append((d, s, n))
        columns = zip(*chosen, strict=True) if chosen else ((), (), ())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names=["d", "s", "n"])


def stable_links(directory: DataFrame, social: DataFrame) -> DataFrame:
    """(d, s, n): the keys of linked rows and pages and how many of their copies are linked. Both tables hold
    distinct prepared values with their key and number of copies."""
    d, s = directory.alias("d"), social.alias("s")
    same = {f: F.col(f"d.{f}") == F.col(f"s.{f}") for f in FIELDS}
    by_phone = d.join(s, same["phone"])
    by_name = d.join(s, same["domain"] & same["name"]).where(~F.coalesce(same["phone"], F.lit(False)))
    count = lambda test: sum((F.coalesce(test(x).cast("int"), F.lit(0)) for x in same.values()), F.lit(0))
    ranked = [
        (-count(lambda x: x)).alias("_agree"),
        count(lambda x: ~x).alias("_differ"),
        *[F.col(f"d.{f}").alias(f"d_{f}") for f in FIELDS],
        *[F.col(f"s.{f}").alias(f"s_{f}") for f in _PAGE],
    ]
    columns = [F.col("d.key").alias("d"), F.col("s.key").alias("s"), F.col(f"d.{COUNT}").alias("d_copies"), F.col(f"s.{COUNT}").alias("s_copies"), *ranked]
    pairs = materialize(by_phone.select(*columns).unionByName(by_name.select(*columns)))
    groups = component_labels(pairs.select(F.col("d").alias("src"), F.col("s").alias("dst")))
    placed = pairs.join(groups, F.col("d") == F.col("node")).repartition("component")
    order = [F.asc_nulls_last(c) for c in pairs.columns[4:]]
    ordered = placed.sortWithinPartitions("component", *order).select("component", "d", "s", "d_copies", "s_copies")
    return materialize(ordered.mapInArrow(_choose, "d string, s string, n long"))


def one_to_one_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every normalised directory row with the link of the social page that is its own, or NULL.

    Candidates share their phone, or their domain and name. Pairs rank by most agreeing and then fewest
    differing fields; remaining ties go by the values themselves, so the order of the input doesn't matter.
    """
    sources, opts = C.Sources.from_folder(spark, folder), C.CompanyOptions(blanks_as_null=True)
    directory = prepared(C.normalized_directory(sources.directory, opts))
    directory = materialize(directory.withColumn("key", _key("d", FIELDS)))
    social = materialize(prepared(C.normalized_social(sources.social, opts), "link").withColumn("key", _key("s", _PAGE)))
    links = stable_links(directory, social)
    linked = links.join(social.select("key", "link"), F.col("s") == F.col("key")).select("d", "link", "n")
    alone = links.groupBy("d").agg(F.sum("n").alias("n"))
    rest = directory.join(alone, F.col("key") == F.col("d"), "left").select(*FIELDS, F.lit(None).cast("string").alias("link"), (F.col(COUNT) - F.coalesce("n", F.lit(0))).alias(COUNT))
    found = directory.drop(COUNT).join(linked, F.col("key") == F.col("d")).select(*FIELDS, "link", F.col("n").alias(COUNT))
    return expand(found.unionByName(rest.where(F.col(COUNT) > 0)), COUNT)
