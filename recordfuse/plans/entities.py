"""Entity-level reports: groups of domains that share phones, clusters of source records
that link to each other, one best record per cluster, and category prediction.

Groups are connected components computed with `operators.graph.connected_components`.
Records that share a phone (or a link) are connected through a star to the group's
smallest member rather than pairwise, so a phone shared by many domains adds one edge per
domain, not one per pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfuse.functions.arrays import split_values
from recordfuse.functions.text import digits_only
from recordfuse.operators.graph import component_labels, connected_components
from recordfuse.plans import company as C
from recordfuse.session import materialize

MIN_PHONE_DIGITS = 7


def _star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Edges (src, dst) joining every member of a group to the group's smallest member. Both are stored
    first: adaptive execution splits a hot group only if no side is an aggregate."""
    memberships = materialize(memberships)
    smallest = materialize(memberships.groupBy(group).agg(F.min(member).alias("_hub")))
    return memberships.join(smallest, group).select(F.col(member).alias("src"), F.col("_hub").alias("dst")).where(
        F.col("src") != F.col("dst")
    )


def domain_phone_components(spark: SparkSession, folder: str) -> DataFrame:
    """Domains connected through shared phone numbers (ASCII digits only, at least seven),
    directly or through other domains: (domain, component, size), where component is the
    smallest domain of the group."""
    src = C.Sources.from_folder(spark, folder)
    d = C.cleaned_directory(C.normalized_directory(src.directory)).select("domain", "phone")
    s = C.cleaned_social(C.normalized_social(src.social)).select("domain", "phone")
    w = C.cleaned_website(C.normalized_website(src.website)).select(F.col("root_domain").alias("domain"), "phone")
    rows = d.unionByName(s).unionByName(w)
    nodes = rows.select(F.col("domain").alias("node")).distinct()
    phones = rows.select("domain", digits_only("phone").alias("p")).where(F.length("p") >= MIN_PHONE_DIGITS).distinct()
    edges = _star_edges(phones, "p", "domain")
    comp = connected_components(nodes, edges)
    return comp.select(F.col("node").alias("domain"), "component", "size")


def _records(c: C.Collapsed) -> DataFrame:
    """Every distinct cleaned source record as (record, source, domain, name, copies)."""

    def side(table: DataFrame, letter: str, source: str, domain: str, name: str) -> DataFrame:
        return table.select(
            C.record_key(letter).alias("record"), F.lit(source).alias("source"),
            F.col(domain).alias("domain"), F.col(name).alias("name"), F.col(f"{letter}_n").alias("copies"),
        )

    return (
        side(c.directory, "d", "directory", "d_domain", "d_name")
        .unionByName(side(c.social, "s", "social", "s_domain", "s_name"))
        .unionByName(side(c.website, "w", "website", "w_root_domain", "w_site_name"))
    )


def _link_edges(c: C.Collapsed) -> DataFrame:
    """(src, dst) for every two records that the company rules link."""
    linked = F.coalesce(C.record_key("s"), C.record_key("w"))
    return C.source_pairs(c).select(C.record_key("d").alias("src"), linked.alias("dst"))


def record_clusters(c: C.Collapsed) -> DataFrame:
    """(record, cluster, cluster_records) for every distinct cleaned record: records joined
    by any link of the company rules fall in one cluster, transitively."""
    nodes = _records(c).select(F.col("record").alias("node"))
    comp = connected_components(nodes, _link_edges(c))
    return comp.select(F.col("node").alias("record"), F.col("component").alias("cluster"), F.col("size").alias("cluster_records"))


def entity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned source record with the identifier of the business cluster it belongs to:
    (cluster_id, source, domain, name, copies, cluster_records). The identifier is the
    smallest record key of the cluster, so it is stable for the same input."""
    c = C.collapsed_sources(C.Sources.from_folder(spark, folder))
    clusters = materialize(record_clusters(c))
    return _records(c).join(clusters, "record").select(
        F.col("cluster").alias("cluster_id"), "source", "domain", "name", F.col("copies").cast("long"), F.col("cluster_records").cast("long")
    )


def _linked_records(c: C.Collapsed) -> DataFrame:
    """(record, cluster) of the records that link to another one; all others are clusters of their own."""
    return component_labels(_link_edges(c)).select(F.col("node").alias("record"), F.col("component").alias("cluster"))


def _own_candidates(side: str) -> dict[str, list[tuple[int, str]]]:
    """The columns of one side that a fused field may be taken from, with their priorities, best first."""
    return {field: [(rank, c) for rank, c in enumerate(candidates) if c.startswith(f"{side}_")] for field, candidates in C.FUSED_FIELDS}


def _lone_bests(rows: DataFrame, side: str) -> DataFrame:
    """The best records of clusters of one record: its own values, without a vote."""
    values = [
        (F.coalesce(*[F.col(c) for _, c in own]) if own else F.lit(None).cast("string")).alias(field)
        for field, own in _own_candidates(side).items()
    ]
    categories = F.array_sort(F.array_distinct("own_categories"))
    return rows.select(
        F.col("record").alias("cluster_id"), *values,
        F.when(F.size(categories) > 0, categories).alias("categories"), F.lit(1).cast("long").alias("records"),
    )


def _candidate_values(rows: DataFrame, side: str) -> DataFrame:
    """(cluster, w, field, rank, value) of every value that a record brings into its cluster."""
    found = F.array(*[
        F.struct(F.lit(field).alias("field"), F.lit(rank).alias("rank"), F.col(c).alias("value"))
        for field, own in _own_candidates(side).items() for rank, c in own
    ])
    values = rows.select("cluster", F.col(f"{side}_n").alias("w"), F.explode(found).alias("c"))
    return values.select("cluster", "w", "c.*").where(F.col("value").isNotNull())


def _voted_bests(values: DataFrame, categories: DataFrame, clusters: DataFrame) -> DataFrame:
    """The best records of clusters of several records."""
    scored = values.groupBy("cluster", "field", "value").agg(F.min("rank").alias("rank"), F.sum("w").alias("w"))
    # The best priority, then the most rows, then the smallest value.
    order = F.struct("rank", (-F.col("w")).alias("w"), "value")
    fields = [f for f, _ in C.FUSED_FIELDS]
    wide = scored.groupBy("cluster").agg(*[F.min(F.when(F.col("field") == f, order)).getField("value").alias(f) for f in fields])
    lists = categories.groupBy("cluster").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("records"))
    out = sizes.join(wide, "cluster", "left").join(lists, "cluster", "left")
    return out.select(F.col("cluster").alias("cluster_id"), *fields, "categories", "records")


def golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """One best record per business cluster. Each field takes, among all records of the
    cluster, the value from the highest-priority candidate column of the fused table's
    survivorship rules; ties go to the value carried by more source rows, then the smallest
    value. categories is the sorted set of all categories in the cluster.

    Most records link to nothing. Their values are taken as they are; only those of linked records are
    moved to be compared with each other."""
    c = C.collapsed_sources(C.Sources.from_folder(spark, folder))
    clusters = _linked_records(c)
    sides = {
        "d": (c.directory, F.array("d_category")),
        "s": (c.social, split_values(F.col("s_categories"), "|")),
        "w": (c.website, F.array("w_s_category")),
    }
    lone, values, categories = [], [], []
    for side, (table, listed) in sides.items():
        used = [column for own in _own_candidates(side).values() for _, column in own]
        present = F.filter(F.transform(listed, lambda v: F.trim(v)), lambda v: v.isNotNull() & (v != ""))
        own = table.select(C.record_key(side).alias("record"), f"{side}_n", *used, present.alias("own_categories"))
        rows = materialize(own.join(clusters, "record", "left"))  # read by both ways below
        linked = rows.where(F.col("cluster").isNotNull())
        lone.append(_lone_bests(rows.where(F.col("cluster").isNull()), side))
        values.append(_candidate_values(linked, side))
        categories.append(linked.select("cluster", F.explode("own_categories").alias("category")))
    voted = _voted_bests(reduce(DataFrame.unionByName, values), reduce(DataFrame.unionByName, categories), clusters)
    return reduce(DataFrame.unionByName, lone, voted)
