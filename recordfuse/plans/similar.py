"""Misspelt business names: different spellings under one phone number that are one or two letters apart.

Comparing all names of a phone number would take the square of their number. If two names are at most two
edits apart and one is cut into three parts, one part stands unchanged in the other name, moved by two letters at
most. Names are therefore joined on such parts, and only these pairs are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfuse.functions.text import last_digits
from recordfuse.plans import company as C
from recordfuse.session import materialize

EDITS = 2


def _each(start, end, then) -> Column:
    return F.transform(F.sequence(F.lit(start).cast("int") if isinstance(start, int) else start, F.lit(end).cast("int") if isinstance(end, int) else end), then)


def _bounds(length: Column, part: Column) -> tuple[Column, Column]:
    """Where a part of a name of this length starts, counted from 0, and its length."""
    start = F.floor(part * length / (EDITS + 1)).cast("int")
    return start, F.floor((part + 1) * length / (EDITS + 1)).cast("int") - start


def parts(name: Column) -> Column:
    """The parts of a name, each as a hash of its text, its number and the length of the name."""

    def part(i: Column) -> Column:
        start, size = _bounds(F.length(name), i)
        return F.xxhash64(F.length(name), i, F.substr(name, start + 1, size))

    return _each(0, EDITS, part)


def places(name: Column) -> Column:
    """Hashes of all that could be a part of another name, no longer than this one and EDITS away at most."""
    own = F.length(name)

    def moved(length: Column, i: Column) -> Column:
        start, size = _bounds(length, i)
        fits = lambda at: (at >= 0) & (at + size <= own)
        return F.transform(F.filter(_each(-EDITS, EDITS, lambda by: start + by), fits), lambda at: F.xxhash64(length, i, F.substr(name, at + 1, size)))

    return F.array_distinct(F.flatten(F.flatten(_each(F.greatest(own - EDITS, F.lit(1)), own, lambda n: _each(0, EDITS, lambda i: moved(n, i))))))


def similar_names(names: DataFrame, group: str = "phone", name: str = "name") -> DataFrame:
    """(group, name, similar_name, distance) for names of one group that are 1 to EDITS edits of single characters
    apart; `name` is the smaller one. `names` holds each name of a group once."""
    shared = names.groupBy(group).count().where("count > 1").select(group)
    several = materialize(names.join(shared, group, "left_semi").select(group, name))
    indexed = materialize(several.select(group, F.col(name).alias("_short"), F.explode(parts(F.col(name))).alias("_part")))
    sought = materialize(several.select(group, F.col(name).alias("_long"), F.explode(places(F.col(name))).alias("_part")))
    pairs = indexed.join(sought, [group, "_part"]).where("_short <> _long").select(group, F.least("_short", "_long").alias("name"), F.greatest("_short", "_long").alias("similar_name"))
    apart = F.levenshtein("name", "similar_name", EDITS)
    return pairs.withColumn("distance", apart).where("distance > 0").distinct()


def similar_name_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of spellings under one phone number, compared by its last nine digits, with how many source rows
    have each."""
    sources = C.Sources.from_folder(spark, folder)
    sides = (
        C.normalized_directory(sources.directory).select("name", "phone"),
        C.normalized_social(sources.social).select("name", "phone"),
        C.normalized_website(sources.website).select(F.col("site_name").alias("name"), "phone"),
    )
    rows = reduce(DataFrame.unionByName, sides).select(last_digits("phone").alias("phone"), F.lower("name").alias("name"))
    counts = materialize(rows.where("phone IS NOT NULL AND name <> ''").groupBy("phone", "name").agg(F.count(F.lit(1)).alias("name_rows")))
    pairs = similar_names(counts)
    others = counts.select("phone", F.col("name").alias("similar_name"), F.col("name_rows").alias("similar_name_rows"))
    return pairs.join(counts, ["phone", "name"]).join(others, ["phone", "similar_name"]).select(
        "phone", "name", "similar_name", "distance", "name_rows", "similar_name_rows"
    )
