"""Which place columns determine others, such as zip code and city, and the rows that break that."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfuse.functions.text import blank_as_null
from recordfuse.plans import company as C
from recordfuse.plans.company import COUNT
from recordfuse.session import materialize

COLUMNS = ("city", "country_code", "country_name", "region_code", "region_name", "zip_code")
SOURCES = ("directory", "social")
#: Per cent of the rows that may break a dependency.
BREAKING = 1
#: Most sets determine nothing, which one of so many parts of their values already proves.
PARTS = 8
Candidate = tuple[tuple[str, ...], str]  # a set of columns and the one that it may determine
_KEYS = ["source", "determinants", "determined", "given"]
_RULE = "source string, determinants string, determined string, rows long, breaking_rows long"


def _places(spark: SparkSession, folder: str) -> DataFrame:
    """(source, COLUMNS, copies): the distinct places of both sources."""
    src = C.Sources.from_folder(spark, folder)
    columns = [blank_as_null(c).alias(c) for c in COLUMNS]
    rows = C.normalized_directory(src.directory).select(F.lit("directory").alias("source"), *columns)
    rows = rows.unionByName(C.normalized_social(src.social).select(F.lit("social").alias("source"), *columns))
    return materialize(rows.groupBy("source", *COLUMNS).agg(F.count(F.lit(1)).alias(COUNT)))


def _present(names: tuple[str, ...], column: str) -> Column:
    return F.least(*[F.col(c).isNotNull() for c in (*names, column)])


def _candidate(names: tuple[str, ...], column: str, parts: int) -> Column:
    """One possible dependency for a place: the values of the set and the one they may determine; NULL if any of
    them is, or if the set's values aren't in the first of `parts` parts."""
    found = F.struct(F.lit(",".join(names)).alias("determinants"), F.lit(column).alias("determined"), F.array(*names).alias("given"), F.col(column).alias("value"))
    return F.when(_present(names, column) & (F.pmod(F.xxhash64(*names), F.lit(parts)) == 0), found)


def _value_counts(places: DataFrame, candidates: list[Candidate], parts: int = 1) -> DataFrame:
    """For every candidate and values of the set: the rows with each value of the column."""
    every = F.array(*[_candidate(names, column, parts) for names, column in candidates])
    found = places.select("source", COUNT, F.explode(every).alias("c")).where("c IS NOT NULL").select("source", COUNT, "c.*")
    return found.groupBy(*_KEYS, "value").agg(F.sum(COUNT).alias("n"))


def _judged(places: DataFrame, candidates: list[Candidate], parts: int = 1) -> DataFrame:
    """(source, determinants, determined, rows, breaking_rows) of every candidate, over the first part of the sets' values."""
    given = _value_counts(places, candidates, parts).groupBy(*_KEYS).agg(F.sum("n").alias("rows"), F.max("n").alias("kept"))
    breaking = F.sum("rows") - F.sum("kept")
    return given.groupBy(*_KEYS[:3]).agg(F.sum("rows").alias("rows"), breaking.alias("breaking_rows"))


def _undecided(places: DataFrame, candidates: list[Candidate]) -> list[Candidate]:
    """The candidates that may hold in some source. Rows that break one in a part of the values break it in the whole,
    so one with too many of them there is out for certain."""
    counts = [F.sum(F.when(_present(*c), F.col(COUNT))).alias(str(i)) for i, c in enumerate(candidates)]
    rows = {r.source: r for r in places.groupBy("source").agg(*counts).collect()}
    breaking = {tuple(r[:3]): r.breaking_rows for r in _judged(places, candidates, PARTS).collect()}

    def may_hold(source: str, i: int) -> bool:
        names, column = candidates[i]
        total = rows[source][str(i)] or 0
        return total > 0 and 100 * breaking.get((source, ",".join(names), column), 0) <= BREAKING * total

    return [c for i, c in enumerate(candidates) if any(may_hold(source, i) for source in rows)]


def _dependencies(places: DataFrame) -> list[tuple[str, str, str, int, int]]:
    """(source, determinants, determined, rows, breaking_rows) of each dependency.

    Sets are tried from the smallest on. A set with a part that determines the column already is not tried for it,
    which leaves few of the larger sets. There are at most some hundred results, whatever the size of the tables.
    """
    holds: list[tuple[str, str, str, int, int]] = []

    def known(source: str, names: tuple[str, ...], column: str) -> bool:
        return any(r[0] == source and r[2] == column and set(r[1].split(",")) < set(names) for r in holds)

    for size in range(1, len(COLUMNS)):
        possible = [(names, column) for names in combinations(COLUMNS, size) for column in COLUMNS if column not in names]
        tried = [c for c in possible if not all(known(source, *c) for source in SOURCES)]
        if not tried:
            break
        left = _undecided(places, tried)
        if not left:
            continue
        found = _judged(places, left).where(100 * F.col("breaking_rows") <= BREAKING * F.col("rows")).collect()
        holds += [tuple(r) for r in found if not known(r.source, tuple(r.determinants.split(",")), r.determined)]
    return holds


def approximate_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest sets of place columns that determine another one in all but BREAKING per cent of a source's rows,
    with the rows that have values in all of them and how many would have to go for the rule to hold exactly."""
    return spark.createDataFrame(_dependencies(_places(spark, folder)), _RULE)


def dependency_breaking_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The values that break each of these dependencies: what the set says, the value found, the value that most rows
    with the same set have (of equally frequent ones the smallest), and the number of rows."""
    places = _places(spark, folder)
    rules = _dependencies(places)
    wanted = sorted({(tuple(r[1].split(",")), r[2]) for r in rules})
    if not wanted:
        return spark.createDataFrame([], "source string, determinants string, determined string, given string, value string, usual_value string, rows long")
    holds = F.broadcast(spark.createDataFrame(rules, _RULE).select(*_KEYS[:3]))
    own = materialize(_value_counts(places, wanted).join(holds, _KEYS[:3]))
    usual = own.groupBy(*_KEYS).agg(F.min(F.struct((-F.col("n")).alias("n"), "value")).getField("value").alias("usual_value"))
    broken = own.join(usual, _KEYS).where("value <> usual_value")
    return broken.select(*_KEYS[:3], F.array_join("given", " | ").alias("given"), "value", "usual_value", F.col("n").alias("rows"))
