"""Near-duplicate embeddings by exact cosine, comparing tiles in the order of principal components.

All vectors are turned into the basis of their principal components, which gathers most of their
length in the first coordinates. Two vectors' cosine is at most the product of those first coordinates
plus the product of the lengths of the rest. Tiles of 1,024 by 1,024 pairs are therefore compared on
the leading coordinates first; pairs, and mostly whole tiles, that can't reach the threshold stop
there. The others are decided by their cosine in double precision.

Vectors are dealt into groups of some thousands, and each pair of groups is a separate unit of work,
so the work, which grows with the square of the table, spreads evenly over tasks. A unit returns how
many links each of its vectors has and a spanning forest of them, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfuse.llm.groups import forest, sorted_groups
from recordfuse.operators.graph import component_labels
from recordfuse.session import materialize

COSINE = 0.9
#: Vectors of a group.
GROUP = 4096
TILE = 1024
_SLACK = 1e-9
_LINKS = "vec_id long, n long, root long"


def unit_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold `width` finite numbers that aren't all zero, and those rows at length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    fits = np.flatnonzero(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False), nan=-1) == width)
    values = column.take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    largest = np.abs(values[finite]).max(axis=1, initial=0)
    fits, values = fits[finite][largest > 0], values[finite][largest > 0] / largest[largest > 0, None]
    return fits, values / np.linalg.norm(values, axis=1)[:, None]


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The principal axes of all vectors as columns, the one with most variation first."""
    upper = np.triu_indices(width)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            _, x = unit_vectors(batch.column(0), width)
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], names=["at", "value"])

    sums = vectors.select("embedding").mapInArrow(moments, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    matrix = np.zeros((width, width))
    for row in sums.collect():
        matrix[upper[0][row.at], upper[1][row.at]] = matrix[upper[1][row.at], upper[0][row.at]] = row.value
    return np.linalg.eigh(matrix)[1][:, ::-1]


def tile_links(a: np.ndarray, b: np.ndarray, turned_a: np.ndarray, turned_b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in `a` and `b` (unit vectors) of all pairs with at least `cosine`; turned_a and turned_b are
    the same vectors by principal axes."""
    width = a.shape[1]
    for lead in (width // 4, width // 2):
        rest = [np.linalg.norm(t[:, lead:], axis=1)[:, None] for t in (turned_a, turned_b)]
        most = np.hstack((turned_a[:, :lead], rest[0])) @ np.hstack((turned_b[:, :lead], rest[1])).T
        i, j = np.nonzero(most >= cosine - _SLACK)
        if not len(i):
            return i, j
        if len(i) < most.size // 16:
            near = np.einsum("ij,ij->i", a[i], b[j]) >= cosine
            return i[near], j[near]
    return np.nonzero(a @ b.T >= cosine)


def _compare(width: int, axes: np.ndarray, cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in sorted_groups(batches, ["low", "high"]):
            ids, group = unit.column("vec_id").to_numpy(), unit.column("group").to_numpy()
            _, x = unit_vectors(unit.column("embedding"), width)
            order = np.argsort(ids)
            ids, group, x = ids[order], group[order], x[order]
            turned = x @ axes
            links, roots = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
            sides = [np.flatnonzero(group == g) for g in (unit.column("low")[0].as_py(), unit.column("high")[0].as_py())]
            within = sides[0] is sides[1] or np.array_equal(*sides)
            for p in range(0, len(sides[0]), TILE):
                left = sides[0][p : p + TILE]
                for q in range(p if within else 0, len(sides[1]), TILE):
                    right = sides[1][q : q + TILE]
                    i, j = tile_links(x[left], x[right], turned[left], turned[right], cosine)
                    i, j = left[i], right[j]
                    if within and p == q:
                        i, j = i[i < j], j[i < j]
                    links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
                    roots = forest(roots, i, j)
            found = np.flatnonzero(links)
            if len(found):
                yield pa.record_batch([pa.array(ids[found]), pa.array(links[found]), pa.array(ids[roots[found]])], names=["vec_id", "n", "root"])

    return run


def near_embeddings(vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) per vector: the number of other vectors with at least `cosine`,
    the smallest vec_id reachable by such links, and whether that is its own.

    Vectors of different widths aren't comparable, so each width is compared by itself. Vectors that are null, zero
    or hold null or non-finite numbers link with nothing. Rows that share a vec_id are one vector, the smallest of them in array order; rows
    without one are a single vector that links with nothing and isn't kept. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
    rows = materialize(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    usable = rows.where("vec_id IS NOT NULL AND size(embedding) > 0 AND NOT exists(embedding, v -> v IS NULL OR isnan(v) OR abs(v) = double('inf'))")
    usable = usable.where("exists(embedding, v -> v <> 0)")
    widths = usable.groupBy(F.size("embedding").alias("width")).count().where("count > 1").collect()
    found = [materialize(_compared(usable.where(F.size("embedding") == w.width), w.width, w["count"], cosine)) for w in widths]
    compared = reduce(DataFrame.unionAll, found, spark.createDataFrame([], _LINKS))
    counts = compared.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    components = component_labels(compared.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    linked = counts.join(components, F.col("vec_id") == F.col("node")).select("vec_id", "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept")
    )


def _compared(usable: DataFrame, width: int, count: int, cosine: float) -> DataFrame:
    """Links and roots that each unit of work finds for its vectors, from `count` vectors of one width."""
    groups = -(-count // GROUP)
    placed = usable.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    units = placed.select(F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"), "group", "vec_id", "embedding")
    tasks = min(groups * (groups + 1) // 2, 20_000)
    axes = principal_axes(usable, width)
    return units.repartition(tasks, "low", "high").sortWithinPartitions("low", "high").mapInArrow(_compare(width, axes, cosine), _LINKS)
