"""Ranked lexical search: the best documents for each query text by a term-weighting score.

A term's weight falls with the number of documents that hold it; its share of a document's score grows with
its occurrences there, the less the longer the document is. That share, times the weight, is the term's
impact. All scores are sums of whole numbers, so results don't depend on the order of the work.

Adding up impacts for every query and document would mostly be wasted. Instead, each document's impacts are
folded into a short sketch: terms are hashed to its places, and each place keeps the largest impact. A query
looks up the places of its terms, and their sum can't be less than its score. One matrix product gives these
bounds for a batch of documents and all queries. Documents are then scored exactly in the order of their bounds,
until the next bound is below the scores already found.

Queries are taken in blocks of bounded size. For each block, the texts are read once into a table of the
occurrences of its terms, from which the counts and then the scores are taken. Every task returns its
own best documents, and the best of these are ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordfuse.session import materialize

BEST = 50
#: Places of a sketch.
PLACES = 1024
#: Different terms of a block of queries at most (more only if a single query has more), and its queries.
BLOCK_TERMS, BLOCK_QUERIES = 50_000, 1_000
#: Documents whose bounds are computed together, and documents scored before the limit is raised again.
BATCH, STEP = 512, 64
_TERMS = "doc_id long, length long, terms binary, found binary"
# Everything in ASCII but letters and digits separates terms; A to Z are folded.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, with repeats; a null text has none."""
    return text.translate(_FOLD).split() if text else []


@dataclass(frozen=True)
class Queries:
    """A block of queries. numbers: a number for each different term; wanted: for each query its terms' numbers."""

    ids: list[int | None]
    numbers: dict[bytes, int]
    wanted: list[np.ndarray]
    weights: np.ndarray | None = None

    def lookups(self) -> np.ndarray:
        """How many terms of each query fall on each place of a sketch."""
        table = np.zeros((PLACES, len(self.ids)))
        for i, numbers in enumerate(self.wanted):
            np.add.at(table[:, i], _place(numbers), 1)
        return table


def _place(numbers: np.ndarray) -> np.ndarray:
    return (numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % PLACES


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries that have terms, in blocks. Only one block is held at a time."""
    ids, numbers, wanted = [], {}, []
    for query_id, text in queries.toLocalIterator():
        found = sorted(set(terms(text)))
        if not found:
            continue
        if ids and (len(ids) == BLOCK_QUERIES or len(numbers) + len(found) > BLOCK_TERMS):
            yield Queries(ids, numbers, wanted)
            ids, numbers, wanted = [], {}, []
        ids.append(query_id)
        wanted.append(np.array([numbers.setdefault(t, len(numbers)) for t in found]))
    if ids:
        yield Queries(ids, numbers, wanted)


def _occurrences(documents: DataFrame, block: Queries) -> DataFrame:
    """For every document its length in terms, which terms of the block it holds (ascending) and how often."""
    shared = documents.sparkSession.sparkContext.broadcast(block.numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            lengths, held, found = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                own = Counter(filter(None.__ne__, map(numbers.get, words)))
                lengths.append(len(words))
                order = np.array(sorted(own), dtype="<i4")
                held.append(order.tobytes())
                found.append(np.array([own[t] for t in order.tolist()], dtype="<i4").tobytes())
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(held, pa.binary()), pa.array(found, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "length", "terms", "found"])

    return materialize(documents.mapInArrow(run, _TERMS))


def _document_counts(held: DataFrame, n: int) -> np.ndarray:
    """In how many documents each of the block's n terms occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<i4"), minlength=n)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["term", "n"])

    counts = np.zeros(n, dtype=np.int64)
    for term, found in held.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = found
    return counts


def impacts(weights: np.ndarray, found: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term with `weights` that occurs `found` times adds to the score of a document of `length` terms, among
    `documents` with `total` terms. All are whole numbers and divisions round down."""
    norm = 50 + 50 * length * documents // total
    return weights * (1_000_000_000 * found // (1000 * found + 20 * norm))


class Best:
    """The best documents of each query so far: highest score first, then smallest doc_id."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.scores = [np.empty(0, dtype=np.int64)] * queries
        self.documents = [np.empty(0, dtype=np.int64)] * queries

    def limit(self, query: int) -> int:
        """A document with less can't be among the best any more."""
        scores = self.scores[query]
        return int(scores[-1]) if len(scores) == self.most else 1

    def add(self, query: int, scores: np.ndarray, documents: np.ndarray) -> None:
        kept = scores >= self.limit(query)
        if kept.any():
            scores = np.concatenate((self.scores[query], scores[kept]))
            documents = np.concatenate((self.documents[query], documents[kept]))
            order = np.lexsort((documents, -scores))[: self.most]
            self.scores[query], self.documents[query] = scores[order], documents[order]


def _search(block: Queries, lookups: np.ndarray, documents: int, total: int, most: int, batch: pa.RecordBatch, best: Best) -> None:
    """Add the documents of a batch of occurrences to the best ones."""
    n, size = batch.num_rows, len(block.weights)
    held, found = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype="<i4").astype(np.int64) for c in ("terms", "found"))
    sizes = np.array([len(t) // 4 for t in batch.column("terms").to_pylist()])
    row = np.repeat(np.arange(n), sizes)
    value = impacts(block.weights[held], found, batch.column("length").to_numpy()[row], documents, total)
    sketch = np.zeros(n * PLACES)
    np.maximum.at(sketch, row * PLACES + _place(held), value)
    bounds = sketch.reshape(n, PLACES) @ lookups
    keys, doc_ids = row * size + held, batch.column("doc_id").to_numpy()
    limits = np.array([best.limit(q) for q in range(len(block.ids))])
    for query in np.flatnonzero(bounds.max(axis=0) >= limits).tolist():
        wanted, bound = block.wanted[query], bounds[:, query]
        likely = np.flatnonzero(bound >= limits[query])
        likely = likely[np.argsort(-bound[likely], kind="stable")]
        for at in range(0, len(likely), STEP):
            some = likely[at : at + STEP]
            if bound[some[0]] < best.limit(query):
                break
            sought = some[:, None] * size + wanted
            place = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
            best.add(query, np.where(keys[place] == sought, value[place], 0).sum(axis=1), doc_ids[some])


def search(documents: DataFrame, queries: DataFrame, most: int = BEST, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): for each row of `queries` its `most` best rows of `documents` with a score
    above 0, ranked from 1, equal scores by ascending doc_id.

    Texts without a term, empty and null ones are never found and find nothing. Ids are longs. Repeated rows of
    `documents` are found repeatedly; documents without an id are left out. Every row of `queries` is a query of
    its own, also if its id is null or repeated. Other columns are not read.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id).cast("long").alias("item_id"), F.col(query).cast("binary").alias("text"))
    results = [_best_of_block(rows, block, most) for block in _blocks(asked)]
    if not results:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, results)


def _best_of_block(documents: DataFrame, block: Queries, most: int) -> DataFrame:
    spark = documents.sparkSession
    held = _occurrences(documents, block)
    n, total = held.where("length > 0").agg(F.count("length"), F.coalesce(F.sum("length"), F.lit(0))).first()
    counts = _document_counts(held, len(block.numbers))
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * counts + 1))).astype(np.int64)
    shared = spark.sparkContext.broadcast(replace(block, numbers={}, weights=weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        lookups, best = queries.lookups(), Best(len(queries.ids), most)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                _search(queries, lookups, n, total, most, batch.slice(at, BATCH), best)
        sizes = [len(s) for s in best.scores]
        yield pa.record_batch(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(np.concatenate(best.documents)), pa.array(np.concatenate(best.scores))],
            names=["query", "doc_id", "score"],
        )

    found = held.where("length(terms) > 0 AND doc_id IS NOT NULL").mapInArrow(run, "query long, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    # ranked within parts first, so that no task holds what all tasks found for a query
    part = F.row_number().over(Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    ranked = found.withColumn("rank", part).where(F.col("rank") <= most).withColumn("rank", rank).where(F.col("rank") <= most)
    ids = spark.createDataFrame(list(zip(count(), block.ids)), "query long, item_id long")
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
