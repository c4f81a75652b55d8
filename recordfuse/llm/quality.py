"""Quality rules: plain limits on text statistics, and an isolation forest for unusual combinations.

`text_statistics` counts words, symbols, repeated lines and the like in every whole text. Documents that
break a base rule fail at once. The others are judged by an isolation forest over ratios of these
counts: random splits cut the space of ratios until a document stands alone, and the fewer cuts that
takes, the more unusual it is. The trees are grown from documents labelled as good, inside the range
of all labelled ones, and the limit on the score is set from both labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfuse.llm.columns import free_name
from recordfuse.llm.id_filter import only
from recordfuse.llm.shingles import windows, word_hashes
from recordfuse.session import materialize

#: Labelled documents that forest and limit are fitted on at most, those with the smallest hash.
LABELLED = 20_000
TREES = 128
TREE_ROWS = 256
DEPTH = 12
#: How many documents labelled bad one wrongly rejected good document outweighs.
GOOD_WEIGHT = 20.0
SEED = 7

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_digits"]
_SYMBOLS = b"#*$%&|<>"
_KIND = np.zeros(256, dtype=np.uint8)  # of each byte: 1 white space, 2 inside a character, 3 symbol, 4 capital, 5 mark, 6 digit
_KIND[[*b" \t\n\v\f\r"]] = 1
_KIND[0x80:0xC0] = 2
_KIND[[*_SYMBOLS]] = 3
_KIND[0x41:0x5B] = 4
_KIND[[*b"!?.,;:"]] = 5
_KIND[0x30:0x3A] = 6


def text_counts(text: str | None) -> list[int]:
    """The COUNTS of one text; a null text has none of anything.

    Words are runs other than U+0020 and U+0009 to U+000D, word_chars their code points. n_dup_lines
    counts lines with a word that equal an earlier line; n_repeat_words counts words that lie in a
    window of three words found at least twice.
    """
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return [0] * len(COUNTS)
    kinds = np.bincount(_KIND[np.frombuffer(data, dtype=np.uint8)], minlength=7).tolist()
    words = word_hashes(data)
    repeated = 0
    if len(words) > 3:
        three = windows(words, 3)
        order = np.argsort(three, kind="stable")
        same = three[order[1:]] == three[order[:-1]]
        again = np.zeros(len(words) + 2, dtype=bool)
        found = np.concatenate((order[1:][same], order[:-1][same]))
        for k in range(3):
            again[found + k] = True
        repeated = int(again.sum())
    lines = [x for x in data.split(b"\n") if x.strip()]
    return [len(words), len(data) - kinds[1] - kinds[2], kinds[3], len(lines) - len(set(lines)), repeated, len(lines), kinds[4], kinds[5], kinds[6]]


def text_statistics(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, COUNTS) per row, all long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t.as_py()) for t in batch.column(1)], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.record_batch([batch.column(0), *[pa.array(c) for c in counts.T]], names=["doc_id", *COUNTS])

    kind = documents.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
    return documents.select(doc_id, text).toDF("doc_id", "text").mapInArrow(run, schema)


def base_failed(prefix: str = "") -> Column:
    """Fewer than 50 words, or more than half of the words repeated; `prefix` leads to the counts."""
    words = F.col(f"{prefix}n_words")
    return (words < 50) | (100 * F.col(f"{prefix}n_repeat_words") > 50 * words)


def ratios(counts: np.ndarray) -> np.ndarray:
    """What the forest sees: a row for each document, from columns in the order of COUNTS. Roots keep a few
    extreme documents from stretching the range."""
    words, chars, symbols, dup_lines, repeats, lines, capitals, marks, digits = counts.astype(np.float64).T
    some = np.maximum(words, 1)
    shares = [chars / some, symbols / some, dup_lines / np.maximum(lines, 1), repeats / some, capitals / np.maximum(chars, 1), marks / some, digits / some]
    return np.sqrt(np.column_stack(shares))


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays: a node's feature (-1: leaf), its split and its left child (the right one follows),
    or a leaf's depth. limit: scores above it are rejected."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    limit: float = np.inf

    def score(self, points: np.ndarray) -> np.ndarray:
        """From 0 to 1: the nearer to 1, the fewer splits set the point apart."""
        total = np.zeros(len(points))
        for feature, split, child in zip(self.feature, self.split, self.child, strict=True):
            at = np.zeros(len(points), dtype=np.int64)
            inner = np.flatnonzero(feature[at] >= 0)
            while len(inner):
                node = at[inner]
                at[inner] = child[node] + (points[inner, feature[node]] > split[node])
                inner = inner[feature[at[inner]] >= 0]
            total += split[at]
        return 2.0 ** (-total / len(self.feature) / _expected(TREE_ROWS))


def _expected(n: int) -> float:
    """Splits that set one of n points apart on average."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow(good: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = SEED) -> IsolationForest:
    """Trees over samples of `good`, whose splits fall anywhere between `low` and `high`."""
    rng = np.random.default_rng(seed)
    size = 2 ** (DEPTH + 1)
    features, splits, children = (np.full((TREES, size), v, dtype=t) for v, t in ((-1, np.int64), (0.0, np.float64), (0, np.int64)))
    wide = np.flatnonzero(high > low)
    for t in range(TREES):
        rows = good[rng.choice(len(good), min(TREE_ROWS, len(good)), replace=False)]
        waiting, free = [(0, rows, low.copy(), high.copy(), 0)], 1
        while waiting:
            node, rows, lo, hi, depth = waiting.pop()
            if len(rows) <= 1 or depth == DEPTH or not len(wide):
                splits[t, node] = depth + _expected(len(rows))
                continue
            f = int(rng.choice(wide))
            at = rng.uniform(lo[f], hi[f])
            features[t, node], splits[t, node], children[t, node] = f, at, free
            left, right, below = hi.copy(), lo.copy(), rows[:, f] <= at
            left[f] = right[f] = at
            waiting += [(free, rows[below], lo, left, depth + 1), (free + 1, rows[~below], right, hi, depth + 1)]
            free += 2
    return IsolationForest(features, splits, children)


def fit(counts: np.ndarray, good: np.ndarray) -> IsolationForest | None:
    """A forest with its limit from labelled documents; None if none of them is good. The limit gives the
    best total of bad documents rejected less GOOD_WEIGHT times the good ones."""
    points = ratios(counts)
    if not good.any():
        return None
    forest = grow(points[good], points.min(axis=0), points.max(axis=0))
    scores = forest.score(points)
    order = np.argsort(-scores, kind="stable")
    gain = np.cumsum(np.where(good[order], -GOOD_WEIGHT, 1.0))
    ends = np.append(scores[order][1:] < scores[order][:-1], True)  # equal scores share their verdict
    best = int(np.argmax(np.where(ends, gain, -np.inf)))
    if gain[best] <= 0:
        return forest
    below = scores[order][best + 1] if best + 1 < len(order) else 0.0
    return IsolationForest(forest.feature, forest.split, forest.child, float((scores[order][best] + below) / 2))


def _fit_labelled(counted: DataFrame, labels: DataFrame) -> IsolationForest | None:
    """A forest from the labelled documents among `counted` that keep the base rules, LABELLED at most."""
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(F.col("doc_id").alias("_labelled"), "quality")
    sample = counted.where("NOT base_failed").join(known, F.col("doc_id") == F.col("_labelled")).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(LABELLED)
    rows = sample.select("quality", *COUNTS).toPandas().to_numpy(dtype=np.int64).reshape(-1, len(COUNTS) + 1)
    return fit(rows[:, 1:], rows[:, 0] == 1) if len(rows) else None


def judge(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, COUNTS, base_failed, anomaly, kept) per row of `documents`.

    `labels` (doc_id, quality) marks some documents as good (1) or bad (0); others and nulls are
    ignored. At most LABELLED of them are used. Without a good label only the base rules reject. A
    null text has no words and fails. Repeated rows get repeated results.
    """
    counted = materialize(text_statistics(documents, doc_id, text).withColumn("base_failed", base_failed()))
    shared = documents.sparkSession.sparkContext.broadcast(_fit_labelled(counted, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack([batch.column(c).to_numpy() for c in COUNTS])
            scores, usual = _verdicts(shared.value, counts)
            kept = usual & ~batch.column("base_failed").to_numpy(zero_copy_only=False)
            yield pa.record_batch([*batch.columns, pa.array(scores), pa.array(kept)], names=[*batch.schema.names, "anomaly", "kept"])

    kind = documents.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, anomaly double, kept boolean"
    return counted.mapInArrow(run, schema)


def _verdicts(forest: IsolationForest | None, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of documents and whether the forest lets them through."""
    scores = forest.score(ratios(counts)) if forest else np.zeros(len(counts))
    return scores, scores <= (forest.limit if forest else np.inf)


def only_good(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `documents` that `judge` would keep, unchanged. Each row is judged by its own text, whatever its
    id; only the texts go through Python."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counted = text_statistics(only(rows, labels)).withColumn("base_failed", base_failed())
    shared = documents.sparkSession.sparkContext.broadcast(_fit_labelled(counted, labels))

    @F.arrow_udf("struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ", usual: boolean>")
    def judged(texts: pa.Array) -> pa.Array:
        counts = np.array([text_counts(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(COUNTS))
        _, usual = _verdicts(shared.value, counts)
        return pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(usual)], names=[*COUNTS, "usual"])

    found = free_name(documents.columns, "found")
    kept = F.col(f"{found}.usual") & ~base_failed(f"{found}.")
    return documents.withColumn(found, judged(text)).where(kept).drop(found)
