"""Language identification with rank-order profiles of character n-grams.

A profile is the list of a language's most frequent runs of 1 to 3 characters, in order of frequency.
A document's own list is compared with each profile by the out-of-place distance: how many ranks
each n-gram is away from its place there, or the full length of a profile if it isn't there. The
nearest profile is the prediction. Only letters count; everything else separates words.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordfuse.llm.columns import free_name

#: n-grams of a profile.
TOP = 400
UNKNOWN = "und"
#: Share of the labelled documents that may score below the limit for their own language.
LEAST_LIKELY = 0.001
_BITS = 21
_GAP = 0x20


@cache
def _letters() -> np.ndarray:
    """For each character its lower-case letter, or a space."""
    table = np.full(sys.maxunicode + 1, _GAP, dtype=np.int32)
    for c in range(len(table)):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table



def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text as numbers, and their counts."""
    empty = np.empty(0, dtype=np.int64)
    if not text:
        return empty, empty
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")].astype(np.int64)
    c = np.concatenate(([_GAP], codes, [_GAP]))
    gap = c == _GAP
    if gap.all():
        return empty, empty
    one = c[~gap]
    two = ((c[:-1] << _BITS) | c[1:])[~(gap[:-1] & gap[1:])]
    three = ((c[:-2] << 2 * _BITS) | (c[1:-1] << _BITS) | c[2:])[~gap[1:-1]]
    found = np.sort(np.concatenate((one, two, three)))
    starts = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
    return found[starts], np.diff(np.append(starts, len(found)))


@dataclass(frozen=True)
class Profiles:
    """languages; grams: the n-grams of all profiles, ascending; ranks: their place in each profile,
    a row for each language, TOP where the profile lacks them."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how much nearer it is than a text without any shared n-gram, from 0 to
        1; `und` and 0 for a text without letters."""
        return self.nearest(*ngrams(text))

    def nearest(self, grams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """The same for the n-grams of a text."""
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        if len(grams) > TOP:  # equal counts: the smaller number first, as in the profiles
            grams = grams[np.argsort(-counts, kind="stable")[:TOP]]
        else:
            grams = grams[np.argsort(-counts, kind="stable")]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        places = np.where(self.grams[at] == grams, self.ranks[:, at], TOP)
        away = np.where(places == TOP, TOP, np.abs(places - np.arange(len(grams)))).sum(axis=1)
        best = int(np.argmin(away))
        return self.languages[best], float(1 - away[best] / (TOP * len(grams)))


def learn(documents: DataFrame, text: str = "text", language: str = "lang") -> Profiles:
    """Profiles from all rows of `documents` that have a language and letters. The result holds TOP
    n-grams for each language. Rows with a null language are skipped."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = defaultdict(list)

        def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
            grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            for lang, value in zip(batch.column(0), batch.column(1), strict=True):
                parts = held[lang.as_py()]
                parts.append(ngrams(value.as_py()))
                if len(parts) > 500:
                    parts[:] = [merged(parts)]
        for lang, parts in held.items():
            grams, counts = merged(parts)
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    known = documents.select(F.col(language).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    totals = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = totals.withColumn("place", place).where(F.col("place") <= TOP).select("lang", "gram", "place").collect()
    languages = sorted({r.lang for r in rows})
    grams = np.array(sorted({r.gram for r in rows}), dtype=np.int64)
    ranks = np.full((len(languages), len(grams)), TOP, dtype=np.int64)
    line = {lang: i for i, lang in enumerate(languages)}
    for r in rows:
        ranks[line[r.lang], np.searchsorted(grams, r.gram)] = r.place - 1
    return Profiles(languages, grams, ranks)


def identify(documents: DataFrame, profiles: Profiles, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) per row; see `Profiles.predict`. A null text is `und`. Repeated rows get
    repeated results; only the two columns are read."""
    shared = documents.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).toDF("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def in_known_language(documents: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The rows of `documents` whose text is in one of the languages that `language` names.

    The limit comes from the scores that labelled documents get for their own language: all but the lowest
    LEAST_LIKELY of them reach it. Short texts score differently from long ones, so each doubling of the
    number of distinct n-grams has its own limit; one without labelled documents takes that of the nearest. Texts without letters go. Each row is judged by itself, whatever its id; only the texts go
    through Python.
    """
    shared = documents.sparkSession.sparkContext.broadcast(learn(documents, text, language))

    @F.arrow_udf("struct<lang: string, score: double, size: int>")
    def scored(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            grams, counts = ngrams(value.as_py())
            lang, score = shared.value.nearest(grams, counts)
            found.append({"lang": lang, "score": score, "size": len(grams).bit_length()})
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("size", pa.int32())]))

    known = documents.where(F.col(language).isNotNull()).select(F.col(language).alias("own"), scored(text).alias("found"))
    own_score = F.when(F.expr("found.lang = own"), F.col("found.score"))  # a filter on `found` would score each text twice
    least = known.groupBy("found.size").agg(F.percentile_approx(own_score, LEAST_LIKELY, 100_000))
    limits = {size: limit for size, limit in least.collect() if limit is not None}  # one for each doubling
    found = free_name(documents.columns, "found")
    every = [limits[min(limits, key=lambda known: abs(known - size))] if limits else 0.0 for size in range(64)]
    limit = F.element_at(F.array(*map(F.lit, every)), F.col(f"{found}.size") + 1)
    judged = documents.withColumn(found, scored(text))
    return judged.where((F.col(f"{found}.lang") != UNKNOWN) & (F.col(f"{found}.score") >= limit)).drop(found)
