"""How likely a directory row and a social page are the same business, learned without labels.

Candidate pairs share their phone, or their domain and name. Each of six fields agrees, differs or can't be
compared. The model is a mixture of matches and other pairs in which fields agree independently, with
chance m among matches and u among the others, fitted by expectation maximisation. Pairs with the same
agreement pattern get the same score, so Spark counts the pairs of each pattern and the fit runs on those
counts, at most 3^6 at any data size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfuse.functions.text import last_digits
from recordfuse.operators.multiplicity import expand
from recordfuse.plans import company as C
from recordfuse.plans.company import COUNT
from recordfuse.session import materialize

FIELDS = ("domain", "name", "phone", "address", "zip_code", "city")
TOLERANCE = 1e-9
DIFFERS, AGREES, SKIPPED = 0, 1, 2


@dataclass(frozen=True)
class MatchModel:
    """The share of pairs that match, and per field the chance to agree among matches and other pairs."""

    share: float
    m: np.ndarray
    u: np.ndarray

    def score(self, patterns: np.ndarray) -> np.ndarray:
        """The chance that a pair of each pattern (one row per pattern, one column per field) matches."""

        def chance(agree: np.ndarray) -> np.ndarray:
            return np.where(patterns == AGREES, agree, np.where(patterns == DIFFERS, 1 - agree, 1.0)).prod(axis=1)

        match, other = self.share * chance(self.m), (1 - self.share) * chance(self.u)
        return match / (match + other)


def fit(patterns: np.ndarray, pairs: np.ndarray) -> MatchModel:
    """Fit the model to the number of pairs of each pattern, until no parameter moves by more than the
    tolerance. Without pairs it stays at its start values."""
    model = MatchModel(0.5, np.full(len(FIELDS), 0.9), np.full(len(FIELDS), 0.1))
    agrees, compared = patterns == AGREES, patterns != SKIPPED
    moved = np.inf if len(pairs) else 0.0
    while moved > TOLERANCE:
        score = model.score(patterns)
        match, other = pairs * score, pairs * (1 - score)
        new = MatchModel(match.sum() / pairs.sum(), (match @ agrees + 1) / (match @ compared + 2), (other @ agrees + 1) / (other @ compared + 2))
        moved = max(abs(new.share - model.share), np.abs(new.m - model.m).max(), np.abs(new.u - model.u).max())
        model = new
    return model


def prepared(normalized: DataFrame, *more: str) -> DataFrame:
    """Distinct compared values with their number of rows; stored, so that joins on hot values can be split."""
    values = {"name": F.lower("name"), "phone": last_digits("phone")}
    columns = [values.get(f, F.col(f)).alias(f) for f in FIELDS]
    return materialize(normalized.select(*columns, *more).groupBy(*FIELDS, *more).agg(F.count(F.lit(1)).alias(COUNT)))


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct candidate pairs with the state of each field and the number of row pairs they stand for."""
    sources, opts = C.Sources.from_folder(spark, folder), C.CompanyOptions(blanks_as_null=True)
    d = prepared(C.normalized_directory(sources.directory, opts)).alias("d")
    s = prepared(C.normalized_social(sources.social, opts), "link").alias("s")
    same = {f: F.col(f"d.{f}") == F.col(f"s.{f}") for f in FIELDS}
    by_phone = d.join(s, same["phone"])
    by_name = d.join(s, same["domain"] & same["name"]).where(~F.coalesce(same["phone"], F.lit(False)))
    columns = [
        *[F.col(f"d.{f}") for f in ("domain", "name", "address")],
        F.col("s.link"),
        *[F.when(same[f], AGREES).when(~same[f], DIFFERS).otherwise(SKIPPED).alias(f"_{f}") for f in FIELDS],
        (F.col(f"d.{COUNT}") * F.col(f"s.{COUNT}")).alias(COUNT),
    ]
    return materialize(by_phone.select(*columns).unionByName(by_name.select(*columns)))


def _learned(pairs: DataFrame) -> tuple[MatchModel, np.ndarray]:
    states = [f"_{f}" for f in FIELDS]
    counts = np.array(pairs.groupBy(*states).agg(F.sum(COUNT)).orderBy(*states).collect(), dtype=float).reshape(-1, len(FIELDS) + 1)
    return fit(counts[:, :-1], counts[:, -1]), counts[:, :-1]


def learned_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate pair of directory row and social page with the chance that both are one business."""
    pairs = candidate_pairs(spark, folder)
    model, patterns = _learned(pairs)
    states = [f"_{f}" for f in FIELDS]
    rows = [(*map(int, p), float(score)) for p, score in zip(patterns, model.score(patterns))]
    scores = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in states) + ", score double")
    scored = pairs.join(F.broadcast(scores), states)  # 3^6 rows at most
    return expand(scored.select("domain", "name", "address", "link", "score", COUNT), COUNT)


def learned_match_fields(spark: SparkSession, folder: str) -> DataFrame:
    """How much agreement in each field tells: its learned chance among matches (m) and other pairs (u)."""
    model, _ = _learned(candidate_pairs(spark, folder))
    return spark.createDataFrame([(f, float(m), float(u)) for f, m, u in zip(FIELDS, model.m, model.u)], "field string, m double, u double")
