"""Ranked search against scoring every query and document one by one."""

from __future__ import annotations

import math
import random
import re

from recordfuse.llm import lexical_search
from recordfuse.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def one_by_one(documents, queries, most):
    texts = [(i, words(t)) for i, t in documents]
    n, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    found = []
    for query_id, query in queries:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in texts) + 1))) for t in set(words(query))}
        scores = []
        for i, text in texts:
            m = 100 - 50 + (50 * len(text) * n) // total if total else 0
            score = sum(w * ((1000000000 * text.count(t)) // (1000 * text.count(t) + 20 * m)) for t, w in weights.items())
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(found, key=str)


def test_search_equals_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BATCH", 40)
    monkeypatch.setattr(lexical_search, "STEP", 5)
    monkeypatch.setattr(lexical_search, "PLACES", 16)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 7)
    rng = random.Random(4)
    vocabulary = ["the", "The", "École", "中文", "x1", "rare", *[f"w{i}" for i in range(60)]]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(rng.randint(0, n)))
    documents = [(i, text(40)) for i in range(300)]
    documents += [(i + 1000, t) for i, t in documents[:40]] + [(5, "the rare"), (None, "rare"), (400, None), (401, "?!"), (402, "w1 " * 3000)]
    queries = [(i, text(12)) for i in range(18)] + [(3, "rare rare"), (None, "THE"), (90, None), (91, " "), (92, "nowhere")]
    rows = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int")
    assert sorted(map(tuple, search(rows, asked, most=6).collect()), key=str) == one_by_one(documents, queries, 6)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search(none, asked).collect() == []
    some = spark.createDataFrame([(1, "word"), (2, None)], "doc_id long, text string")
    assert search(some, asked.where("false")).collect() == []
    assert search(some.where("text IS NULL"), asked).collect() == []
    assert [tuple(r)[:3] for r in search(some, asked).collect()] == [(1, 1, 1)]
