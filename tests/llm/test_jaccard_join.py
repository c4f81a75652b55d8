"""Near-equal word n-gram sets against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from recordfuse.llm import jaccard_join
from recordfuse.llm.jaccard_join import drop_near_duplicates, jaccard_components


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    sets = {i: shingle_set(t, width) for i, t in rows if i is not None}
    ids = sorted(sets)
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return sorted((i, len(shingle_set(t, width)), root(i) if i is not None else None) for i, t in rows if i is not None)


def made_up_rows(seed=3):
    """Invented texts: families with few and many changed words, exact copies, a common passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 5)))
    passage = " ".join(word() for _ in range(30))
    rows = []
    for size, length in ((1, 40), (2, 60), (5, 200), (90, 120), (30, 12), (12, 3)):
        base = [word() for _ in range(length)]
        for k in range(size):
            words = list(base)
            for _ in range(rng.choice((0, 0, 1, 2, 5))):
                words[rng.randrange(length)] = word()
            text = " ".join(words)
            rows.append((text.upper() if k % 7 == 3 else text) + (f"\n{passage}" if k % 5 == 4 else ""))
    rows += [rows[4]] * 3 + [None, "", " \t\n", "one", "one two", "ONE  two", "é à", "É à", "\x1c", "word " * 3000]
    rng.shuffle(rows)
    return list(enumerate(rows, start=10))


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 256), (5, 80, 256), (3, 90, 16)])
def test_components_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, hub string, size int").repartition(5)
    got = sorted(map(tuple, jaccard_components(df, width, percent).collect()))
    assert got == expected(rows, width, percent)


def test_links_do_not_depend_on_short_hashes(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join.F, "hash", lambda *columns: jaccard_join.F.lit(7))
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_components(df, 3, 90).collect())) == expected(rows, 3, 90)


def test_repeated_rows_and_rows_without_id(spark):
    df = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "A b c d"), (3, None)], "doc_id long, text string")
    got = sorted(map(tuple, jaccard_components(df, 3, 90).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (None, 2, None), (2, 2, 1), (3, 0, 3)], key=str)
    kept = sorted((r.doc_id for r in drop_near_duplicates(df).collect()), key=str)
    assert kept == [1, 3, None]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_components(df).collect() == []
    assert drop_near_duplicates(df).collect() == []
