"""Comparison helpers: results are compared as multisets of rows."""

from __future__ import annotations

import collections
import math

import duckdb

TABLES = ("directory_listings", "social_pages", "website_profiles")


def normalize_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 9)
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normalize_value(x) for x in r) for r in rows)


def spark_rows(df):
    return multiset(df.collect())


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return multiset(con.execute(sql).fetchall()), [d[0] for d in con.description]


def assert_same(got: collections.Counter, want: collections.Counter, label: str = ""):
    only_got = got - want
    only_want = want - got
    if only_got or only_want:
        sample_got = list(only_got.elements())[:3]
        sample_want = list(only_want.elements())[:3]
        raise AssertionError(
            f"{label}: {sum(only_got.values())} rows only in result, {sum(only_want.values())} only expected\n"
            f"result: {sample_got}\nexpected: {sample_want}"
        )
