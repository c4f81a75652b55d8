"""Reports that find businesses behind differing records, against plain Python over single rows."""

from __future__ import annotations

import collections
import itertools
import os
import re

import pytest

from recordfuse.plans import assignment, places, reports, similar, truth
from tests.helpers import assert_same, multiset, spark_rows


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def nine(phone):
    digits = re.sub("[^0-9]", "", phone or "")
    return digits[-9:] if len(digits) >= 9 else None


def test_one_to_one_links(spark, folder):
    fields = assignment.FIELDS

    def values(row):
        out = {f: row[f] or None for f in fields}
        return tuple(((v and v.lower()) if f == "name" else nine(v) if f == "phone" else v) for f, v in out.items())

    directory = [values(r) for r in reports.directory_normalized(spark, folder).collect()]
    social = [(r["link"] or None, *values(r)) for r in reports.social_normalized(spark, folder).collect()]
    pairs = []
    for (i, d), (j, s) in itertools.product(enumerate(directory), enumerate(social)):
        same = [None if a is None or b is None else a == b for a, b in zip(d, s[1:], strict=True)]
        if same[2] or (same[0] and same[1]):
            order = [(v is None, (v or "").encode()) for v in (*d, *s)]
            pairs.append((-same.count(True), same.count(False), order, i, j))
    found, pages = {}, set()
    for *_, i, j in sorted(pairs):
        if i not in found and j not in pages:
            found[i] = social[j][0]
            pages.add(j)
    assert found
    assert_same(spark_rows(assignment.one_to_one_links(spark, folder)), multiset((*d, found.get(i)) for i, d in enumerate(directory)))


def edits(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, line = line, [i]
        for j, y in enumerate(b, 1):
            line.append(min(before[j] + 1, line[-1] + 1, before[j - 1] + (x != y)))
    return line[-1]


def test_similar_names(spark):
    base = ["oak cafe", "oak café", "oakcafe", "ok cafe", "aok cafe", "a", "b", "abc", "", "𝕏y", "xy", "maple street bakery", "maple stret bakry", "mapel street bakery", "maple street bakers"]
    names = spark.createDataFrame([(p, n) for p in ("1", "2") for n in base if n] + [("3", "alone")], "phone string, name string")
    want = multiset((p, *sorted((a, b), key=str.encode), n) for p in "12" for a, b in itertools.combinations(filter(None, base), 2) if (n := edits(a, b)) <= 2)
    assert_same(spark_rows(similar.similar_names(names)), want)


def test_similar_name_links(spark, folder):
    groups = collections.defaultdict(collections.Counter)
    for report, name in ((reports.directory_normalized, "name"), (reports.social_normalized, "name"), (reports.website_normalized, "site_name")):
        for row in report(spark, folder).collect():
            if row[name] and nine(row["phone"]):
                groups[nine(row["phone"])][row[name].lower()] += 1
    want = [
        (phone, a, b, n, names[a], names[b])
        for phone, names in groups.items()
        for a, b in itertools.combinations(sorted(names, key=str.encode), 2)
        if (n := edits(a, b)) <= 2
    ]
    assert_same(spark_rows(similar.similar_name_links(spark, folder)), multiset(want))


def test_field_truth(spark, folder):
    claims = set()
    for i, report in enumerate((reports.directory_cleaned, reports.social_cleaned, reports.website_cleaned)):
        for row in report(spark, folder).collect():
            place = row["root_domain" if i == 2 else "domain"], nine(row["phone"])
            for field, names in truth.FIELDS.items():
                if place[1] and names[i] and row[names[i]]:
                    claims.add((i, *place, field, row[names[i]].lower()))
    at = collections.defaultdict(lambda: collections.defaultdict(set))
    for i, *place, value in claims:
        at[tuple(place)][value].add(i)
    weights, moved = [1.0] * 3, 1.0

    def confidences(values):
        total = sum(weights[i] for sources in values.values() for i in sources)
        return {v: sum(weights[i] for i in sources) / total for v, sources in values.items()}

    while moved > 1e-9:
        found = [[], [], []]
        for values in at.values():
            if len(set().union(*values.values())) > 1:
                for value, confidence in confidences(values).items():
                    for i in values[value]:
                        found[i].append(confidence)
        new = [sum(f) / len(f) if f else w for f, w in zip(found, weights, strict=True)]
        moved, weights = max(abs(a - b) for a, b in zip(new, weights, strict=True)), new
    want = []
    for place, values in at.items():
        own = confidences(values)
        best = min((v for v in own if own[v] >= max(own.values()) - 1e-9), key=str.encode)
        want.append((*place, best, round(own[best], 6)))
    assert_same(multiset((*r[:4], round(r[4], 6)) for r in truth.field_truth(spark, folder).collect()), multiset(want))
    assert [round(r.weight, 6) for r in truth.source_weights(spark, folder).collect()] == [round(w, 6) for w in weights]


def test_dependencies(spark, folder):
    want, breaking = [], collections.Counter()
    for source, report in (("directory", reports.directory_normalized), ("social", reports.social_normalized)):
        rows, holds = report(spark, folder).collect(), {}
        for column in places.COLUMNS:
            others = [c for c in places.COLUMNS if c != column]
            for names in (s for n in range(1, 6) for s in itertools.combinations(others, n)):
                groups = collections.defaultdict(collections.Counter)
                for row in rows:
                    if all(row[c] for c in (*names, column)):
                        groups[tuple(row[c] for c in names)][row[column]] += 1
                total = sum(n for g in groups.values() for n in g.values())
                wrong = total - sum(max(g.values()) for g in groups.values())
                if total and 100 * wrong <= total:
                    holds[names, column] = total, wrong
        for (names, column), counts in holds.items():
            if not any(c == column and set(s) < set(names) for s, c in holds):
                want.append((source, ",".join(names), column, *counts))
                breaking[source, ",".join(names), column] += counts[1]
    assert_same(spark_rows(places.approximate_dependencies(spark, folder)), multiset(want))
    found = collections.Counter()
    for row in places.dependency_breaking_rows(spark, folder).collect():
        found[tuple(row[:3])] += row.rows
    assert found == +breaking


def test_only_dependencies_that_may_hold_are_judged_over_all_values(spark, monkeypatch):
    rows = [("directory", f"city {i // 2}", None, None, None, None, f"zip {i}", 1) for i in range(400)]
    table = spark.createDataFrame(rows, "source string, " + ", ".join(f"{c} string" for c in places.COLUMNS) + f", {places.COUNT} long")
    judged, value_counts = [], places._value_counts

    def counted(table, candidates, parts=1):
        judged.extend(candidates if parts == 1 else [])
        return value_counts(table, candidates, parts)

    monkeypatch.setattr(places, "_value_counts", counted)
    assert places._dependencies(table) == [("directory", "zip_code", "city", 400, 0)]
    assert judged == [(("zip_code",), "city")]
