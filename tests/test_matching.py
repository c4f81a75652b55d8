"""Match scores against a fit over every single pair in plain Python."""

from __future__ import annotations

import os
import re

from recordfuse.plans import matching, reports
from tests.helpers import assert_same, multiset


def _values(row):
    out = {f: row[f] or None for f in matching.FIELDS}
    out["name"] = out["name"] and out["name"].lower()
    digits = re.sub("[^0-9]", "", row["phone"] or "")
    out["phone"] = digits[-9:] if len(digits) >= 9 else None
    return out


def test_scores_equal_a_fit_over_single_pairs(spark, data_root):
    folder = os.path.join(data_root, "odd")
    directory = [_values(r) for r in reports.directory_normalized(spark, folder).collect()]
    social = [(_values(r), r["link"] or None) for r in reports.social_normalized(spark, folder).collect()]
    pairs = []
    for d in directory:
        for s, link in social:
            same = {f: None if d[f] is None or s[f] is None else d[f] == s[f] for f in matching.FIELDS}
            if same["phone"] or (same["domain"] and same["name"]):
                pairs.append((d, link, same))
    assert pairs

    p, m, u = 0.5, dict.fromkeys(matching.FIELDS, 0.9), dict.fromkeys(matching.FIELDS, 0.1)

    def score(same):
        a, b = p, 1 - p
        for f, agrees in same.items():
            if agrees is not None:
                a *= m[f] if agrees else 1 - m[f]
                b *= u[f] if agrees else 1 - u[f]
        return a / (a + b)

    moved = 1.0
    while moved > 1e-9:
        scores = [score(same) for _, _, same in pairs]
        new_p, new_m, new_u = sum(scores) / len(pairs), {}, {}
        for f in m:
            compared = [(x, same[f]) for x, (_, _, same) in zip(scores, pairs) if same[f] is not None]
            new_m[f] = (sum(x for x, agrees in compared if agrees) + 1) / (sum(x for x, _ in compared) + 2)
            new_u[f] = (sum(1 - x for x, agrees in compared if agrees) + 1) / (sum(1 - x for x, _ in compared) + 2)
        moved = max([abs(new_p - p), *[abs(new_m[f] - m[f]) for f in m], *[abs(new_u[f] - u[f]) for f in u]])
        p, m, u = new_p, new_m, new_u
    want = multiset((d["domain"], d["name"], d["address"], link, round(score(same), 6)) for d, link, same in pairs)
    got = multiset((*r[:4], round(r.score, 6)) for r in matching.learned_match_scores(spark, folder).collect())
    assert_same(got, want, "scores")
