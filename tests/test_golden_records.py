"""Best records of business clusters, on small made-up sources."""

from __future__ import annotations

from recordfuse.plans import company as C
from recordfuse.plans import entities
from tests.test_hand_cases import _frame


def test_only_linked_records_vote(spark, tmp_path, monkeypatch):
    directory = [
        {"name": "A", "city": "rome", "category": " cafe ", "raw_phone": "1"},
        {"name": "A", "city": "rome", "zip_code": "z", "category": "bar"},
        {"domain": "b.example", "name": "B", "raw_address": "street 1", "text": "alone", "category": " "},
    ]
    social = [{"name": "A", "description": "s", "categories": "bar|inn"}, {"domain": "c.example", "name": "C", "categories": "x| |a|x"}]
    for table, spec, rows, key in (
        (C.DIRECTORY, C.DIRECTORY_SPEC, directory, "domain"),
        (C.SOCIAL, C.SOCIAL_SPEC, social, "domain"),
        (C.WEBSITE, C.WEBSITE_SPEC, [{"root_domain": "d.example", "legal_name": "D"}], "root_domain"),
    ):
        _frame(spark, spec, rows, key).write.parquet(str(tmp_path / f"{table}.parquet"))
    voted = []
    vote = entities._voted_bests

    def watched(values, categories, clusters):
        voted.extend(r.value for r in values.where("field = 'name'").collect())
        return vote(values, categories, clusters)

    monkeypatch.setattr(entities, "_voted_bests", watched)
    got = {r.name: r for r in entities.golden_records(spark, str(tmp_path)).collect()}

    assert voted == ["A", "A", "A"]
    assert {name: r.records for name, r in got.items()} == {"A": 3, "B": 1, "C": 1, "D": 1}
    assert (got["A"].zip_code, got["A"].phone, got["A"].description) == ("z", "1", "s")
    assert got["A"].categories == ["bar", "cafe", "inn"]
    assert (got["B"].address, got["B"].description, got["B"].categories) == ("street 1", "alone", None)
    assert (got["C"].categories, got["D"].domain) == (["a", "x"], "d.example")
