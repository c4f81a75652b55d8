"""Reports on corrections, against plain Python over the same tables."""

from __future__ import annotations

import os
import re

import pytest

from recordfuse.functions.text import canonical_domain
from recordfuse.plans import corrections, reports
from recordfuse.plans import company as C
from tests.helpers import multiset


@pytest.fixture
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_canonical_domains(spark):
    cases = {
        "shop.example": "shop.example", "www.shop.example": "shop.example", "http://shop.example": "shop.example",
        "https://www.shop.example:8080/a?b#c": "shop.example", "www.www.example": "www.example", "shop.example:": "shop.example",
        "http://": "http://", "\tshop.example\n": "\tshop.example\n", "shop.example/a\nb": "shop.example",
    }
    rows = spark.createDataFrame([(k,) for k in cases], "d string").select("d", canonical_domain("d")).collect()
    assert {d: form for d, form in rows} == cases


def test_rule_variants_are_multiset_differences(spark, odd):
    default = multiset(reports.company_master(spark, odd).collect())
    want = set()
    for variant in corrections.VARIANTS:
        rows = multiset(getattr(reports, f"company_master_{variant}")(spark, odd).collect())
        want.add((variant, rows.total(), (rows - default).total(), (default - rows).total()))
    assert {tuple(r) for r in corrections.linked_rows_by_rule_variant(spark, odd).collect()} == want


def test_type_losses_count_every_value(spark, odd):
    want = set()
    tables = {"directory": (C.DIRECTORY, C.DIRECTORY_SPEC), "social": (C.SOCIAL, C.SOCIAL_SPEC), "website": (C.WEBSITE, C.WEBSITE_SPEC)}
    for source, (table, spec) in tables.items():
        rows = spark.read.parquet(os.path.join(odd, f"{table}.parquet")).collect()
        for column, _ in spec:
            present = [r[column] for r in rows if r[column]]
            whole = [v for v in present if re.fullmatch("[+-]?[0-9]+", v)]
            altered = [v for v in whole if str(int(v)) != v]
            want.add((source, column, len(present), len(whole), len(altered), bool(present) and len(present) == len(whole)))
    assert {tuple(r) for r in corrections.inferred_type_losses(spark, odd).collect()} == want
