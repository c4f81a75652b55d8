"""Small hand-built cases for the semantics of the fused company table.

Each case lists directory (D), social (S) and website (W) rows; omitted sources are empty,
omitted fields are NULL, and `domain` / `root_domain` default to 'a.example' in inputs and
outputs. Expected fused rows are compared as a multiset.
"""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from recordfuse.plans import company as C
from tests.helpers import assert_same, multiset

DOMAIN = "a.example"

CASES = [
    ("all three sources",
     {"D": [{"domain": " A.Example ", "name": "Acme ", "city": " Paris", "category": "Cafe", "text": "d"}],
      "S": [{"name": "Acme", "city": "PARIS", "categories": "Bar|Cafe", "description": "s", "phone_country_code": "FR"}],
      "W": [{"site_name": "Acme", "s_category": "Food"}]},
     [{"name": "Acme", "city": "paris", "description": "s", "phone_country_code": "FR", "categories": ["bar", "cafe", "food"]}]),
    ("zip conflict", {"D": [{"zip_code": "z1"}], "S": [{"zip_code": "z2"}]}, [{"zip_code": "z1"}, {"zip_code": "z2"}]),
    ("website country conflict", {"D": [{"country_name": "france"}], "W": [{"main_country": "spain"}]},
     [{"country_name": "france"}, {"country_name": "spain"}]),
    ("site name beats social name", {"D": [{}], "S": [{"name": "S"}], "W": [{"site_name": "W"}]}, [{"name": "W"}]),
    ("social name beats legal name", {"D": [{}], "S": [{"name": "S"}], "W": [{"legal_name": "L"}]}, [{"name": "S"}]),
    ("legal name last", {"W": [{"legal_name": "L"}]}, [{"name": "L"}]),
    ("categories lost without a social list", {"D": [{"name": "A", "category": "cafe"}], "W": [{"s_category": "food"}]},
     [{"name": "A"}]),
    ("no directory anchor", {"S": [{"name": "A"}], "W": [{"site_name": "A"}]}, [{"name": "A"}, {"name": "A"}]),
    ("social and website disagree", {"D": [{"name": "A"}], "S": [{"city": "rome", "phone": "p1"}],
                                     "W": [{"main_city": "oslo", "phone": "p2"}]},
     [{"name": "A", "city": "oslo", "phone": "p2"}]),
    ("missing code hides a conflict", {"D": [{"country_name": "france"}], "S": [{"country_name": "spain", "country_code": "es"}]},
     [{"country_name": "france", "country_code": "es"}]),
    ("full country conflict", {"D": [{"country_name": "france", "country_code": "fr"}],
                               "S": [{"country_name": "spain", "country_code": "es"}]},
     [{"country_name": "france", "country_code": "fr"}, {"country_name": "spain", "country_code": "es"}]),
    ("equal code is enough", {"D": [{"region_name": "ontario", "region_code": "on"}],
                              "S": [{"region_name": "ont", "region_code": "ON"}]},
     [{"region_name": "ontario", "region_code": "on"}]),
    ("missing legal name turns the name rule off", {"D": [{"name": "A"}], "W": [{"site_name": "B"}]}, [{"name": "A"}]),
    ("both website names differ", {"D": [{"name": "A"}], "W": [{"site_name": "B", "legal_name": "C"}]},
     [{"name": "A"}, {"name": "B"}]),
    ("sparse record fans out", {"D": [{"name": "A"}, {"name": "B"}], "S": [{"description": "s"}]},
     [{"name": "A", "description": "s"}, {"name": "B", "description": "s"}]),
    ("duplicates multiply", {"D": [{"name": "A"}, {"name": "A"}], "S": [{"name": "A"}, {"name": "A"}]},
     [{"name": "A"}] * 4),
    ("nameless row on a shared domain", {"D": [{"name": "A"}, {"city": "x"}]}, [{"name": "A"}]),
    ("all nameless", {"D": [{"city": "x"}, {"city": "y"}]}, []),
    ("lone nameless row", {"D": [{"city": "x"}]}, [{"city": "x"}]),
    ("social is exempt from the nameless rule", {"S": [{"city": "x"}, {"city": "y"}]}, [{"city": "x"}, {"city": "y"}]),
    ("blank is a value", {"D": [{"city": "  "}], "S": [{"city": "rome"}]}, [{"city": ""}, {"city": "rome"}]),
    ("names match by case", {"D": [{"name": "Acme"}], "S": [{"name": "ACME"}]}, [{"name": "Acme"}, {"name": "ACME"}]),
    ("phones match by layout", {"D": [{"phone": "+1-555"}], "W": [{"phone": "1 555"}]}, [{"phone": "+1-555"}, {"phone": "1 555"}]),
    ("domain validity", {"D": [{"domain": None, "name": "A"}], "S": [{"domain": "nodot"}],
                         "W": [{"root_domain": None}, {"root_domain": "Not a host."}]},
     [{"domain": "not a host."}]),
    ("www is kept", {"D": [{"domain": "www.a.example"}], "S": [{}]}, [{"domain": "www.a.example"}, {}]),
    ("raw fallback", {"D": [{"raw_address": "1 Raw St", "raw_phone": "(1) 2", "phone_country_code": "us"}]},
     [{"address": "1 raw st", "phone": "(1) 2"}]),
    ("raw fields are not matched", {"D": [{"raw_address": "x", "raw_phone": "p1"}], "S": [{"address": "y", "phone": "p2"}]},
     [{"address": "y", "phone": "p2"}]),
    ("category tokens kept as they are", {"D": [{"category": "b"}], "S": [{"categories": "a| b|a|"}], "W": [{"s_category": "b"}]},
     [{"categories": ["a", " b", "a", "", "b"]}]),
]


def _frame(spark, spec, rows, key):
    schema = T.StructType([T.StructField(c, T.StringType()) for c, _ in spec])
    data = []
    for r in rows:
        r = dict(r)
        r.setdefault(key, DOMAIN)
        data.append(tuple(r.get(c) for c, _ in spec))
    return spark.createDataFrame(data, schema)


def _expected(rows):
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("domain", DOMAIN)
        out.append(tuple(r.get(c) for c in C.MASTER_COLUMNS))
    return multiset(out)


@pytest.mark.parametrize("label,inputs,expected", CASES, ids=[c[0] for c in CASES])
def test_company_master_case(spark, label, inputs, expected):
    sources = C.Sources(
        _frame(spark, C.DIRECTORY_SPEC, inputs.get("D", []), "domain"),
        _frame(spark, C.SOCIAL_SPEC, inputs.get("S", []), "domain"),
        _frame(spark, C.WEBSITE_SPEC, inputs.get("W", []), "root_domain"),
    )
    got = multiset(C.company_master(sources).collect())
    assert_same(got, _expected(expected), label)
