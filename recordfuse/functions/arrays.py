"""Category list expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_values(c: Column, sep: str = "|") -> Column:
    """Split on every occurrence of a literal separator, keeping empty, repeated and padded
    tokens in order. NULL stays NULL."""
    return F.split(c, re.escape(sep), -1)


def append_missing(values: Column, item: Column) -> Column:
    """Append `item` unless it is NULL or already an element. A NULL list stays NULL."""
    return F.when(
        item.isNull() | F.array_contains(values, item), values
    ).otherwise(F.array_append(values, item))


def clean_values(values: Column) -> Column:
    """Treat a NULL list as empty, trim each element of outer spaces, drop empty elements and
    keep the first occurrence of each element in order."""
    items = F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.trim(v))
    return F.array_distinct(F.filter(items, lambda v: v != F.lit("")))


def render_array(values: Column) -> Column:
    """Render a list as '[a, b]' with no quoting, as a flat file needs; NULL stays NULL."""
    return values.cast("string")


def render_json_array(values: Column) -> Column:
    """Render a list as a JSON array of strings (standard escaping); NULL stays NULL."""
    return F.when(values.isNotNull(), F.to_json(values))
