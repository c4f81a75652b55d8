"""Text normalisation expressions.

`trimmed` strips only leading and trailing U+0020 spaces (tabs and no-break spaces are
kept) and keeps case; `folded` also lower-cases with Spark's locale-independent Unicode
mapping. NULL stays NULL, and a value made only of spaces becomes the empty string, which
is a value and not a missing one, unless `blank_as_null` is applied on top.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Strip outer U+0020 spaces, keeping case. Non-string input is cast to string first."""
    return F.trim(_col(c).cast("string"))


def folded(c: str | Column) -> Column:
    """Trim, then lower-case."""
    return F.lower(trimmed(c))


def blank_as_null(c: str | Column) -> Column:
    """Turn the empty string into NULL (apply after trimming)."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def digits_only(c: str | Column) -> Column:
    """Keep only the ASCII digits 0-9 of a value; NULL stays NULL."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def last_digits(phone: str | Column, n: int = 9) -> Column:
    """The last `n` digits of a phone number, which all its layouts share; NULL for shorter ones."""
    digits = digits_only(phone)
    return F.when(F.length(digits) >= n, F.right(digits, F.lit(n)))


def canonical_domain(c: str | Column) -> Column:
    """A domain without scheme, path, port and one leading 'www.'; as it was if nothing remains."""
    form = F.regexp_replace(_col(c), r"\A[A-Za-z][A-Za-z0-9+.-]*://", "")
    for part in (r"(?s)[/?#].*", r":[0-9]*\z", r"\Awww\."):
        form = F.regexp_replace(form, part, "")
    return F.when(form == "", _col(c)).otherwise(form)
