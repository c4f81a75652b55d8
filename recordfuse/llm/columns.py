"""Names for helper columns that can't clash with those of a user's table."""

from __future__ import annotations

from collections.abc import Iterable


def free_name(taken: Iterable[str], stem: str) -> str:
    """`stem`, with as many underscores before it as make it different from all names taken in any case."""
    names = {t.lower() for t in taken}
    while stem.lower() in names:
        stem = f"_{stem}"
    return stem
