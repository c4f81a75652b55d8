"""DuckDB SQL that states what the company reports return, used to test them.

Each report with an oracle has a `.sql` file in `sql/` holding its final SELECT; the shared
common table expressions (normalised and cleaned sources, both links and the fused table)
live in `company_sources.sql` and are prepended. The SQL reads the three source tables by
name, so the caller registers them as views.
"""

from __future__ import annotations

from importlib import resources

SHARED = "company_sources"


def _read(name: str) -> str:
    return resources.files("recordfuse.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """Report name -> complete DuckDB query."""
    base = _read(SHARED)
    out = {}
    for entry in sorted(resources.files("recordfuse.plans").joinpath("sql").iterdir()):
        name = entry.name
        if not name.endswith(".sql") or name[:-4] == SHARED:
            continue
        out[name[:-4]] = base + "\n" + entry.read_text(encoding="utf-8")
    return out
