"""SQL statements (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file answers the job of the same name over the tables
registered as views under their own names; the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def answer_sql() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
