"""Reference SQL of jobs whose result plain SQL can state, kept beside the jobs as ``<job>.sql``.

Each file is DuckDB SQL over the shop tables registered as views under their
table names; the tests compare each job's rows with it. A file whose first line
is ``-- with shop_facts`` starts from the common table expressions of
``shop_facts.cte``: the staging models and fact tables written in SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


_INCLUDE = "-- with "


def _expand(text: str) -> str:
    """Prefix the common table expressions a file asks for on its first line (``-- with <name>``)."""
    first, _, rest = text.partition("\n")
    if not first.startswith(_INCLUDE):
        return text
    ctes = (_HERE / f"{first[len(_INCLUDE):].strip()}.cte").read_text().strip()
    body = rest.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {p.stem: _expand(p.read_text()) for p in sorted(_HERE.glob("*.sql"))}
