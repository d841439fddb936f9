"""Plain-SQL statements of what the jobs compute, used to cross-check them.

Each ``<job name>.sql`` file in this folder restates one job over the input
tables in the DuckDB dialect.  Files starting with ``-- needs: expense_star``
are appended to the common chain in ``expense_star.sql``.
"""

from __future__ import annotations

from importlib import resources

CHAIN = "expense_star"
NEEDS_CHAIN = f"-- needs: {CHAIN}"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != f"{CHAIN}.sql")


def sql_statement(name: str) -> str:
    """The complete statement for job ``name``."""
    body = _read(name)
    if not body.startswith(NEEDS_CHAIN):
        return body
    body = body[len(NEEDS_CHAIN):].lstrip("\n")
    return "WITH " + _read(CHAIN).strip() + "\n" + body
