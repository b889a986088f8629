"""Reference SQL (DuckDB dialect) stating what each query returns.

The ``.sql`` files in ``sql/`` are plain SELECT statements over the raw
tables, registered as views under their table names. Derived relations
(silver tables, dimensions, the fact) are written once and prepended as
common table expressions, so a check over silver reads
``FROM silver_products`` just like the Spark code does. The cleaned sales lines and
demographics are views of what Spark has written, ``silver_sales`` and
``silver_demographics``; their own rules are tested on rows worked out by hand.

The tests run these statements with DuckDB and compare their rows with the
Spark queries; the SQL is a second, independent statement of the semantics,
not an execution path.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from ledgerloom.plans.params import DEFAULT_AS_OF, DEFAULT_LOADED_AT

SQL_DIR = Path(__file__).with_name("sql")

# Derived relations, in dependency order.
BASE_RELATIONS = (
    "silver_customers",
    "silver_products",
    "silver_locations",
    "silver_categories",
    "dim_customers",
    "dim_products",
    "fact_sales",
)

PARAMETERS = {
    "as_of": f"DATE '{DEFAULT_AS_OF.isoformat()}'",
    "loaded_at": f"TIMESTAMP '{DEFAULT_LOADED_AT.strftime('%Y-%m-%d %H:%M:%S')}'",
}


class _Values(dict):
    """Run parameters, and ``sql_<name>`` for another statement to nest."""

    def __missing__(self, key: str) -> str:
        if key.startswith("sql_"):
            return statement(key[4:])
        raise KeyError(key)


@cache
def statement(name: str) -> str:
    """The SELECT statement of ``name`` with run parameters filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).format_map(_Values(PARAMETERS)).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _relations_of(text: str) -> set[str]:
    """The derived relations that a statement reads, directly or through others."""
    found: set[str] = set()
    for relation in BASE_RELATIONS:
        if re.search(rf"\b{relation}\b", text):
            found |= {relation} | (_relations_of(statement(relation)) if statement(relation) != text else set())
    return found


def reference_sql(name: str) -> str:
    """A complete statement for ``name``: the derived relations it reads as CTEs, then its SELECT."""
    body = statement(name)
    needed = _relations_of(body) - {name}
    ctes = [f"{rel} AS (\n{statement(rel)}\n)" for rel in BASE_RELATIONS if rel in needed]
    if not ctes:
        return body
    if body[:5].upper() == "WITH ":
        # The statement has its own CTEs: append them to the shared list.
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def reads_written_tables(sql: str) -> bool:
    """Whether a complete statement needs the view ``silver_sales`` or ``silver_demographics``."""
    return re.search(r"\bsilver_(sales|demographics)\b", sql) is not None


def all_reference_sql() -> dict[str, str]:
    """The statements that need nothing but the raw tables."""
    return {name: sql for name in available() if not reads_written_tables(sql := reference_sql(name))}
