"""Reference SQL for the built-in queries, in DuckDB's dialect.

The statements document the expected results and tests compare against them; no job runs them. Each
query's SQL is in ``sql/<function name>.sql`` next to its module and may reference the shared CTEs
in ``relations.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_CTE_FILE = Path(__file__).with_name("relations.sql")
_CTE_PATTERN = re.compile(r"^(\w+) AS \(\n.*?^\)", re.MULTILINE | re.DOTALL)


def get_query_sql(query: Callable, suffix: str = "") -> str | None:
    """Return a query's reference SQL, including shared CTEs, or None if it has none.

    For queries with nondeterministic IDs, pass ``_without_ids`` as the ``suffix`` to get the SQL
    for the remaining columns.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}{suffix}.sql"
    return (
        prepend_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that a statement references, directly or transitively."""
    required_ctes: list[str] = []
    for cte in reversed(
        list(_CTE_PATTERN.finditer(_CTE_FILE.read_text(encoding="utf-8")))
    ):
        if any(
            re.search(rf"(FROM|JOIN) {cte[1]}\b", text)
            for text in (sql, *required_ctes)
        ):
            required_ctes.insert(0, cte[0])
    if not required_ctes:
        return sql
    return "WITH " + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{sql}\n)"
