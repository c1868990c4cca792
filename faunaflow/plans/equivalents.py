"""Equivalent DuckDB SQL for validating job output against any dataset directory.

Each job's SQL is stored alongside it as ``<job>.sql`` and references the dataset's tables by name.
It may also reference the CTEs in ``records.sql`` and ``loads.sql``, or inline them over different
input with an ``-- include <file>`` directive.
"""

import re
from importlib.resources import files

SHARED_CTE_FILES = ("records.sql", "loads.sql")


def load_equivalent_sql() -> dict[str, str]:
    """Load a self-contained query for each job that has a SQL file, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text())
        for subpackage in files(__package__).iterdir()
        if subpackage.is_dir()
        for file in subpackage.iterdir()
        if file.name.endswith(".sql")
    }


def with_shared_ctes(query: str) -> str:
    """Expand include directives and wrap the query in the shared CTE groups it references."""
    for filename in reversed(SHARED_CTE_FILES):
        cte_sql = (files(__package__) / filename).read_text()
        cte_names = re.findall(r"^(\w+) AS \(", cte_sql, re.MULTILINE)
        if (directive := f"-- include {filename}") in query:
            query = query.replace(directive, cte_sql)
        elif re.search(rf"\b({'|'.join(cte_names)})\b", query):
            query = f"WITH\n{cte_sql}SELECT * FROM (\n{query})\n"
    return query
