"""DuckDB reference SQL for the queries, used as an independent check on the Spark jobs.

Each statement is stored in the ``sql`` directory next to its query's code, reads the raw feeds as
tables of the same names, and may select from any other statement by file name. The statements
favour clarity over performance and are not run by any job.
"""

import re
from pathlib import Path

from matchmart.sources.feeds import FEED_NAMES

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
STATEMENT_NAMES = frozenset(_SQL_FILES)


def statement(name: str) -> str:
    """Load the named statement with its dependencies inlined as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = _build_dependency_ctes(sql)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def with_screened_feeds(sql: str) -> str:
    """Wrap a self-contained statement so it reads the screened feeds instead of the raw feeds."""
    screened_ctes = ", ".join(
        f"{feed} AS (SELECT * FROM kept_{feed})" for feed in FEED_NAMES
    )
    return f"WITH {_build_dependency_ctes(screened_ctes)}\nSELECT * FROM (WITH {screened_ctes}\nSELECT * FROM (\n{sql}))"


def _build_dependency_ctes(sql: str) -> str:
    """Build CTEs for the direct and transitive dependencies of ``sql``, in topological order."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", query):
            if name in _SQL_FILES and name not in dependencies:
                cte_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(cte_sql)
                dependencies[name] = cte_sql

    collect_dependencies(sql)
    return ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in dependencies.items()
    )
