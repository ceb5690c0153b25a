"""DuckDB reference SQL that defines the expected results of the standard queries, using the export's tables as views.

The statements favor clarity over scalability and deliberately take a different approach from the Spark code. A statement
can reference another statement, or a shared fragment in `sql/parts`, by file name.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Build the complete SQL for a query or shared fragment, with all of its dependencies as CTEs."""
    sql_paths = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_paths[cte_name].read_text(encoding="utf-8")
        for table_name in _TABLE_NAME_PATTERN.findall(sql):
            if table_name in sql_paths and table_name not in ctes:
                add_cte(table_name)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
