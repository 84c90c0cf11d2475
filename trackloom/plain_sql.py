"""Reference implementations of the named queries in plain SQL for DuckDB.

The files live in each package's ``sql`` folder. They are not written to scale, which keeps them
easy to review, and the tests validate the Spark queries against them. A file can declare
dependencies on other files in a ``-- uses:`` line.
"""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_sql(name: str) -> str:
    """Load a query over a data folder's tables, inlining its dependencies as CTEs."""
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)).split()
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{load_sql(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
