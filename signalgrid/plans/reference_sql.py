"""Reference SQL for queries whose result SQL can state, kept beside the jobs as .sql files.

Each file is plain SQL over the input tables by their names; it states what the matching job
returns, and the tests compare the two.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The SQL stating the result of query ``name``.

    ``{{other}}`` inside a file stands for the SQL of query ``other``, or of a shared part
    in ``sql/parts``, used as a subquery.
    """
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        path = SQL_DIR / "parts" / f"{name}.sql"
    text = path.read_text()
    for other in INCLUDE.findall(text):
        text = text.replace("{{" + other + "}}", _strip_comments(reference_sql(other)))
    return text


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
