"""Reference implementation of each job in plain DuckDB SQL, not tuned for scale. Tests compare job output to it.

Each statement is named after its job and stored in the ``sql`` folder of the job's package. A ``{{name}}``
placeholder expands to the contents of ``name.sql``, so that shared definitions are written once.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in SQL_FILES


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its includes.

    Statements query views named after the source tables and use 2025-06-15 as today.
    """
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda include: f"\n{load_statement(include[1])}", template
    )
