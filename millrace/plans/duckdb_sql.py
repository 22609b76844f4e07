"""Loading of the DuckDB statements in each domain's ``sql`` directory.

The statements run against views named after the tables in a data directory. A statement declares its dependencies in
a ``-- uses:`` comment, and they are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> list[str]:
    return sorted(_FILES)


def load_sql(name: str) -> str:
    """Load the named statement with its dependencies resolved."""
    return with_dependencies(_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Return the statement with its dependencies prepended as CTEs."""
    dependencies = [
        name for names in _USES.findall(statement) for name in names.split(", ")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{load_sql(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
