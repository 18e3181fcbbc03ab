"""Reference DuckDB SQL defining each query's expected result over the standard tables. Not designed to scale.

A statement may include another as `@name` or `@name(a, b)`; arguments replace `$1`, `$2` in the included statement.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\(([^()]*)\))?")


def statement(name: str, *arguments: str) -> str:
    """Load `name.sql`, substitute its arguments and recursively expand its includes."""
    sql_dir = resources.files(__name__)
    sql_file = sql_dir / f"{name}.sql"
    sql = (
        (sql_file if sql_file.is_file() else sql_dir / "shared" / f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
    for position, argument in enumerate(arguments, start=1):
        sql = sql.replace(f"${position}", argument.strip())
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({statement(match[1], *(match[2].split(',') if match[2] else ()))})",
        sql,
    )
