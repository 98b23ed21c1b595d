"""DuckDB reference queries. The tests compare each job's output with the result of its SQL file.

Queries read the input tables through views of the same names. ``{{name}}`` includes the text of
another file; ``shared/`` holds fragments that are only used as includes.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    return expand_includes(sql)


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named SQL statement."""
    return _INCLUDE_PATTERN.sub(lambda match: load_statement(match[1]), sql)
