"""Reference DuckDB SQL for each query, used as documentation and by the tests.

The statements live in an ``sql`` folder next to their queries and expect the dataset's tables to
be registered as views. A ``{{name}}`` placeholder includes the contents of another SQL file.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{load_definition(match[1])}", sql)
