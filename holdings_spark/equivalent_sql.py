"""Reference implementations of each query in plain DuckDB SQL over the same tables.

The SQL files live in ``sql`` directories next to the queries. They are written for clarity rather
than scale, and the tests check the Spark results against them. A ``{{name}}`` placeholder expands
to the parenthesized contents of the file with that name.
"""

import re
from pathlib import Path


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its placeholders."""
    [path] = Path(__file__).parent.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
