"""Reference implementations of the jobs in plain DuckDB SQL.

Each package keeps its queries in its ``sql`` folder. They are written for clarity rather than
scale, and the tests compare job output against them. ``{{name}}`` inlines another query.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files(*more_roots: Path) -> dict[str, Path]:
    """Map query names to SQL files in the library's packages and those under additional roots."""
    roots = (Path(__file__).parent, *more_roots)
    return {
        file.stem: file for root in roots for file in sorted(root.glob("*/sql/*.sql"))
    }


def load_sql(name: str, *more_roots: Path) -> str:
    """Load the named query, recursively expanding placeholders into subqueries."""
    template = sql_files(*more_roots)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(match[1], *more_roots)})",
        template,
    )
