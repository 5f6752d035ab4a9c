"""Load the equivalent DuckDB queries used to cross-check job results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ *([\w/]+) *\}\}")


def load_equivalent_sql(job: Callable) -> str | None:
    """Load the query from ``<job name>.sql`` next to the job, or return None if there is no such file.

    The query assumes the job's default parameters and reads each table as a view of the same name.
    Each ``{{ folder/name }}`` include expands to the contents of that SQL file under this package.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(Path(__file__).parent / f"{match[1]}.sql"),
        path.read_text(encoding="utf-8"),
    )
