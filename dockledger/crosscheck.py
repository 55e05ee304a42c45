"""DuckDB reference SQL for the exact (non-approximate) queries, used to validate results on small datasets.

Each statement is stored in the ``sql`` directory of its query's package. A ``{name}`` placeholder expands to the
named statement as a subquery. The SQL favors clarity over performance: some statements self-join all rows of a key.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def statement(name: str) -> str:
    """Load a statement and expand its placeholders. The SQL expects each feed table as a view of the same name."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{statement(match[1])})", sql)
