"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

Each package keeps its statements in its ``sql`` folder. They are written for readability rather
than scale, and the tests compare job output against them. In a statement, ``{name}`` expands to
the statement of that name and ``{as_of}`` to the as-of date.
"""

import functools
import re
from datetime import date
from pathlib import Path

from holdfast import DEFAULT_AS_OF

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


@functools.cache
def stated_in_sql() -> dict[str, Path]:
    """Map each statement name to its SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def render_statement(name: str, as_of: date = DEFAULT_AS_OF) -> str:
    """Return the named SQL statement with its placeholders expanded recursively."""

    def expand_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] == "as_of":
            return f"DATE '{as_of.isoformat()}'"
        return f"(\n{render_statement(placeholder[1], as_of)})"

    return _PLACEHOLDER.sub(
        expand_placeholder, stated_in_sql()[name].read_text(encoding="utf-8")
    )
