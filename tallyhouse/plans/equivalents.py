"""Reference SQL, in DuckDB's dialect, that defines each plan's expected output.

Each plan with an exact result has a ``<function name>.sql`` file next to its module. The query is a
naive implementation that shares no logic with the Spark plan, and the tests compare their results.
The placeholders ``{{name}}`` and ``{{name(a, b)}}`` expand to the parenthesized contents of
``shared_sql/<name>.sql``, with the arguments substituted for ``$1`` and ``$2``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("shared_sql")
_PLACEHOLDER = re.compile(r"\{\{(\w+)(?:\(([^)]*)\))?\}\}")


def _expand_placeholders(sql: str) -> str:
    def render_fragment(placeholder: re.Match) -> str:
        name, arguments = placeholder.groups("")
        fragment = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
        for position, argument in enumerate(arguments.split(","), start=1):
            fragment = fragment.replace(f"${position}", argument.strip())
        return f"({_expand_placeholders(fragment)})"

    return _PLACEHOLDER.sub(render_fragment, sql)


def get_equivalent_sql(plan: Callable) -> str | None:
    """Return the SQL for a plan's default arguments, or ``None`` if it estimates or predicts."""
    path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    return (
        _expand_placeholders(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )
