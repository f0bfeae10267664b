"""Plain SQL definitions of the results, in DuckDB's dialect.

Each `.sql` file lies beside the code that computes the same rows at scale. It states the result
in the most literal way, with no regard for speed, and the tests compare the two.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Whether SQL can state the result called `name`."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """The SQL for `name`, with every `{{other}}` in it replaced by that other definition."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_definition(match[1]),
        _SQL_FILES[name].read_text(),
    )
