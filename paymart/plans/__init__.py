"""Jobs: table management, day staging and promotion, the mart and reports.

Some jobs ship a ``<name>.sql`` file beside their code: an independent SQL
statement (DuckDB dialect, tables as views under their names) of what the job
returns, which the test suite runs to check the job. A statement may include
another one as ``{other_name}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement stored beside the plans as ``<name>.sql``, includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()

    def expand(match: re.Match) -> str:
        return reference_sql(match.group(1))

    return re.sub(r"\{([a-z_0-9]+)\}", lambda m: expand(m) if (_HERE / f"{m.group(1)}.sql")
                  .exists() else m.group(0), text)


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
