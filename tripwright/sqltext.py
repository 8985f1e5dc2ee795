"""Reference SQL kept beside the jobs it describes.

Each ``sql/NAME.sql`` file in a subpackage states, in plain SQL over the
input tables, what the job of the same name returns. The tests run these
statements with DuckDB and compare the answers with the Spark jobs. A file
may embed another as a subquery by writing its name in braces, such as
``{trip_run_dates}``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


@lru_cache(maxsize=None)
def _index() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.glob("**/sql/*.sql"))}


def names() -> list[str]:
    """Names of all reference statements."""
    return sorted(_index())


def reference_sql(name: str) -> str:
    """The reference statement ``name`` with embedded statements expanded."""
    path = _index()[name]
    lines = [
        line for line in path.read_text().splitlines() if not line.lstrip().startswith("--")
    ]
    text = "\n".join(lines).strip().rstrip(";")
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), text)
