"""Reference SQL (DuckDB dialect) stating what some jobs return, used as test oracles.

A statement may include another file's statement as a common table expression by
naming it in braces, e.g. ``{curated_quality}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def _body(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(ln for ln in text.splitlines() if not ln.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The statement in ``<name>.sql`` with its included statements expanded."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    while True:
        expanded = _INCLUDE.sub(lambda m: reference_sql(m.group(1)) if (_HERE / f"{m.group(1)}.sql").exists() else m.group(0), text)
        if expanded == text:
            return text
        text = expanded


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
