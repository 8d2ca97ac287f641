"""DuckDB reference SQL for the jobs whose result SQL can state exactly. Each file is named for
the job it checks and reads the raw tables as views of the same names. ``{{other_job}}`` stands for the
SQL of another job whose result it builds on."""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda other: reference_sql(other[1]), (_HERE / f"{name}.sql").read_text())


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
