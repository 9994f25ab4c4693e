"""Reference SQL for the jobs, one file per result, used as independent checks.

Each ``NAME.sql`` states in plain SQL (DuckDB dialect, over views named after
the input tables) what the job ``NAME`` returns.  Jobs whose result SQL cannot
state (estimates, samples, random IDs, stream timings) have no file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
