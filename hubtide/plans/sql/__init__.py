"""DuckDB SQL stating what several reports return.

Each ``<name>.sql`` file computes the same result as the report of that
name over the stored tables registered as views (``hub_events``,
``activity_history``, ...), with time columns as UTC wall-clock
timestamps.  The tests run both and compare them row by row.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Reports that have DuckDB SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The DuckDB SQL of one report."""
    return (_HERE / f"{name}.sql").read_text()
