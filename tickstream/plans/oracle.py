"""SQL statements of query results, for checking the jobs with another engine.

Each ``<query>.sql`` file beside this module states, in plain SQL over views
named after the tables, what the job of the same name returns.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
