"""Reference SQL for some jobs: plain DuckDB statements over tables registered by name.

Each ``<job>.sql`` file states what the job of that name returns, computed
independently of the Spark code; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
