"""DuckDB SQL stating what several jobs return, used to test them.

Each file is named after the job it describes and reads the tables as views
named ``listing_rows``, ``upload_notices`` and ``price_summary``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")
