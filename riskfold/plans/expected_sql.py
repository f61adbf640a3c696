"""DuckDB SQL stating what the deterministic jobs return.

Each ``<query>.sql`` file beside this module reads the tables as views named
``transaction_log``, ``upload_lines`` and ``scoring_requests``.  A file may
embed another query's SQL as ``{name}``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def expected_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    for other in sql_names():
        token = "{" + other + "}"
        if token in text:
            text = text.replace(token, expected_sql(other))
    return text


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def all_expected_sql() -> dict[str, str]:
    return {n: expected_sql(n) for n in sql_names()}
