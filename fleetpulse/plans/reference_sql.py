"""Reference SQL for the queries whose result can be stated in plain SQL.

Each ``sql/<query>.sql`` file states, in DuckDB SQL over the stored tables
registered as views under their own names, what the query of the same name
returns. They are independent formulations (brute-force joins, window scans,
recursive CTEs) used to test the Spark plans, which compute the same results
in a way that scales. Shared building blocks live in their own files
(``decoded_messages``, ``monitored_messages``, ``layer_rows``,
``poll_history``, ``hourly_grid``, ``battery_frames``, ``sightings``) and are prepended as CTEs where a query
names them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Building blocks in dependency order: each may use the ones before it.
FRAGMENTS = ("decoded_messages", "monitored_messages", "layer_rows", "poll_history", "hourly_grid", "battery_frames", "sightings")


def _text(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def _uses(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


def with_building_blocks(body: str) -> str:
    """SQL with the building blocks it names as CTEs before it."""
    needed: list[str] = []
    pending = [f for f in FRAGMENTS if _uses(body, f)]
    while pending:
        frag = pending.pop()
        if frag in needed:
            continue
        needed.append(frag)
        pending.extend(f for f in FRAGMENTS if f != frag and _uses(_text(frag), f) and f not in needed)
    ordered = [f for f in FRAGMENTS if f in needed]
    if not ordered:
        return body
    ctes = ",\n".join(f"{f} AS (\n{_text(f)}\n)" for f in ordered)
    m = re.match(r"(?is)^WITH(\s+RECURSIVE)?\s+", body)
    if m:
        head = "WITH RECURSIVE " if m.group(1) else "WITH "
        return f"{head}{ctes},\n{body[m.end():]}"
    return f"WITH {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has a ``sql/<name>.sql`` file."""
    return {p.stem: with_building_blocks(_text(p.stem)) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in FRAGMENTS}
