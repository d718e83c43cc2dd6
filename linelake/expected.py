"""Reference implementations of the queries in plain DuckDB SQL, used to compute expected results in tests.

Each package stores `sql/<query>.sql` next to its `queries` module, and shared CTEs live in this
package's `sql/` directory. A `-- uses: a, b` directive includes those files as CTEs of the same names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from string import Template

# Shared column lists, substituted for $name placeholders in the SQL files.
_SQL_FRAGMENTS = {
    "newest_first": (
        "event_ts DESC, ingest_ts DESC, source_offset DESC, league DESC, game_id DESC, team_id DESC, "
        "player_id DESC, market DESC, odds DESC, model_version DESC, source_topic DESC, source_partition DESC"
    ),
    "update": (
        "event_uid, event_ts, ingest_ts, league, game_id, team_id, player_id, market, odds, "
        "model_version, source_topic, source_partition, source_offset"
    ),
    "series": "game_id, market, team_id, player_id",
    "position": "topic, record_partition, record_offset",
}


def has_expected_sql(name: str) -> bool:
    return name in _load_statements()


def get_expected_sql(name: str) -> str:
    """Build the reference SQL statement for query `name`. Its input tables must be registered as views."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in _steps(name)
    )
    return Template(f"WITH {ctes}\nSELECT * FROM {name}").safe_substitute(
        _SQL_FRAGMENTS
    )


def _steps(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    uses_match = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    dependencies = [
        cte_name
        for dependency in (uses_match[1].split(", ") if uses_match else [])
        for cte_name in _steps(dependency)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
