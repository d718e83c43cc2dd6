"""Create a fuzzed copy of a directory of tables for testing.

Timestamps are truncated to window boundaries, a third of the rows are skewed onto a few hot keys, nullable
values are set to null, payload fields change type, and one row of each log table is duplicated many times.
"""

from __future__ import annotations

import json
import math
import random
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linelake.functions.times import EPOCH
from linelake.schemas import POSITION_COLUMNS


@dataclass(frozen=True)
class TableConstraints:
    """A table's required columns, its key (unique except for exact duplicates), and whether it allows duplicates."""

    filled: tuple[str, ...]
    key: tuple[str, ...] = ()
    has_copies: bool = True


_REGISTRY_KEY = ("subject", "schema_version", "field_name")
TABLE_CONSTRAINTS = {
    "bronze_odds": TableConstraints(("dt", "hour")),
    "bronze_legacy": TableConstraints(("dt",)),
    "silver_odds": TableConstraints(
        ("event_uid", "event_ts", "odds", "dt"),
        ("event_uid", "league", "dt"),
        has_copies=False,
    ),
    "vendor_records": TableConstraints(
        (*POSITION_COLUMNS, "record_ts"), POSITION_COLUMNS
    ),
    "internal_records": TableConstraints(
        (*POSITION_COLUMNS, "record_ts"), POSITION_COLUMNS
    ),
    "consumer_commits": TableConstraints(
        ("consumer_group", "topic", "record_partition", "next_offset", "commit_ts")
    ),
    "game_states": TableConstraints(("state_id", "game_id", "state_ts"), ("state_id",)),
    "metric_samples": TableConstraints(
        ("series_id", "metric", "sample_ts", "sample_value"), ("series_id", "sample_ts")
    ),
    "games": TableConstraints(("game_id",), has_copies=False),
    "rosters": TableConstraints(("roster_id", "player_id"), has_copies=False),
    "topic_configs": TableConstraints(("topic",), has_copies=False),
    "schema_fields": TableConstraints(
        (*_REGISTRY_KEY, "field_type", "is_required"), has_copies=False
    ),
}

_SKEWED_COLUMNS = (
    "game_id",
    "team_id",
    "player_id",
    "record_partition",
    "source_partition",
    "event_ts",
)
_MARKETS = [
    "moneyline",
    "pts_over_0_5",
    "pts_over_1_5",
    "pts_under_1_5",
    "pts_over_2_5",
]
_EDGE_CASE_NUMBERS = [math.nan, math.inf, 100.0, -100.0, 0.0, 1e9, -1e9]
_EDGE_CASE_FIELD_VALUES = [
    *(None, True, [], {"PII_TEMP": [{"pii_temp": 1}]}),
    *("", " x", "0.5", "1757615957832", "a/b%c"),
    *(0, 1757615957832.0, 1e300, -62135596800000, 253402300799999, 253402300800000),
]


def fuzz_tables(source: Path, target: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    for name, constraints in TABLE_CONSTRAINTS.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if constraints.has_copies or constraints.key:
            _inject_key_skew(rows, rng)
        rows = [
            {column: _fuzz_value(row, column, constraints, rng) for column in row}
            for row in rows
        ]
        if constraints.key:
            rows = list(
                {
                    tuple(row[column] or None for column in constraints.key): row
                    for row in rows
                }.values()
            )
        if constraints.has_copies:
            rows += rng.choices(rows, k=len(rows) // 5) + [rng.choice(rows)] * (
                len(rows) // 3
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _inject_key_skew(rows: list[dict], rng: random.Random) -> None:
    """Skew a third of the rows onto four sampled rows' keys, with 5-minute event time offsets and colliding IDs."""
    templates = [dict(row) for row in rng.sample(rows, 4)]
    for row in rng.sample(rows, len(rows) // 3):
        template = rng.choice(templates)
        row.update(
            {column: template[column] for column in _SKEWED_COLUMNS if column in row}
        )
        if "market" in row:
            row["market"] = rng.choice(_MARKETS)
            row["odds"] = rng.choice([row["odds"], template["odds"]])
            row["event_uid"] = rng.choice([row["event_uid"], f"u{rng.randrange(30)}"])
        if isinstance(row.get("event_ts"), datetime):
            row["event_ts"] += timedelta(minutes=5 * rng.randrange(12))


def _fuzz_value(
    row: dict, column: str, constraints: TableConstraints, rng: random.Random
) -> object:
    value, draw = row[column], rng.random()
    if column not in constraints.filled and draw < 0.06:
        return None
    if column not in constraints.filled and draw < 0.1 and isinstance(value, str):
        return rng.choice(["", f" {value}", value.upper()])
    if isinstance(value, float) and draw < 0.06:
        return rng.choice(_EDGE_CASE_NUMBERS)
    if isinstance(value, datetime) and draw < 0.5:
        return value - (value - EPOCH) % timedelta(seconds=rng.choice([5, 300, 3600]))
    return _fuzz_payload(value, rng) if column == "record_value" and value else value


def _fuzz_payload(payload: bytes, rng: random.Random) -> bytes:
    try:
        fields = dict(json.loads(payload))
    except (TypeError, ValueError):
        return payload
    for name in ("event_id", "event_uid", "supersedes"):
        if rng.random() < 0.3:
            fields[name] = f"e{rng.randrange(40)}"
    if rng.random() < 0.4:
        fields.update(market="MoneyLine", team_id=None, player_id=None)
    if isinstance(fields.get("event_ts"), int) and rng.random() < 0.6:
        fields["event_ts"] -= fields["event_ts"] % 300_000
    corrupted_fields = {
        name: rng.choice(_EDGE_CASE_FIELD_VALUES)
        for name in fields
        if rng.random() < 0.025
    }
    return json.dumps(
        fields | corrupted_fields, ensure_ascii=rng.random() < 0.5
    ).encode()
