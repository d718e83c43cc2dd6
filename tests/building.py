"""Builders for small test tables. All IDs, prices and payloads are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linelake.functions.times import EPOCH, MILLISECOND
from linelake.schemas import RECORD_ENVELOPE

NOON = datetime(2025, 9, 8, 12, tzinfo=UTC)
DAY_SECONDS = 86_400
VENDOR_NBA = "vendor.raw.events.nba"
INTERNAL_NBA = "odds.updates.internal.nba"

GAMES_SCHEMA = (
    "game_id string, league string, home_team_id string, away_team_id string, venue string, "
    "start_ts timestamp, home_won boolean"
)
ROSTERS_SCHEMA = (
    "roster_id bigint, player_id string, team_id string, player_name string, player_role string, "
    "valid_from timestamp, valid_to timestamp"
)
STATES_SCHEMA = (
    "state_id bigint, game_id string, state_ts timestamp, status string, period_no int, share_left double, "
    "home_score int, away_score int"
)
COMMITS_SCHEMA = "consumer_group string, topic string, record_partition int, next_offset bigint, commit_ts timestamp"
REGISTRY_SCHEMA = "subject string, schema_version int, field_name string, field_type string, is_required boolean"


def at(seconds: float = 0) -> datetime:
    return NOON + timedelta(seconds=seconds)


def millis(seconds: float = 0) -> int:
    return (at(seconds) - EPOCH) // MILLISECOND


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(
    folder: Path,
    tables: Mapping[str, tuple[StructType | str, Iterable[Mapping | tuple]]],
) -> None:
    """Write each table, given as a (schema, rows) pair, to Parquet under `folder`."""
    for name, (schema, rows) in tables.items():
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(_to_arrow_table(schema, rows), path / "rows.parquet")
        (path / "_SUCCESS").touch()


def _to_arrow_table(
    schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def collect_rows(df: DataFrame, *columns: object) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    utc_type = pa.timestamp("us", "UTC")
    values = [
        (
            column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in arrow_table
    ]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_values(df: DataFrame, column: object) -> list:
    return [value for (value,) in collect_rows(df, column)]


def make_raw_update(
    uid: str | None, seconds: float = 0, arrived: float | None = None, **columns: object
) -> dict:
    """Build a string-typed Bronze row, partitioned by its arrival hour."""
    arrival_ts = at(seconds if arrived is None else arrived)
    defaults = {"league": "NBA", "game_id": "G1", "market": "Moneyline", "odds": "-110"}
    time_columns = {
        "event_ts": at(seconds).isoformat(),
        "dt": f"{arrival_ts:%Y-%m-%d}",
        "hour": f"{arrival_ts:%H}",
    }
    return {"event_uid": uid, **defaults, **time_columns, **columns}


def update(uid: str, seconds: float = 0, **columns: object) -> dict:
    """Build a Silver row."""
    defaults = {"league": "nba", "game_id": "G1", "market": "moneyline", "odds": -110.0}
    return {
        "event_uid": uid,
        "event_ts": at(seconds),
        "dt": f"{at(seconds):%Y-%m-%d}",
        **defaults,
        **columns,
    }


def make_record(
    topic: str,
    offset: int,
    value: Mapping | bytes | None,
    seconds: float = 0,
    **columns: object,
) -> dict:
    encoded = json.dumps(value).encode() if isinstance(value, Mapping) else value
    position = {"topic": topic, "record_partition": 0, "record_offset": offset}
    return {**position, "record_ts": at(seconds), "record_value": encoded, **columns}


def quote(offset: int, seconds: float = 0, **fields: object) -> dict:
    """Build a vendor record that is valid by default. `fields` overrides payload values."""
    defaults = {
        "event_type": "quote",
        "league": "NBA",
        "game_id": "G1",
        "market": "moneyline",
        "prob": 0.6,
    }
    payload = {
        "event_id": f"v{offset}",
        "event_ts": millis(seconds),
        **defaults,
        **fields,
    }
    return make_record(VENDOR_NBA, offset, payload, seconds)


def price(offset: int, seconds: float = 0, **fields: object) -> dict:
    """Build an internal record that is valid by default. `fields` overrides payload values."""
    defaults = {
        "event_uid": f"u{offset}",
        "league": "nba",
        "game_id": "G1",
        "market": "moneyline",
        "odds": -110,
    }
    return make_record(
        INTERNAL_NBA,
        offset,
        {"event_ts": millis(seconds), **defaults, **fields},
        seconds,
    )


def with_headers(envelope: dict, *headers: tuple[str, bytes | None]) -> dict:
    return {
        **envelope,
        "headers": [{"key": key, "value": value} for key, value in headers],
    }


def records(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, RECORD_ENVELOPE, rows).coalesce(1)


def list_data_files(root: Path | str) -> set[str]:
    """Return the relative paths of Parquet files under `root`, excluding hidden files and directories."""
    paths = [path.relative_to(root) for path in Path(root).rglob("*.parquet")]
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }
