"""Tests for strict payload validation and the record transformations in each stage."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col, isnotnull, length, lit, unix_millis

from linelake.audits.payloads import (
    profile_payload_fields,
    find_leaked_fields,
    check_schema_compatibility,
)
from linelake.functions import headers
from linelake.functions.json_text import is_strict_object
from linelake.functions.prices import american_odds
from linelake.operators.cleaning import normalize
from linelake.operators.records import (
    drop_context_headers,
    parse_documents,
    route_topic_regex,
)
from linelake.operators.stages import (
    INGEST,
    PRICING,
    PricingContext,
    ingested,
    to_public_records,
    priced,
)
from linelake.plans.replay import repair_values
from linelake.sources.topics import from_kafka, to_kafka
from linelake.streaming.landing import bronze_rows
from tests.building import (
    GAMES_SCHEMA,
    INTERNAL_NBA,
    REGISTRY_SCHEMA,
    ROSTERS_SCHEMA,
    STATES_SCHEMA,
    VENDOR_NBA,
    at,
    millis,
    price,
    quote,
    make_record,
    records,
    collect_rows,
    table,
    collect_values,
    with_headers,
)

# Payloads listed under an error reason are intentionally invalid.
PAYLOADS_BY_ERROR_REASON = {
    None: [
        b'{"game_id":"G","event_ts":1}',
        b' \n{"game_id" : "", "event_ts" : -1, "prob" : 1e400, "league" : null, "extra" : [{}]}\t',
        b'{"game\\u005fid":"7","event_ts":253402300799999,"prob":1}',
        b'{"game_id":"\\uD83D\\ude00 \\\\ud83d","event_ts":1}',
    ],
    "malformed": [
        None,
        b"",
        b"null",
        b'"{}"',
        b'[{"game_id":"G","event_ts":1}]',
        b'{"game_id":"G","event_ts":',
        b'{"game_id":"G","event_ts":1,}',
        b'{"game_id":"G","event_ts":1} x',
        b'{"game_id":"G","event_ts":1},1]',
        b'{"game_id":"G","event_ts":1}{}',
        b'{"game_id":"G","game_id":"G","event_ts":1}',
        b"{'game_id':'G','event_ts':1}",
        b'{"game_id":"G","event_ts":01}',
        b'{"game_id":"G","event_ts":1,"prob":NaN}',
        b'{"game_id":"\xff","event_ts":1}',
        b'{"game_id":"a\nb","event_ts":1}',
        b'{"game_id":"\\ud83d","event_ts":1}',
        b'\xef\xbb\xbf{"game_id":"G","event_ts":1}',
    ],
    "mistyped": [
        b'{"game_id":7,"event_ts":1}',
        b'{"game_id":"G","event_ts":"1"}',
        b'{"game_id":"G","event_ts":1.0}',
        b'{"game_id":"G","event_ts":1e3}',
        b'{"game_id":"G","event_ts":253402300800000}',
        b'{"game_id":"G","event_ts":9223372036854775807}',
        b'{"game_id":"G","event_ts":99999999999999999999}',
        b'{"game_id":"G","event_ts":1,"prob":"0.5"}',
        b'{"game_id":"G","event_ts":1,"prob":true}',
        b'{"league":["nba"]}',
    ],
    "missing_field": [
        b"{}",
        b'{"game_id":null,"event_ts":1}',
        b'{"Game_Id":"G","event_ts":1}',
    ],
}
OVERSIZED_FIELDS = [
    *(
        b'"m":' + b'{"a":' * depth + b'{"pii_temp":1}' + b"}" * depth
        for depth in (300, 5000)
    ),
    b'"m":' + b"[" * 50_000 + b"]" * 50_000,
    b'"m":' + b"7" * 5000,
    b'"%s":true' % (b"m" * 60_000),
]


def with_json_fields(record: dict, *fields: bytes) -> dict:
    return {
        **record,
        "record_value": b",".join([record["record_value"].removesuffix(b"}"), *fields])
        + b"}",
    }


def header_pairs(df) -> list[tuple[str, bytes]]:
    return [(header.key, header.value) for header in df.first().headers]


def origin(topic: str, offset: int) -> list[tuple[str, bytes]]:
    return list(
        zip(headers.ORIGIN_HEADERS, (topic.encode(), b"0", str(offset).encode()))
    )


@pytest.mark.parametrize("reason", PAYLOADS_BY_ERROR_REASON)
def test_validation_assigns_error_reason(spark, reason):
    validated_df = INGEST.checked(
        records(
            spark,
            [
                make_record(VENDOR_NBA, 1, value)
                for value in PAYLOADS_BY_ERROR_REASON[reason]
            ],
        )
    )
    assert dict(collect_rows(validated_df, "record_value", "reason")) == dict.fromkeys(
        PAYLOADS_BY_ERROR_REASON[reason], reason
    )
    assert len(validated_df.select(*INGEST.schema.fields).collect()) == len(
        PAYLOADS_BY_ERROR_REASON[reason]
    )


@pytest.mark.parametrize("reason", PAYLOADS_BY_ERROR_REASON)
def test_validation_result_is_unchanged_beyond_spark_nesting_limit(spark, reason):
    def add_nested_field(value: bytes | None) -> bytes | None:
        field = b'"deep":' + b"[" * 300 + b"]" * 300
        return value and value.replace(
            b"{", b"{" + field + (b"" if value == b"{}" else b","), 1
        )

    baseline_df, nested_df = (
        INGEST.checked(
            records(
                spark,
                [
                    make_record(VENDOR_NBA, *offset_and_value)
                    for offset_and_value in enumerate(values)
                ],
            )
        )
        for values in (
            PAYLOADS_BY_ERROR_REASON[reason],
            map(add_nested_field, PAYLOADS_BY_ERROR_REASON[reason]),
        )
    )
    columns = ("record_offset", "reason", "game_id", "prob", unix_millis("event_ts"))
    assert collect_rows(nested_df, *columns) == collect_rows(baseline_df, *columns)


def test_json_scanner_matches_spark_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    valid_json = (
        r'{"a":[1,-0.5e+3,{"b":null,"c":{}},[]],"b":"\ud83d\ude00\n\"]","c":true}'
    )
    texts = []
    for _ in range(4000):
        position = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:position]
            + rng.choice(["", " ", *valid_json])
            + valid_json[position + rng.randrange(3) :]
        )
    parsed_df = parse_documents(
        records(
            spark,
            [make_record(VENDOR_NBA, n, text.encode()) for n, text in enumerate(texts)],
        )
    )
    assert collect_rows(parsed_df, "record_offset", isnotnull("document")) == list(
        enumerate(map(is_strict_object, texts))
    )


def test_payloads_exceeding_spark_parser_limits_are_valid_and_published_intact(spark):
    clean_records = [
        with_json_fields(price(offset), field)
        for offset, field in enumerate(OVERSIZED_FIELDS)
    ]
    input_df = records(
        spark,
        [
            with_json_fields(row, b'"debug_fields":{%s}' % field)
            for row, field in zip(clean_records, OVERSIZED_FIELDS)
        ],
    )
    published = collect_rows(
        to_public_records(input_df), "record_offset", "record_value"
    )
    assert published == list(enumerate(row["record_value"] for row in clean_records))
    assert collect_values(normalize(bronze_rows(input_df)), "odds") == [-110] * len(
        clean_records
    )
    assert collect_rows(
        find_leaked_fields(input_df), "record_offset", "field_path"
    ) == [
        (offset, "m." + "a." * depth + "pii_temp")
        for offset, depth in enumerate((300, 5000))
    ]
    profile_df = profile_payload_fields(
        records(spark, []), input_df, table(spark, REGISTRY_SCHEMA, [])
    ).filter("field_name RLIKE '^m+$'")
    actual = collect_rows(profile_df, length("field_name"), "json_type", "records")
    assert actual == [
        (1, "array", 1),
        (1, "number", 1),
        (1, "object", 2),
        (60_000, "boolean", 1),
    ]


def test_stripping_and_repairing_preserve_other_bytes(spark):
    numeric_field = b'"n":{"big":%s,"tiny":1e-400,"two":2.0}' % (b"1234567" * 6)
    fields = [numeric_field, rb'"i" : {"\u0049nfinity":"\u0049nfinity"} ']
    clean_record = with_json_fields(price(1), *fields)
    dirty_record = with_json_fields(
        price(1),
        rb' "internal\u005fnotes":"Infinity}"',
        fields[0],
        b'"pii_temp":[]',
        fields[1],
    )
    assert (
        to_public_records(records(spark, [dirty_record])).first().record_value
        == clean_record["record_value"]
    )

    malformed, repaired = (
        with_json_fields(quote(1, prob=prob), *fields, *OVERSIZED_FIELDS[3:])
        for prob in ("00.25", 0.25)
    )
    assert (
        repair_values(records(spark, [malformed])).first().record_value
        == repaired["record_value"]
    )


def test_stage_selects_only_league_topics(spark):
    included_topics = [
        f"vendor.raw.events.{suffix}" for suffix in ("dlq.old", "dlq2", "nba")
    ]
    excluded_topics = [
        "vendor.raw.events.",
        "vendor.raw.events.dlq",
        "x.vendor.raw.events.nba",
        "vendorXraw.events.nba",
    ]
    input_df = records(
        spark,
        [make_record(topic, 1, b"{}") for topic in included_topics + excluded_topics],
    )
    assert collect_values(INGEST.taken(input_df), "topic") == included_topics


def test_routing_renames_only_fully_matching_topics(spark):
    input_df = records(
        spark, [make_record(topic, 1, None) for topic in ("in.nba", "x.in.nba")]
    )
    assert collect_values(
        route_topic_regex(input_df, r"in\.(.*)", "out.$1"), "topic"
    ) == ["out.nba", "x.in.nba"]


def test_ingestion_keys_by_game_and_replaces_only_headers_with_payload_fields(spark):
    stale_headers = [
        ("league", b"old"),
        ("trace", None),
        ("league", b"older"),
        ("model_version", b"v9"),
    ]
    input_record = with_headers(
        quote(7), *stale_headers, (headers.ORIGIN_TOPIC, b"forged")
    )
    raw_df = ingested(drop_context_headers(records(spark, [input_record])))
    assert collect_rows(raw_df, "topic", "record_key", "record_value") == [
        ("raw.events.nba", b"G1", input_record["record_value"])
    ]
    copied_headers = [("league", b"NBA"), ("game_id", b"G1"), ("event_id", b"v7")]
    assert header_pairs(raw_df) == [
        ("trace", None),
        ("model_version", b"v9"),
        *origin(VENDOR_NBA, 7),
        *copied_headers,
    ]


def test_vendor_dead_letter_preserves_value_and_adds_origin_and_error_headers(spark):
    dlq_df = ingested(records(spark, [make_record(VENDOR_NBA, 7, b"{cut")]))
    assert collect_rows(dlq_df, "topic", "record_value") == [
        ("raw.events.dlq", b"{cut")
    ]
    error_headers = [
        (headers.ERROR_STAGE, b"ingest"),
        (headers.ERROR_REASON, b"malformed"),
    ]
    assert header_pairs(dlq_df) == [*origin(VENDOR_NBA, 7), *error_headers]


def test_pricing_publishes_game_state_as_of_event_time(spark):
    states = [
        (1, "G1", at(-5), "live", 1, 0.9, 2, 0),
        (2, "G1", at(5), "live", 1, 0.8, 4, 0),
    ]
    context = PricingContext.of(
        table(spark, GAMES_SCHEMA, [{"game_id": "G1", "venue": "Aréna"}]),
        table(
            spark,
            ROSTERS_SCHEMA,
            [(1, "P1", "T1", "Test Player", "starter", at(-9), None)],
        ),
        table(spark, STATES_SCHEMA, states),
    )
    quotes = [
        quote(1, player_id="P1", prob=0.75),
        quote(2, league=""),
        quote(3, prob=1),
        quote(4, event_type="foul"),
    ]
    priced_df = priced(
        PRICING.valid(ingested(records(spark, quotes))),
        context,
        american_odds(col("prob")),
    )
    (_, topic, value), (_, dlq_topic, _) = collect_rows(
        priced_df, "record_offset", "topic", "record_value"
    )
    assert (topic, dlq_topic) == (INTERNAL_NBA, "raw.events.dlq")
    expected = {
        "odds": -300,
        "event_ts": millis(),
        "venue": "Aréna",
        "player_name": "Test Player",
        "home_score": 2,
    }
    assert expected.items() <= json.loads(value).items()


def test_public_feed_strips_only_top_level_internal_fields(spark):
    extra_fields = {
        "meta": {"pii_temp": [1.5, None, 'ü"\\'], "n": 2**70},
        "PII_TEMP": True,
        "gone": None,
        "s": "Infinity",
    }
    clean_record = price(1, **extra_fields)
    dirty_record = price(
        1, **extra_fields, internal_notes="x", debug_fields={"a": 1}, pii_temp=None
    )
    unchanged, stripped = (
        to_public_records(records(spark, [record])).first().record_value
        for record in (clean_record, dirty_record)
    )
    assert unchanged == clean_record["record_value"]
    assert json.loads(stripped) == json.loads(unchanged)


def test_number_outside_double_range_remains_numeric(spark):
    value = price(1, pii_temp="x", odds=-777)["record_value"].replace(
        b"-777", b"-2e400"
    )
    published = (
        to_public_records(records(spark, [make_record(INTERNAL_NBA, 1, value)]))
        .first()
        .record_value
    )
    assert json.loads(published)["odds"] == float("-inf")


def test_public_dead_letter_excludes_payload_data(spark):
    input_record = with_headers(
        {**price(7, odds="hidden", pii_temp="hidden"), "record_key": b"hidden"},
        ("game_id", b"hidden"),
    )
    dlq_record = to_public_records(records(spark, [input_record])).first()
    assert dlq_record.topic == "odds.updates.public.dlq" and "hidden" not in repr(
        dlq_record
    )


def test_leaks_are_detected_at_any_depth_but_not_in_string_values(spark):
    nested = {"a": [[{"PII_temp": {"debug_fields": None}}], {"PII_temp": 1}]}
    input_records = [
        price(1, meta=nested, Internal_Notes=1),
        price(2, note='"pii_temp":1', debug_fields={"pii_temp": 1}),
    ]
    escaped = price(3, meta={"pii_temp": 1})["record_value"].replace(
        b"pii_", b"pii\\u005f"
    )
    leaks_df = find_leaked_fields(
        records(
            spark,
            [*input_records, *input_records, make_record(INTERNAL_NBA, 3, escaped)],
        )
    )
    expected = [
        (1, "Internal_Notes", 1),
        (1, "meta.a.PII_temp", 2),
        (1, "meta.a.PII_temp.debug_fields", 1),
    ]
    assert collect_rows(leaks_df, "record_offset", "field_path", "occurrences") == [
        *expected,
        (3, "meta.pii_temp", 1),
    ]


def test_integer_type_requires_number_without_fraction_or_exponent(spark):
    integers = ["7", "-0", "9" * 20, "9" * 50, "9" * 2000]
    non_integers = ["7.0", "7e0", "9" * 20 + ".0", '"7"']
    input_records = [
        make_record(VENDOR_NBA, n, f'{{"n":{text}}}'.encode())
        for n, text in enumerate(integers + non_integers)
    ]
    registry_df = table(
        spark,
        REGISTRY_SCHEMA,
        [("vendor", 1, "n", "integer", True), ("internal", 1, "n", "integer", True)],
    )
    compatibility_df = check_schema_compatibility(
        records(spark, input_records), records(spark, []), registry_df
    )
    assert collect_rows(compatibility_df, "subject", "readable", "mistyped") == [
        ("internal", 0, 0),
        ("vendor", 5, 4),
    ]


def test_bronze_uses_last_league_header_and_retains_malformed_records(spark):
    input_records = [
        with_headers(price(1), ("league", b"x"), ("league", b"NFL")),
        with_headers(price(2), ("league", b"x"), ("league", None)),
        with_headers(price(3, odds="-110"), ("league", b"")),
        make_record(INTERNAL_NBA, 4, b"{cut", seconds=3600),
        make_record(INTERNAL_NBA, 5, None),
    ]
    actual = collect_rows(
        bronze_rows(records(spark, input_records)),
        "source_offset",
        "league",
        "odds",
        "hour",
    )
    assert actual == [
        (1, "nfl", -110, "12"),
        (2, "nba", -110, "12"),
        (3, None, None, "12"),
        (4, None, None, "13"),
    ]


def test_envelope_round_trips_through_kafka_connector_schema(spark):
    input_df = records(
        spark, [with_headers({**price(3), "record_key": b"G1"}, ("league", b"nba"))]
    )
    kafka_metadata = {
        "partition": lit(0),
        "offset": lit(3).cast("bigint"),
        "timestamp": lit(at()),
    }
    assert (
        from_kafka(to_kafka(input_df).withColumns(kafka_metadata)).collect()
        == input_df.collect()
    )
