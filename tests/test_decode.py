"""Tests for message decoding and type casting. The corrupted messages are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    TimestampType,
)

from plantroom.entities import EVENTS, TELEMETRY
from plantroom.functions.wire import JSON_NUMBER, parse_wire_value
from plantroom.operators import decode
from plantroom.operators.changes import ARRIVAL_ORDER, SOURCE_ORDER
from plantroom.operators.quality import get_valid_rows, get_rejected_rows
from tests.builders import (
    RawJson,
    at,
    make_change_message,
    event,
    frame,
    make_log_df,
    reading,
    collect_dicts,
    to_json,
    collect_sorted_tuples,
)

few_examples = settings(
    max_examples=4, deadline=None, suppress_health_check=list(HealthCheck)
)
numbers = st.from_regex(JSON_NUMBER.replace(r"\d", "[0-9]"), fullmatch=True)


def decoded(spark, payloads, field):
    images_df = decode.images(make_log_df(spark, payloads), EVENTS, keep=["msg_offset"])
    return [value for _, value in collect_sorted_tuples(images_df, "msg_offset", field)]


def typed(spark, texts, target_type):
    df = frame(spark, "text string", [{"text": text} for text in texts])
    parsed_rows = collect_dicts(
        df.select("text", parse_wire_value("text", target_type).alias("value"))
    )
    return {row["text"]: row["value"] for row in parsed_rows}


def test_preserves_numeric_literals_verbatim(spark):
    literals = [
        "21.50",
        "1e3",
        "1.0E-4",
        "0.0001",
        "-0",
        "-0.0",
        "12345678.5",
        "1" * 25,
        "0.10",
    ]
    payloads = [to_json({"after": {"id": RawJson(literal)}}) for literal in literals]
    spaced_payloads = [
        payload.replace(":", " : ").replace("}", " }") for payload in payloads
    ]
    assert decoded(spark, payloads + spaced_payloads, "id") == literals + literals


@few_examples
@given(st.lists(st.tuples(numbers, st.text()), min_size=30, max_size=60))
def test_after_images_match_python_json_parser(spark, pairs):
    payloads = [
        to_json({"after": {"message": text, "id": RawJson(n)}}) for n, text in pairs
    ]
    expected_images = [
        json.loads(payload, parse_int=str, parse_float=str)["after"]
        for payload in payloads
    ]
    for field in ("id", "message"):
        assert decoded(spark, payloads, field) == [
            image[field] for image in expected_images
        ]


def test_preserves_json_like_free_text(spark):
    texts = [
        '"level":1.50,',
        'a\\":1.50}',
        "null",
        "",
        "line\nbreak",
        "振動 🔧",
        "x" * 30_000,
    ]
    payloads = [
        to_json({"after": {"message": text, "id": RawJson("1.50")}}) for text in texts
    ]
    assert decoded(spark, payloads, "message") == texts


def test_matches_python_json_parser_on_single_character_mutations(spark):
    row = event(7, uuid=None)
    source = {"table": "events", "lsn": 12, "snapshot": False}
    base_payload = to_json(
        {"before": row, "after": row, "source": source, "op": "u", "ts_ms": 5, "x": 1}
    )
    payloads = [base_payload] + [
        base_payload[:position] + replacement + base_payload[position + 1 :]
        for position in range(len(base_payload))
        for replacement in ["", *'"\\,:{}0-.ed \t\né']
    ]

    def parse_expected_row(payload):
        try:
            after = json.loads(payload, parse_int=str, parse_float=str).get("after", {})
        except ValueError:
            return (False, *[None] * len(EVENTS.columns))
        return (True, *map(after.get, EVENTS.columns))

    messages_df = decode.messages(
        make_log_df(spark, payloads), EVENTS, keep=["msg_offset"]
    )
    actual = collect_sorted_tuples(
        messages_df, "msg_offset", "is_object", *EVENTS.columns
    )
    assert [row[1:] for row in actual] == list(map(parse_expected_row, payloads))


def test_decodes_full_envelope_regardless_of_field_order(spark):
    source = {
        "version": "3.0",
        "ts_ms": 99,
        "snapshot": "false",
        "lsn": 12,
        "xmin": None,
    }
    envelope = {
        "after": event(7),
        "source": source,
        "transaction": None,
        "op": "c",
        "ts_ms": 5,
    }
    payloads = [to_json(envelope), to_json(dict(reversed(envelope.items())))]
    messages_df = decode.messages(make_log_df(spark, payloads), EVENTS)
    assert (
        collect_sorted_tuples(messages_df, "id", "op", "lsn", "ts_ms")
        == [("7", "c", 12, 5)] * 2
    )


def test_decodes_after_image_regardless_of_other_field_types(spark):
    json_values = ["[1]", '"text"', "3", "true", '{"id":[],"lsn":{"a":[2]}}']
    payloads = [
        f'{{"before":{value},"source":{value},"op":{value},"after":{{"id":7}}}}'
        for value in json_values
    ]
    assert decoded(spark, payloads, "id") == ["7"] * len(json_values)


def test_image_is_null_unless_payload_is_single_object_with_after_object(spark):
    valid_payload = '{"after":{"id":7}}'
    invalid_payloads = [
        None,
        "",
        "null",
        valid_payload[:-1],
        valid_payload + "}",
        valid_payload + valid_payload,
        f"{valid_payload},{valid_payload}",
        f"[{valid_payload}]",
        f'{{"payload":{valid_payload}}}',
        valid_payload.replace("after", "After"),
        valid_payload.replace("id", "ID"),
        valid_payload.replace('"', "'"),
        valid_payload.replace("7", "NaN"),
        valid_payload.replace("7", "07"),
        '{"after":[{"id":7}]}',
        '{"after":"7"}',
        b'{"after":{"id":7,"message":"\xff"}}',
    ]
    assert decoded(spark, [*invalid_payloads, f" {valid_payload}\n"], "id") == [
        None
    ] * len(invalid_payloads) + ["7"]


@pytest.mark.parametrize(
    ("target", "well_formed", "malformed"),
    [
        (
            LongType(),
            {"-7": -7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "7.0", " 7", "+7", ""],
        ),
        (IntegerType(), {"0": 0}, [str(2**31), "1e2", "7\n"]),
        (
            DateType(),
            {"19723": date(2024, 1, 1), "-1": date(1969, 12, 31)},
            ["2024-01-01", "9" * 9],
        ),
        (
            DecimalType(6, 2),
            {"21.500": Decimal("21.5"), "2.155e1": Decimal("21.55"), "0e-9": 0},
            ["21.555", "10000", "1e-3", "21,5", "NaN", ".5", "5.", "1e400", "Cc4="],
        ),
        (
            TimestampType(),
            {
                "2024-02-29T10:00:00Z": at("2024-02-29 10:00"),
                "2024-01-01T05:45:00.000001+05:45": at("00:00:00.000001"),
            },
            [
                "2024-04-31T10:00:00Z",
                "2024-01-01T24:00:00Z",
                "2024-01-01T10:00:00",
                "2024-01-01 10:00:00Z",
                "2024-01-01T10:00:00.1234567Z",
                "1711976542123",
            ],
        ),
    ],
    ids=lambda value: getattr(value, "typeName", str)(),
)
def test_accepts_only_the_wire_format_of_each_type(
    spark, target, well_formed, malformed
):
    expected = {**well_formed, **dict.fromkeys(malformed)}
    assert typed(spark, expected, target) == expected


@few_examples
@given(
    st.lists(st.tuples(st.integers(-(10**7), 10**7), st.integers(-6, 2)), min_size=40)
)
def test_decimal_is_accepted_iff_it_fits_precision_and_scale(spark, decimal_parts):
    values = [
        Decimal(coefficient).scaleb(exponent) for coefficient, exponent in decimal_parts
    ]
    expected = {
        format(value, format_spec): (
            value if abs(value) < 10_000 and value == round(value, 2) else None
        )
        for value in values
        for format_spec in "fe"
    }
    assert typed(spark, expected, DecimalType(6, 2)) == expected


def test_source_order_reports_first_matching_rejection_reason(spark):
    valid_payload = make_change_message(1, reading(1))
    malformed_row = reading(1, humidity="wet")
    expected_rejections = {
        valid_payload[:40]: ("broken_json", None),
        "null": ("broken_json", None),
        valid_payload + '],"closed":true}': ("broken_json", None),
        valid_payload + '],"seal":"guessed"}': ("broken_json", None),
        valid_payload + '],"more":[1': ("broken_json", None),
        valid_payload.replace('"op":"u"', '"op":"t"'): ("bad_envelope", None),
        valid_payload.replace('{"lsn":1}', '"wal"'): ("bad_envelope", None),
        make_change_message(1, {**malformed_row, "site_id": None, "id": None}): (
            "missing_required",
            "id,site_id",
        ),
        make_change_message(1, {**malformed_row, "pressure": ""}): (
            "malformed_value",
            "humidity,pressure",
        ),
        make_change_message(1, {"id": None}, "d"): ("missing_required", "id"),
        make_change_message(1, {"id": "seven"}, "d"): ("malformed_value", "id"),
    }
    accepted_payloads = [
        valid_payload,
        make_change_message(2, reading(2, uuid=None, extra=1)),
        make_change_message(3, {"id": 3}, "d"),
    ]
    validated_df = SOURCE_ORDER.screen(
        make_log_df(spark, [*expected_rejections, None, *accepted_payloads]), TELEMETRY
    )

    rejected_rows = collect_dicts(get_rejected_rows(validated_df))
    assert {
        row["raw_value"]: (row["reason"], row["bad_fields"]) for row in rejected_rows
    } == expected_rejections
    assert collect_sorted_tuples(get_valid_rows(validated_df), "id", "_deleted") == [
        (1, False),
        (2, False),
        (3, True),
    ]


def test_arrival_order_rejects_any_null_and_ignores_the_envelope(spark):
    payloads = [
        to_json({"after": event(1, message="")}),
        make_change_message(2, event(2, message=None)),
        make_change_message(3, event(3, timestamp="noon")),
        make_change_message(4, {"id": 1}, "d"),
    ]
    validated_df = ARRIVAL_ORDER.screen(make_log_df(spark, payloads), EVENTS)
    assert collect_sorted_tuples(get_valid_rows(validated_df), "id", "message") == [
        (1, "")
    ]
    assert collect_sorted_tuples(get_rejected_rows(validated_df), "id", "reason") == [
        (None, "missing_required"),
        ("2", "missing_required"),
        ("3", "malformed_value"),
    ]
