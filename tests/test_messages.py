"""Tests for message parsing, ingest metadata and validation. Malformed payloads are synthetic."""

import json
import random

import pytest

from glyphtide.functions.times import instant
from glyphtide.operators import messages
from glyphtide.schemas import RECORDS_SCHEMA
from tests.compare import assert_same_rows, to_tuples
from tests.made_up import INF, NAN, at, message, record

_NULL_FIELDS = (None, None)


@pytest.fixture
def records(stored):
    return lambda payloads: stored(
        RECORDS_SCHEMA, [record(n, payload) for n, payload in enumerate(payloads)]
    )


def test_parses_only_correctly_typed_fields_of_single_json_object(records):
    cases = [
        (b'{"pixel_0": 4, "label": 7}', True, (4.0, 7)),
        (b' {"label":7,"pixel_0":1e1,"extra":{"label":2}}\n', True, (10.0, 7)),
        (b'{"pixel_0": NaN, "l\\u0061bel": -3}', True, (NAN, -3)),
        (b'{"pixel_0": -Infinity}', True, (-INF, None)),
        (b'{"pixel_0": "4.5", "label": 7}', True, (None, 7)),
        (b'{"pixel_0": "NaN", "label": "7"}', True, _NULL_FIELDS),
        (b'{"pixel_0": "", "label": ""}', True, _NULL_FIELDS),
        (b'{"pixel_0": [1, 2], "label": 7}', True, (None, 7)),
        (b'{"pixel_0": {"label": 1}, "label": 7}', True, (None, 7)),
        (b'{"pixel_0": true, "label": 3.7}', True, _NULL_FIELDS),
        (b'{"label": 5000000000, "pixel_0": 1}', True, (1.0, None)),
        (b'{"PIXEL_0": 4, "Label": 7}', True, _NULL_FIELDS),
        (b"{}", True, _NULL_FIELDS),
        (b'{"label": 7, "pixel_0": 4', False, _NULL_FIELDS),
        (b'{"label": 7} and more', False, _NULL_FIELDS),
        (b'{"label": 7},{"label": 8}', False, _NULL_FIELDS),
        (b'{"label": 7}]', False, _NULL_FIELDS),
        (b'[{"label": 7}]', False, _NULL_FIELDS),
        (b"{'label': 7}", False, _NULL_FIELDS),
        (b'{"label": 7, "note": "\xff"}', False, _NULL_FIELDS),
        (b'{"pixel_0": oops, "label": 7}', False, _NULL_FIELDS),
        (b'{"pixel_0": 01, "label": 7}', False, _NULL_FIELDS),
        (b'{"label": 7},{"end_of_value":true}] junk', False, _NULL_FIELDS),
        (b'{"pixel_0": "\\u004eaN", "label": 7}', True, (None, 7)),
        (
            b'{"a": "\\"", "N": ["NaN", "+INF"], "pixel_0": "-Infinit\\u0079"}',
            True,
            _NULL_FIELDS,
        ),
        (b'{"pixel_0": 1E+2, "note": "I + I", "more": Infinity}', True, (100.0, None)),
        (b'{"pixel_0": +INF}', False, _NULL_FIELDS),
        (b'{"pixel_0": +Infinity}', False, _NULL_FIELDS),
        (b'{"label": 7, "note": -INF}', False, _NULL_FIELDS),
        (b'{"label": 7, "note": "' + b"\\n" * 200_000 + b'"}', True, (None, 7)),
        (b"null", False, _NULL_FIELDS),
        (b"", False, _NULL_FIELDS),
        (None, False, _NULL_FIELDS),
    ]
    records_df = records([payload for payload, *_ in cases])
    parsed_df = messages.parse_records(
        records_df, ["pixel_0", "label"], keep=["msg_offset"]
    )
    assert_same_rows(
        parsed_df, [(n, ok, *fields) for n, (_, ok, fields) in enumerate(cases)]
    )


def _mutate_message(rng, payload):
    tokens = [
        *'{}[]",:. -+e0\\',
        "null",
        "true",
        "NaN",
        "Infinity",
        '"NaN"',
        "INF",
        "\n",
        "é",
        "",
    ]
    for _ in range(rng.choice([1, 1, 2])):
        start = rng.randrange(len(payload) + 1)
        payload = (
            payload[:start]
            + rng.choice(tokens).encode()
            + payload[start + rng.randrange(4) :]
        )
    return payload


def _parse_with_python(payload):
    try:
        fields = json.loads(payload.decode())
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, None, None
    pixel = fields.get("pixel_0")
    label = fields.get("label")
    is_int32 = type(label) is int and -(2**31) <= label < 2**31
    return (
        True,
        float(pixel) if type(pixel) in (int, float) else None,
        label if is_int32 else None,
    )


def test_parser_matches_python_json_on_fuzzed_messages(records):
    rng = random.Random(11)
    valid_payload = (
        b'{"pixel_0": 1.5, "note": "a b", "more": [1, {"label": 2}], "label": 127}'
    )
    payloads = [_mutate_message(rng, valid_payload) for _ in range(20_000)]
    parsed_df = messages.parse_records(
        records(payloads), ["pixel_0", "label"], keep=["msg_offset"]
    )
    for offset, *fields in to_tuples(parsed_df):
        assert repr(tuple(fields)) == repr(
            _parse_with_python(payloads[offset])
        ), payloads[offset]


def test_latency_uses_ingest_time_truncated_to_seconds(records):
    parsed_df = messages.parse_records(
        records([message(produce_timestamp=at(20.75).timestamp())])
    )
    samples_df = messages.add_ingest_metadata(parsed_df, instant(at(20.9)))
    assert to_tuples(samples_df.select("ingest_timestamp", "latency_ms")) == [
        (at(20.9), -750.0)
    ]


def test_sample_ids_are_unique_and_non_negative_for_any_partition_and_offset(stored):
    extremes = [0, 1, -1, 2**15, 2**48, 2**63 - 1]
    rows = [
        record(offset, b"", partition_id=partition)
        for partition in extremes
        for offset in extremes
    ]
    samples_df = messages.add_ingest_metadata(
        messages.parse_records(stored(RECORDS_SCHEMA, rows))
    )
    ids = {sample_id for (sample_id,) in to_tuples(samples_df.select("sample_id"))}
    assert len(ids) == len(rows) and min(ids) >= 0


def test_validation_reports_first_failed_check(records):
    cases = [
        (b"", "empty"),
        (b" ", "unreadable"),
        (message() + b',{"end_of_value":true}] junk', "unreadable"),
        (message(pixel_9=INF, label=11), "bad_pixel"),
        (message(label=11, produce_timestamp=None), "bad_label"),
        (message(produce_timestamp=NAN), "bad_time"),
        (message(), "ok"),
    ]
    validated_df = messages.validate_records(records([payload for payload, _ in cases]))
    assert_same_rows(validated_df.select("msg_value", "verdict"), cases)


def test_profile_fields_uses_last_value_of_duplicate_key(records):
    payloads = [
        b'{"a": 1, "\\u0061": "x", "label": NaN}',
        b'{"a": "Infinity"}',
        b"{}",
        b'{"a": 01}',
    ]
    payloads += [
        b'{"a": "\\u004eaN"}',
        b'{"a": +INF}',
        b'{"a": 1},{"end_of_value":true}] junk',
    ]
    profile_df = messages.profile_fields(records(payloads)).drop(
        "first_seen", "last_seen"
    )
    expected = [
        ("a", "string", False, 3),
        ("label", "number", True, 1),
        (None, "unreadable", False, 3),
    ]
    assert_same_rows(profile_df, expected)
