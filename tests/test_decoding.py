"""Tests for decoding and validating message payloads. The corrupt payloads are synthetic."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.functions.payloads import encode_payload
from isotherm.operators.decoding import (
    get_accepted_readings,
    clean,
    decode,
    with_rejection_reason,
)
from isotherm.schema import NUMERIC_FIELDS, READING_FIELDS, READING_SCHEMA
from tests.building import (
    make_messages_df,
    make_reading,
    make_readings_df,
    naive_timestamp,
    values,
)

VALID_PAYLOAD = json.dumps(make_reading())

DECODING_CASES = [
    (VALID_PAYLOAD, None),
    (VALID_PAYLOAD.replace("/", "\\/"), None),
    (f" \n{json.dumps(dict(reversed(make_reading().items())), indent=2)}\n", None),
    ({"board": {"temp_c": "hot"}, "values": 1, "closed": False} | make_reading(), None),
    (make_reading(temp_f=math.inf), None),
    (make_reading(temp_f="-Infinity"), None),
    (make_reading(diagnostics="probe=ok " * 4_000), None),
    ('{"temp_c": "21", ' + VALID_PAYLOAD[1:], None),
    (
        make_reading(
            temp_f="Infinity", note='"temp_c": +INF, \\u00e9 \\', long="\\" * 30_000
        ),
        None,
    ),
    (None, "unreadable"),
    (b"", "unreadable"),
    ("null", "unreadable"),
    ("3", "unreadable"),
    ("link check", "unreadable"),
    (VALID_PAYLOAD[:-1], "unreadable"),
    (VALID_PAYLOAD[1:], "unreadable"),
    (VALID_PAYLOAD + "}", "unreadable"),
    (VALID_PAYLOAD + " x", "unreadable"),
    (VALID_PAYLOAD + VALID_PAYLOAD, "unreadable"),
    (f"{VALID_PAYLOAD},{VALID_PAYLOAD}", "unreadable"),
    (f"[{VALID_PAYLOAD}]", "unreadable"),
    (VALID_PAYLOAD + '],"closed":true}', "unreadable"),
    (VALID_PAYLOAD + '],"x":[', "unreadable"),
    (VALID_PAYLOAD + ',{}],"x":[1', "unreadable"),
    (VALID_PAYLOAD.replace("68.0", "+INF"), "unreadable"),
    (VALID_PAYLOAD.replace("68.0", "+Infinity"), "unreadable"),
    (VALID_PAYLOAD.replace('"', "'"), "unreadable"),
    (VALID_PAYLOAD[:-1].encode() + b',"site":"\xfc"}', "unreadable"),
    ("{}", "incomplete"),
    (make_reading(temp_f="68"), "incomplete"),
    (VALID_PAYLOAD[:-1] + ', "temp_c": "21"}', "incomplete"),
    (VALID_PAYLOAD[:-1] + ', "temp_c": "20.0"}', "incomplete"),
    (VALID_PAYLOAD[:-1] + ', "temp_\\u0063" : [21]}', "incomplete"),
    (make_reading(temp_f="+INF"), "incomplete"),
    (make_reading(temp_f="-INF"), "incomplete"),
    (make_reading(temp_f="+Infinity"), "incomplete"),
    (make_reading(device_id=math.nan), "incomplete"),
    (make_reading(timestamp_utc=None), "incomplete"),
    (make_reading(timestamp_utc="x", temp_f=None), "incomplete"),
    (VALID_PAYLOAD.replace("temp_c", "TEMP_C"), "incomplete"),
    (make_reading(timestamp_utc="31/2/2024 0:00"), "bad_time"),
    (make_reading(timestamp_utc=""), "bad_time"),
    (make_reading(timestamp_utc=5), "bad_time"),
]


def decoded(spark, payload) -> dict:
    return (
        decode(make_messages_df(spark, [payload]))
        .select(*READING_FIELDS)
        .first()
        .asDict()
    )


def test_assigns_first_matching_rejection_reason(spark):
    validated_df = with_rejection_reason(
        make_messages_df(spark, [payload for payload, _ in DECODING_CASES])
    )
    assert values(validated_df, "message_id", "reason") == [
        (i, reason) for i, (_, reason) in enumerate(DECODING_CASES)
    ]


def test_accepts_only_messages_without_rejection_reason(spark):
    accepted_df = get_accepted_readings(
        make_messages_df(spark, [payload for payload, _ in DECODING_CASES])
    )
    expected = [
        (i, naive_timestamp())
        for i, (_, reason) in enumerate(DECODING_CASES)
        if reason is None
    ]
    assert values(accepted_df, "message_id", "timestamp") == expected


def test_truncated_payloads_are_unreadable(spark):
    text = json.dumps({"board": {"volts": [1, 2]}} | make_reading(temp_f="68"))
    truncated_payloads = [text[:end] for end in range(len(text))] + [
        text[start:] for start in range(1, len(text))
    ]
    decoded_df = (
        decode(make_messages_df(spark, truncated_payloads))
        .select("readable", *READING_FIELDS)
        .distinct()
    )
    assert decoded_df.collect() == [(False, None, None, None, None, None)]


def test_type_mismatch_nulls_only_affected_fields(spark):
    invalid_fields = {
        "timestamp_epoch": [1],
        "temp_f": "68",
        "device_id": {"device_id": 3},
    }
    assert decoded(
        spark, make_reading(**invalid_fields)
    ) == make_reading() | dict.fromkeys(invalid_fields)


def test_duplicate_json_key_uses_last_value(spark):
    assert decoded(
        spark, VALID_PAYLOAD[:-1] + ', "temp_c": 5, "temp_f": null}'
    ) == make_reading() | {"temp_c": 5, "temp_f": None}


def test_timestamp_string_is_decoded_but_not_cleaned(spark):
    assert (
        decoded(spark, '{"timestamp_utc": " 3\\/4\\u00e9 "}')["timestamp_utc"]
        == " 3/4é "
    )
    assert decoded(spark, '{"timestamp_utc": [1,true]}')["timestamp_utc"] == "[1,true]"


def test_double_escaped_slashes_can_be_repaired(spark):
    messages_df = make_messages_df(spark, [VALID_PAYLOAD.replace("/", "\\\\/")])
    assert clean(decode(messages_df)).count() == 0
    assert values(clean(decode(messages_df, repair_slashes=True)), "timestamp") == [
        naive_timestamp()
    ]


NUMBER_STRATEGY = st.none() | st.floats(allow_nan=False, allow_infinity=False)
READING_STRATEGY = st.fixed_dictionaries(
    {
        "timestamp_utc": st.none() | st.text(),
        **dict.fromkeys(NUMERIC_FIELDS, NUMBER_STRATEGY),
    }
)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(READING_STRATEGY, min_size=1, max_size=30))
def test_encode_decode_round_trip(spark, readings):
    encoded_df = make_readings_df(spark, readings).select(
        "reading_id", encode_payload(READING_SCHEMA).alias("payload")
    )
    rows = decode(encoded_df).orderBy("reading_id").select(*READING_FIELDS).collect()
    assert [row.asDict() for row in rows] == readings
