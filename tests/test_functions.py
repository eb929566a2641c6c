"""Tests for number, timestamp and JSON parsing. All malformed inputs are synthetic."""

import json
from datetime import datetime, timedelta
from math import copysign, inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import time_at, create_df, make_message, make_poll
from tickloom.functions.line_protocol import point_line
from tickloom.functions.numbers import or_zero, parse_double, parse_int
from tickloom.functions.times import (
    HOUR,
    duration_micros,
    micros,
    parse_duration,
    parse_lookback,
    period_start,
    format_timestamp,
    parse_timestamp,
)
from tickloom.schemas import MESSAGE_SCHEMA, POINT_SCHEMA, POLL_SCHEMA, QUOTE_FIELDS
from tickloom.transforms.polls import quote_messages
from tickloom.transforms.quotes import (
    decode_messages,
    with_json_fields,
    with_parsed_quote,
)
from tickloom.transforms.rejects import recover_quotes, with_rejection_reason

NUMBER_TEXTS = [
    ("12", 12, 12.0),
    (" \t12\n", 12, 12.0),
    ("+007", 7, 7.0),
    ("1.5", 1, 1.5),
    ("-1.9", -1, -1.9),
    ("5.", 5, 5.0),
    (".5", 0, 0.5),
    ("-.", 0, None),
    ("1e3", None, 1000.0),
    ("2147483647", 2147483647, 2147483647.0),
    ("-2147483648.9", -2147483648, -2147483648.9),
    ("2147483648", None, 2147483648.0),
    ("1d", None, 1.0),
    ("2E1F", None, 20.0),
    ("nAn", None, nan),
    ("-NaN", None, None),
    ("-INF", None, -inf),
    ("+Infinity", None, inf),
    ("0x1p3", None, None),
    ("-0X1P3", None, None),
    ("1\x01", None, None),
    ("1e", None, None),
    ("1 2", None, None),
    ("1,204.5", None, None),
    ("\x011", None, None),
    ("\xa01", None, None),
    ("１", None, None),
    ("-", None, None),
    ("", None, None),
    (None, None, None),
]

TIME_TEXTS = [
    ("2025-02-10T01:02:03", datetime(2025, 2, 10, 1, 2, 3)),
    ("2025-02-10T01:02:03.5", datetime(2025, 2, 10, 1, 2, 3, 500000)),
    ("2024-02-29T23:59:59.999999", datetime(2024, 2, 29, 23, 59, 59, 999999)),
    ("0001-01-01T00:00:00", datetime.min),
    ("0000-01-01T00:00:00", None),
    ("2025-02-29T00:00:00", None),
    ("2025-02-10T24:00:00", None),
    ("2025-02-10T01:02:60", None),
    ("2025-02-10T01:02:03.", None),
    ("2025-02-10T01:02:03.1234567", None),
    ("2025-02-10T01:02:03Z", None),
    ("2025-02-10T01:02:03.5Z", None),
    ("2025-02-10T01:02:03.5+01", None),
    ("2025-02-10T01:02:03\n", None),
    ("2025-02-10 01:02:03", None),
    ("2025-2-10T01:02:03.1", None),
    ("2025-02-10", None),
    (None, None),
]

JSON_VALUES = [
    (b'{"symbol": "a"}', True, "a"),
    (b' {\n"symbol":\t"a"\n} ', True, "a"),
    (b'{"\\u0073ymbol": "\\u00e9\\n"}', True, "\xe9\n"),
    (b'{"symbol": "a", "symbol": "b"}', True, "b"),
    (b'{"symbol": "a", "symbol": null}', True, None),
    (b'{"SYMBOL": "a", "nested": {"symbol": "b"}}', True, None),
    (b'{"symbol": 1.50}', True, "1.5"),
    (b'{"symbol": {"a": [1, true]}}', True, '{"a":[1,true]}'),
    (b'{"symbol": "a", "corrupt": "x", "closed": false}', True, "a"),
    (b"{}", True, None),
    (b'{"symbol": "a"} junk', False, None),
    (b'{"symbol": "a"}{"symbol": "b"}', False, None),
    (b'{"symbol": "a"}, {"symbol": "b"}', False, None),
    (b'{"symbol": "a"}]}', False, None),
    (b'{"symbol": "a"}],"x":[1', False, None),
    (b'{"symbol": "a"}],"closed":true}', False, None),
    (b'{"symbol": "a"},{}]}', False, None),
    (b'],"items":[{"symbol": "a"}', False, None),
    (b'{"symbol": "a",}', False, None),
    (b'{"symbol": "a", "rank": NaN}', False, None),
    (b'{"symbol": "a", "rank": "\n}', False, None),
    (b'{"symbol": "a", "rank": "1', False, None),
    (b'{"symbol": "a", "note": "\xff"}', False, None),
    (b"{'symbol': 'a'}", False, None),
    (b'[{"symbol": "a"}]', False, None),
    (b"null", False, None),
    (b'""', False, None),
    (b"", False, None),
    (None, False, None),
]


def test_parses_numeric_strings(spark):
    df = create_df(spark, [row[:1] for row in NUMBER_TEXTS], "text string")
    assert_rows_equal(
        df.select("text", parse_int("text"), parse_double("text")), NUMBER_TEXTS
    )


def test_or_zero_normalizes_null_and_negative_zero(spark):
    df = create_df(spark, [(None,), (-0.0,)], "x double").select(or_zero("x"))
    assert [(x, copysign(1, x)) for (x,) in collect_rows(df)] == [(0.0, 1), (0.0, 1)]


def test_parses_only_valid_timestamps(spark):
    df = create_df(spark, [row[:1] for row in TIME_TEXTS], "text string")
    assert_rows_equal(df.select("text", parse_timestamp("text")), TIME_TEXTS)


def test_timestamp_arithmetic_ignores_session_timezone_and_rounds_down(spark):
    times = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 120000),
        datetime.max,
    ]
    df = create_df(spark, [(time,) for time in times], "time timestamp_ntz")
    assert_rows_equal(
        df.select(period_start("time", HOUR), format_timestamp("time")),
        [
            (time.replace(minute=0, second=0, microsecond=0), time.isoformat())
            for time in times
        ],
    )


def test_duration_parsing_matches_in_python_and_spark(spark):
    valid = {
        "30s": timedelta(seconds=30),
        "007m": timedelta(minutes=7),
        "99999w": timedelta(699993),
    }
    invalid = ["0m", "100000s", "1H", "1.5h", " 1h", "1h\n", "-1h", "h", ""]
    assert {text: parse_duration(text) for text in valid} == valid
    for text in invalid:
        with pytest.raises(ValueError):
            parse_duration(text)
    df = create_df(spark, [(text,) for text in [*valid, *invalid]], "text string")
    expected = [
        (text, micros(valid[text]) if text in valid else None)
        for text in [*valid, *invalid]
    ]
    assert_rows_equal(df.select("text", duration_micros("text")), expected)


def test_parse_lookback_requires_minus_sign():
    assert parse_lookback("-1h") == HOUR
    with pytest.raises(ValueError):
        parse_lookback("1h")


def test_json_parsing_requires_single_well_formed_object(spark):
    rows = [
        make_message(offset, value) for offset, (value, _, _) in enumerate(JSON_VALUES)
    ]
    parsed = with_json_fields(create_df(spark, rows, MESSAGE_SCHEMA))
    assert_rows_equal(parsed.select("value", "well_formed", "symbol"), JSON_VALUES)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 70), st.integers(0, 3), st.text('{}[]",:\\ \na', max_size=2)
        ),
        min_size=60,
        max_size=60,
    )
)
def test_json_validation_matches_strict_parser_on_mutated_input(spark, edits):
    valid_json = (
        '{"symbol": "ab\\"c", "rank": null, "extra": [{"a": "b"}], "supply": "x"}'
    )
    payloads = [
        valid_json[:pos] + insert + valid_json[pos + length :]
        for pos, length, insert in edits
    ]

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    messages = create_df(
        spark, [make_message(0, text.encode()) for text in payloads], MESSAGE_SCHEMA
    )
    assert_rows_equal(
        with_json_fields(messages).select("value", "well_formed"),
        [(text.encode(), is_json_object(text)) for text in payloads],
    )


def test_invalid_utf8_keys_decode_with_replacement_characters(spark):
    keys = [b"a\xffb", b"\xe2\x82", b"\xc3\xa9", b""]
    messages = create_df(
        spark, [make_message(0, None, key=key) for key in keys], MESSAGE_SCHEMA
    )
    expected = [(key.decode(errors="replace"),) for key in keys]
    assert_rows_equal(decode_messages(messages).select("symbol_key"), expected)


def test_recover_quotes_uses_only_complete_valid_fields(spark):
    prefix = '{"symbol": "a", "timestamp": "2025-02-10T00:01:00", '
    values = [
        prefix + '"priceUsd": "12.5", "supply": "1000',
        prefix + '"priceUsd": "12.',
        prefix + '"priceUsd": "$12.50"}',
        '{"symbol": null, "timestamp": "1739145720000", "PRICEUSD": "3", "supply": "7"}',
        '{"symbol": "a", "priceUsd": "4"}',
    ]
    rows = [
        make_message(offset, value.encode(), key=b"keyed")
        for offset, value in enumerate(values)
    ]
    messages = create_df(spark, [*rows, make_message(9, None)], MESSAGE_SCHEMA)
    recovered = recover_quotes(with_rejection_reason(with_parsed_quote(messages)))
    assert_rows_equal(
        recovered.select(
            "offset_no", "reason", "symbol", "quote_time", "priceUsd", "supply"
        ),
        [
            (0, "malformed", "a", time_at(1), 12.5, None),
            (3, "no_symbol", "keyed", time_at(2), 3.0, 7.0),
        ],
    )


def test_recover_quotes_reads_only_top_level_fields(spark):
    time_field = '"timestamp": "2025-02-10T00:00:00"'
    nested = '"meta": {"symbol": "other", "priceUsd": "999"'
    cases = {
        f'{{{nested}}}, "symbol": "own", {time_field}, "priceUsd": "1", "supply": "5': (
            "own",
            1.0,
        ),
        f'{{"symbol": "own", {time_field}, "priceUsd": 2, {nested}': ("own", 2.0),
        f'{{"symbol": "caf\\u00e9 \\"}}", {time_field}, "priceUsd": "3"': (
            'caf\xe9 "}',
            3.0,
        ),
        f'{{"symbol": "own", {time_field}, "priceUsd": "1", "priceUsd": "4", "rank"': (
            "own",
            4.0,
        ),
        f'[{{"symbol": "own", {time_field}, "priceUsd": 5}}, {{"symbol": "other"}}]': (
            "own",
            5.0,
        ),
        f'{{"symbol": "own", {time_field}, {nested}}}, "priceUsd": 67': None,
    }
    rows = [make_message(0, value.encode(), key=b"wrong") for value in cases]
    recovered = recover_quotes(
        with_rejection_reason(with_parsed_quote(create_df(spark, rows, MESSAGE_SCHEMA)))
    )
    assert_rows_equal(
        recovered.select("symbol", "priceUsd"), filter(None, cases.values())
    )


@pytest.mark.parametrize("junk", ['],"x":[1', '],"closed":true}'])
def test_poll_body_with_trailing_garbage_produces_no_messages(spark, junk):
    polls = create_df(
        spark, [make_poll(1, '{"data": [{"id": "a"}]}' + junk)], POLL_SCHEMA
    )
    assert quote_messages(polls).isEmpty()


def test_quote_message_has_all_fields_in_order(spark):
    asset = {
        "id": 'q"\\\n\xe9',
        "symbol": "TICK",
        "rank": 3,
        "priceUsd": " n/a",
        "name": "Q",
    }
    polls = create_df(
        spark, [make_poll(1, [asset], time_at(microseconds=120))], POLL_SCHEMA
    )
    ((key, value),) = collect_rows(quote_messages(polls).select("key", "value"))
    expected = dict.fromkeys(QUOTE_FIELDS) | {
        "symbol": asset["id"],
        "timestamp": "2025-02-10T00:00:00.000120",
        "rank": "3",
        "priceUsd": " n/a",
    }
    assert key.decode() == asset["id"]
    assert list(json.loads(value).items()) == list(expected.items())


def test_line_protocol_escapes_names_and_omits_non_finite_values(spark):
    time = datetime(1970, 1, 1, 0, 0, 1, 5)
    point = (
        "m 1,=",
        'a b,c=d\n\t\r\\"',
        time,
        -7,
        1.5,
        nan,
        inf,
        -2.0,
        0.0,
        1e21,
        -inf,
    )
    ((line,),) = collect_rows(
        create_df(spark, [point], POINT_SCHEMA).select(point_line())
    )
    assert line == (
        r"m\ 1\,=,symbol=a\ b\,c\=d\n\t\r\" "
        "changePercent24Hr=-2.0,priceUsd=1.5,rank=-7i,supply=1.0E21,vwap24Hr=0.0 1000005000"
    )
