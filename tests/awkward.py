"""Small test tables with many ties, boundary values and edge cases.

All data is synthetic, including the deliberately corrupted messages and poll bodies.
Timestamps lie on a coarse grid with up to one microsecond of jitter, so they fall exactly on
boundaries and just to either side.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from tests.rows import time_at, make_message, make_poll, make_quote, write_tables
from tickloom.plans.defaults import LEAD_SYMBOL
from tickloom.schemas import DOUBLE_FIELDS, MEASUREMENT, NUMERIC_FIELDS

SYMBOLS = [LEAD_SYMBOL, LEAD_SYMBOL, "Zorvanium", " ", 'a b,c="d"', "～", "\U0001f600"]
EDGE_CASE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1970, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2262, 1, 1),
]
INVALID_TIMES = [
    None,
    "",
    "2025-02-30T00:00:00",
    "2025-02-09 10:00:00",
    "2025-02-09T10:00:00\n",
]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0, -2.0]
EDGE_CASE_TEXTS = [
    "",
    "n/a",
    " 7 ",
    "1e2",
    "1.9",
    ".",
    "0x1p3",
    "-Inf",
    "4f",
    "9" * 11,
    True,
    [1],
    2,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b'{"symbol": "cut',
    b'{"symbol": "x"} 1',
    b'{"a": "\xff"}',
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    archive = _archive(rng)
    messages = _generate_messages(rng, archive)
    return write_tables(
        output_dir,
        quote_archive=archive,
        quote_messages=messages,
        quote_points=_generate_points(rng, archive),
        asset_polls=_polls(rng),
        delivery_reports=_generate_reports(rng, messages),
        dashboard_panels=_generate_panels(rng),
        panel_views=_generate_views(rng),
    )


def _random_grid_time(
    rng: Random, first_hour: int, last_hour: int, step_minutes: int
) -> datetime:
    minutes = rng.randrange(60 * first_hour, 60 * last_hour + 1, step_minutes)
    return time_at(minutes, microseconds=rng.choice([0, 0, 0, 1, -1]))


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.08):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_quote(rng: Random, time: datetime) -> dict:
    """Generate a quote from an exactly repeating price cycle shared by all assets."""
    base_price = [100.0, 95.0, 100.0, 105.0, 103.0][time.hour % 5]
    fields = {
        name: _maybe_edge_case(rng, 10.0, [20.0, *EDGE_CASE_NUMBERS], 0.2)
        for name in DOUBLE_FIELDS[1:]
    }
    return make_quote(
        _maybe_edge_case(rng, rng.choice(SYMBOLS), [None, ""]),
        _maybe_edge_case(
            rng, time, [*EDGE_CASE_TIMES, *INVALID_TIMES, f"{time:%Y-%m-%dT%H:%M:%S}.0"]
        ),
        _maybe_edge_case(rng, base_price, [150.0, 99.0, *EDGE_CASE_NUMBERS]),
        rank=rng.choice([None, 0, 1, 10, 11, 20, 20, 21]),
        **fields,
    )


def _archive(rng: Random) -> list[dict]:
    rows = [
        _generate_quote(rng, _random_grid_time(rng, -60, 0, 5)) for _ in range(1500)
    ]
    rows += [
        _generate_quote(rng, _random_grid_time(rng, -200, -160, 60)) for _ in range(200)
    ]
    rows += [make_quote("pegged", time_at(hours=-hour)) for hour in range(40)]
    rows += [
        make_quote("\tSteady", time_at(hours=-hour), 100.0 + hour % 7)
        for hour in range(121)
    ]
    rows += [make_quote("steady", time_at(), 1.0)]
    return rows + rng.sample(rows, 100) + [{}, {}]


def _generate_messages(rng: Random, archive: list[dict]) -> list[dict]:
    rows = []
    offsets = {0: -3, 1: 2**20 - 60, 7: 2**40}
    for _ in range(500):
        time = _random_grid_time(rng, -2, 3, 5)
        fields = _maybe_edge_case(rng, _generate_quote(rng, time), archive)
        payload = {
            name: _maybe_edge_case(
                rng, None if field is None else str(field), EDGE_CASE_TEXTS, 0.03
            )
            for name, field in fields.items()
            if rng.random() > 0.02
        }
        json_members = json.dumps({"x": "[", **payload})[1:]
        duplicate_key_json = '{"symbol": 1, "RANK": {"a": 1, "a": 2},\n' + json_members
        partition = rng.choice(list(offsets))
        offsets[partition] += _maybe_edge_case(rng, 1, [2, 64, 200])
        rows.append(
            make_message(
                offsets[partition],
                _maybe_edge_case(
                    rng,
                    payload,
                    [*MALFORMED_PAYLOADS, *[duplicate_key_json.encode()] * 4],
                    0.12,
                ),
                time + timedelta(minutes=rng.choice([0, 0, 5, 10, -10, 15, -15])),
                partition,
                _maybe_edge_case(
                    rng, str(payload.get("symbol")).encode(), [None, b"", b"other\xff"]
                ),
            )
        )
    return rows


def _generate_points(rng: Random, archive: list[dict]) -> list[dict]:
    points = {}
    for row in [
        *rng.sample(archive, 900),
        *(_generate_quote(rng, time_at(days=-7)) for _ in range(9)),
    ]:
        if row.get("symbol") and row["timestamp"] not in INVALID_TIMES:
            point_key = {
                "measurement": _maybe_edge_case(rng, MEASUREMENT, ["trial"]),
                "symbol": row["symbol"],
                "point_time": datetime.fromisoformat(row["timestamp"]),
            }
            fields = {
                n: _maybe_edge_case(rng, row.get(n) or 0, [3], 0.02)
                for n in NUMERIC_FIELDS
            }
            points[tuple(point_key.values())] = point_key | fields
    return list(points.values())


def _polls(rng: Random) -> list[dict]:
    def generate_asset() -> dict:
        return {
            "id": _maybe_edge_case(rng, rng.choice(SYMBOLS), [None, "", 5]),
            "symbol": rng.choice(["ONE", None]),
            "name": rng.choice(["One", "one", None]),
            "rank": rng.choice(["1", 2, "x"]),
            "priceUsd": _maybe_edge_case(
                rng, str(rng.randrange(100)), EDGE_CASE_TEXTS, 0.2
            ),
        }

    non_objects = [None, 3, "text", '{"id": "quoted"}', [{"id": "nested"}]]
    malformed_bodies = [
        None,
        "<html>",
        '{"data": [{"id": "cut"',
        '{"data": null}',
        '{"data": "[]"}',
        "[]",
    ]
    rows = [
        make_poll(
            poll_id,
            _maybe_edge_case(
                rng,
                [
                    _maybe_edge_case(rng, generate_asset(), non_objects)
                    for _ in range(poll_id % 6)
                ],
                malformed_bodies,
                0.2,
            ),
            _maybe_edge_case(rng, _random_grid_time(rng, 70, 72, 30), EDGE_CASE_TIMES),
            _maybe_edge_case(rng, 200, [None, 500], 0.15),
            producer_id=poll_id % 3,
        )
        for poll_id in range(80)
    ]
    return rows + rng.sample(rows, 15)


def _generate_reports(rng: Random, messages: list[dict]) -> list[dict]:
    rows = [
        {
            "report_id": report_id,
            "producer_id": report_id % 2,
            "reported_at": message["logged_at"]
            + timedelta(
                minutes=rng.choice([0, 10]), microseconds=rng.choice([0, 1, -1])
            ),
            "partition_no": _maybe_edge_case(rng, message["partition_no"], [None]),
            "offset_no": _maybe_edge_case(rng, message["offset_no"], [None, -99]),
            "error": _maybe_edge_case(rng, None, ["", "Timeout", "full"], 0.15),
        }
        for report_id, message in enumerate(rng.choices(messages, k=400))
    ]
    return rows + rng.sample(rows, 30)


def _generate_panels(rng: Random) -> list[dict]:
    rows = [
        {
            "panel_id": panel_id,
            "measurement": _maybe_edge_case(rng, MEASUREMENT, [None, "trial"]),
            "field_name": _maybe_edge_case(
                rng, rng.choice(NUMERIC_FIELDS), [None, "PriceUsd"]
            ),
            "symbol": _maybe_edge_case(rng, rng.choice(SYMBOLS), [None, "unknown"]),
            "range_start": _maybe_edge_case(
                rng,
                rng.choice(["-1h", "-90m", "-300s", "-2d"]),
                [None, "1h", "-0h", "-1h\n"],
                0.2,
            ),
            "window_every": _maybe_edge_case(
                rng, rng.choice(["7m", "1h", "1w"]), [None, "123456s"], 0.2
            ),
        }
        for panel_id in range(20)
    ]
    rows[0].update(range_start="-3000w", window_every="1000w")
    return rows


def _generate_views(rng: Random) -> list[dict]:
    rows = [
        {
            "view_id": view_id,
            "panel_id": _maybe_edge_case(rng, rng.randrange(20), [None, 99]),
            "viewed_at": _random_grid_time(rng, -10, 0, 30),
        }
        for view_id in range(400)
    ]
    return rows + rng.sample(rows, 20)
