"""Synthetic archives for edge-case testing. Many rows are deliberately malformed."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from isotherm.schema import NUMERIC_FIELDS, READING_FIELDS
from isotherm.sources.archive import SCHEMAS
from tests.building import (
    HEADER,
    csv_line,
    utc_timestamp,
    payload,
    make_reading,
    write_table,
)

_DAY = 86_400
_DEVICE_IDS = [7.7135e15] * 4 + [
    3.0849e15,
    4.1322e15,
    5.5647e15,
    6.9972e15,
    9.0376e15,
    12.0,
]

# Traffic bursts straddle the midnight boundaries at which the query plans partition their input.
_BURST_OFFSETS = [day * _DAY for day in (-2, 0, 1, 4, 7, 8, 10, 11)]

_MODELS = [
    (-4, utc_timestamp(-_DAY), -15.0, 0.0, 0.5, 0.0),
    (2, utc_timestamp(4 * _DAY), -17.0, 1e-10, 0.54, 1e-17),
    (3, utc_timestamp(4 * _DAY), -17.7, 0.0, 0.555, 0.0),
    (9, utc_timestamp(_DAY), -18.4, 8e-10, 0.546, -1.5e-17),
]


def _reading(rng: random.Random) -> dict:
    choice = rng.choice
    if rng.random() < 1 / 3:
        return make_reading(30, choice([20.0, 20.0, 31.5]), _DEVICE_IDS[0])
    device = choice(_DEVICE_IDS)
    seconds = (
        choice(_BURST_OFFSETS) + 30 * rng.randrange(-70, 70) + choice([0, 0, 0.25])
    )
    is_stuck = device == 12.0 or (
        device == _DEVICE_IDS[0] and abs(seconds - 4 * _DAY) < 1_500
    )
    temp_c = (
        0.0
        if is_stuck
        else round(device % 37 - 10 + rng.gauss(0, 1) + choice([0] * 20 + [9]), 1)
    )
    fields = make_reading(seconds, temp_c, device)
    day, month, rest = fields["timestamp_utc"].split("/")
    corruptions = [
        {choice(READING_FIELDS): None},
        {choice(NUMERIC_FIELDS): choice([math.nan, math.inf, -math.inf])},
        {
            "timestamp_epoch": choice(
                [112.0, fields["timestamp_epoch"] * 1000, 1e9, 4e9]
            )
        },
        {
            "timestamp_utc": choice(
                [
                    "",
                    " ",
                    "31/2/2023 0:00",
                    f"{month}/{day}/{rest}",
                    f"{day}/{month}/{rest}:07",
                ]
            )
        },
        {
            "timestamp_utc": choice([" {} ", "\t{}", " {}"]).format(
                fields["timestamp_utc"]
            )
        },
        *[{"temp_f": fields["temp_f"] + 4}] * 8,
    ]
    return fields | choice(corruptions + [{}] * 20)


def _random_payload(rng: random.Random) -> bytes | None:
    fields = _reading(rng)
    text = json.dumps(fields)
    edge_cases = [
        None,
        b"",
        b"\xff#\xfe",
        text[:-9],
        f"[{text}]",
        f"{text} {text}",
        text.replace("temp_c", "TEMP_C"),
        fields | {"temp_f": "68"},
        {"board": {"temp_c": 55}} | fields,
        json.dumps(fields, indent=1).replace("/", "\\/"),
    ]
    return payload(rng.choice(edge_cases + [text] * 50))


def _lines(rng: random.Random, count: int, extra_edge_cases: list[str]) -> list[tuple]:
    rows = []
    for file_name, num_lines in (
        ("big export.csv", count),
        ("a=b%20.csv", count // 4),
        ("empty.csv", 0),
    ):
        lines = [HEADER]
        for _ in range(num_lines):
            text = (
                csv_line(_reading(rng)).replace("nan", "NaN").replace("inf", "Infinity")
            )
            timestamp, numbers = text.split(",", 1)
            edge_cases = [
                "",
                " \t",
                ",,,,",
                text.rsplit(",", 2)[0],
                f'"{timestamp}",{numbers}',
                *extra_edge_cases,
            ]
            lines.append(rng.choice(edge_cases + [text] * 60) + rng.choice(["\r", ""]))
        rows += [(file_name, line_no, text) for line_no, text in enumerate(lines, 1)]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _random_predictions(rng: random.Random, count: int) -> list[tuple]:
    choice, rows = rng.choice, []
    for row_id in rng.sample(range(2**33, 2**34), count):
        insert_ts = (
            60
            if rng.random() < 1 / 3
            else choice(_BURST_OFFSETS) + 20 * rng.randrange(-40, 40)
        )
        event_ts = insert_ts // 60 * 60 - choice(
            [0, 0, 0, 60, 300, 600, 900, 90 * _DAY, -120]
        )
        actual = choice([math.nan, math.inf] + [round(rng.gauss(20, 9), 1)] * 40)
        predicted = choice(
            [-math.inf, 20.0] + [actual + round(rng.gauss(0, 0.5), 1)] * 40
        )
        retry_delay = choice([0, 0, 0, 0.5, 1.5])
        rows.append(
            (
                row_id,
                utc_timestamp(event_ts),
                actual,
                predicted,
                insert_ts // 5,
                utc_timestamp(insert_ts + retry_delay),
            )
        )
    return rows


def _documents(rng: random.Random, predictions: list[tuple]) -> list[tuple]:
    temps_by_ts = {
        ts: (actual, predicted)
        for _, ts, actual, predicted, *_ in sorted(predictions)[::3]
    }
    temps_by_ts |= {
        ts + timedelta(days=400): (1.0, 2.0) for ts in list(temps_by_ts)[:5]
    }
    temps_by_ts |= {
        ts: (None, temps_by_ts[ts][1]) for ts in rng.sample(list(temps_by_ts), 9)
    }
    return [
        (f"{ts:%Y-%m-%dT%H:%M:%S}.000Z", ts, *temperatures)
        for ts, temperatures in temps_by_ts.items()
    ]


def _write(folder: Path, tables: dict[str, list[tuple]], files: int) -> str:
    for name in SCHEMAS:
        for part in range(files):
            write_table(
                folder / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                tables.get(name, [])[part::files],
            )
    return str(folder)


def make_dirty_archive(folder: Path, seed: int = 7) -> str:
    """Write shuffled, dirty, multi-file tables, skewed so a third of the rows share one measurement or batch."""
    rng = random.Random(seed)
    readings = [
        (reading_id, *map(_reading(rng).get, READING_FIELDS))
        for reading_id in rng.sample(range(-(2**40), 2**60), 4_000)
    ]
    send_times = sorted(
        rng.choice(_BURST_OFFSETS) + 60 * rng.randrange(-9, 9) for _ in range(3_000)
    )
    messages = [
        (
            i * 977,
            max(i % 5 - 1, 0),
            i // 5 * 2 + i % 2,
            utc_timestamp(send_time),
            _random_payload(rng),
        )
        for i, send_time in enumerate(send_times)
    ]
    predictions = _random_predictions(rng, 3_000)
    training_edge_cases = [
        HEADER,
        "x,1701648000,72.5F,ERR,12",
        'x,1701648000, ,"20,5",12',
        "x,1701648000,68,20,12,extra",
    ]
    tables = {
        "readings": readings,
        "topic_messages": messages,
        "training_lines": _lines(rng, 900, training_edge_cases),
        "replay_lines": _lines(rng, 900, []),
        "stored_predictions": predictions,
        "index_documents": _documents(rng, predictions),
        "sync_cursor": [(utc_timestamp(-9 * _DAY),), (utc_timestamp(-2 * _DAY),)],
        "saved_models": list(_MODELS),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return _write(folder, tables, files=3)


def make_empty_archive(folder: Path) -> str:
    """Write an archive for a new deployment, with saved models and a sync cursor but no data."""
    return _write(
        folder, {"saved_models": _MODELS, "sync_cursor": [(utc_timestamp(),)]}, files=1
    )
