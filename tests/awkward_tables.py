"""Small tables of edge cases that jobs commonly mishandle. All values are synthetic.

Covers key skew (one id has over a third of the rows), every missing-value representation in every
field, ties, constant and single-row groups, extreme values, corrupt messages and malformed CSV.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from tests.support import START, date_at_offset
from vitalsieve.schema import FIELDS, MEASURES
from vitalsieve.sources.history import EXPORT_COLUMNS

NAN, INF = float("nan"), float("inf")
MISSING_VALUES = [None, "", "NaN", '"NaN"']
EDGE_CASE_IDS = [*MISSING_VALUES, "nan", " ", "W1", "é", "é", "～", "\U0001f600"]
EDGE_CASE_NUMBERS = [
    *MISSING_VALUES,
    " 7 ",
    "+.5",
    "1e3",
    "1e20",
    "1e999",
    "12,5",
    "Infinity",
    "1d",
    "-0.0",
    "٣",
]
EDGE_CASE_DATES = [
    *MISSING_VALUES,
    "2024-02-30",
    "2024-3-9",
    "2024",
    " 2024-03-10T02:30:00 ",
    "09/03/2024",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "hourly_readings": _generate_feed_rows(rng),
        "stored_readings": _generate_stored_readings(rng),
        "wire_readings": 2
        * [_stringify_reading(rng, r) for r in _generate_readings(rng, hours=20)],
        "reading_messages": _generate_broker_records(rng, ["vitals", "vitals_text"]),
        "signal_messages": _add_redeliveries(
            _generate_broker_records(rng, ["heart", "activity", "sleep", "Heart"])
        ),
        "history_lines": _generate_history_lines(rng),
        "events": _generate_events(rng),
    }


def _generate_readings(
    rng: random.Random, hours: int, first_day: int = 0
) -> list[dict]:
    readings = []
    for hour_offset in range(hours):
        active_ids = [
            w for w in ("w1", "w2", "w3") if rng.random() < (0.95 if w == "w1" else 0.4)
        ]
        for wearer_id in [*active_ids, "hot", "hot", rng.choice(EDGE_CASE_IDS)]:
            steps = rng.choice(
                [0, 0, 10, 20, 30, rng.randrange(900), rng.randrange(900)]
            )
            reading = {
                "id": wearer_id,
                "temperature": round(rng.gauss(-1, 1), 1),
                "date": date_at_offset(first_day + hour_offset // 24),
                "hour": float(hour_offset % 24),
                "calories": rng.gauss(70 + steps / 20, 5),
                "distance": steps * rng.uniform(0.6, 0.8),
                "bpm": (
                    70.1
                    if wearer_id == "w1" and 10 < hour_offset < 40
                    else rng.gauss(75, 8)
                ),
                "steps": steps,
                "age": rng.choice(
                    ["<30", "<30", ">=30", "less30", "≥30", *MISSING_VALUES]
                ),
                "gender": rng.choice(
                    ["MALE", "FEMALE", "FEMALE", "male", rng.choice(MISSING_VALUES)]
                ),
                "bmi": (
                    None
                    if wearer_id == "w3"
                    else rng.choice(["<19", "22-24", "nan", *MISSING_VALUES])
                ),
            }
            readings.append(
                _corrupt_reading(rng, reading, 0.02 if wearer_id == "w1" else 0.15)
            )
    return readings


def _corrupt_reading(rng: random.Random, reading: dict, rate: float) -> dict:
    corrupt_values = {
        **dict.fromkeys(MEASURES, [None, None, NAN, INF, -INF, -9999.0, 65535.0, -0.0]),
        "steps": [None, None, None, -9999, 2**31 - 1, -(2**31), 65535, 65536],
        "hour": [None, NAN, 24.0, -1.0, -0.5, 7.5, 23.999, 1e12],
        "date": [None, date(2000, 1, 1), date(1969, 12, 31)],
    }
    for name, values in corrupt_values.items():
        if rng.random() < (rate if name in MEASURES else rate / 3):
            reading[name] = rng.choice(values)
    return {**reading, **dict.fromkeys(MEASURES)} if rng.random() < rate else reading


def _generate_feed_rows(rng: random.Random) -> list[dict]:
    readings = _generate_readings(rng, hours=80)
    batch_ids = [index // 40 * 3 - 6 for index in range(len(readings))]
    for index in rng.sample(range(len(readings)), 40):
        batch_ids[index] = rng.choice(batch_ids)
    base_reading = {
        **readings[0],
        "id": "steady",
        "date": date_at_offset(1),
        "hour": 2.0,
        "steps": 5,
    }
    edge_case_batches = {
        100: [{**base_reading, "id": "alone"}],
        101: [{**base_reading, "bpm": 0.1, "calories": 7.0}] * 30
        + [{**base_reading, "bpm": 0.1}],
        102: [
            {**base_reading, "id": "pulseless", "bpm": None, "calories": NAN, "bmi": ""}
        ]
        * 3,
        103: [dict.fromkeys(FIELDS)],
    }
    for batch_id, batch_rows in edge_case_batches.items():
        readings, batch_ids = readings + batch_rows, batch_ids + [batch_id] * len(
            batch_rows
        )
    reading_nos = [
        *range(-50, 150),
        *range(65_500, 65_600),
        *range(2**41, 2**41 + 2**28, 2**19),
    ]
    return [
        {
            "reading_no": reading_no,
            "batch_id": batch_id,
            "arrived_at": START
            + timedelta(hours=batch_id, seconds=rng.choice([0, 0, 0.5, 90])),
            **reading,
        }
        for reading_no, batch_id, reading in zip(
            rng.sample(reading_nos, len(readings)), batch_ids, readings
        )
    ]


def _generate_stored_readings(rng: random.Random) -> list[dict]:
    readings = _generate_readings(rng, hours=60, first_day=-15) + _generate_readings(
        rng, 110, first_day=-2
    )
    documents = []
    for index, reading in enumerate(readings):
        required_defaults = {"id": "", "date": date_at_offset(0), "hour": 99.0}
        document = {
            **required_defaults,
            **{k: v for k, v in reading.items() if v is not None},
        }
        midnight = datetime.combine(document["date"], datetime.min.time())
        if 0 <= document["hour"] < 24 and rng.random() < 0.95:
            document["time"] = midnight + timedelta(hours=int(document["hour"]))
        if "steps" in document:
            document["steps"] += rng.choice([0.0, 0.0, 0.0, 0.75, NAN])
        written_at = START + timedelta(days=rng.randrange(2))
        documents.append(
            {"doc_no": index * 1_000 - 5, "written_at": written_at, **document}
        )
    return documents


def _stringify_reading(rng: random.Random, reading: dict) -> dict:
    stringified = {
        name: None if value is None else str(value) for name, value in reading.items()
    }
    for name in (*MEASURES, "hour", "date"):
        if rng.random() < 0.1:
            stringified[name] = rng.choice(
                EDGE_CASE_DATES if name == "date" else EDGE_CASE_NUMBERS
            )
    return stringified


def _generate_broker_records(rng: random.Random, topics: list[str]) -> list[dict]:
    readings = []
    for reading in _generate_readings(rng, hours=50):
        measures = {
            k: v for k, v in reading.items() if k in MEASURES and v not in (INF, -INF)
        }
        overrides = rng.choice(
            [{}, measures, {"bmi": NAN, "BPM": 1}, {"id": 7, "on": {"bpm": [1]}}]
        )
        readings.append({**_stringify_reading(rng, reading), **overrides})
    payloads = [None, b"", b" ", b"[]", b"[{}]", b"null", b"[3, 1]", b"[null]"]
    payloads += [b"\x9c\xfe", b"[{}] x"]
    payloads.append(json.dumps(readings[0]).encode())
    payloads.append(json.dumps(readings[:3]).encode()[:-9])
    while readings:
        size = rng.choice([1, 2, 4, 25])
        payloads.append(json.dumps(readings[:size], ensure_ascii=size > 2).encode())
        readings = readings[size:]
    payloads += [payloads[-1]] * 20 + rng.sample(payloads, 10)
    rng.shuffle(payloads)
    offsets = sorted(
        rng.sample([*range(50), *range(65_520, 65_560), 2**45], len(payloads))
    )
    return [
        {
            "msg_offset": offset,
            "topic": rng.choice(topics),
            "msg_partition": rng.choice([0, 0, 0, 1]),
            "msg_time": START
            + timedelta(hours=rng.randrange(0, 60, 2), microseconds=1),
            "msg_key": rng.choice([None, b"", b"site-\xff"]),
            "msg_value": payload,
        }
        for offset, payload in zip(offsets, payloads)
    ]


def _add_redeliveries(records: list[dict]) -> list[dict]:
    return records + records[::5] + records[::10]


def _generate_history_lines(rng: random.Random) -> list[dict]:
    header = ",".join(["", *EXPORT_COLUMNS])
    lines = [
        "",
        "1,too,short",
        "," * 19,
        "," * 18,
        '1,un"quoted' + "," * 17,
        '"open' + "," * 18,
    ]
    for index, reading in enumerate(_generate_readings(rng, hours=40)):
        record = {
            **_stringify_reading(rng, reading),
            "workout": rng.choice(["walk, cycle", "NaN", ""]),
            "remark": rng.choice(["", "", '"', 'said "ok" \\', " # 🏃 ", '\\",']),
            "temperature": reading["temperature"] if index % 4 == 0 else "",
        }
        if index < 12 or reading["date"] in (date(2000, 1, 1), date(1969, 12, 31)):
            record["calories"] = ""
        if index % 3 == 0:
            record.update(date=str(date_at_offset(1)), hour="2.5")
        buffer = io.StringIO()
        row_index = rng.choice([index, index, "", "-1", "007", "1.0", "9" * 20])
        csv.writer(buffer, lineterminator="").writerow(
            [row_index, *map(record.get, EXPORT_COLUMNS)]
        )
        lines.append(buffer.getvalue())
    files = [[header, *lines[::2], lines[-1]], [header, *lines[1::2], header]]
    return [
        {"file_no": file_no, "line_no": line_no, "line_text": text}
        for file_no, file_lines in enumerate(files)
        for line_no, text in enumerate(file_lines, start=1)
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    events = [
        {
            "event_id": rng.randrange(50),
            "ts": rng.choice([None, START, START + timedelta(hours=26.5)]),
            "event_type": rng.choice([None, "", "click", "click", "click"]),
            "value": rng.choice(
                [None, NAN, INF, 1e6, *(rng.random() for _ in range(12))]
            ),
        }
        for _ in range(200)
    ]
    return [*events, *events[:20], {"event_id": 1, "event_type": "no values"}]
