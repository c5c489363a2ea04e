"""Small synthetic tables in which nearly every row covers an edge case.

The malformed JSON, timestamps and numbers are intentional.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone

from seasonbook.functions.measures import MEASURES
from tests.building import (
    activity,
    entry,
    make_export,
    make_page,
    make_upload_attempt,
    make_stress_response,
    make_ledger_rows,
    weight,
)

ATHLETES = [1, 1, 1, 2, 2, 3, 4, -5]
TYPE_KEYS = [
    *("road_biking", "gravel_cycling", "running") * 3,
    *(
        "basketball",
        "cycling",
        "walking",
        "hiking",
        "strength_training",
        "virtual_ride",
    ),
    *("yoga", "Running", "running ", "", "ｙoga", "🏓", None),
]
UNPARSEABLE_START_TIMES = [
    *(
        None,
        "",
        "soon",
        "2024-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "0000-01-01 10:00:00",
    ),
    *("2024-05-01", "2024-05-01 10:00", "2024-5-1 10:00:00", "2024-05-01 24:00:00"),
    *("2024-05-01 23:59:60", " 2024-05-01 10:00:00", "2024-05-01 10:00:00\n"),
    *("2024-05-01 10:00:00Z", "2024-05-01 10:00:00.", "2024-05-01 10:00:00.1234567"),
]
EDGE_CASE_START_TIMES = [
    *("2024-03-31 02:30:00", "2024-09-08 00:30:00", "2024-10-27T02:30:00.5"),
    *("2024-02-29 23:59:59.999999", "2024-12-31 23:30:00", "2025-01-01 00:00:00"),
    *("2000-01-01 00:00:00", "1969-12-31 23:10:00.25", "1400-06-01 12:00:00"),
]
TITLES = [
    *("Training", "🏀", "A vs B (Heim)", "Cup (Auswärts)", "Basketballtraining") * 3,
    *(
        'Basketball "open"\n| court',
        "  Training ",
        "Training \N{FULLWIDTH TILDE}",
        "Training 🏆",
    ),
    *("Krafttraining", "basketball", "(Auswa\N{COMBINING DIAERESIS}rts)", "Heim"),
    *("Dentist", "", None),
]
INVALID_TIMES = [
    None,
    "",
    "open",
    "2025-13-41T19:00:00Z",
    "2025-03-01T19:00:00",
    "2025-03-01 19:00:00Z",
]
INVALID_BODIES = [
    *(
        None,
        "",
        " \n\t",
        "null",
        "3",
        '"[]"',
        "{}",
        '{"error": "quota"}',
        "[null]",
        "[[]]",
    ),
    *(
        '[{"duration": 1}, 2]',
        '[{"duration": 1}',
        '[{"duration": 1}] x',
        "[][]",
        "[]]",
        "[],[]",
    ),
]
WEIGHT_READINGS = [
    "81500",
    "79999.5",
    "82.5",
    "0",
    "300",
    "301",
    "-70",
    "+75",
    "80,5",
    "8e1",
    " 80",
    "",
    None,
]
SESSION_DAYS = ["2024-10-26", "2024-12-30", "2025-03-29", "2025-12-24", "2025-12-30"]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    log = _make_activity_log(rng)
    event_ids = [f"e{i}" for i in range(60)] + ["", "E1", "e1 "]
    upload_attempts = [
        make_upload_attempt(
            rng.choice(event_ids[:25]),
            rng.choice([200, 299, 199, 300, 429, 500, 500, None]),
            f"2025-06-0{rng.randint(1, 3)}",
            athlete_id=rng.choice(ATHLETES),
            error_text=rng.choice([None, "", "too many requests"]),
        )
        for _ in range(150)
    ]
    weights = [
        weight(
            _random_timestamp(rng).date().isoformat(),
            rng.choice(WEIGHT_READINGS),
            f"2026-01-0{rng.randint(1, 2)}",
            athlete_id=rng.choice(ATHLETES),
        )
        for _ in range(90)
    ]
    ledger = [
        make_ledger_rows(*rng.choices(event_ids, k=12), athlete_id=athlete)
        for athlete in (1, 2, 99)
    ]
    return {
        "activity_log": log,
        "activity_exports": _with_duplicates(rng, _make_exports(rng, log)),
        "athlete_settings": [
            {"athlete_id": 1, "time_zone": "Asia/Kolkata", "resting_kcal": 1800},
            {"athlete_id": 2, "time_zone": "+02:00", "fallback_kg": 72.5},
            {"athlete_id": 3, "time_zone": "america/new_york", "fallback_kg": math.nan},
            {"athlete_id": 4, "time_zone": "Pacific/Kiritimati", "resting_kcal": 0},
        ],
        "calendar_pages": _with_duplicates(rng, _make_pages(rng, event_ids)),
        "weight_days": _with_duplicates(
            rng, [*weights, weight("2025-03-30", None, total_average=None)]
        ),
        "stress_days": _with_duplicates(rng, _make_stress_days(rng)),
        "sync_ledger": [row for rows in ledger for row in rows],
        "upload_results": _with_duplicates(rng, upload_attempts),
    }


def make_boundary_value_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables extended with boundary values for each data type."""
    tables = make_edge_case_tables()
    rng = random.Random(0)
    numbers = [math.inf, -math.inf, 1.7e308, 1e19, 5e-324, -0.0, 60.0]
    start_times = [
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59.999999",
        "2025-03-30 10:00:00",
    ]
    tables["activity_log"] += [
        activity(
            rng.choice(start_times),
            kind="road_biking",
            log_year=rng.choice([1, 2024, 2025, 9999]),
        )
        | {name: rng.choice(numbers) for name in MEASURES}
        | {"seq": seq, "athlete_id": rng.choice([1, 30, 2**63 - 1])}
        for seq in (-(2**63), 2**63 - 1, *range(10**12, 10**12 + 200))
    ]
    boundary_events = [
        entry("decade", start="2025-03-30T10:00:00Z", end="2035-01-01T00:00:00Z"),
        entry("first", start="0001-01-02T00:00:00+14:00"),
        entry("last", start="9999-12-30T22:00:00-12:00"),
    ]
    tables["calendar_pages"].append(make_page(*boundary_events))
    tables["weight_days"].append(weight("2025-03-30", "9" * 400, "2027-01-01"))
    tables["stress_days"].append(
        make_stress_response("2025-03-30", [[-(2**63), 5], [2**63 - 1, 5], [0, 5]])
    )
    return tables


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(all_rows, len(all_rows))


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random 15-minute-aligned timestamp near a DST transition or year boundary."""
    day = datetime.fromisoformat(rng.choice(SESSION_DAYS)).replace(tzinfo=UTC)
    return day + timedelta(minutes=15 * rng.randrange(4 * 60))


def _random_measure(
    rng: random.Random, step: float, max_steps: int, *edge_values: float
) -> float | None:
    if rng.random() < 0.2:
        return rng.choice([None, math.nan, 0.0, -step, *edge_values])
    return step * rng.randint(1, max_steps)


def _make_activity_log(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        winter_ts = datetime(rng.choice([2023, 2024, 2025]), 1, 1) + timedelta(
            hours=rng.randrange(1700)
        )
        start_ts = rng.choice([winter_ts, winter_ts, _random_timestamp(rng)])
        start_times = rng.choices(
            [[f"{start_ts:%F %T}"], EDGE_CASE_START_TIMES, UNPARSEABLE_START_TIMES],
            [16, 1, 1],
        )[0]
        row = activity(
            rng.choice(start_times),
            _random_measure(rng, 900.0, 12, 0.125, 1800.000001, 90_000.0),
            rng.choice(TYPE_KEYS),
            athlete_id=rng.choice(ATHLETES),
            log_year=start_ts.year,
            activity_id=rng.randrange(1500),
            activity_name=rng.choice([None, "Loop\n🚴"]),
            distance=_random_measure(rng, 2500.0, 30, 49_999.75, 50.0, 900_000.0),
            calories=_random_measure(rng, 50.5, 20, 9000.0),
            elevation_gain=_random_measure(rng, 35.0, 25, 20_000.0),
            average_speed=_random_measure(rng, 0.5, 16),
            received_at=_random_timestamp(rng).replace(hour=0, minute=0),
        )
        rows.append(row if rng.random() < 0.98 else row | {"activity_type": None})
    duplicates = [
        row
        | {"seq": -row["seq"], "activity_id": row["activity_id"] + rng.randint(0, 1)}
        for row in rng.sample(rows, 60)
    ]
    leap_year_days = [datetime(2024, 1, 1) + timedelta(days=day) for day in range(366)]
    edge_cases = [
        *(activity(f"{day:%F %T}", 600.0, athlete_id=6) for day in leap_year_days),
        activity("2025-02-28 10:00:00", 604_800.0, athlete_id=6),
        activity("2025-02-27 10:20:00", 1_500_000.0, athlete_id=6),
        activity("2024-06-01 10:00:00", None, athlete_id=7),
        activity("2025-01-01 10:00:00", -60.0, athlete_id=7),
        activity("2024-06-01 10:00:00", -60.0, athlete_id=8, distance=-100.0),
        activity("2025-06-01 10:00:00", -60.0, athlete_id=8),
        activity("2023-06-01 10:00:00", athlete_id=9),
        activity("never", athlete_id=9, log_year=2024),
        activity("2000-01-01 00:00:00", athlete_id=9, log_year=2025),
    ]
    return rng.sample(
        rows + duplicates + edge_cases, len(rows + duplicates + edge_cases)
    )


def _make_exports(rng: random.Random, log: list[dict]) -> list[dict]:
    def to_export_record(row: dict) -> dict:
        fields = {
            "activityId": row["activity_id"],
            "activityName": row.get("activity_name"),
            "activityType": {"typeKey": (row["activity_type"] or {}).get("type_key")},
            "startTimeLocal": row["start_time_local"],
            "duration": row["duration"],
            "distance": row.get("distance"),
            "calories": row.get("calories"),
            "elevationGain": row.get("elevation_gain"),
            "averageSpeed": row.get("average_speed"),
            "laps": [{"duration": 1, "averageSpeed": 2}],
        }
        if rng.random() < 0.3:
            fields[rng.choice(list(fields))] = rng.choice(
                ["12", 12, 1.5, True, [1], {}, None]
            )
        non_nan_fields = [
            (name, value) for name, value in fields.items() if value is not math.nan
        ]
        return dict(rng.sample(non_nan_fields, len(non_nan_fields)))

    def make_request() -> dict:
        return {
            "athlete_id": rng.choice([1, 2, 9, 20, 21, 22]),
            "log_year": rng.choice([2024, 2025]),
        }

    rows = [
        make_export(body, f"2026-01-0{rng.randint(1, 4)}", **make_request())
        for body in INVALID_BODIES
    ]
    for _ in range(24):
        request = make_request()
        matching_rows = [row for row in log if request.items() <= row.items()]
        sampled_rows = rng.choices(matching_rows or log, k=rng.choice([0, 1, 40, 40]))
        body = json.dumps(
            [to_export_record(row) for row in sampled_rows],
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, 1]),
        )
        rows.append(
            make_export(f" {body}\n", f"2026-01-0{rng.randint(2, 3)}", **request)
        )
    return [
        *rows,
        make_export([], athlete_id=3),
        make_export([], athlete_id=23),
        make_export([{}], athlete_id=24),
    ]


def _make_pages(rng: random.Random, event_ids: list[str]) -> list[dict]:
    def format_timestamp(timestamp: datetime) -> str | None:
        if rng.random() < 0.06:
            return rng.choice(INVALID_TIMES)
        offset = timezone(timedelta(minutes=rng.choice([0, 60, 330, -300])))
        return timestamp.astimezone(offset).isoformat().replace("+00:00", "Z")

    base_events = {
        event_id: (_random_timestamp(rng), rng.choice(TITLES))
        for event_id in [*event_ids, None]
    }

    def make_random_entry() -> dict | None:
        event_id = rng.choice(list(base_events))
        start, title = base_events[event_id]
        start = _random_timestamp(rng) if rng.random() < 0.1 else start
        title = rng.choice(TITLES) if rng.random() < 0.15 else title
        seconds = rng.choice([5400] * 8 + [0, -60, 10_800, 200_000, 5400.25])
        end = start + timedelta(seconds=seconds)
        start -= timedelta(microseconds=rng.choice([0] * 15 + [1]))
        row = entry(event_id, title, format_timestamp(start), end=format_timestamp(end))
        return rng.choices([row, row | {"end_at": None}, None], [40, 1, 1])[0]

    tokens = [None, None, None, "", *"abcdefghijklmn"]
    return [make_page(entries=None), make_page()] + [
        make_page(
            *(make_random_entry() for _ in range(rng.randrange(14))),
            fetched_at=_random_timestamp(rng).replace(hour=12, minute=0),
            athlete_id=rng.choice(ATHLETES),
            page_token=rng.choice(tokens),
            next_page_token=rng.choice(tokens),
        )
        for _ in range(110)
    ]


def _make_stress_days(rng: random.Random) -> list[dict]:
    rows = [
        make_stress_response("2025-03-30", None),
        make_stress_response("2025-03-30", []),
    ]
    for _ in range(220):
        start_ts = _random_timestamp(rng)
        level = rng.randrange(10, 90)
        points = []
        for step in range(rng.randrange(60)):
            ts_ms = (
                round(start_ts.timestamp() * 1000)
                + 180_000 * step
                + rng.choice([0] * 8 + [-1, 1])
            )
            edge_cases = [
                None,
                [],
                [ts_ms],
                [ts_ms, None],
                [None, 50],
                [ts_ms, 0],
                [ts_ms, -1],
                [ts_ms, level, 7],
            ]
            points.append(
                rng.choice(edge_cases)
                if rng.random() < 0.1
                else [ts_ms, level + step % 3]
            )
        day = (start_ts + timedelta(hours=1)).date().isoformat()
        athlete_id = rng.choice(ATHLETES)
        for payload in (points[: len(points) // 2], points + points[:2]):
            fetched_at = _random_timestamp(rng).replace(hour=12, minute=0)
            rows.append(
                make_stress_response(
                    day, payload, athlete_id=athlete_id, fetched_at=fetched_at
                )
            )
    return rows
