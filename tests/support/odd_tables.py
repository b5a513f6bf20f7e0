"""Small synthetic input tables with a high density of edge cases."""

import hashlib
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from random import Random

from obsflow.plans.models import LIFETIME_METRICS
from obsflow.sources.schemas import MEASURES
from tests.support.rows import (
    Record,
    make_response_body,
    city,
    make_feed_record,
    march,
    make_reading,
    make_response,
)

HOT_CITY = "Busy Harbour"
RUN_TIMES = (march(21), march(22), march(25))

_CITIES_WITH_READINGS = [
    city(HOT_CITY, 48.1, 11.5),
    # One city with three spellings, and one in two Unicode normalisation forms.
    city("Alba", 48.2, 11.6),
    city("alba", 48.2, 11.6),
    city("Alba ", 48.4, 11.6),
    city("Caf\u00e9", -0.1, -0.1),
    city("Cafe\u0301", 0.0, 0.0),
    # Neighbours across the date line and across a pole.
    city("Восток", -17.0, 179.95),
    city("O'Neil, West", -17.0, -179.95),
    city("Meridian", -17.3, 180.0),
    city("Pole", 90.0, 0.0),
    city("Near Pole", 89.9, -170.0),
    city("\U0001f327" * 100, 89.9, 10.0),
    city("", 10.0, 10.0),
    city("Off the Globe", 95.0, 200.0),
]
_CITIES_WITHOUT_READINGS = [
    city("No Data", 48.0, 11.4),
    city("Unplaced", None, 3.0),
    city("x" * 101, 5.0, 5.0),
]
_UNLISTED_CITY = city("Unlisted", 48.3, 11.3)


@cache
def odd_tables() -> dict[str, list[Record]]:
    rng = Random(20240310)
    raw = _generate_raw_observations(rng)
    history = _generate_history(rng)
    return {
        "cities": _CITIES_WITH_READINGS + _CITIES_WITHOUT_READINGS,
        "raw_observations": raw,
        "legacy_observations": _generate_legacy_observations(raw),
        "feed_records": _generate_feed_records(rng, raw),
        "api_responses": _generate_responses(rng),
        "city_stats_history": history,
        "stat_lookups": _generate_lookups(rng, history),
        "quality_rules": _generate_rules(),
        "events": _generate_events(rng),
        "lineitem": _generate_line_items(rng),
    }


def _generate_measures(rng: Random) -> Record:
    """Generate low-cardinality measures so that ties are common; some are null or out of range."""
    spike = rng.choice([0] * 40 + [-35, 28, 90])
    measures = (
        round(rng.gauss(1, 2) + spike, 1),
        rng.choice([0.0, round(rng.gauss(0, 4), 2)]),
        rng.choice([-5.0, 0.0, 55.0, 71.0, 100.0, 130.0]),
        rng.choice([0.0] * 5 + [-0.2, 0.1, 0.25, 2.4]),
        rng.choice([-1.0, 0.0, 7.35, 12.0]),
    )
    return {
        name: None if rng.random() < 0.04 else x for name, x in zip(MEASURES, measures)
    }


def _generate_raw_observations(rng: Random) -> list[Record]:
    rows = []

    def add_reading(city_row: Record, ts: datetime, **measures: float | None) -> None:
        ingested_at = min(march(20), ts.replace(hour=0, minute=0) + timedelta(days=7))
        ingested_at = rng.choice(
            [ingested_at] * 30 + [None, min(march(20), ts - timedelta(hours=2))]
        )
        rows.append(
            make_reading(
                ts,
                **city_row,
                ingested_at=ingested_at,
                **_generate_measures(rng) | measures,
            )
        )

    # These hours include 02:00 on 10 March, which falls in the session time zone's DST gap.
    for city_row in [*_CITIES_WITH_READINGS[1:], _UNLISTED_CITY]:
        hour = rng.choice([-150, -150, 200])
        end = 24 * rng.choice([17, 19, 20, 20])
        while hour < end:
            add_reading(city_row, march(1, hour))
            hour += rng.choice([1] * 25 + [2, 3, 4, 7, 8, 30])

    # Hot key: a third of all rows, minutes or microseconds apart, with occasional stuck-sensor runs.
    ts, stuck_until = march(9), march(9)
    for _ in range(len(rows) // 2):
        ts += rng.choice([timedelta(microseconds=1), *map(_minutes, (1, 2, 5, 10, 24))])
        if rng.random() < 0.005:
            stuck_until = ts + timedelta(hours=rng.choice([4, 6, 9]))
        stuck_measures = (
            {"temperature_celsius": rng.choice([0.0, -0.0])} if ts < stuck_until else {}
        )
        add_reading(_CITIES_WITH_READINGS[0], ts, **stuck_measures)

    add_reading(city("One Reading", 1.0, 1.0), march(20, 23))
    add_reading(city("No Temperature", 2.0, 2.0), march(5), temperature_celsius=None)
    add_reading(city("Alba", -48.2, 11.6), march(19, 0.5))
    rng.shuffle(rows)
    return rows


def _generate_legacy_observations(raw: list[Record]) -> list[Record]:
    purged = [
        make_reading(march(-40, hour), hour - 3.0, wind_speed_kmh=None)
        for hour in range(30)
    ]
    purged.append(make_reading(march(-40), city_name="Gone"))
    superseded = [row | {"temperature_celsius": 4.0} for row in raw[:150]]
    return [row | {"ingested_at": march(10)} for row in purged + superseded]


def _generate_feed_records(rng: Random, raw: list[Record]) -> list[Record]:
    null_overrides = [
        {"city_name": None},
        {"latitude": None},
        {"longitude": None},
        {"observed_at": None},
    ]
    rows = []
    for batch_id in range(70):
        city_row = rng.choice(
            [*_CITIES_WITH_READINGS, *_CITIES_WITHOUT_READINGS, _UNLISTED_CITY]
        )
        # Some batches are received at or before the latest stored ingestion time.
        received_at = march(rng.choice([19, 20, 21, 22, 23]), rng.choice([0, 0, 13.37]))
        start = march(rng.choice([-30, 3, 10, 18, 19, 20, 21, 22]))
        batch = []
        for _ in range(rng.randint(1, 14)):
            observed_at = start + timedelta(hours=rng.randint(0, 12))
            record = make_feed_record(
                observed_at, batch_id=batch_id, received_at=received_at
            )
            batch.append(record | city_row | _generate_measures(rng))
        if rng.random() < 0.15:
            batch[-1] |= rng.choice(null_overrides)
        rows += batch * rng.choice([1, 1, 2])

    # Warm-biased forecasts from before and after the start of 4 April, most with non-null actuals.
    for day in (33, 34, 35, 36):
        for city_row in rng.sample(_CITIES_WITH_READINGS, k=4):
            rows += [
                make_feed_record(march(day, 9), 3.5, **city_row, received_at=march(day))
            ] * 2
            actual = rng.choice([None, 1.0, 2.0])
            rows.append(
                make_feed_record(
                    march(day, 9), actual, **city_row, received_at=march(day + 1)
                )
            )

    # Hot key: a third of all records update a single reading.
    for _ in range(len(rows) // 2):
        relocated_city = city(HOT_CITY, rng.random(), 0.0)
        received_at = march(22, rng.randint(0, 3))
        rows.append(
            make_feed_record(
                march(21, 6),
                rng.randint(0, 2),
                **relocated_city,
                received_at=received_at,
            )
        )

    for row in raw:
        redelivered = row | {
            "record_id": row["id"],
            "batch_id": -1,
            "received_at": march(22),
        }
        if row["city_name"] == "Alba" and row["observed_at"].date() == date(
            2024, 3, 12
        ):
            rows.append(redelivered | {"temperature_celsius": None})
        elif rng.random() < 0.005:
            rows.append(redelivered)
    rng.shuffle(rows)
    return rows


def _generate_responses(rng: Random) -> list[Record]:
    def make_body(run_at: datetime, **overrides: object) -> str:
        hourly_measures = [_generate_measures(rng) for _ in range(rng.choice([48, 72]))]
        temperatures, *other_arrays = (
            [row[name] for row in hourly_measures] for name in MEASURES
        )
        api_fields = (
            "apparent_temperature",
            "relative_humidity_2m",
            "precipitation",
            "wind_speed_10m",
        )
        start = run_at - timedelta(days=rng.choice([2, 2, 2, 12, 50]))
        return make_response_body(
            start, temperatures, **dict(zip(api_fields, other_arrays)) | overrides
        )

    def choose_body(run_at: datetime) -> str | None:
        malformed_bodies = [
            None,
            "{}",
            '<html>\n"Überlastet"</html>',
            '{"hourly": null}',
            f"[{make_body(run_at)}]",
            make_body(run_at)[:200],
            make_body(run_at, precipitation=None),
            make_body(run_at, precipitation=...),
            make_body(run_at, precipitation=["0.5"]),
            make_body(run_at, wind_speed_10m=[1, 2.5, None], snowfall=[1]),
            make_body(run_at, time=["2024-03-20T05:00", "2024-02-30T00:00"] * 3),
            make_body(run_at, time=["2024-03-20T05:00:30"] * 4),
        ]
        return (
            rng.choice(malformed_bodies) if rng.random() < 0.35 else make_body(run_at)
        )

    rows = []
    for run_at in RUN_TIMES:
        for city_row in [
            *_CITIES_WITH_READINGS,
            *_CITIES_WITHOUT_READINGS,
            _UNLISTED_CITY,
            *[_CITIES_WITH_READINGS[0]] * 8,
        ]:
            failures = rng.choices(
                [None, 400, 429, 503], k=rng.choice([0, 0, 0, 1, 2, 5])
            )
            request = {"request_id": len(rows), "city_name": city_row["city_name"]}
            fetched_at = run_at + _minutes(rng.choice([0, 5, 9.99, 17]))
            for attempt, status in enumerate([*failures, 200][:5], start=1):
                body = (
                    choose_body(run_at)
                    if status == 200
                    else status and '{"error": true}'
                )
                attempt_fields = {
                    "attempt": attempt,
                    "http_status": status,
                    "fetched_at": fetched_at,
                }
                rows += [
                    make_response(body, run_at, **request, **attempt_fields)
                ] * rng.choice([1, 1, 2])
                fetched_at += timedelta(seconds=2**attempt + rng.random())
    rng.shuffle(rows)
    return rows


def _generate_history(rng: Random) -> list[Record]:
    rows = []
    for name in [
        *(city_row["city_name"] for city_row in _CITIES_WITH_READINGS[:10]),
        "Vanished",
    ]:
        starts = [
            march(1, hour) for hour in sorted(rng.sample(range(0, 24 * 19, 6), k=12))
        ]
        statistics: Record = {}
        for start, next_start in zip(starts, [*starts[1:], None]):
            if not statistics or rng.random() < 0.8:
                statistics = {
                    "days_tracked": start.day,
                    "tracking_end_date": start.date(),
                }
                for metric in LIFETIME_METRICS:
                    value = Decimal(rng.randint(-40, 60)) / 10
                    statistics[metric] = None if rng.random() < 0.15 else value
            invalid_ends = [
                None,
                start,
                *(start + timedelta(hours=n) for n in (-1, 3, 200)),
            ]
            end = rng.choice([next_start] * 8 + invalid_ends)
            version = {
                "scd_id": hashlib.md5(f"{name}|{start}".encode()).hexdigest(),
                "city_name": name,
                "updated_at": start,
                "valid_from": start,
                "valid_to": end and min(end, march(20)),
            }
            rows.append(version | statistics)
    return rows


def _generate_lookups(rng: Random, history: list[Record]) -> list[Record]:
    lookups = [
        (None, march(5)),
        ("Alba", None),
        ("ALBA", march(15)),
        ("Alba", march(-99)),
    ]
    for version in history:
        for boundary in filter(None, (version["valid_from"], version["valid_to"])):
            for offset in (-1, 0, rng.randrange(10**11)):
                lookups.append(
                    (version["city_name"], boundary + timedelta(microseconds=offset))
                )
    lookups += [(HOT_CITY, march(12))] * (len(lookups) // 2)
    return [
        {"lookup_id": lookup_id, "city_name": name, "as_of": as_of}
        for lookup_id, (name, as_of) in enumerate(lookups)
    ]


def _generate_rules() -> list[Record]:
    rules = [
        ("raw_observations", "id", "unique"),
        ("raw_observations", "city_name", "unique"),
        ("raw_observations", "ingested_at", "not_null"),
        ("raw_observations", "ingested_at", "not_null"),
        ("raw_observations", "relative_humidity_pct", "accepted_range", 0, 100),
        ("raw_observations", "wind_speed_kmh", "accepted_range"),
        ("feed_records", "record_id", "unique"),
        ("feed_records", "observed_at", "unique"),
        ("feed_records", "batch_id", "accepted_range", None, 60.5),
        ("feed_records", "city_name", "accepted_range", 0, 1),
        ("feed_records", "City_Name", "not_null"),
        ("feed_records", "city_name", "is_pretty"),
        ("cities", "city_name", "not_null"),
    ]
    columns = (
        "rule_id",
        "table_name",
        "column_name",
        "check_kind",
        "min_value",
        "max_value",
    )
    return [dict(zip(columns, (rule_id, *rule))) for rule_id, rule in enumerate(rules)]


def _generate_amount(rng: Random) -> float | None:
    edge_cases = [
        None,
        math.nan,
        math.inf,
        -1e12,
        999_999_999_999.99,
        0.00495,
        2.675,
        -1.005,
    ]
    return rng.choice(
        [*edge_cases, *(round(rng.uniform(-9, 9), n) for n in (0, 0, 2, 3, 5))]
    )


def _generate_events(rng: Random) -> list[Record]:
    return [
        {
            "event_type": rng.choice([None, "", "view", "View"]),
            "ts": rng.choice([None, march(10, 2.5), march(rng.randint(1, 5), 23.99)]),
            "value": _generate_amount(rng),
        }
        for _ in range(400)
    ]


def _generate_line_items(rng: Random) -> list[Record]:
    return [
        {
            "l_suppkey": rng.choice([None, 1, 2]),
            "l_shipdate": rng.choice([None, *(march(day) for day in range(40))]),
            "l_extendedprice": _generate_amount(rng),
            "l_quantity": _generate_amount(rng),
        }
        for _ in range(500)
    ]


def _minutes(count: float) -> timedelta:
    return timedelta(minutes=count)
