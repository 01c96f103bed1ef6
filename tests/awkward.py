"""Generate small input tables in which nearly every row is an edge case.

All names, numbers and malformed responses are synthetic. Values come from small pools, so ties,
duplicate keys, placeholders and overlaps are common. Timestamps cluster around midnight, a month
boundary and New York's daylight saving gap on 2025-03-09.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq

from fleetledger.schema import (
    CAR,
    CLIENT,
    ENTITIES,
    LEAD,
    LOAD_COLUMNS,
    LOST,
    RENTAL_PIPELINE_ID,
    RESPONSE_SCHEMA,
    STATUS_SCHEMA,
    STATUS_RESPONSE_SCHEMA,
    WON,
)
from tests.support import arrow_table, at

TABLE_SCHEMAS = {
    **{f"{entity.name}_history": entity.history_columns for entity in ENTITIES},
    **{f"{entity.name}_snapshots": entity.snapshot_columns for entity in ENTITIES},
    "crm_responses": RESPONSE_SCHEMA,
    "status_dict": STATUS_SCHEMA | LOAD_COLUMNS,
    "status_responses": STATUS_RESPONSE_SCHEMA,
}

EPOCH = datetime(1970, 1, 1)
LOAD_TIMES = [
    at("2025-02-01"),
    at("2025-02-27 04:00:00.25"),
    at("2025-02-27 04:00:02.75"),
    at("2025-03-01"),
    at("2025-03-05 23:59:59.999999"),
    at("2025-03-09 02:30:00.5"),
    at("2025-03-10"),
    at("2025-08-01"),
    at("2025-08-31 04:00"),
    at("2025-09-02 04:00"),
]
RUN_TIMES = [
    at("2025-09-01 04:00:00.5"),
    LOAD_TIMES[-1],
    at("2025-09-04"),
    LOAD_TIMES[5],
    at("2025-09-03 04:00"),
]
TIMES = [
    at("2025-02-27") + timedelta(days=day, seconds=second)
    for day in (0, 1, 2, 3, 9, 10, 11, 30)
    for second in (0, 0.2, 0.7, 1, 9000, 43200)
]
MONEY_VALUES = [
    None,
    *map(Decimal, ("-1", "0", "100", "-100.01", "0.000007", "123456789012345.678901")),
]
VALUE_POOLS = {
    "name": [None, "", "Rent", 'two\nlines\r "quoted" \\ 🚗', "Аренда"],
    "status_id": [None, -1, 10, 10, 20, 20, 30, 99, WON, WON, WON, LOST],
    "created_at": [*TIMES, at("2024-12-31 23:59:59"), at("2025-07-15")],
    "updated_at": [*TIMES[::3], at("2025-09-05")],
    "model": [None, "", "Pika", "Pika", "pika ", "Тракт"],
    "plate": [
        None,
        "",
        "AB1",
        "AB1",
        "AB2",
        "ab-1",
        "АВ2",
        "AB12",
        "B1",
        "XY99",
        "ZZ7",
        "--",
    ],
    "client_name": [None, "", "Ana Lo", "LO ANA", "Bo Ek"],
    "license": [
        None,
        "",
        "L1",
        "L1",
        "l-1",
        "L2",
        "L3",
        "L4",
        "L5",
        "L6",
        "L7",
        "L8",
        "77",
    ],
    "rental_start": [None, None, None, *TIMES],
    "rental_end": [None, None, None, *TIMES, at("2026-02-27"), at("2026-03-30")],
    "budget": MONEY_VALUES,
    "color": [None, "", "red", "Red"],
    "year": [None, -1, 2020],
    "vin": [None, "", "V1"],
    "gender": [None, "", " F", "f", "Ж"],
    "phone": [*[None] * 12, "", "-", "77", "+7 (7)", "0123"],
    "email": [*[None] * 12, " ", "A@x.example", " a@x.example", "77"],
    "nationality": [None, " ", "Velorian"],
    "birth_date": [
        None,
        date(1900, 1, 1),
        date(1965, 3, 1),
        date(1996, 2, 29),
        date(2025, 3, 2),
    ],
}
RATES = [
    None,
    "",
    "2500",
    "2\xa0500,50/DAY",
    "1.2345678",
    "5/day/day",
    "12\n",
    "by agreement",
    "٢",
]
RAW_NUMBERS = [
    2021,
    2021,
    2021,
    -1,
    "-86401",
    "2021.9",
    1741487400.5,
    10**12,
    "",
    "soon",
    None,
]


def _random_attributes(rng, entity, previous=None):
    """Return random attributes, or a copy of `previous` with up to two values changed."""
    pools = VALUE_POOLS | {"dailyrate": RATES if entity is LEAD else MONEY_VALUES}
    if previous is None:
        return {name: rng.choice(pools[name]) for name in entity.attributes}
    oversampled_columns = [
        name for name in ("status_id", "updated_at") if name in previous
    ] * 5
    changed_columns = rng.sample([*previous, *oversampled_columns], rng.randint(0, 2))
    return previous | {name: rng.choice(pools[name]) for name in changed_columns}


def _history(rng, entity, num_ids):
    for key in range(-1, num_ids):
        starts = sorted(rng.sample(LOAD_TIMES, rng.randint(1, 6)))
        values = None
        for start, next_start in zip(starts, [*starts[1:], None], strict=True):
            values = _random_attributes(rng, entity, values)
            yield values | {
                "id": key,
                "valid_from": start,
                "valid_to": (
                    next_start
                    if rng.random() < 0.8
                    else rng.choice([None, *LOAD_TIMES])
                ),
                "is_current": (next_start is None) != (rng.random() < 0.1),
                "load_date": start,
            }


def _snapshots(rng, entity, num_ids, history):
    latest = {
        row["id"]: {name: row[name] for name in entity.attributes} for row in history
    }
    record_numbers = count(-5)
    for run_ts in RUN_TIMES:
        for key in rng.choices([None, *range(num_ids + 5)], k=num_ids):
            latest[key] = _random_attributes(rng, entity, latest.get(key))
            record = latest[key] | {
                "record_no": next(record_numbers),
                "run_ts": run_ts,
                "id": key,
            }
            if entity is LEAD and record["rental_end"] is None and rng.random() < 0.5:
                record["rental_end"] = EPOCH
            yield from [record] * rng.choice([1, 1, 1, 2])


def _drop_random_members(rng, fields, probability=0.06):
    """Return a copy of `fields` with random entries dropped or set to null."""
    retained = {
        name: value for name, value in fields.items() if rng.random() > probability
    }
    return {
        name: value if rng.random() > probability else None
        for name, value in retained.items()
    }


def _random_raw_record(rng, entity):
    custom_fields = []
    for field_id in rng.choices([*entity.custom_fields, 5], k=8):
        name = entity.custom_fields.get(field_id, "name")
        is_text = entity.attributes.get(name, "string") == "string"
        pool = [*VALUE_POOLS.get(name, RATES), 2500] if is_text else RAW_NUMBERS
        values = [
            {"value": rng.choice(pool)} for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ]
        custom_fields.append(
            _drop_random_members(rng, {"field_id": field_id, "values": values}, 0.03)
        )
    record = {
        "id": rng.randrange(12),
        "custom_fields_values": custom_fields,
        "extra": {"a": [1]},
    }
    if entity is LEAD:
        record |= {
            "name": rng.choice(VALUE_POOLS["name"]),
            "status_id": rng.choice(VALUE_POOLS["status_id"]),
            "created_at": rng.choice([0, 1741487400]),
            "updated_at": rng.choice([5, 6, 1741487400.9]),
            "price": rng.choice([0, -1, 99.5]),
        }
    return _drop_random_members(rng, record)


def _random_body(rng, entity):
    records = [_random_raw_record(rng, entity) for _ in range(rng.randint(0, 5))]
    page = {"_embedded": {"leads" if entity is LEAD else "elements": records}}
    body = json.dumps(page, ensure_ascii=rng.random() < 0.5)
    malformed_bodies = [
        body[:-1],
        body[: len(body) // 2],
        body + "}",
        "{}",
        '{"_embedded":null}',
        "[]",
    ]
    return (
        body if rng.random() < 0.8 else rng.choice([*malformed_bodies, None, " \r\n"])
    )


def _responses(rng):
    response_ids = count()
    for endpoint, entity in [
        *((e.endpoint, e) for e in ENTITIES),
        ("leads_1", LEAD),
        ("users", CAR),
    ]:
        for extract_id in range(9):
            for page in rng.choices(range(1, 6), k=6):
                spans_runs = rng.random() < 0.05
                yield {
                    "response_id": next(response_ids),
                    "extract_id": extract_id,
                    "run_ts": RUN_TIMES[(extract_id + spans_runs) % 3],
                    "endpoint": endpoint,
                    "page": page,
                    "attempt": rng.randint(1, 3),
                    "http_status": rng.choices([200, 204, 429, 500], [40, 2, 4, 1])[0],
                    "body": _random_body(rng, entity),
                }


def _generate_status_rows(rng):
    for status_id in (10, 20, 30, 40, 50, WON, LOST):
        yield {
            "status_id": status_id,
            "pipeline_id": 1 if status_id == 50 else RENTAL_PIPELINE_ID,
            "pipeline_name": "Rentals",
            "status_name": rng.choice([None, "Open", "Done"]),
            "status_sort": rng.choice([None, 1, 1, 2, 2, 3, 3]),
            "is_archive": status_id == 30,
            "load_date": rng.choice(LOAD_TIMES),
        }


def _status_responses(rng):
    def make_status(status_id):
        is_archive = rng.choice([True, False, 0, 1, 0.5, "true"])
        record = {
            "id": status_id,
            "name": rng.choice(["Open", ""]),
            "sort": 1,
            "is_archive": is_archive,
        }
        return _drop_random_members(rng, record)

    for run_index, run_ts in enumerate([*RUN_TIMES, LOAD_TIMES[0], at("2025-10-01")]):
        pipelines = [
            {
                "id": RENTAL_PIPELINE_ID,
                "name": "Rentals",
                "is_archive": True,
                "_embedded": {"statuses": statuses},
            }
            for statuses in (
                [*map(make_status, rng.sample([10, 20, 30, 99, WON, LOST], n))]
                for n in (4, 1)
            )
        ]
        body = json.dumps({"_embedded": {"pipelines": [*pipelines, {"id": 2}]}})
        yield {
            "run_ts": run_ts,
            "http_status": 503 if run_index == 5 else 200,
            "body": body[:-2] if run_index == 4 else body,
        }


def tables(seed):
    """Generate all input tables as shuffled lists of dicts, keyed by table name."""
    rng = random.Random(seed)
    rows_by_table = {
        "crm_responses": list(_responses(rng)),
        "status_dict": list(_generate_status_rows(rng)),
        "status_responses": list(_status_responses(rng)),
    }
    for entity, num_ids in ((CAR, 10), (CLIENT, 12), (LEAD, 150)):
        history = rows_by_table[f"{entity.name}_history"] = list(
            _history(rng, entity, num_ids)
        )
        rows_by_table[f"{entity.name}_snapshots"] = list(
            _snapshots(rng, entity, num_ids, history)
        )
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def write(rows_by_table, data_dir):
    """Write every input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(columns, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)
