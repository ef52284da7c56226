"""Generators for small input tables with many edge cases and collisions.

All names, codes and texts are synthetic, and many are deliberately corrupted. Values are sampled
from short lists, so nulls, duplicates, name collisions, ties and boundary values often occur together.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    'a "quoted", text',
    "line\nbreak",
    "cr\r\nlf\r",
    "back\\slash\\",
    "é",
    *"é😀￮",
]
TIMES = [
    "0:00",
    "8:05",
    "08:05:00",
    "8:06:29",
    "8:06:30",
    "9:05",
    "10:00",
    "10:00:30",
    "10:01",
    "17:00",
    "17:00:01",
    "23:59:59",
]
INVALID_TIMES = ["", "24:00", "8:5", " 8:05", "8:05\n", "8:60", "٨:٠٥", "n/a"]
INVALID_DATES = [
    None,
    "",
    "2025-02-30",
    "2025-7-11",
    "2025-07-11 ",
    "0000-01-01",
    "2025-07-11\n",
]
INVALID_PAYLOADS = [
    None,
    " ",
    "null",
    "7",
    '[{"_id": {"$oid": "d01"}}]',
    '{"_id": {"$oid": "d01"}',
    '{"_id": {"$oid": "d01"}} trailing',
    '{"_id": {"$oid": "d01"}}]',
    '{"_id": {"$oid": "d01"}}, {"seal": "0"}',
    '{"_id": {"$oid": "d01"}}{"_id": {"$oid": "d02"}}',
    "{'_id': {'$oid': 'd01'}}",
    '{"_id": {"$oid": "d01"}, "extra": NaN}',
    '{"_id": {"$oid": "d01"}, "extra": ["raw\ttab"]}',
    '{"_id": {"$oid": "d01"}, "extra": {"n": 01}}',
    '{"hotel_id": "wrong, and then cut off"',
    "{}",
    '{"_id": null}',
    '{"_id": {"$oid": null}}',
    '{"_ID": {"$oid": "d01"}}',
    '{"_id": "d01"}',
    '{"_id": {"$oid": 1}}',
    '{"hotel_id": true}',
    '{"_id": {"$oid": "d90"}, "hotel_name": "twice", "hotel_name": "twice", "seal": [1], "_misfit": "x"}',
    '\n{"\\u005fid": {"$oid": ""}, "hotel_id": -9223372036854775808, "a.b": {"c": [[1.5, false], []]}}\r\n',
    *[
        f'{{"_id": {{"$oid": "d01"}}, {field}}}'
        for field in (
            '"hotel_id": 1.0',
            '"hotel_id": 1e2',
            '"hotel_id": "1"',
            '"hotel_id": ""',
            '"hotel_id": 9223372036854775808',
            '"hotel_name": 5',
            '"hotel_name": {"a": 1, "a": 1}',
            '"rooms": {}',
            '"rooms": ""',
            '"rooms": [[]]',
            '"rooms": [{"facilities": "TV"}]',
            '"rooms": [{"facilities": ["TV", false]}]',
            '"rooms": [null, {"room_size": [1]}, {}]',
            '"rooms": [{"bookings": [{"guests": [{"birthday": 19900101}]}]}]',
            '"rooms": [{"bookings": [{"guests": ["someone"]}]}]',
        )
    ],
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each input table as two Parquet files, empty if no rows are given. Requires an active Spark session."""
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(table, [])]
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, in shuffled order."""
    rng = Random(seed)
    tables = {
        **_generate_gym_tables(rng),
        **_generate_hotel_tables(rng),
        **_generate_social_tables(rng),
        **_generate_game_tables(rng),
        **_generate_order_tables(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _ids(rng: Random, count: int) -> list[int]:
    return rng.sample(range(2**33, 2**33 + 5 * count), count)


def _random_timestamp(rng: Random) -> datetime | None:
    return rng.choice(
        [
            None,
            *[
                datetime(2025, 1, 1) + timedelta(days=3 * n, microseconds=-(n % 2))
                for n in range(6)
            ],
        ]
    )


def calendar_row(day: date) -> tuple:
    """Build the date dimension row for a day."""
    return day, day.day, day.month, day.year, f"{day:%A}".ljust(9), f"{day:%B}".ljust(9)


def _generate_gym_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice
    members = [
        (1, "A1", "Ash", "Bo"),
        (2, "A2", "Ash", "Bo"),
        (4, "B17", "Même", "Même"),
        (7, "DAYPASS", "Visitor", "Daypass"),
        (8, "C😀", "van Eld", "Cy"),
        (9, "", "Solo", ""),
        (11, "UNUSED", "No", "Facts"),
    ]
    days = [date(2024, 12, 30), date(2025, 1, 2), date(2025, 2, 1)]
    visits = []
    for v_id in _ids(rng, 900):
        _, code, last_name, first_name = pick(members[:6])
        gym = pick(["G1", "G2", "S1", "S1", "S2"] * 3 + [None, "g1"])
        name = (
            f"{first_name} {last_name}"
            if gym in ("S1", "S2")
            else f"{last_name} {first_name}"
        )
        name = pick(
            [name] * 30
            + [
                None,
                None,
                f"{name} Jr",
                name.upper(),
                f" {name}",
                f"{name}x",
                pick(EDGE_CASE_TEXTS),
            ]
        )
        code = pick([code] * 20 + [None, code.lower(), code[1:], f"{code}9", "A3"])
        times = [pick(TIMES * 6 + INVALID_TIMES) for _ in range(2)]
        if rng.random() < (0.85 if gym in ("S1", "S2") else 0.25):
            times[rng.randrange(2)] = None
        day = pick(days * 8 + [None, date(2024, 3, 3), date(2052, 1, 1)])
        visits.append((v_id, pick([1, 2, 5]), day, gym, code, name, *times))
    visits += [
        (n, 2, days[1], "G1", text, text, text, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]

    historical_days = [
        date(2023, 12, 20) + timedelta(days=rng.randrange(375)) for _ in range(60)
    ]
    facts = [
        (
            visit_id,
            pick([1, 1, 2, 3, 4, 99]),
            pick([1, 2, 4, 7, 7, 8, 9, 77]),
            pick([pick(historical_days), pick(days[:2])]),
        )
        + (
            pick([0, 1, 60, 115, 420, -5]),
            pick(["Morning", "Morning", "Day", "Evening", "day"]),
        )
        for visit_id in _ids(rng, 500)
    ]
    return {
        "gyms": [
            (1, "G1", False),
            (2, "G2", False),
            (3, "S1", True),
            (4, "S2", True),
            (6, "QUIET", False),
        ],
        "gym_members": members,
        "calendar_days": [
            calendar_row(day)
            for day in sorted({*historical_days[:50], *days[:2]} - {date(2024, 3, 3)})
        ],
        "visit_facts": [*facts, (1, 1, 55, date(2024, 6, 1), 30, "Day")],
        "staged_visits": visits,
    }


def _generate_hotel_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice
    guest_names = [
        "Ovrel Tazimund",
        "Ilmeth Quorvane",
        "ovrel tazimund",
        None,
        *[f"Guest {letter}" for letter in "ABCDEFGH😀￮"],
    ]
    hotel_names = ["Quilvareth Lodge", "Inn One", "Inn Two", None]
    facilities = ["TV", "TV", "Wireless", "Wireless", "Sauna", "tv", "", None]
    dates = [
        "0001-01-01",
        "2024-12-28",
        "2025-01-31",
        "2025-03-01",
        "2025-07-11",
        "2025-07-12",
        "2025-07-18",
        "9999-12-31",
    ]

    def make_array(make_item, max_items):
        if rng.random() < 0.08:
            return None
        items = [
            None if rng.random() < 0.06 else make_item()
            for _ in range(rng.randrange(max_items + 1))
        ]
        return items + items[:1] if rng.random() < 0.2 else items

    def make_guest():
        birthday = pick(
            [f"19{rng.randrange(60, 99)}-01-01"] * 8
            + ["1990-01-01"] * 6
            + [pick(INVALID_DATES)]
        )
        return {
            "guest_name": pick(guest_names),
            "birthday": birthday,
            "made_reservation": pick(["yes", "no"] * 5 + ["Yes", None]),
        }

    def make_booking():
        start, end = (pick(dates * 4 + INVALID_DATES) for _ in range(2))
        return {
            "start_date": start,
            "end_date": end,
            "notes": pick(EDGE_CASE_TEXTS),
            "guests": make_array(make_guest, 3),
        }

    def make_room():
        numeric_fields = {
            name: pick([None, 1, 2, 3])
            for name in ("room_id", "room_size", "room_capacity")
        }
        return {
            **numeric_fields,
            "facilities": make_array(lambda: pick(facilities), 6),
            "bookings": make_array(make_booking, 5),
        }

    def make_hotel():
        return {
            "hotel_id": pick([None, 1, 2**62]),
            "hotel_name": pick(hotel_names),
            "rooms": make_array(make_room, 4),
        }

    exports = [
        json.dumps(
            {"_id": {"$oid": f"d{rng.randrange(25, 45):02}"}, **make_hotel()},
            indent=pick([None, 1]),
            ensure_ascii=n % 2,
        )
        for n in range(40)
    ]
    requests = [
        (
            request_id,
            pick([1, 2, 3]),
            pick(["note"] * 10 + ["facility"] * 8 + ["cancel", "Note", None]),
            pick(guest_names),
        )
        + (
            pick([*hotel_names, "Unknown"]),
            pick(facilities),
            pick([*facilities, f"text {request_id}"]),
        )
        for request_id in _ids(rng, 120)
    ]
    return {
        "hotels": [(f"d{n:02}", *make_hotel().values()) for n in range(36)],
        "hotel_feed": [
            (feed_id, pick([1, 2, 3]), _random_timestamp(rng), payload)
            for feed_id, payload in zip(_ids(rng, 200), exports + INVALID_PAYLOADS)
        ],
        "hotel_requests": requests,
    }


def _generate_social_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice
    user_names = [
        "ilvash.trenomi",
        "dorveth.quilasa",
        "zuveth.orlamir",
        None,
        *[f"user{n}" for n in range(26)],
    ]
    filenames = [
        "amber_tide.jpg",
        None,
        "user1",
        "😀.jpg",
        "￮.jpg",
        *[f"{n}.jpg" for n in range(45)],
    ]
    user_ids = list(range(1, 61))
    photo_ids = list(range(101, 171))
    other_ids = [201, 202, 203]
    nodes = [
        (n, "User", user_names[n % len(user_names)], pick([None, "0.jpg"]))
        for n in user_ids
    ]
    nodes += [
        (n, "Photo", pick([None, "user1"]), filenames[n % len(filenames)])
        for n in photo_ids
    ]
    nodes += [(201, None, "user1", "1.jpg"), (202, "user", "ilvash.trenomi", None)]

    def pick_endpoints(edge_type):
        src = pick(
            [pick(user_ids[:45])] * 12 + [1, 1, 1, 30, pick(photo_ids + other_ids)]
        )
        targets = user_ids[:45] if edge_type == "FOLLOWS" else photo_ids
        return src, pick(
            [pick(targets)] * 10
            + targets[1:4] * 2
            + [150, src, pick(user_ids[:45] + other_ids)]
        )

    edge_types = (
        ["FOLLOWS"] * 6 + ["LIKED"] * 7 + ["POSTED"] * 5 + ["COMMENTED"] * 3 + ["liked"]
    )
    edges = [
        (*pick_endpoints(edge_type), edge_type)
        for edge_type in rng.choices(edge_types, k=1100)
    ]
    edges += [(n, n + 1, "FOLLOWS") for n in (*range(45, 54), 56)]
    request_kinds = (
        ["add_edge"] * 12
        + ["edit_comment"] * 5
        + ["add_user", "add_photo", "unfollow_all", "ping", None]
    )
    requests = [
        (
            request_id,
            pick([1, 2, 4]),
            _random_timestamp(rng),
            pick(request_kinds),
            pick([*user_names[:7], "newcomer"]),
            pick([*edge_types, None]),
        )
        + (
            pick([*user_names[:5], *filenames[:9], "newcomer", "new.jpg"]),
            pick(EDGE_CASE_TEXTS),
        )
        for request_id in _ids(rng, 300)
    ]
    return {
        "social_nodes": nodes,
        "social_edges": [
            (edge_id, *edge, pick(EDGE_CASE_TEXTS))
            for edge_id, edge in zip(_ids(rng, len(edges)), edges)
        ],
        "social_requests": requests,
    }


def _generate_game_tables(rng: Random) -> dict[str, list[tuple]]:
    pick, moves = rng.choice, []
    for game_id in range(60):
        for seq in rng.sample(range(-50, 500), pick([1, 4, 15, 40, 150])):
            row, col = (pick([1, 2, 3] * 8 + [None, 0, 2**31 - 1]) for _ in range(2))
            moves.append(
                (
                    game_id,
                    seq,
                    row,
                    col,
                    pick([*"XOxo" * 6, None, "", "X ", "х"]),
                    _random_timestamp(rng),
                )
            )
    return {"game_moves": moves + rng.sample(moves, 100)}


def _generate_order_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice

    def pick_foreign_key(count):
        return pick([*range(count)] * 3 + [None, 999])

    def pick_price():
        return pick([None, 0.0, 1.005, 2.675, -2.675, 10.0, 10.0, 1234.5])

    def pick_order_date():
        return pick(
            [
                None,
                *[
                    datetime(year, month, 1, 23)
                    for year in (1995, 1996, 1998)
                    for month in (1, 2, 12)
                ],
            ]
        )

    line_items = [
        (
            pick([*range(150), 999]),
            pick_foreign_key(14),
            pick_foreign_key(4),
            pick([1, None]),
            2.0,
            pick_price(),
            pick([None, 0.0, 0.25]),
        )
        for _ in range(900)
    ]
    return {
        "region": [(0, "EAST"), (1, "WEST")],
        "nation": [(0, "ARD", 0), (1, "BEL", 0), (2, "COR", 1), (3, "DUN", 9)],
        "customer": [
            (n, pick([None, f"Customer {n}"]), pick_foreign_key(4)) for n in range(15)
        ],
        "supplier": [
            (n, pick([None, "Supplier"]), pick_foreign_key(4)) for n in range(4)
        ],
        "part": [
            (n, pick([None, f"part {n}"]), None, pick([None, "SMALL", "small"]))
            for n in range(14)
        ],
        "orders": [
            (
                n,
                pick_foreign_key(15),
                None,
                pick([pick_price()] * 9 + [float("nan"), float("inf")]),
                pick_order_date(),
            )
            for n in range(150)
        ],
        "lineitem": line_items + line_items[:20],
    }
