"""Row-by-row reference implementations of the jobs whose results depend on processing order."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable
from datetime import datetime
from operator import itemgetter

from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from starloom.plans.gym.expected_sql import clock_seconds_sql
from starloom.plans.hotels.feed import EXPORT_SCHEMA
from tests.support.compare import run_sql, read_table_rows


def sort_requests(requests: list[dict]) -> list[dict]:
    return sorted(
        requests, key=lambda request: (request["batch_no"], request["request_id"])
    )


def incremental_load(
    data_dir: str, max_passes: float = math.inf
) -> tuple[list[dict], list[dict], list[dict]]:
    """Return the loaded, flagged and unresolved rows after one pass per batch, at most ``max_passes`` per row."""
    return load_in_passes(
        data_dir, itemgetter("batch_no"), lambda _: data_dir, max_passes
    )[:3]


def load_in_passes(
    data_dir: str,
    get_pass_no: Callable[[dict], int],
    get_dimension_dir: Callable[[int], str],
    max_passes: float = math.inf,
) -> tuple[list[dict], list[dict], list[dict], dict[int, tuple[int, str]]]:
    """Like ``incremental_load``, with custom passes and per-pass dimensions. Also return each row's last pass and outcome."""
    date_keys = {day["date_key"] for day in read_table_rows(data_dir, "calendar_days")}
    fact_columns = (
        "gym_id",
        "member_id",
        "visit_date_key",
        "visit_duration",
        "day_part",
    )
    existing_facts = {
        tuple(fact[name] for name in fact_columns)
        for fact in read_table_rows(data_dir, "visit_facts")
    }
    staging_sql = f"SELECT * REPLACE ({clock_seconds_sql('time_in')} AS time_in, {clock_seconds_sql('time_out')} AS time_out) FROM staged_visits"
    staged_rows = run_sql(data_dir, staging_sql).to_pylist()

    loaded, flagged, unresolved, outcomes = [], [], [], {}
    for batch_no in sorted(set(map(get_pass_no, staged_rows))):
        members = {
            member["personal_code"]: member
            for member in read_table_rows(get_dimension_dir(batch_no), "gym_members")
        }
        gyms = {
            gym["gym_code"]: gym
            for gym in read_table_rows(get_dimension_dir(batch_no), "gyms")
        }
        split_feed_gyms = {code for code, gym in gyms.items() if gym["split_feed"]}
        new_rows = [row for row in staged_rows if get_pass_no(row) == batch_no]
        for row in new_rows + flagged:
            if row["visitor_name"] is None and row["personal_code"] in members:
                row["visitor_name"] = "{last_name} {first_name}".format(
                    **members[row["personal_code"]]
                )
        for row in new_rows:
            if row["gym_code"] in split_feed_gyms and " " in (
                row["visitor_name"] or ""
            ):
                row["visitor_name"] = "{1} {0}".format(*row["visitor_name"].split(" "))
        retry_rows = [row for row in flagged if row["passes"] < max_passes]
        rows = _merged(
            sorted(retry_rows + new_rows, key=lambda row: row["v_id"]), split_feed_gyms
        )
        flagged, seen_keys = [
            row for row in flagged if row["passes"] >= max_passes
        ], set()
        for row in rows:
            dedup_key = tuple(
                row[name]
                for name in (
                    "personal_code",
                    "visit_date",
                    "gym_code",
                    "visitor_name",
                    "time_in",
                    "time_out",
                )
            )
            outcomes[row["v_id"]] = batch_no, (
                "duplicate" if dedup_key in seen_keys else "present"
            )
            if dedup_key in seen_keys:
                continue
            seen_keys.add(dedup_key)
            row.update(passes=row.get("passes", 0) + 1, last_batch=batch_no)
            member, day = members.get(row["personal_code"]), row["visit_date"]
            start, end = row["time_in"], row["time_out"]
            name_parts = (
                None
                if row["visitor_name"] is None
                else [*row["visitor_name"].split(" "), ""][:2]
            )
            if (
                None in (start, end, member)
                or start > end
                or name_parts != [member["last_name"], member["first_name"]]
            ):
                flagged.append(row)
            elif (
                row["gym_code"] not in gyms
                or day is None
                or (day.year != 2025 and day not in date_keys)
            ):
                unresolved.append(row)
            else:
                day_part = (
                    "Morning"
                    if start <= 36000
                    else "Day" if 36060 <= start <= 61200 else "Evening"
                )
                fact = (
                    gyms[row["gym_code"]]["gym_id"],
                    member["member_id"],
                    day,
                    (end - start + 30) // 60,
                    day_part,
                )
                if fact not in existing_facts:
                    loaded.append({**row, **dict(zip(fact_columns, fact))})
        existing_facts.update(
            tuple(row[name] for name in fact_columns) for row in loaded
        )
    for outcome, rows in {
        "loaded": loaded,
        "review": flagged,
        "unresolved": unresolved,
    }.items():
        outcomes.update({row["v_id"]: (row["last_batch"], outcome) for row in rows})
    return loaded, flagged, unresolved, outcomes


def _merged(rows: list[dict], split_feed_gyms: set[str]) -> list[dict]:
    first_times, merged_rows = {}, []
    for row in reversed(rows):
        for column in ("time_in", "time_out"):
            if row[column] is not None:
                first_times[
                    row["personal_code"], row["visit_date"], row["visitor_name"], column
                ] = row[column]
    for row in rows:
        key = (row["personal_code"], row["visit_date"], row["visitor_name"])
        can_merge = row["gym_code"] in split_feed_gyms and None not in key
        fillable_columns = [
            column
            for column in ("time_in", "time_out")
            if can_merge and row[column] is None and (*key, column) in first_times
        ]
        merged_rows.append(
            {
                **row,
                **{
                    column: first_times[(*key, column)]
                    for column in fillable_columns[:1]
                },
            }
        )
    return merged_rows


def elements(parent: dict | None, field_name: str) -> list[dict]:
    """Return the non-null elements of an array field."""
    return [
        element
        for element in (parent or {}).get(field_name) or []
        if element is not None
    ]


def as_view(hotel: dict) -> dict:
    """Return the document with the two room projections that the jobs output: details and bookings."""

    def project_rooms(*fields: str) -> list | None:
        return hotel["rooms"] and [
            room and {name: room[name] for name in fields} for room in hotel["rooms"]
        ]

    details = project_rooms("room_id", "room_size", "room_capacity", "facilities")
    return {
        **hotel,
        "room_details": details,
        "room_bookings": project_rooms("room_id", "bookings"),
    }


def apply_hotel_requests(hotels: list[dict], requests: list[dict]) -> list[dict]:
    """Apply the requests to the documents, in place."""
    hotels = sorted(hotels, key=lambda hotel: hotel["doc_oid"])
    rooms_by_guest = defaultdict(list)
    for hotel in hotels:
        for room in elements(hotel, "rooms"):
            for name in {
                name
                for booking in elements(room, "bookings")
                for name in _get_reserving_guest_names(booking)
            } - {None}:
                rooms_by_guest[name].append((hotel["doc_oid"], room))
    for request in sort_requests(requests):
        kind, guest, old_text, new_text = (
            request[name]
            for name in ("request_kind", "guest_name", "old_text", "new_text")
        )
        if kind == "cancel":
            for _, room in rooms_by_guest[guest]:
                room["bookings"] = [
                    booking
                    for booking in room["bookings"]
                    if guest not in _get_reserving_guest_names(booking)
                ]
        elif kind == "note" and new_text is not None:
            guest_bookings = [
                (oid, booking)
                for oid, room in rooms_by_guest[guest]
                for booking in room["bookings"]
                if guest in _get_reserving_guest_names(booking)
            ]
            for oid, booking in guest_bookings:
                if oid == guest_bookings[0][0]:
                    booking["notes"] = f"{booking['notes'] or ''}; {new_text}"
        elif kind == "facility" and None not in (
            request["hotel_name"],
            old_text,
            new_text,
        ):
            first_match = next(
                (
                    hotel
                    for hotel in hotels
                    if hotel["hotel_name"] == request["hotel_name"]
                ),
                None,
            )
            for room in elements(first_match, "rooms"):
                room["facilities"] = room["facilities"] and [
                    new_text if item == old_text else item
                    for item in room["facilities"]
                ]
    return hotels


def _get_reserving_guest_names(booking: dict | None) -> list[str]:
    return [
        guest["guest_name"]
        for guest in elements(booking, "guests")
        if guest["made_reservation"] == "yes"
    ]


def json_object(payload: str | None) -> dict | None:
    """Parse the payload, returning None unless it is exactly one object in standard JSON."""
    try:
        document = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def _coerce_to_type(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: _coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [_coerce_to_type(element, data_type.elementType) for element in value]
    if (
        isinstance(data_type, LongType)
        and type(value) is int
        and -(2**63) <= value < 2**63
    ):
        return value
    if data_type.typeName() == "string" and isinstance(value, str):
        return value
    raise TypeError(value)


def validate_exports(data_dir: str) -> list[dict]:
    """Return every feed row with its validation status and, if the status is ``ok``, its parsed document."""
    schema = StructType.fromDDL(EXPORT_SCHEMA)
    exports = []
    for row in read_table_rows(data_dir, "hotel_feed"):
        export = {
            **row,
            "status": "malformed",
            "doc_oid": None,
            "hotel_id": None,
            "hotel_name": None,
            "rooms": None,
        }
        try:
            if document := _coerce_to_type(json_object(row["payload"]), schema):
                oid = (document.pop("_id") or {}).get("$oid")
                export.update(
                    {"status": "no_id"}
                    if oid is None
                    else {"status": "ok", "doc_oid": oid, **document}
                )
        except TypeError:
            export["status"] = "wrong_type"
        exports.append(export)
    return exports


def get_latest_exports(data_dir: str) -> dict[str, dict]:
    """Return the latest valid export for each document id."""
    valid_exports = [
        export for export in validate_exports(data_dir) if export["status"] == "ok"
    ]
    valid_exports.sort(
        key=lambda export: (export["exported_at"] or datetime.min, export["feed_id"])
    )
    return {export["doc_oid"]: export for export in valid_exports}


def apply_graph_requests(
    data_dir: str, requests: list[dict]
) -> tuple[dict, list[dict]]:
    """Apply the requests in the given order and return the nodes by id and the edges. New nodes get the id ("new", request_id)."""
    nodes = {}
    ids_by_name = defaultdict(list)
    edges_by_src = defaultdict(list)

    def add_node(
        node_id: object, label: str, name: str | None, request_id: int | None
    ) -> None:
        nodes[node_id] = {"label": label, "name": name, "request_id": request_id}
        if name is not None:
            ids_by_name[label, name].append(node_id)

    for node in read_table_rows(data_dir, "social_nodes"):
        name = {"User": node["user_name"], "Photo": node["filename"]}.get(
            node["node_label"]
        )
        add_node(node["node_id"], node["node_label"], name, None)
    for edge in read_table_rows(data_dir, "social_edges"):
        edges_by_src[edge["src"]].append({**edge, "request_id": None})

    for request in requests:
        kind, request_id, edge_type, target = (
            request[n]
            for n in ("request_kind", "request_id", "edge_type", "target_name")
        )
        if kind == "add_user":
            add_node(("new", request_id), "User", request["user_name"], request_id)
        elif kind == "add_photo":
            add_node(("new", request_id), "Photo", target, request_id)
        for src in ids_by_name["User", request["user_name"]]:
            if kind == "add_edge" and edge_type in (
                "FOLLOWS",
                "POSTED",
                "LIKED",
                "COMMENTED",
            ):
                text = request["comment_text"] if edge_type == "COMMENTED" else None
                new_edge = {
                    "edge_id": None,
                    "request_id": request_id,
                    "src": src,
                    "edge_type": edge_type,
                    "comment_text": text,
                }
                edges_by_src[src] += [
                    {**new_edge, "dst": dst}
                    for dst in ids_by_name[
                        "User" if edge_type == "FOLLOWS" else "Photo", target
                    ]
                ]
            elif kind == "edit_comment":
                for edge in edges_by_src[src]:
                    if (
                        edge["edge_type"] == "COMMENTED"
                        and edge["dst"] in ids_by_name["Photo", target]
                    ):
                        edge["comment_text"] = request["comment_text"]
            elif kind == "unfollow_all":
                edges_by_src[src] = [
                    edge for edge in edges_by_src[src] if edge["edge_type"] != "FOLLOWS"
                ]
    return nodes, [edge for edges in edges_by_src.values() for edge in edges]


def get_followees_by_user(data_dir: str) -> dict[int, set[int]]:
    """Map each user id to the ids of the other users they follow."""
    followees = {
        node["node_id"]: set()
        for node in read_table_rows(data_dir, "social_nodes")
        if node["node_label"] == "User"
    }
    for edge in read_table_rows(data_dir, "social_edges"):
        src, dst = edge["src"], edge["dst"]
        if (
            edge["edge_type"] == "FOLLOWS"
            and src != dst
            and src in followees
            and dst in followees
        ):
            followees[src].add(dst)
    return followees


def find_connected_components(groups: list[set]) -> dict[object, set]:
    """Map each group member to its connected component, merging overlapping groups transitively."""
    component_by_member = {}
    for group in groups:
        components = {
            id(component): component
            for component in (
                component_by_member.setdefault(member, {member}) for member in group
            )
        }
        largest = max(components.values(), key=len, default=None)
        for component in components.values():
            if component is not largest:
                largest |= component
                component_by_member.update(dict.fromkeys(component, largest))
    return component_by_member
