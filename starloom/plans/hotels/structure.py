"""Flatten and validate the nested contents of hotel documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    get,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
)

from starloom.functions.logic import all_matching_labels, is_true
from starloom.functions.nested import count_at_path, list_size
from starloom.functions.temporal import parse_iso_date
from starloom.operators.documents import unnest
from starloom.operators.layout import spread
from starloom.plans.findings import publish_findings
from starloom.plans.hotels.collection import (
    BOOKING_KEY,
    ROOM_KEY,
    explode_bookings,
    explode_guests,
    made_reservation,
    read_hotels,
    explode_rooms,
)
from starloom.sources.store import publish_tables

BOOKING_FIELDS = ("start_date", "end_date", "notes")
GUEST_FIELDS = ("guest_name", "birthday", "made_reservation")


def hotel_flatten(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the documents into hotel, room, facility, booking and guest tables keyed by array position.

    Returns one denormalized row per guest entry, plus one per booking, room or hotel with no children.
    """
    read_fields = partial(read_hotels, spark, input_dir)
    facility = posexplode("facilities").alias("facility_pos", "facility")
    publish_tables(
        spark,
        output_dir,
        hotel=read_fields("hotel_id", "hotel_name"),
        room=explode_rooms(read_fields("room_id", "room_size", "room_capacity")),
        facility=explode_rooms(read_fields("facilities")).select(*ROOM_KEY, facility),
        booking=explode_bookings(read_fields(*BOOKING_FIELDS)),
        guest=explode_guests(read_fields(*GUEST_FIELDS)),
    )
    flattened = read_fields("hotel_name", "room_id", "room_capacity", "bookings")
    for array_col, pos_col in (
        ("rooms", "room_pos"),
        ("bookings", "booking_pos"),
        ("guests", "guest_pos"),
    ):
        flattened = unnest(flattened, array_col, pos_col, outer=True)
    return flattened.select(
        *BOOKING_KEY,
        "guest_pos",
        "hotel_name",
        "room_id",
        "room_capacity",
        *BOOKING_FIELDS,
        *GUEST_FIELDS,
    )


def _flag_duplicate_bookings(rooms: DataFrame) -> DataFrame:
    """Return one row per booking with a ``repeated`` flag. Sorting a room's bookings makes duplicates adjacent."""

    def build_sort_entry(booking: Column, pos: Column) -> Column:
        values = struct(
            *[booking[name].alias(name) for name in (*BOOKING_FIELDS, "guests")]
        )
        return struct(values.alias("booking"), pos.alias("booking_pos"))

    def flag_duplicate(entry: Column, i: Column) -> Column:
        return entry.withField(
            "repeated", entry["booking"] == get("in_order", i - 1)["booking"]
        )

    room_cols = [*ROOM_KEY, "room_capacity"]
    sorted_bookings = rooms.select(
        *room_cols,
        sort_array(transform("bookings", build_sort_entry)).alias("in_order"),
    )
    return sorted_bookings.select(
        *room_cols, inline(transform("in_order", flag_duplicate))
    ).select("*", "booking.*")


def _is_invalid_guest(guest: Column) -> Column:
    has_valid_flag = is_true(guest["made_reservation"].isin("yes", "no"))
    return (
        guest["guest_name"].isNull()
        | parse_iso_date(guest["birthday"]).isNull()
        | ~has_valid_flag
    )


def hotel_document_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the nested bookings and report each rule violation with its booking key."""
    bookings = _flag_duplicate_bookings(
        explode_rooms(spread(read_hotels(spark, input_dir), "doc_oid"))
    )
    bookings = bookings.withColumns(
        {name: parse_iso_date(col(name)) for name in ("start_date", "end_date")}
    )
    guest_count = list_size("guests")
    violations = all_matching_labels(
        {
            "bad_date": col("start_date").isNull() | col("end_date").isNull(),
            "date_order": col("end_date") <= col("start_date"),
            "no_guests": guest_count == 0,
            "reserver_count": (guest_count > 0)
            & (count_at_path(["guests"], made_reservation) != 1),
            "bad_guest": exists("guests", _is_invalid_guest),
            "over_capacity": guest_count > col("room_capacity"),
            "repeated": col("repeated"),
        }
    )
    findings = bookings.select(*BOOKING_KEY, explode(violations).alias("rule_name"))
    return publish_findings(findings, ["rule_name"], output_dir)
