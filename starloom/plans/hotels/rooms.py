"""Room availability and occupancy. A stay covers the nights from arrival (inclusive) to departure (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_size,
    bit_count,
    call_function,
    col,
    datediff,
    dayofmonth,
    exists,
    get,
    greatest,
    inline,
    last_day,
    least,
    lit,
    make_date,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from starloom.functions.nested import list_size
from starloom.operators.intervals import find_overlapping_pairs
from starloom.operators.layout import spread
from starloom.plans.hotels.collection import (
    ROOM_KEY,
    STAY_DATE_FIELDS,
    read_hotels,
    explode_rooms,
    stays,
)


def hotel_free_rooms(
    spark: SparkSession,
    input_dir: str,
    arrival: date = date(2025, 7, 11),
    departure: date = date(2025, 7, 18),
    persons: int = 2,
    facilities: Sequence[str] = ("TV", "Wireless"),
) -> DataFrame:
    """Find rooms in any hotel that are available for the given dates and have the required capacity and facilities."""
    output_cols = ["hotel_name", "room_id", "room_size", "room_capacity"]
    hotels = read_hotels(
        spark, input_dir, *output_cols, "facilities", *STAY_DATE_FIELDS
    )
    rooms = explode_rooms(hotels).filter(col("room_capacity") >= persons)
    for facility in facilities:
        rooms = rooms.filter(array_contains("facilities", facility))
    is_booked = exists(
        stays("bookings"),
        lambda stay: (stay["arrival"] < departure) & (stay["departure"] > arrival),
    )
    return rooms.filter(~is_booked).select(*ROOM_KEY, *output_cols)


def hotel_double_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of bookings for the same room that overlap by at least one night."""
    rooms = explode_rooms(read_hotels(spark, input_dir, *STAY_DATE_FIELDS)).filter(
        list_size("bookings") > 1
    )
    rooms = rooms.select(*ROOM_KEY, sort_array(stays("bookings")).alias("stays"))
    # A room has an overlap only if two consecutive sorted stays overlap, so most rooms can skip the shuffle.
    adjacent_overlaps = F.filter(
        "stays", lambda stay, i: stay["arrival"] < get("stays", i - 1)["departure"]
    )
    candidates = rooms.select(
        *ROOM_KEY, inline(when(array_size(adjacent_overlaps) > 0, col("stays")))
    )
    overlaps = find_overlapping_pairs(
        candidates, ROOM_KEY, "arrival", "departure", "pos"
    )
    return overlaps.select(
        *ROOM_KEY,
        least("earlier.pos", "later.pos").alias("first_pos"),
        greatest("earlier.pos", "later.pos").alias("second_pos"),
        col("later.arrival").alias("first_night"),
        datediff(least("earlier.departure", "later.departure"), "later.arrival").alias(
            "nights"
        ),
    )


def hotel_monthly_occupancy(
    spark: SparkSession, input_dir: str, year: int = 2025
) -> DataFrame:
    """Compute each hotel's occupancy rate (booked / available room nights) for every month of a year.

    A room's booked nights in a month are encoded as a bitmask, so overlapping bookings count once
    and the whole computation stays within the document's row.
    """

    def build_month_struct(month: Column) -> Column:
        month_start = make_date(lit(year), month, lit(1))
        return struct(
            month_start.alias("month_start"),
            dayofmonth(last_day(month_start)).alias("days"),
        )

    def count_booked_nights(month: Column) -> Column:
        def mask_nights_before(day: Column) -> Column:
            num_nights = greatest(
                lit(0), least(datediff(day, month["month_start"]), month["days"])
            )
            return call_function("shiftleft", lit(1).cast("bigint"), num_nights) - 1

        def add_stay(mask: Column, stay: Column) -> Column:
            return mask.bitwiseOR(
                mask_nights_before(stay["departure"])
                - mask_nights_before(stay["arrival"])
            )

        zero = lit(0).cast("bigint")
        return aggregate(
            "room_stays",
            zero,
            lambda acc, room_stays: acc
            + bit_count(aggregate(room_stays, zero, add_stay)),
        )

    hotels = read_hotels(spark, input_dir, *STAY_DATE_FIELDS).filter(
        list_size("rooms") > 0
    )
    hotels = spread(hotels, "doc_oid").select(
        "doc_oid", transform("rooms.bookings", stays).alias("room_stays")
    )
    months = transform(sequence(lit(1), lit(12)), build_month_struct)
    monthly_stats = transform(
        months,
        lambda month: month.withField("booked_nights", count_booked_nights(month)),
    )
    available_nights = col("room_count").cast("bigint") * col("days")
    return hotels.select(
        "doc_oid", array_size("room_stays").alias("room_count"), inline(monthly_stats)
    ).select(
        "doc_oid",
        "month_start",
        available_nights.alias("available_nights"),
        "booked_nights",
        (col("booked_nights") / available_nights).alias("occupancy"),
    )
