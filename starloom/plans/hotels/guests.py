"""Guest-level views of the hotel collection. A guest is identified by a non-null name and birthday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    sort_array,
    struct,
)

from starloom.functions.logic import all_not_null
from starloom.functions.temporal import parse_iso_date
from starloom.operators.connectivity import connected_components
from starloom.operators.joins import skew_join
from starloom.operators.ordering import add_row_numbers, top_per_group
from starloom.operators.rows import select_as
from starloom.plans.hotels.collection import BOOKING_KEY, explode_guests, read_hotels
from starloom.sources.scratch import materialize
from starloom.sources.store import publish_tables

GUEST_KEY = ["guest_name", "birthday"]


def get_guest_stays(hotels: DataFrame) -> DataFrame:
    """Return one row per guest and booking, with its ``start_date`` and whether the guest ``reserved`` it."""
    guest_entries = explode_guests(hotels).filter(all_not_null(GUEST_KEY))
    return guest_entries.groupBy(
        *GUEST_KEY, *BOOKING_KEY, parse_iso_date(col("start_date")).alias("start_date")
    ).agg(bool_or(col("made_reservation") == "yes").alias("reserved"))


def hotel_guest_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_stays: int = 5,
) -> DataFrame:
    """Aggregate the collection into one document per guest, with totals and their latest stays."""
    stays = materialize(
        get_guest_stays(read_hotels(spark, input_dir, "start_date", "guests"))
    )
    totals = stays.groupBy(GUEST_KEY).agg(
        count("*").alias("stay_count"),
        count_distinct("doc_oid").alias("hotel_count"),
        count_if("reserved").alias("reserved_count"),
    )
    latest_stays = top_per_group(
        stays.dropna(subset="start_date"),
        GUEST_KEY,
        [desc("start_date"), *BOOKING_KEY],
        max_stays,
    )
    ranked_stay = struct("rank_no", struct("start_date", *BOOKING_KEY).alias("stay"))
    stay_arrays = latest_stays.groupBy(GUEST_KEY).agg(
        sort_array(collect_list(ranked_stay))["stay"].alias("latest_stays")
    )
    guests = totals.join(stay_arrays, GUEST_KEY, "left").withColumn(
        "latest_stays", coalesce("latest_stays", array())
    )
    return publish_tables(spark, output_dir, guest_documents=guests).read(
        "guest_documents"
    )


def guest_travel_circles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components (circles) of guests who share bookings, each labelled by its first guest.

    Each booking links its guests to the one with the lowest ID, which yields the same components as linking all pairs.
    """
    guest_entries = explode_guests(read_hotels(spark, input_dir, *GUEST_KEY)).filter(
        all_not_null(GUEST_KEY)
    )
    guest_entries = materialize(guest_entries.select(*GUEST_KEY, *BOOKING_KEY))
    guests = add_row_numbers(
        guest_entries.select(GUEST_KEY).distinct(), GUEST_KEY, "id"
    )
    parties = (
        skew_join(guest_entries, guests, GUEST_KEY)
        .groupBy(*BOOKING_KEY)
        .agg(collect_set("id").alias("party"))
    )
    edges = parties.select(array_min("party").alias("src"), "party").select(
        "src", explode("party").alias("dst")
    )
    circle_labels = select_as(
        guests, circle_name="guest_name", circle_birthday="birthday", group_id="id"
    )
    circles = skew_join(connected_components(guests, edges), circle_labels, "group_id")
    return circles.select(
        *GUEST_KEY,
        "circle_name",
        "circle_birthday",
        col("group_size").alias("circle_size"),
    )
