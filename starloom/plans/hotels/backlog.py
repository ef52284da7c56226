"""Apply a backlog of change requests to the collection using joins, with the same result as applying them sequentially."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    floor,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from starloom.functions.logic import all_not_null, is_true
from starloom.functions.nested import bind_once
from starloom.operators.documents import map_nested, pull_nested
from starloom.operators.joins import fanout_join, skew_join
from starloom.operators.layout import (
    get_hot_key_threshold,
    materialize_if_large,
    spread,
)
from starloom.operators.ordering import MAX_KEY, add_row_numbers
from starloom.operators.replacements import compose_replacements
from starloom.plans.hotels.collection import (
    BOOKING_KEY,
    BOOKINGS_PATH,
    FACILITIES_PATH,
    NOTE_SEPARATOR,
    RESERVATION_FIELDS,
    ROOM_KEY,
    HotelCollection,
    document_output_columns,
    explode_guests,
    reserving_guest_names,
    explode_rooms,
)
from starloom.plans.request_log import (
    REQUEST_ORDER,
    record_requests,
    get_unapplied_requests,
)
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table

# Columns that must be non-null for each request kind.
REQUIRED_REQUEST_FIELDS = {
    "cancel": ("guest_name",),
    "note": ("guest_name", "new_text"),
    "facility": ("hotel_name", "old_text", "new_text"),
}


def _is_valid_request(kind: str) -> Column:
    return (col("request_kind") == kind) & all_not_null(REQUIRED_REQUEST_FIELDS[kind])


def _request_rejection_reason() -> Column:
    reason = when(
        ~is_true(col("request_kind").isin(*REQUIRED_REQUEST_FIELDS)), "unknown_kind"
    )
    for kind, fields in REQUIRED_REQUEST_FIELDS.items():
        reason = reason.when(
            (col("request_kind") == kind) & ~all_not_null(fields), "missing_value"
        )
    return reason


def _reservation_rows(hotels: DataFrame) -> DataFrame:
    return (
        explode_guests(hotels)
        .filter(col("made_reservation") == "yes")
        .select(*BOOKING_KEY, "guest_name")
    )


def resolve_cancellations(hotels: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the matching ``cancelled_names`` and the count of ``removed`` bookings for each affected document."""
    cancelled_names = (
        requests.filter(_is_valid_request("cancel")).select("guest_name").distinct()
    )
    removed_count = array_size(collect_set(struct("room_pos", "booking_pos"))).cast(
        "bigint"
    )
    return (
        skew_join(_reservation_rows(hotels), cancelled_names, "guest_name", "left_semi")
        .groupBy("doc_oid")
        .agg(
            collect_set("guest_name").alias("cancelled_names"),
            removed_count.alias("removed"),
        )
    )


def apply_cancellations(hotels: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Remove the bookings reserved under each document's ``cancelled_names``."""
    joined = spread(hotels, "doc_oid").join(cancellations, "doc_oid", "left")
    remaining = pull_nested(
        joined,
        BOOKINGS_PATH,
        lambda booking: arrays_overlap(
            reserving_guest_names(booking), "cancelled_names"
        ),
    )
    return remaining.select(hotels.columns)


def resolve_notes(hotels: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a ``new_notes`` map for each document, from a booking's reserving guests to the text to append.

    A note applies to the guest's first hotel at the time of the request. It is retained only in ``home``, the
    first hotel where the guest has a booking that is never cancelled, and only if their bookings in all
    earlier hotels were already cancelled. Notes are concatenated in ``position`` order in two stages, first
    within pages and then across them, so no task collects more for a hot guest key than the final text.
    """
    cancellations = (
        requests.filter(_is_valid_request("cancel"))
        .groupBy("guest_name")
        .agg(F.min("position").alias("cancelled_at"))
    )
    notes = requests.filter(_is_valid_request("note")).select(
        "position", "guest_name", "new_text"
    )
    valid_until = coalesce(F.min("cancelled_at"), lit(MAX_KEY))
    bookings = (
        skew_join(_reservation_rows(hotels), cancellations, "guest_name", "left")
        .groupBy(*BOOKING_KEY)
        .agg(
            valid_until.alias("until"),
            sort_array(collect_set("guest_name")).alias("names"),
        )
    )
    guest_bookings = materialize_if_large(
        bookings.select(
            "doc_oid", "until", "names", explode("names").alias("guest_name")
        )
    )
    target_hotels = (
        guest_bookings.filter(col("until") == MAX_KEY)
        .groupBy("guest_name")
        .agg(F.min("doc_oid").alias("home"))
    )
    earlier_valid_until = F.max(
        when(col("doc_oid") < col("home"), col("until")).otherwise(0)
    )
    target_hotels = (
        skew_join(guest_bookings, target_hotels, "guest_name")
        .groupBy("guest_name", "home")
        .agg(earlier_valid_until.alias("first_from"))
    )
    active_bookings = (
        guest_bookings.filter(col("until") == MAX_KEY).drop("until").distinct()
    )
    target_bookings = materialize_if_large(
        active_bookings.join(
            target_hotels.withColumnRenamed("home", "doc_oid"),
            ["guest_name", "doc_oid"],
        )
    )

    def concat_notes(order_col: str) -> Column:
        texts = sort_array(collect_list(struct(order_col, "new_text")))["new_text"]
        return array_join(texts, NOTE_SEPARATOR).alias("new_text")

    return (
        fanout_join(notes, target_bookings, "guest_name")
        .filter(col("position") > col("first_from"))
        .groupBy(
            "doc_oid",
            "names",
            floor(col("position") / get_hot_key_threshold(hotels.sparkSession)).alias(
                "page"
            ),
        )
        .agg(concat_notes("position"))
        .groupBy("doc_oid", "names")
        .agg(concat_notes("page"))
        .groupBy("doc_oid")
        .agg(
            map_from_entries(collect_list(struct("names", "new_text"))).alias(
                "new_notes"
            )
        )
    )


def apply_notes(hotels: DataFrame, notes: DataFrame) -> DataFrame:
    """Append text to each booking's notes, looked up by its reserving guests in the document's ``new_notes`` map."""

    def annotate_booking(booking: Column) -> Column:
        def append_note(text: Column) -> Column:
            updated_notes = concat_ws(
                NOTE_SEPARATOR, coalesce(booking["notes"], lit("")), text
            )
            return when(
                text.isNotNull(), booking.withField("notes", updated_notes)
            ).otherwise(booking)

        guest_names = sort_array(
            array_distinct(array_compact(reserving_guest_names(booking)))
        )
        return bind_once(try_element_at("new_notes", guest_names), append_note)

    joined = hotels.join(notes, "doc_oid", "left")
    return map_nested(
        joined, BOOKINGS_PATH, annotate_booking, col("new_notes").isNotNull()
    ).drop("new_notes")


def resolve_facility_changes(hotels: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a ``renamed`` map for each document, from each changed facility's original name to its final name.

    A request applies to the first document with a matching hotel name.
    """
    facility_requests = requests.filter(
        _is_valid_request("facility")
    ).withColumnsRenamed({"old_text": "old", "new_text": "new"})
    net_renames = compose_replacements(
        facility_requests.select("hotel_name", *REQUEST_ORDER, "old", "new"),
        "hotel_name",
        REQUEST_ORDER,
    )
    target_hotels = hotels.groupBy("hotel_name").agg(F.min("doc_oid").alias("doc_oid"))
    facility_arrays = array_compact("rooms.facilities")
    existing_facilities = hotels.select(
        "doc_oid", explode(array_distinct(flatten(facility_arrays))).alias("old")
    )
    matched_renames = skew_join(net_renames, target_hotels, "hotel_name").join(
        existing_facilities, ["doc_oid", "old"]
    )
    return matched_renames.groupBy("doc_oid").agg(
        map_from_entries(collect_list(struct("old", "new"))).alias("renamed")
    )


def _map_facility_name(facility: Column) -> Column:
    return coalesce(try_element_at("renamed", facility), facility)


def apply_facility_changes(hotels: DataFrame, changes: DataFrame) -> DataFrame:
    """Rename facilities in place using each document's map from :func:`resolve_facility_changes`."""
    joined = hotels.join(changes, "doc_oid", "left")
    return map_nested(
        joined, FACILITIES_PATH, _map_facility_name, col("renamed").isNotNull()
    ).drop("renamed")


def hotel_cancel_reservations(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Remove bookings reserved by guests who cancelled; return every document with its count of removed bookings."""
    collection = HotelCollection(spark, input_dir, collection_dir)
    requests = read_table(spark, input_dir, "hotel_requests")
    cancellations = materialize(
        resolve_cancellations(collection.read(*RESERVATION_FIELDS), requests)
    )
    with collection.store.transaction() as transaction:
        collection.edit(
            transaction, lambda hotels: apply_cancellations(hotels, cancellations)
        )
    return (
        collection.read()
        .join(cancellations, "doc_oid", "left")
        .select(*document_output_columns(), "removed")
        .fillna(0, "removed")
    )


def hotel_replace_facilities(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Apply all facility requests in order and write the collection; return the rooms that changed."""
    collection = HotelCollection(spark, input_dir, collection_dir)
    original_hotels = collection.read("hotel_name", "facilities")
    changes = materialize(
        resolve_facility_changes(
            original_hotels, read_table(spark, input_dir, "hotel_requests")
        )
    )
    with collection.store.transaction() as transaction:
        collection.edit(
            transaction, lambda hotels: apply_facility_changes(hotels, changes)
        )
    rooms = explode_rooms(original_hotels.join(changes, "doc_oid")).select(
        *ROOM_KEY,
        col("facilities").alias("old_facilities"),
        transform("facilities", _map_facility_name).alias("new_facilities"),
    )
    return rooms.filter(col("old_facilities") != col("new_facilities"))


def hotel_request_replay(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Apply cancellations, notes and facility changes as if run sequentially; return the final documents.

    Requests applied by an earlier run are skipped, and invalid requests are quarantined.
    """
    collection = HotelCollection(spark, input_dir, collection_dir)
    requests = get_unapplied_requests(
        collection.store, read_table(spark, input_dir, "hotel_requests")
    )
    reservations = collection.read(*RESERVATION_FIELDS)
    notes, changes = run_in_parallel(
        spark,
        lambda: resolve_notes(
            reservations, add_row_numbers(requests, REQUEST_ORDER, "position")
        ),
        lambda: resolve_facility_changes(
            collection.read("hotel_name", "facilities"), requests
        ),
    )
    remaining = apply_cancellations(
        collection.read(), resolve_cancellations(reservations, requests)
    )
    with collection.store.transaction() as transaction:
        run_in_parallel(
            spark,
            lambda: transaction.replace(
                "hotels", apply_facility_changes(apply_notes(remaining, notes), changes)
            ),
            lambda: record_requests(transaction, requests, _request_rejection_reason()),
        )
    return collection.read().select(*document_output_columns())
