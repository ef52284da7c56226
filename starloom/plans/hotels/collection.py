"""Hotel document structure and helpers shared by the hotel jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    exists,
    struct,
)

from starloom.functions.nested import ElementFunction, flatten_at_path, prune_fields
from starloom.functions.temporal import parse_iso_date
from starloom.operators.documents import unnest
from starloom.sources.data_files import FILE_COLUMN, with_file_path
from starloom.sources.rewrite import drop_files
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import read_table

FACILITIES_PATH = ("rooms", "facilities")
BOOKINGS_PATH = ("rooms", "bookings")
GUESTS_PATH = (*BOOKINGS_PATH, "guests")
ROOM_KEY = ("doc_oid", "room_pos")
BOOKING_KEY = (*ROOM_KEY, "booking_pos")
RESERVATION_FIELDS = ("guest_name", "made_reservation")
STAY_DATE_FIELDS = ("start_date", "end_date")
NOTE_SEPARATOR = "; "


def read_hotels(spark: SparkSession, input_dir: str, *fields: str) -> DataFrame:
    """Read the input documents, pruned to ``doc_oid`` and ``fields`` if any are given."""
    return read_table(spark, input_dir, "hotels", fields and ("doc_oid", *fields))


class HotelCollection:
    """Persisted hotel documents, falling back to the input table until the first write."""

    def __init__(self, spark: SparkSession, input_dir: str, collection_dir: str | None):
        self.store = TableStore(spark, collection_dir)
        self._input_dir = input_dir

    def read(self, *fields: str) -> DataFrame:
        """Read the current documents, pruned to ``doc_oid`` and ``fields`` if any are given."""
        if self.store.has("hotels"):
            return self.store.read("hotels", fields and ("doc_oid", *fields))
        return read_hotels(self.store.spark, self._input_dir, *fields)

    def replace(self, hotels: DataFrame, **other_tables: DataFrame) -> None:
        """Overwrite all documents and any additional tables in a single transaction."""
        with self.store.transaction() as transaction:
            transaction.replace_all(hotels=hotels, **other_tables)

    def edit(
        self, transaction: Transaction, transform: Callable[[DataFrame], DataFrame]
    ) -> dict[str, int]:
        """Apply ``transform`` to the documents' rooms, rewriting only the files that contain changes.

        ``transform`` must pass through unknown columns. Any columns it adds are treated as boolean
        flags, and the result maps each flag to the number of documents for which it is true.
        """
        hotels = self.read()
        if not self.store.has("hotels"):
            updated, observation = transform(hotels), Observation()
            counts = [
                count_if(flag).alias(flag)
                for flag in updated.drop(*hotels.columns).columns
            ]
            observed = updated.observe(observation, *counts) if counts else updated
            transaction.replace("hotels", observed.select(hotels.columns))
            return observation.get if counts else {}

        transaction.settle("hotels")
        hotels_with_path = with_file_path(transaction.read("hotels")).withColumn(
            "_rooms", col("rooms")
        )
        updated = transform(hotels_with_path)
        flags = updated.drop(*hotels_with_path.columns).columns
        is_changed = ~col("rooms").eqNullSafe(col("_rooms"))
        file_stats = updated.groupBy(FILE_COLUMN).agg(
            bool_or(is_changed), *[count_if(flag).alias(flag) for flag in flags]
        )
        file_stats = file_stats.collect()
        if changed_files := [
            file for file, has_changes, *_ in file_stats if has_changes
        ]:
            drop_files(transaction, "hotels", changed_files)
            transaction.append(
                "hotels",
                updated.filter(col(FILE_COLUMN).isin(changed_files)).select(
                    hotels.columns
                ),
            )
        return {flag: sum(row[flag] for row in file_stats) for flag in flags}


def made_reservation(guest: Column) -> Column:
    """Return whether the guest made the reservation, as opposed to being an accompanying guest."""
    return guest["made_reservation"] == "yes"


def is_reserving_guest(name: str) -> ElementFunction:
    """Return a predicate matching guests who have the given name and made the reservation."""
    return lambda guest: (guest["guest_name"] == name) & made_reservation(guest)


def is_reserved_by(name: str) -> ElementFunction:
    """Return a predicate matching bookings reserved by the named guest."""
    return lambda booking: exists(booking["guests"], is_reserving_guest(name))


def reserving_guest_names(booking: Column) -> Column:
    """Return the names of the guests who reserved a booking."""
    return F.filter(flatten_at_path(["guests"], booking), made_reservation)[
        "guest_name"
    ]


def stays(bookings: Column | str) -> Column:
    """Return bookings of at least one night as structs of ``arrival``, ``departure`` and array index ``pos``."""
    parsed_stays = F.transform(
        bookings,
        lambda booking, pos: struct(
            parse_iso_date(booking["start_date"]).alias("arrival"),
            parse_iso_date(booking["end_date"]).alias("departure"),
            pos.alias("pos"),
        ),
    )
    return coalesce(
        F.filter(parsed_stays, lambda stay: stay["arrival"] < stay["departure"]),
        array(),
    )


def explode_rooms(hotels: DataFrame) -> DataFrame:
    """Explode to one row per room, keeping the hotel columns."""
    return unnest(hotels, "rooms", "room_pos")


def explode_bookings(hotels: DataFrame) -> DataFrame:
    """Explode to one row per booking, keeping the room and hotel columns."""
    return unnest(explode_rooms(hotels), "bookings", "booking_pos")


def explode_guests(hotels: DataFrame) -> DataFrame:
    """Explode to one row per guest entry, keeping the booking, room and hotel columns."""
    return unnest(explode_bookings(hotels), "guests", "guest_pos")


def document_output_columns() -> list[Column | str]:
    """Return a document's output columns, with ``rooms`` split into ``room_details`` and ``room_bookings``."""
    detail_paths = [["room_id"], ["room_size"], ["room_capacity"], ["facilities"]]
    return [
        "doc_oid",
        "hotel_id",
        "hotel_name",
        prune_fields(col("rooms"), detail_paths).alias("room_details"),
        prune_fields(col("rooms"), [["room_id"], ["bookings"]]).alias("room_bookings"),
    ]
