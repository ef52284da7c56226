"""Dry runs of individual commands, each returning its result without modifying the collection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.nested import exists_at_path
from starloom.operators import documents
from starloom.plans.hotels.collection import (
    BOOKINGS_PATH,
    FACILITIES_PATH,
    GUESTS_PATH,
    document_output_columns,
    is_reserved_by,
    is_reserving_guest,
)
from starloom.plans.hotels.commands import (
    CANCELLING_GUEST,
    GUEST,
    HOTEL_NAME,
    NEW_FACILITY,
    NOTE,
    OLD_FACILITY,
    add_note,
)
from starloom.plans.hotels.feed import export_collection
from starloom.sources.scratch import scratch_dir
from starloom.sources.tables import read_table


def documents_after_json_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the documents after exporting them to JSON and reading them back."""
    hotels = read_table(spark, input_dir, "hotels")
    return export_collection(hotels, scratch_dir(spark, "hotel-export")).select(
        *document_output_columns()
    )


def documents_with_reservation(
    spark: SparkSession, input_dir: str, guest: str = GUEST
) -> DataFrame:
    """Return the full documents that contain a reservation made by ``guest``."""
    hotels = read_table(spark, input_dir, "hotels")
    return documents.find_nested(hotels, GUESTS_PATH, is_reserving_guest(guest)).select(
        *document_output_columns()
    )


def documents_after_cancelling(
    spark: SparkSession, input_dir: str, guest: str = CANCELLING_GUEST
) -> DataFrame:
    """Return all documents after removing the bookings reserved by ``guest``."""
    hotels = read_table(spark, input_dir, "hotels")
    return documents.pull_nested(hotels, BOOKINGS_PATH, is_reserved_by(guest)).select(
        *document_output_columns()
    )


def documents_after_replacing(
    spark: SparkSession,
    input_dir: str,
    hotel_name: str = HOTEL_NAME,
    old: str = OLD_FACILITY,
    new: str = NEW_FACILITY,
) -> DataFrame:
    """Return all documents after replacing facility ``old`` with ``new`` in every hotel named ``hotel_name``."""
    hotels = read_table(spark, input_dir, "hotels")
    in_chain = col("hotel_name") == hotel_name
    return documents.replace_nested_value(
        hotels, FACILITIES_PATH, old, new, in_chain
    ).select(*document_output_columns())


def documents_after_first_note(
    spark: SparkSession, input_dir: str, guest: str = GUEST, note: str = NOTE
) -> DataFrame:
    """Return all documents after appending ``note`` to the guest's reservations in the first matching hotel."""
    hotels = read_table(spark, input_dir, "hotels")
    has_guest = exists_at_path(GUESTS_PATH, is_reserving_guest(guest))
    updated = documents.update_first_match(
        hotels, has_guest, partial(add_note, guest=guest, note=note), "doc_oid"
    )
    return updated.select(*document_output_columns())
