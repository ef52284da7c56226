"""Build nested hotel documents from relational tables, the inverse of flattening.

Broadcast joins are avoided: the keys compress so well that millions of rows can fall under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    to_json,
)

from starloom.operators.constraints import require_keys
from starloom.operators.joins import force_shuffle_join, skew_join
from starloom.operators.rows import select_as, union_all
from starloom.plans.hotels.collection import (
    BOOKING_KEY,
    ROOM_KEY,
    document_output_columns,
)
from starloom.sources.store import TableStore, publish_tables

# Maps each child table to its parent table and join keys. Parents are listed before their children.
PARENT_JOIN_KEYS = {
    "room": ("hotel", ("doc_oid",)),
    "facility": ("room", ROOM_KEY),
    "booking": ("room", ROOM_KEY),
    "guest": ("booking", BOOKING_KEY),
}


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    join_keys: Sequence[str],
    position_col: str,
    array_col: str,
) -> DataFrame:
    """Nest the children's non-key columns in ``array_col``, ordered by position; childless parents get an empty array."""
    values = struct(
        *[
            column
            for column in children.columns
            if column not in (*join_keys, position_col)
        ]
    ).alias("values")
    child_arrays = children.groupBy(*join_keys).agg(
        sort_array(collect_list(struct(position_col, values)))["values"].alias(
            array_col
        )
    )
    return parents.join(
        force_shuffle_join(child_arrays), list(join_keys), "left"
    ).withColumn(array_col, coalesce(array_col, array()))


def assemble_hotel_documents(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Build the collection from a store of hotel, room, facility, booking and guest tables; return its documents.

    Rows with a missing parent or ancestor are quarantined in the ``orphans`` table.
    """
    source_store = TableStore(spark, input_dir)
    tables = {"hotel": source_store.read("hotel")}
    orphans = []
    require_keys({"hotel": tables["hotel"].select("doc_oid")})
    for table, (parent, join_keys) in PARENT_JOIN_KEYS.items():
        parent_keys = tables[parent].select(*join_keys)
        tables[table] = skew_join(
            source_store.read(table),
            parent_keys,
            join_keys,
            "left_semi",
            may_broadcast=False,
        )
        unmatched = skew_join(
            source_store.read(table),
            parent_keys,
            join_keys,
            "left_anti",
            may_broadcast=False,
        )
        orphans.append(
            select_as(unmatched, table_name=lit(table), row=to_json(struct("*")))
        )

    bookings = nest_children(
        tables["booking"], tables["guest"], BOOKING_KEY, "guest_pos", "guests"
    )
    rooms = nest_children(
        tables["room"], tables["facility"], ROOM_KEY, "facility_pos", "facilities"
    )
    rooms = rooms.withColumn("facilities", col("facilities.facility"))
    rooms = nest_children(rooms, bookings, ROOM_KEY, "booking_pos", "bookings")
    hotels = nest_children(tables["hotel"], rooms, ["doc_oid"], "room_pos", "rooms")
    collection = publish_tables(
        spark, collection_dir, hotels=hotels, orphans=union_all(orphans)
    )
    return collection.read("hotels").select(*document_output_columns())
