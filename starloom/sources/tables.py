"""Input table schemas and readers. Explicit schemas avoid a schema inference pass over the Parquet footers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

GUEST_TYPE = "struct<guest_name: string, birthday: string, made_reservation: string>"
BOOKING_TYPE = f"struct<start_date: string, end_date: string, notes: string, guests: array<{GUEST_TYPE}>>"
ROOM_TYPE = (
    "struct<room_id: bigint, room_size: bigint, room_capacity: bigint, "
    f"facilities: array<string>, bookings: array<{BOOKING_TYPE}>>"
)
HOTEL_FIELDS = f"hotel_id bigint, hotel_name string, rooms array<{ROOM_TYPE}>"

SCHEMAS = {
    "gyms": "gym_id bigint, gym_code string, split_feed boolean",
    "calendar_days": (
        "date_key date, day_number_of_month int, month_number_of_year int, year_number int, "
        "day_name string, month_name string"
    ),
    "gym_members": "member_id bigint, personal_code string, last_name string, first_name string",
    "visit_facts": (
        "visit_id bigint, gym_id bigint, member_id bigint, visit_date_key date, visit_duration int, day_part string"
    ),
    "staged_visits": (
        "v_id bigint, batch_no int, visit_date date, gym_code string, personal_code string, "
        "visitor_name string, time_in string, time_out string"
    ),
    "hotels": f"doc_oid string, {HOTEL_FIELDS}",
    "hotel_feed": "feed_id bigint, batch_no int, exported_at timestamp_ntz, payload string",
    "hotel_requests": (
        "request_id bigint, batch_no int, request_kind string, guest_name string, hotel_name string, "
        "old_text string, new_text string"
    ),
    "social_nodes": "node_id bigint, node_label string, user_name string, filename string",
    "social_edges": "edge_id bigint, src bigint, dst bigint, edge_type string, comment_text string",
    "social_requests": (
        "request_id bigint, batch_no int, requested_at timestamp_ntz, request_kind string, user_name string, "
        "edge_type string, target_name string, comment_text string"
    ),
    "game_moves": "game_id bigint, seq bigint, row_num int, col_num int, mark string, played_at timestamp_ntz",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz"
    ),
}


def prune_schema(data_type: DataType, fields: Collection[str]) -> DataType | None:
    """Prune a data type to the named fields, at any depth, and their ancestors.

    Spark does not prune columns under nested arrays or inside lambdas, so readers must do it explicitly.
    """
    if isinstance(data_type, ArrayType):
        element_type = prune_schema(data_type.elementType, fields)
        return element_type and ArrayType(element_type)
    if not isinstance(data_type, StructType):
        return None
    field_types = {
        f.name: f.dataType if f.name in fields else prune_schema(f.dataType, fields)
        for f in data_type
    }
    return (
        StructType(
            [
                StructField(name, field_type)
                for name, field_type in field_types.items()
                if field_type
            ]
        )
        or None
    )


def read_table(
    spark: SparkSession, input_dir: str, table: str, fields: Collection[str] = ()
) -> DataFrame:
    """Read ``<input_dir>/<table>.parquet``, a file or directory, optionally pruned to the given nested ``fields``."""
    schema = (
        prune_schema(StructType.fromDDL(SCHEMAS[table]), fields)
        if fields
        else SCHEMAS[table]
    )
    return spark.read.schema(schema).parquet(f"{input_dir}/{table}.parquet")


def read_tables(spark: SparkSession, input_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, input_dir, table) for table in tables]
