"""Build the order star schema: an order line fact table with customer, supplier, part, place and date dimensions."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, when

from starloom.functions.logic import first_matching_label
from starloom.operators.constraints import require_keys, require_none
from starloom.operators.joins import join_lookups, mark_matches, skew_join
from starloom.operators.rows import union_all
from starloom.operators.warehouse import build_date_rows
from starloom.session import run_in_parallel
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import read_tables

DIMENSION_KEYS = {
    "dim_customer": "customer_key",
    "dim_supplier": "supplier_key",
    "dim_part": "part_key",
    "dim_place": "nation_key",
    "dim_date": "date_key",
}
FACT_COLUMNS = (
    "order_key",
    "line_number",
    *DIMENSION_KEYS.values(),
    "quantity",
    "net_amount",
)


class OrderTables(NamedTuple):
    """The source tables, with columns renamed to match the star schema."""

    lines: DataFrame
    orders: DataFrame
    customers: DataFrame
    suppliers: DataFrame
    parts: DataFrame
    places: DataFrame


def read_order_tables(spark: SparkSession, input_dir: str) -> OrderTables:
    """Read the source tables and standardize column names so that join keys match across tables."""
    lineitem, orders, customer, supplier, part, nation, region = read_tables(
        spark,
        input_dir,
        "lineitem",
        "orders",
        "customer",
        "supplier",
        "part",
        "nation",
        "region",
    )
    return OrderTables(
        lines=lineitem.selectExpr(
            "l_orderkey AS order_key",
            "l_linenumber AS line_number",
            "l_suppkey AS supplier_key",
            "l_partkey AS part_key",
            "l_quantity AS quantity",
            "l_extendedprice AS price",
            "l_extendedprice * (1 - l_discount) AS net_amount",
        ),
        orders=orders.selectExpr(
            "o_orderkey AS order_key",
            "o_custkey AS customer_key",
            "CAST(o_orderdate AS DATE) AS date_key",
            "o_totalprice AS total_price",
        ),
        customers=customer.selectExpr(
            "c_custkey AS customer_key",
            "c_name AS customer_name",
            "c_mktsegment AS segment",
            "c_nationkey AS nation_key",
        ),
        suppliers=supplier.selectExpr(
            "s_suppkey AS supplier_key", "s_name AS supplier_name"
        ),
        parts=part.selectExpr(
            "p_partkey AS part_key",
            "p_name AS part_name",
            "p_brand AS brand",
            "p_type AS part_type",
        ),
        places=nation.join(
            region, nation.n_regionkey == region.r_regionkey, "left"
        ).selectExpr(
            "n_nationkey AS nation_key",
            "n_name AS nation_name",
            "r_regionkey AS region_key",
            "r_name AS region_name",
        ),
    )


def validate_order_lines(tables: OrderTables) -> DataFrame:
    """Return every order line as a fact row, with its first failed check in ``reason`` (null if valid)."""
    customers = mark_matches(
        tables.customers, tables.places.select("nation_key"), "placed"
    )
    orders = skew_join(tables.orders, customers, "customer_key", "left").withColumn(
        "ordered", lit(True)
    )
    parts = tables.parts.select("part_key", lit(True).alias("stocked"))
    suppliers = tables.suppliers.select("supplier_key", lit(True).alias("supplied"))
    lines = join_lookups(
        tables.lines,
        [(orders, "order_key"), (parts, "part_key"), (suppliers, "supplier_key")],
        "left",
    )
    reason = first_matching_label(
        {
            "unknown_order": col("ordered").isNull(),
            "unknown_customer": col("placed").isNull(),
            "unknown_nation": ~col("placed"),
            "unknown_part": col("stocked").isNull(),
            "unknown_supplier": col("supplied").isNull(),
            "no_order_date": col("date_key").isNull(),
        }
    )
    return lines.select(*FACT_COLUMNS, reason.alias("reason"))


def build_star_schema(transaction: Transaction, tables: OrderTables) -> None:
    """Write the dimension, fact and quarantine tables; fail unless each fact key matches exactly one dimension row."""
    spark = transaction.spark
    lines = validate_order_lines(tables)
    is_valid = col("reason").isNull()
    transaction.declare("fact_order", lines.drop("reason").schema)
    transaction.declare("quarantined_lines", lines.schema)
    valid_date = when(is_valid, col("date_key"))
    destinations = {"fact_order": is_valid, "quarantined_lines": ~is_valid}
    date_bounds = transaction.route(
        lines, destinations, first=F.min(valid_date), last=F.max(valid_date)
    )
    dates = sequence(
        lit(date_bounds["first"]).cast("date"), lit(date_bounds["last"]).cast("date")
    )
    transaction.replace_all(
        dim_customer=tables.customers,
        dim_supplier=tables.suppliers,
        dim_part=tables.parts,
        dim_place=tables.places,
        dim_date=build_date_rows(spark.tvf.explode(dates).toDF("date_key"), pad=False),
    )
    keys = {
        dimension: transaction.read(dimension).select(key)
        for dimension, key in DIMENSION_KEYS.items()
    }
    facts = transaction.read("fact_order")
    orphans = union_all(
        facts.select(key)
        .distinct()
        .join(keys[dimension], key, "left_anti")
        .select(lit(key).alias("key"))
        for dimension, key in DIMENSION_KEYS.items()
    )
    run_in_parallel(
        spark,
        partial(require_keys, keys),
        partial(require_none, orphans, "Fact keys without a dimension row"),
    )


def order_star_build(
    spark: SparkSession, input_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Build the order star schema, overwriting any existing one, and return its fact table."""
    store = TableStore(spark, star_dir)
    with store.transaction() as transaction:
        build_star_schema(transaction, read_order_tables(spark, input_dir))
    return store.read("fact_order")
