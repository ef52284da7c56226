"""Aggregate tables for the business report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    month,
    sequence,
    trunc,
    try_divide,
    when,
)

from starloom.operators.ordering import top_per_group
from starloom.operators.rows import union_all
from starloom.operators.warehouse import resolve_dimension_keys, aggregate_by_dimensions
from starloom.plans.orders.star import (
    DIMENSION_KEYS,
    OrderTables,
    build_star_schema,
    read_order_tables,
)
from starloom.sources.store import TableStore, publish_tables

SUMMARY_LEVELS = ("order_year", "region_name", "nation_name", "part_type")
# Maps each report page to its dimension table and label column. The input has no employees or
# cities, so suppliers and nations are used instead.
REPORT_PAGES = {
    "by_customer": ("dim_customer", "customer_name"),
    "by_employee": ("dim_supplier", "supplier_name"),
    "by_stock_item": ("dim_part", "part_name"),
    "by_city": ("dim_place", "nation_name"),
    "by_date": ("dim_date", "day_name"),
}


def _round_to_cents(price_col: str) -> Column:
    """Round a price half up to cents so sums are exact in any order. Non-finite values become null."""
    return col(price_col).try_cast("decimal(38,2)")


def _safe_ratio(numerator_col: str, denominator_col: str) -> Column:
    return try_divide(
        col(numerator_col).cast("double"), col(denominator_col).cast("double")
    )


def _enrich_orders(tables: OrderTables) -> DataFrame:
    """Add year and location columns to orders, dropping those with no date or no matching customer or nation."""
    dated_orders = tables.orders.dropna(subset="date_key").withColumn(
        "order_year", F.year("date_key")
    )
    return resolve_dimension_keys(
        dated_orders,
        [(tables.customers, "customer_key"), (tables.places, "nation_key")],
    )


def order_star_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up order lines by year, region, nation and part type, with subtotals at every ``depth``.

    A plain rollup with two distinct counts would expand each line into fifteen rows. An order has
    one customer and year, and a customer has one location, so the counts become additive after
    pre-aggregating by order and then by customer and year. Only the grand total still needs a
    distinct count of customers.
    """
    tables = read_order_tables(spark, input_dir)
    lookups = [
        (tables.suppliers, "supplier_key"),
        (tables.parts, "part_key"),
        (_enrich_orders(tables), "order_key"),
    ]
    order_cols = ["order_key", "customer_key", "order_year", "nation_key"]
    max_depth = len(SUMMARY_LEVELS)
    group_cols = ["depth", "order_year", "nation_key", "part_type"]
    line_count, order_count, net_amount = (
        F.sum(name).alias(name) for name in ("line_count", "order_count", "net_amount")
    )
    customer_totals = (
        resolve_dimension_keys(tables.lines, lookups)
        .groupingSets(
            [[*order_cols, "part_type"], order_cols], *order_cols, "part_type"
        )
        .agg(
            (max_depth - grouping("part_type")).alias("depth"),
            count("*").alias("line_count"),
            net_amount,
        )
        .groupBy("customer_key", *group_cols)
        .agg(line_count, count("*").alias("order_count"), net_amount)
    )
    depth = col("depth")
    depths = sequence(when(depth == max_depth, max_depth).otherwise(0), depth)
    rollup_cols = [
        when(depth > i, col(level)).alias(level)
        for i, level in enumerate(SUMMARY_LEVELS)
    ]
    customer_count = count_if(depth > 0) + count_distinct(
        when(depth == 0, col("customer_key"))
    )
    summary = (
        customer_totals.join(tables.places, "nation_key")
        .withColumn("depth", explode(depths))
        .groupBy("depth", *rollup_cols)
        .agg(
            line_count, order_count, customer_count.alias("customer_count"), net_amount
        )
    )
    return publish_tables(spark, output_dir, order_summary=summary).read(
        "order_summary"
    )


def order_period_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly order value per nation, with year-to-date totals and year-over-year growth."""
    orders = _enrich_orders(read_order_tables(spark, input_dir)).withColumn(
        "amount", _round_to_cents("total_price")
    )
    monthly = (
        orders.dropna(subset="amount")
        .groupBy("nation_key", trunc("date_key", "month").alias("month_start"))
        .agg(count("*").alias("order_count"), F.sum("amount").alias("amount"))
    )
    year = F.year("month_start")
    ytd_window = Window.partitionBy("nation_key", year).orderBy("month_start")
    prior_year_window = (
        Window.partitionBy("nation_key", month("month_start"))
        .orderBy(year)
        .rangeBetween(-1, -1)
    )
    period_totals = monthly.withColumns(
        {
            "year_to_date": F.sum("amount").over(ytd_window),
            "prior_year_amount": F.sum("amount").over(prior_year_window),
        }
    )
    return period_totals.withColumn(
        "growth_factor", _safe_ratio("amount", "prior_year_amount")
    )


def order_top_parts(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Rank the top ``k`` parts by sales per region and year, with each part's share of that group's total."""
    tables = read_order_tables(spark, input_dir)
    lines = tables.lines.withColumn("amount", _round_to_cents("price")).dropna(
        subset="amount"
    )
    lookups = [
        (_enrich_orders(tables).dropna(subset="region_key"), "order_key"),
        (tables.parts, "part_key"),
    ]
    group_cols = ["region_name", "order_year"]
    sales = aggregate_by_dimensions(
        lines, lookups, [*group_cols, "part_key"], {"amount": F.sum("amount")}
    )
    totals = sales.groupBy(group_cols).agg(F.sum("amount").alias("total"))
    top_parts = top_per_group(sales, group_cols, [desc("amount"), "part_key"], k).join(
        totals, group_cols
    )
    return top_parts.join(tables.parts, "part_key").select(
        *group_cols,
        "rank_no",
        "part_key",
        "part_name",
        "amount",
        _safe_ratio("amount", "total").alias("amount_share"),
    )


def order_report_refresh(
    spark: SparkSession, input_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema and the customer, employee, stock item, city and date reports in one transaction.

    Returns the union of the five report tables, with ``page`` identifying the source table.
    """
    store = TableStore(spark, star_dir)
    with store.transaction() as transaction:
        build_star_schema(transaction, read_order_tables(spark, input_dir))
        facts, pages = transaction.read("fact_order"), {}
        for page, (dimension, label_col) in REPORT_PAGES.items():
            join_key = DIMENSION_KEYS[dimension]
            totals = facts.groupBy(join_key).agg(
                count_distinct("order_key").alias("order_count"),
                count("*").alias("line_count"),
                F.sum("quantity").alias("quantity"),
                F.sum(_round_to_cents("net_amount")).alias("net_amount"),
            )
            pages[page] = totals.join(transaction.read(dimension), join_key).select(
                col(join_key).cast("string").alias("member_key"),
                col(label_col).alias("label"),
                *totals.columns[1:],
            )
        transaction.replace_all(**pages)
    return union_all(
        store.read(page).select(lit(page).alias("page"), "*") for page in REPORT_PAGES
    )
