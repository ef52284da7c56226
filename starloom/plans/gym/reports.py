"""Gym usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    percentile_approx,
    rtrim,
    sequence,
    trunc,
    when,
)

from starloom.operators.intervals import peak_overlap
from starloom.operators.joins import join_lookups
from starloom.operators.layout import get_shuffle_partitions
from starloom.operators.ordering import add_row_numbers
from starloom.operators.warehouse import aggregate_by_dimensions
from starloom.plans.gym import rules
from starloom.plans.gym.rules import TIME_COLUMNS
from starloom.sources.scratch import scratch_dir
from starloom.sources.store import publish_tables
from starloom.sources.tables import read_table, read_tables

ACTIVE_WINDOW_DAYS = (1, 7, 28)
# A HyperLogLog sketch has at most 2**14 registers, which gives a standard error of 0.8%.
SKETCH_PRECISION = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def fact_listing_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all facts with line numbers, sorted by date, gym and card. File name order matches the sort order.

    ``output_dir`` must not exist yet.
    """
    facts, gyms, members = read_tables(
        spark, input_dir, "visit_facts", "gyms", "gym_members"
    )
    enriched = join_lookups(
        facts,
        [(gyms, "gym_id"), (members.select("member_id", "personal_code"), "member_id")],
        "left",
    )
    columns = [
        "visit_id",
        "visit_date_key",
        "gym_code",
        "personal_code",
        "visit_duration",
        "day_part",
    ]
    sort_order = [
        asc_nulls_last(name)
        for name in ("visit_date_key", "gym_code", "personal_code", "visit_id")
    ]
    listing = add_row_numbers(
        enriched.select(columns), sort_order, "line_no", in_order=True
    ).select("line_no", *columns)
    output_dir = output_dir or scratch_dir(spark, "fact-listing")
    listing.write.parquet(output_dir)
    return spark.read.schema(listing.schema).parquet(output_dir)


def gym_usage_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate visits into a cube over gym, month, weekday and time of day."""
    facts, gyms, days = read_tables(
        spark, input_dir, "visit_facts", "gyms", "calendar_days"
    )
    calendar = days.select(
        col("date_key").alias("visit_date_key"),
        trunc("date_key", "month").alias("month_start"),
        rtrim("day_name").alias("day_name"),
    )
    lookups = [
        (gyms.select("gym_id", "gym_code"), "gym_id"),
        (calendar, "visit_date_key"),
    ]
    attributes = ["gym_code", "month_start", "day_name", "day_part"]
    measures = {"visits": count("*"), "total_minutes": F.sum("visit_duration")}
    per_member = aggregate_by_dimensions(
        facts, lookups, [*attributes, "member_id"], measures
    )
    # Repartition by member so that partial aggregation removes most of the cube's 16x row expansion before the shuffle.
    summary = (
        per_member.repartition(get_shuffle_partitions(spark), "member_id")
        .cube(*attributes)
        .agg(
            F.sum("visits").alias("visits"),
            count_distinct("member_id").alias("members"),
            F.sum("total_minutes").alias("total_minutes"),
        )
        .withColumn("mean_minutes", col("total_minutes") / col("visits"))
    )
    return publish_tables(spark, output_dir, usage_summary=summary).read(
        "usage_summary"
    )


def gym_peak_occupancy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each gym's daily peak occupancy and the time at which it occurred."""
    raw, gyms = read_tables(spark, input_dir, "staged_visits", "gyms")
    visit_cols = ["gym_code", "visit_date", "personal_code", *TIME_COLUMNS]
    parsed_visits = rules.parse_times(raw.join(gyms, "gym_code", "left_semi")).select(
        visit_cols
    )
    paired_visits = (
        rules.match_visit_halves(rules.select_split_gym_halves(raw, gyms))
        .filter("opens")
        .select(visit_cols)
    )
    valid_visits = parsed_visits.unionByName(paired_visits).filter(
        col("visit_date").isNotNull() & (col("time_in") < col("time_out"))
    )
    peaks = peak_overlap(
        valid_visits.distinct(), ["gym_code", "visit_date"], *TIME_COLUMNS
    )
    return peaks.withColumnsRenamed({"intervals": "stays", "peak_at": "peak_time"})


def gym_rolling_active_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day distinct member counts per gym and day.

    A visit keeps a member active until it expires from the window or their next visit occurs. Emitting
    +1 on the visit date and -1 on that end date turns the distinct count into a running sum. Both
    window specs have at most one row per day in each partition.
    """
    facts, gyms, days = read_tables(
        spark, input_dir, "visit_facts", "gyms", "calendar_days"
    )
    date_bounds = [
        facts.agg(agg_func("visit_date_key")).scalar() for agg_func in (F.min, F.max)
    ]
    days_in_range = days.filter(col("date_key").between(*date_bounds))
    first_day, last_day = days_in_range.agg(
        F.min("date_key"), F.max("date_key")
    ).first()
    date_range = sequence(lit(first_day).cast("date"), lit(last_day).cast("date"))
    date_spine = gyms.select(
        "gym_id", explode(date_range).alias("date_key"), lit(True).alias("listed")
    )

    visit_days = facts.groupBy(
        "gym_id", "member_id", col("visit_date_key").alias("day")
    ).count()
    visit_days = visit_days.withColumn(
        "next",
        lead("day").over(Window.partitionBy("gym_id", "member_id").orderBy("day")),
    )
    # Span 0 is the visit event; the other spans are its expiry events, one per window length.
    events = visit_days.withColumn(
        "span", explode(lit([0, *ACTIVE_WINDOW_DAYS]))
    ).select(
        "gym_id",
        least(date_add("day", "span"), "next").alias("date_key"),
        "span",
        "count",
    )
    is_visit = col("span") == 0
    deltas = {
        f"active_{span}": count_if(is_visit) - count_if(col("span") == span)
        for span in ACTIVE_WINDOW_DAYS
    }
    daily = (
        events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("gym_id", "date_key")
        .agg(
            bool_or("listed").alias("listed"),
            F.sum(when(is_visit, col("count")).otherwise(0)).alias("visits"),
            *[delta.alias(name) for name, delta in deltas.items()],
        )
    )
    cumulative_window = Window.partitionBy("gym_id").orderBy("date_key")
    running_totals = daily.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in deltas}
    ).filter("listed")
    return running_totals.join(days, "date_key", "left_semi").select(
        "gym_id", "date_key", "visits", *deltas
    )


def gym_distinct_members_approx(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct members per gym, per month, per gym-month and overall from stored daily HyperLogLog sketches."""
    daily = (
        read_table(spark, input_dir, "visit_facts")
        .groupBy("gym_id", "visit_date_key")
        .agg(
            count("*").alias("visits"),
            hll_sketch_agg("member_id", SKETCH_PRECISION).alias("members"),
        )
    )
    sketches = publish_tables(spark, output_dir, daily_visitor_sketches=daily).read(
        "daily_visitor_sketches"
    )
    return (
        sketches.groupBy(
            "gym_id", trunc("visit_date_key", "month").alias("month_start")
        )
        .agg(F.sum("visits").alias("visits"), hll_union_agg("members").alias("members"))
        .cube("gym_id", "month_start")
        .agg(
            F.sum("visits").alias("visits"),
            hll_sketch_estimate(hll_union_agg("members")).alias("members_estimate"),
        )
    )


def visit_duration_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentiles of visit duration per gym and time of day."""
    estimates = percentile_approx(
        "visit_duration", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_table(spark, input_dir, "visit_facts")
        .groupBy("gym_id", "day_part")
        .agg(
            count("*").alias("visits"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )
