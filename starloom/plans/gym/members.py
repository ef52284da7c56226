"""Member activity and retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    lag,
    lit,
    map_from_entries,
    min_by,
    months_between,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from starloom.functions.temporal import epoch_week
from starloom.sources.tables import read_table, read_tables


def member_activity_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every member: totals, first and last visit, favourite gym, longest weekly streak and longest gap.

    Facts are pre-aggregated by member and day, so even a skewed key, such as a card shared by all
    walk-in visitors, contributes only one row per day to its window partition.
    """
    members, facts = read_tables(spark, input_dir, "gym_members", "visit_facts")
    daily = facts.groupBy("member_id", col("visit_date_key").alias("day")).agg(
        count("*").alias("visits"), F.sum("visit_duration").alias("minutes")
    )
    member_window = Window.partitionBy("member_id").orderBy("day")
    daily = daily.withColumn("previous", lag("day").over(member_window))
    week = epoch_week("day")
    is_streak_start = col("previous").isNull() | (week - epoch_week("previous") > 1)
    activity = (
        daily.withColumn(
            "streak", week - F.max(when(is_streak_start, week)).over(member_window) + 1
        )
        .groupBy("member_id")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("minutes").alias("total_minutes"),
            F.min("day").alias("first_visit"),
            F.max("day").alias("last_visit"),
            F.max("streak").cast("int").alias("longest_week_streak"),
            F.max(datediff("day", "previous")).alias("longest_gap_days"),
        )
    )
    favourite_gyms = (
        facts.groupBy("member_id", "gym_id")
        .count()
        .groupBy("member_id")
        .agg(
            min_by("gym_id", struct(-col("count"), "gym_id")).alias("favourite_gym_id")
        )
    )
    return (
        members.join(activity.join(favourite_gyms, "member_id"), "member_id", "left")
        .fillna(0, ["visits", "total_minutes", "longest_week_streak"])
        .select(
            "member_id",
            "visits",
            "total_minutes",
            "first_visit",
            "last_visit",
            "favourite_gym_id",
            "longest_week_streak",
            "longest_gap_days",
        )
    )


def member_retention_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly retention rates for member cohorts, grouped by month of first visit."""
    facts = read_table(spark, input_dir, "visit_facts")
    visits = facts.select("member_id", trunc("visit_date_key", "month").alias("month"))
    last_month = lit(visits.agg(F.max("month")).first()[0]).cast("date")
    active_counts = (
        visits.distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("member_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .count()
    )
    counts_by_offset = map_from_entries(collect_list(struct("months_since", "count")))
    cohorts = active_counts.groupBy("cohort_month").agg(
        counts_by_offset.alias("active")
    )
    month_offsets = sequence(
        lit(0), months_between(last_month, "cohort_month").cast("int")
    )
    return (
        cohorts.withColumn("months_since", explode(month_offsets))
        .select(
            "cohort_month",
            "months_since",
            col("active")[0].alias("cohort_size"),
            coalesce(try_element_at("active", "months_since"), lit(0)).alias(
                "active_members"
            ),
        )
        .withColumn("retention", col("active_members") / col("cohort_size"))
    )
