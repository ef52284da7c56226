"""Overlap detection for half-open intervals, using a sweep line instead of pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    struct,
)


def _explode_endpoints(start_col: str, end_col: str) -> Column:
    endpoints = [
        struct(col(bound_col).alias("_at"), lit(delta).alias("_step"))
        for bound_col, delta in ((start_col, 1), (end_col, -1))
    ]
    return inline(array(*endpoints))


def running_counts(
    intervals: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Per group and endpoint ``at``, count the intervals ``starting`` there and the cumulative ``started`` and ``ended``.

    Endpoints are pre-aggregated, so each window partition holds one row per distinct endpoint: at
    most 86,400 for the seconds of a day.
    """
    endpoint_counts = (
        intervals.select(*group_cols, _explode_endpoints(start_col, end_col))
        .groupBy(*group_cols, col("_at").alias("at"))
        .agg(
            count_if(col("_step") > 0).alias("starting"),
            count_if(col("_step") < 0).alias("ending"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return endpoint_counts.withColumns(
        {
            "started": F.sum("starting").over(running_window),
            "ended": F.sum("ending").over(running_window),
        }
    )


def peak_overlap(
    intervals: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Per group, return the number of ``intervals``, their ``peak`` concurrency and its earliest time ``peak_at``."""
    active_count = col("started") - col("ended")
    return (
        running_counts(intervals, group_cols, start_col, end_col)
        .groupBy(*group_cols)
        .agg(
            F.max("started").alias("intervals"),
            F.max(active_count).alias("peak"),
            min_by("at", struct(-active_count, "at")).alias("peak_at"),
        )
    )


def count_overlaps(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the number of non-empty intervals in the group that overlap each one, including itself.

    This is the number of intervals that start before its end, minus those that have ended by its start.
    """
    counts = running_counts(intervals, group_cols, start_col, end_col)
    started_before_end = counts.select(
        *group_cols,
        col("at").alias(end_col),
        (col("started") - col("starting")).alias("_begun"),
    )
    ended_by_start = counts.select(
        *group_cols, col("at").alias(start_col), col("ended").alias("_over")
    )
    joined = intervals.join(started_before_end, [*group_cols, end_col]).join(
        ended_by_start, [*group_cols, start_col]
    )
    return joined.select(
        *intervals.columns, (col("_begun") - col("_over")).alias(output_col)
    )


def find_overlapping_pairs(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    id_col: str,
) -> DataFrame:
    """Return each overlapping pair of non-empty intervals in a group, as the structs ``earlier`` and ``later``.

    Intervals are numbered in start order, so each one overlaps exactly the contiguous range of higher-numbered
    intervals that start before it ends. Only those pairs are generated, using an equi-join on the number.
    """
    endpoints = intervals.select(
        *group_cols,
        struct(start_col, end_col, id_col).alias("_interval"),
        _explode_endpoints(start_col, end_col),
    )
    sweep_window = Window.partitionBy(*group_cols).orderBy("_at", "_step", "_interval")
    numbered = endpoints.withColumn(
        "_issued", count_if(col("_step") > 0).over(sweep_window)
    )
    ranges = numbered.groupBy(*group_cols, "_interval").agg(
        F.min("_issued").alias("_number"), F.max("_issued").alias("_reach")
    )
    overlapping_numbers = explode(sequence(col("_number") + 1, "_reach"))
    earlier = ranges.filter(col("_reach") > col("_number"))
    earlier = earlier.select(
        *group_cols,
        col("_interval").alias("earlier"),
        overlapping_numbers.alias("_number"),
    )
    later = ranges.select(*group_cols, col("_interval").alias("later"), "_number")
    return earlier.join(later, [*group_cols, "_number"]).drop("_number")
