"""Row-level audits of the cleaning pass and data quality checks on the gym feeds."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    month,
    when,
    year,
)

from starloom.functions.logic import all_not_null, is_true
from starloom.functions.temporal import parse_time_seconds, is_malformed_time
from starloom.operators import constraints
from starloom.operators.intervals import count_overlaps
from starloom.operators.joins import mark_matches, skew_join, with_group_aggregates
from starloom.operators.rows import update_where
from starloom.operators.warehouse import fill_date_dimension
from starloom.plans.findings import publish_findings
from starloom.plans.gym import rules
from starloom.plans.gym.rules import (
    CARD_DAY_KEYS,
    DAY_PARTS,
    REVIEW_FLAG_COL,
    LOAD_PERIOD,
    DEDUP_KEYS,
    TIME_COLUMNS,
)
from starloom.plans.gym.warehouse import (
    FACT_VALUE_COLUMNS,
    classify_rows,
    warehouse_key_columns,
)
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize
from starloom.sources.store import TableStore, publish_tables
from starloom.sources.tables import read_table, read_tables

WAREHOUSE_INPUTS = (
    "staged_visits",
    "gym_members",
    "gyms",
    "calendar_days",
    "visit_facts",
)


def visit_row_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every staged row as duplicate, under review, unresolved, already present or loaded.

    The ledger is published only if its row count matches the staged row count.
    """
    raw, members, gyms, dates, facts = read_tables(spark, input_dir, *WAREHOUSE_INPUTS)
    merged = materialize(
        rules.merge_halves(rules.to_staging(raw), members, gyms).drop("donor")
    )
    grouped = with_group_aggregates(merged, DEDUP_KEYS, {"survivor": F.min("v_id")})
    is_duplicate = col("v_id") != col("survivor")
    # Flag duplicates so they skip the lookup against existing facts.
    validated = update_where(
        rules.validate(grouped), is_duplicate, {REVIEW_FLAG_COL: lit(1)}
    )
    staged_dates = merged.select(col("visit_date").alias("visit_date_key")).distinct()
    candidate_facts = facts.join(staged_dates, "visit_date_key", "left_semi")
    ledger = classify_rows(
        validated, fill_date_dimension(dates, *LOAD_PERIOD), candidate_facts
    ).select(
        "v_id",
        "batch_no",
        when(is_duplicate, "duplicate").otherwise(col("fate")).alias("fate"),
        when(is_duplicate, col("survivor")).alias("kept_v_id"),
    )
    store = TableStore(spark, output_dir)
    with store.transaction() as transaction:
        write_ledger = partial(
            transaction.replace, "row_ledger", ledger, fates=count("fate")
        )
        metrics, staged_count = run_in_parallel(spark, write_ledger, raw.count)
        if metrics["fates"] != staged_count:
            raise constraints.IntegrityError(
                f"{metrics['fates']} fates for {staged_count} staged rows"
            )
    return store.read("row_ledger")


def visit_name_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the visitor names that cleaning fills in from the member record or reorders to "last first"."""
    raw, members, gyms = read_tables(
        spark, input_dir, "staged_visits", "gym_members", "gyms"
    )
    repaired = rules.repair_names(
        rules.to_staging(raw).withColumn("old_name", col("visitor_name")), members, gyms
    )
    return repaired.select(
        "v_id",
        "old_name",
        col("visitor_name").alias("new_name"),
        (col("old_name").isNull() & col("visitor_name").isNotNull()).alias("filled"),
        is_true(col("split_feed") & col("visitor_name").contains(" ")).alias("swapped"),
    ).filter(col("filled") | col("swapped"))


def visit_half_merge_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row whose missing time is filled by merging visit halves, with the id of the source row."""
    raw, members, gyms = read_tables(
        spark, input_dir, "staged_visits", "gym_members", "gyms"
    )
    staging = rules.to_staging(raw).withColumn(
        "lacked_time_in", col("time_in").isNull()
    )
    merged = rules.merge_halves(staging, members, gyms)
    time_in_filled = col("lacked_time_in") & col("time_in").isNotNull()
    return merged.filter(col("split_feed") & col("donor").isNotNull()).select(
        "v_id",
        "visit_date",
        "personal_code",
        when(time_in_filled, "time_in").otherwise("time_out").alias("filled_column"),
        when(time_in_filled, col("time_in"))
        .otherwise(col("time_out"))
        .alias("filled_time"),
        col("donor").alias("donor_v_id"),
    )


def visit_half_pairing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair each check-out with the immediately preceding check-in, keeping unmatched rows in the result."""
    halves = rules.select_split_gym_halves(
        *read_tables(spark, input_dir, "staged_visits", "gyms")
    )
    return rules.list_pairs(rules.match_visit_halves(halves))


def visit_duplicate_groups(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the groups of duplicate rows and write a deduplicated copy of staging, keeping the lowest ``v_id``."""
    raw = read_table(spark, input_dir, "staged_visits")
    groups = materialize(
        rules.parse_times(raw)
        .groupBy(*DEDUP_KEYS)
        .agg(
            F.min("v_id").alias("kept_v_id"),
            (count("*") - 1).alias("removed"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
        .drop(*DEDUP_KEYS)
    )
    publish_tables(
        spark,
        output_dir,
        distinct_visits=raw.join(groups, raw.v_id == groups.kept_v_id, "left_semi"),
    )
    return groups.filter(col("removed") > 0)


def warehouse_constraint_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report constraint violations in the facts and staged rows; raise on primary key violations."""
    raw, members, gyms, dates, facts = read_tables(spark, input_dir, *WAREHOUSE_INPUTS)
    constraints.require_keys(warehouse_key_columns(gyms, members, dates, facts, raw))
    time_in = col("time_in")
    time_out = col("time_out")
    violations = constraints.check_constraints(
        {"visit_facts": (facts, "visit_id"), "staged_visits": (raw, "v_id")},
        {
            "visit_facts": {
                "gym_fk": constraints.foreign_key("gym_id", gyms, "gym_id"),
                "member_fk": constraints.foreign_key("member_id", members, "member_id"),
                "date_fk": constraints.foreign_key("visit_date_key", dates, "date_key"),
                "day_part_enum": constraints.one_of("day_part", DAY_PARTS),
                "duration_check": constraints.check(col("visit_duration") >= 0),
                "unique_visit": constraints.unique(*FACT_VALUE_COLUMNS),
            },
            "staged_visits": {
                "not_null": constraints.not_null(*DEDUP_KEYS),
                "gym_fk": constraints.foreign_key("gym_code", gyms, "gym_code"),
                "member_fk": constraints.foreign_key(
                    "personal_code", members, "personal_code"
                ),
                "date_fk": constraints.foreign_key(
                    "visit_date", fill_date_dimension(dates, *LOAD_PERIOD), "date_key"
                ),
                "time_type": constraints.check(
                    ~(is_malformed_time(time_in) | is_malformed_time(time_out))
                ),
                "time_check": constraints.check(
                    parse_time_seconds(time_in) <= parse_time_seconds(time_out)
                ),
                "unique_visit": constraints.unique(*DEDUP_KEYS),
            },
        },
    )
    return publish_findings(violations, ["table_name", "rule_name"], output_dir)


def gym_feed_quality(
    spark: SparkSession, input_dir: str, first_month: date = LOAD_PERIOD[0]
) -> DataFrame:
    """Count incomplete, invalid, duplicate and late-arriving rows per gym and batch.

    Batches are monthly, and batch 1 corresponds to ``first_month``.
    """
    raw, members = read_tables(spark, input_dir, "staged_visits", "gym_members")
    visits = rules.parse_times(raw)
    due_batch = (
        (year("visit_date") - first_month.year) * 12
        + month("visit_date")
        - first_month.month
        + 1
    )
    counts = (
        mark_matches(visits, members.select("personal_code").distinct(), "enrolled")
        .groupBy("batch_no", "gym_code")
        .agg(
            count("*").alias("row_count"),
            count_if(col("visitor_name").isNull()).alias("null_names"),
            count_if(~col("enrolled")).alias("unknown_cards"),
            count_if(~all_not_null(TIME_COLUMNS)).alias("incomplete"),
            count_if(col("time_in") > col("time_out")).alias("reversed_times"),
            count_if(due_batch < col("batch_no")).alias("late_rows"),
        )
    )
    # Count duplicates as total rows minus first occurrences, which avoids flagging each duplicate row.
    first_seen = visits.groupBy(*DEDUP_KEYS).agg(
        min_by("batch_no", "v_id").alias("first_batch")
    )
    first_seen = first_seen.groupBy(
        "first_batch", col("gym_code").alias("first_gym")
    ).count()
    join_condition = (col("batch_no") == col("first_batch")) & col(
        "gym_code"
    ).eqNullSafe(col("first_gym"))
    duplicate_count = col("row_count") - coalesce("count", lit(0))
    joined = counts.join(first_seen, join_condition, "left")
    return joined.select(
        *counts.drop("late_rows").columns, duplicate_count.alias("repeats"), "late_rows"
    )


def card_sharing_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find visits that overlap a visit on the same card at another gym, and count those overlaps.

    The count is all overlaps for the card and day minus those at the same gym, so a card shared
    by thousands of people needs only a sweep-line pass instead of a quadratic self-join.
    """
    valid = rules.parse_times(read_table(spark, input_dir, "staged_visits"))
    valid = valid.filter(
        all_not_null([*CARD_DAY_KEYS, "gym_code"]) & (col("time_in") < col("time_out"))
    )
    visits = valid.groupBy(*CARD_DAY_KEYS, "gym_code", *TIME_COLUMNS).agg(
        F.min("v_id").alias("v_id")
    )
    gym_counts = valid.groupBy(*CARD_DAY_KEYS).agg(
        count_distinct("gym_code").alias("gyms")
    )
    visits = materialize(
        skew_join(
            visits,
            gym_counts.filter(col("gyms") > 1).drop("gyms"),
            CARD_DAY_KEYS,
            "left_semi",
        )
    )
    any_gym = count_overlaps(visits, CARD_DAY_KEYS, *TIME_COLUMNS, "anywhere")
    same_gym = count_overlaps(
        visits, [*CARD_DAY_KEYS, "gym_code"], *TIME_COLUMNS, "here"
    ).select("v_id", "here")
    overlaps = (col("anywhere") - col("here")).alias("clashes")
    return (
        any_gym.join(same_gym, "v_id")
        .select("v_id", *CARD_DAY_KEYS, "gym_code", overlaps)
        .filter(col("clashes") > 0)
    )
