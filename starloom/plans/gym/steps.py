"""Individual load steps, each run in isolation over the full input to preview its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from starloom.functions.text import concat_with_space
from starloom.operators import cleaning, ordering, rows, warehouse
from starloom.operators.layout import materialize_if_large
from starloom.plans.gym import rules
from starloom.plans.gym.dimensions import find_unenrolled_cards
from starloom.plans.gym.rules import (
    CARD_DAY_KEYS,
    REVIEW_FLAG_COL,
    LOAD_PERIOD,
    MEASURE_COLUMNS,
    PASS_COUNT_COL,
    DEDUP_KEYS,
    TIME_COLUMNS,
)
from starloom.plans.gym.warehouse import FACT_VALUE_COLUMNS, empty_staging
from starloom.sources.scratch import scratch_dir
from starloom.sources.store import save_table
from starloom.sources.tables import read_table, read_tables


def _read_staging(spark: SparkSession, input_dir: str) -> DataFrame:
    return rules.to_staging(read_table(spark, input_dir, "staged_visits"))


def _read_pass_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return [
        _read_staging(spark, input_dir),
        *read_tables(spark, input_dir, "gym_members", "gyms"),
    ]


def _read_cleaned_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    return rules.clean_merged(*_read_pass_inputs(spark, input_dir))


def serially_staged_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw rows as loaded into an empty staging table, with sequential IDs starting at 1."""
    raw = rules.parse_times(
        read_table(spark, input_dir, "staged_visits")
    ).withColumnRenamed("v_id", "source_no")
    return warehouse.stage_batch(
        empty_staging(spark), raw, ["batch_no", "source_no"], 0, "v_id", REVIEW_FLAG_COL
    )


def widened_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw rows with the three working columns added."""
    return rows.add_columns(
        read_table(spark, input_dir, "staged_visits"), rules.WORKING_COLUMNS
    )


def members_with_new_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the member dimension with unenrolled cards appended."""
    raw, members, gyms = read_tables(
        spark, input_dir, "staged_visits", "gym_members", "gyms"
    )
    return ordering.append_with_keys(
        members, find_unenrolled_cards(raw, members, gyms), "member_id", ["v_id"]
    )


def calendar_for_staged_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the date dimension extended to cover every staged date."""
    raw, calendar = read_tables(spark, input_dir, "staged_visits", "calendar_days")
    min_date, max_date = raw.agg(F.min("visit_date"), F.max("visit_date")).first()
    return (
        calendar
        if min_date is None
        else warehouse.fill_date_dimension(calendar, min_date, max_date)
    )


def names_filled_from_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's visitor name, with missing names imputed from the member dimension."""
    raw, members = read_tables(spark, input_dir, "staged_visits", "gym_members")
    names = raw.select("v_id", "personal_code", "visitor_name")
    return cleaning.impute_from_dimension(
        names,
        members,
        "personal_code",
        "visitor_name",
        concat_with_space("last_name", "first_name"),
    )


def names_in_common_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's visitor name, with split-feed names normalized to "last first" order."""
    visits_with_gym = rules.with_gym(
        *read_tables(spark, input_dir, "staged_visits", "gyms")
    )
    return cleaning.normalize_name_order(
        visits_with_gym, "visitor_name", col("split_feed")
    ).select("v_id", "visitor_name")


def times_after_merging(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's times after merging partial records by visitor and day."""
    return rules.merge_halves(*_read_pass_inputs(spark, input_dir)).select(
        "v_id", *TIME_COLUMNS
    )


def times_after_pairing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's times after pairing distinct partial records chronologically."""
    return rules.pair_halves(*_read_pass_inputs(spark, input_dir)).select(
        "v_id", *TIME_COLUMNS
    )


def rows_changed_by_merging(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows and time columns that are filled by merging partial records."""
    merged = rules.merge_halves(*_read_pass_inputs(spark, input_dir))
    return rows.find_changed_rows(
        _read_staging(spark, input_dir),
        merged,
        "v_id",
        TIME_COLUMNS,
        ["visit_date", "personal_code"],
    )


def first_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the uncleaned rows, keeping the first occurrence of each."""
    return rows.dedupe_keep_first(
        rules.parse_times(read_table(spark, input_dir, "staged_visits")),
        DEDUP_KEYS,
        "v_id",
    )


def time_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag rows whose raw times are missing or reversed."""
    return cleaning.flag_invalid_interval(
        _read_staging(spark, input_dir), *TIME_COLUMNS, REVIEW_FLAG_COL
    ).select("v_id", *TIME_COLUMNS, REVIEW_FLAG_COL)


def identity_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag rows whose raw visitor name does not match the cardholder's name in "last first" order."""
    members = read_table(spark, input_dir, "gym_members")
    name_cols = ["last_name", "first_name"]
    flagged = cleaning.flag_identity_mismatch(
        _read_staging(spark, input_dir),
        members,
        "personal_code",
        REVIEW_FLAG_COL,
        "visitor_name",
        name_cols,
    )
    return flagged.select("v_id", REVIEW_FLAG_COL)


def times_put_in_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's times, swapping check-in and check-out where they are reversed."""
    time_in, time_out = map(col, TIME_COLUMNS)
    times = _read_staging(spark, input_dir).select("v_id", *TIME_COLUMNS)
    return rows.update_where(
        times, time_in > time_out, {"time_in": time_out, "time_out": time_in}
    )


def rows_without_valid_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows that remain after deleting those with valid times."""
    return rows.delete_where(
        _read_staging(spark, input_dir), col("time_in") <= col("time_out")
    ).select("v_id", *TIME_COLUMNS)


def durations_as_sent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the visit duration in minutes for rows whose raw times are valid."""
    is_valid = ~cleaning.is_invalid_interval(*TIME_COLUMNS)
    with_duration = cleaning.derive_duration(
        _read_staging(spark, input_dir), *TIME_COLUMNS, is_valid, "visit_duration"
    )
    return with_duration.select("v_id", "visit_duration")


def day_parts_as_sent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the day part for rows whose raw times are valid."""
    flagged = cleaning.flag_invalid_interval(
        _read_staging(spark, input_dir), *TIME_COLUMNS, REVIEW_FLAG_COL
    )
    return rules.derive_measures(flagged).select("v_id", "day_part")


def keyed_clean_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the unflagged rows of a pass that match all three dimensions, with their dimension keys resolved."""
    members, gyms, calendar = read_tables(
        spark, input_dir, "gym_members", "gyms", "calendar_days"
    )
    date_keys = warehouse.fill_date_dimension(calendar, *LOAD_PERIOD).select(
        col("date_key").alias("visit_date_key")
    )
    valid_visits = materialize_if_large(
        _read_cleaned_visits(spark, input_dir)
        .filter(col(REVIEW_FLAG_COL) == 0)
        .select("v_id", "gym_code", *CARD_DAY_KEYS, *MEASURE_COLUMNS)
    )
    lookups = [
        (members, "personal_code"),
        (date_keys, "visit_date_key"),
        (gyms, "gym_code"),
    ]
    resolved = warehouse.resolve_dimension_keys(
        valid_visits.withColumnRenamed("visit_date", "visit_date_key"), lookups
    )
    return resolved.select("v_id", *FACT_VALUE_COLUMNS)


def facts_after_insert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fact table after inserting the clean visits that it does not already contain."""
    facts = read_table(spark, input_dir, "visit_facts")
    return warehouse.insert_new_facts(
        facts,
        keyed_clean_visits(spark, input_dir),
        FACT_VALUE_COLUMNS,
        "visit_id",
        ["v_id"],
    )


def counted_leftovers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the review flag and pass count of the rows that remain in staging after the first pass."""
    review_rows = rows.delete_where(
        _read_cleaned_visits(spark, input_dir), col(REVIEW_FLAG_COL) == 0
    )
    return warehouse.increment_attempt_count(review_rows, PASS_COUNT_COL).select(
        "v_id", REVIEW_FLAG_COL, PASS_COUNT_COL
    )


def requeued_leftovers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the review flag and pass count of the remaining rows after requeuing them for the next pass."""
    return warehouse.requeue(counted_leftovers(spark, input_dir), REVIEW_FLAG_COL)


def visits_by_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the staged rows sorted by date and arrival order, with null dates last."""
    return ordering.sort_rows(
        read_table(spark, input_dir, "staged_visits"), ["visit_date", "v_id"]
    )


def facts_saved_by_month(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the facts to a table partitioned by month and read them back."""
    facts = read_table(spark, input_dir, "visit_facts").withColumn(
        "visit_month", trunc("visit_date_key", "month")
    )
    return save_table(
        facts, output_dir or scratch_dir(spark, "facts"), "replace", ["visit_month"]
    )


def monthly_visits_per_gym(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate visit counts and total minutes per gym and month, using the gym and date dimensions."""
    facts, gyms, calendar = read_tables(
        spark, input_dir, "visit_facts", "gyms", "calendar_days"
    )
    lookups = [
        (gyms, "gym_id"),
        (calendar.withColumnRenamed("date_key", "visit_date_key"), "visit_date_key"),
    ]
    measures = {"visits": count("*"), "total_minutes": F.sum("visit_duration")}
    return warehouse.aggregate_by_dimensions(
        facts, lookups, ["gym_code", "year_number", "month_number_of_year"], measures
    )
