"""Transformation and validation rules for one cleaning pass over staged visits.

A *split-feed* gym sends check-in and check-out as two partial records and formats names as "first last".
All other gyms send one row per visit and format names as "last first".
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from starloom.functions.logic import is_true
from starloom.functions.temporal import parse_time_seconds
from starloom.functions.text import concat_with_space
from starloom.operators import cleaning
from starloom.operators.joins import (
    SPLIT_COL,
    HotKeys,
    co_partition,
    find_hot_keys,
    keys_with_split,
    skew_join,
)
from starloom.operators.layout import (
    is_large,
    materialize_if_large,
    spread,
    estimate_task_count,
)
from starloom.operators.rows import (
    add_columns,
    dedupe_keep_first,
    union_all,
    update_where,
)
from starloom.operators.warehouse import requeue

REVIEW_FLAG_COL = "require_manual_processing"
PASS_COUNT_COL = "times_processed_automatically"
TIME_COLUMNS = ("time_in", "time_out")
MEASURE_COLUMNS = {"day_part": "string", "visit_duration": "int"}
WORKING_COLUMNS = {PASS_COUNT_COL: "int", **MEASURE_COLUMNS}

# Grouping keys for staged rows, from the coarsest grain down to the deduplication key.
CARD_DAY_KEYS = ("personal_code", "visit_date")
VISITOR_DAY_KEYS = (*CARD_DAY_KEYS, "visitor_name")
VISITOR_GYM_DAY_KEYS = (*VISITOR_DAY_KEYS, "gym_code")
DEDUP_KEYS = (*VISITOR_GYM_DAY_KEYS, *TIME_COLUMNS)

# Inclusive check-in time ranges, in seconds since midnight. 10:00:01 to 10:00:59 falls in neither band.
DAY_PART_BANDS = {"Morning": (0, 10 * 3600), "Day": (10 * 3600 + 60, 17 * 3600)}
DEFAULT_DAY_PART = "Evening"
DAY_PARTS = (*DAY_PART_BANDS, DEFAULT_DAY_PART)

# Date range that a load adds to the date dimension.
LOAD_PERIOD = (date(2025, 1, 1), date(2025, 12, 31))

# Copies of each row held by a cleaning task: one sorted for merging, two hashed for deduplication, one for output.
ROW_COPIES_PER_TASK = 4

# Takes staging, members, gyms and the hot ``CARD_DAY_KEYS`` values (if known); returns deduplicated, validated rows.
CleaningStrategy = Callable[
    [DataFrame, DataFrame, DataFrame, HotKeys | None], DataFrame
]


def parse_times(raw: DataFrame) -> DataFrame:
    """Parse the raw time columns into seconds since midnight; unparseable values become null."""
    return raw.withColumns(
        {name: parse_time_seconds(col(name)) for name in TIME_COLUMNS}
    )


def to_staging(raw: DataFrame) -> DataFrame:
    """Convert raw rows that already have IDs to the staging table schema."""
    return add_columns(requeue(parse_times(raw), REVIEW_FLAG_COL), WORKING_COLUMNS)


def with_gym(rows: DataFrame, gyms: DataFrame) -> DataFrame:
    """Join ``gym_id`` and ``split_feed`` from the gym dimension. Unknown gyms get null and false, respectively."""
    return skew_join(rows, gyms, "gym_code", "left").withColumn(
        "split_feed", is_true(col("split_feed"))
    )


def repair_names(staging: DataFrame, members: DataFrame, gyms: DataFrame) -> DataFrame:
    """Impute missing names from the member dimension, then reorder split-feed names on a row's first pass.

    The same two joins supply ``gym_id``, ``split_feed``, ``member_id`` and ``bad_identity``, so a
    pass joins each dimension only once.
    """
    return _resolve_visitor_names(with_gym(spread(staging, "v_id"), gyms), members)


def _resolve_visitor_names(visits_with_gym: DataFrame, members: DataFrame) -> DataFrame:
    name_cols = ["last_name", "first_name"]
    imputed = cleaning.impute_from_dimension(
        visits_with_gym,
        members,
        "personal_code",
        "visitor_name",
        concat_with_space(*name_cols),
        ["member_id", *name_cols],
    )
    normalized = cleaning.normalize_name_order(
        imputed, "visitor_name", col("split_feed") & col(PASS_COUNT_COL).isNull()
    )
    return normalized.withColumn(
        "bad_identity", ~cleaning.name_matches("visitor_name", name_cols)
    ).drop(*name_cols)


def merge_halves(
    staging: DataFrame, members: DataFrame, gyms: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Repair names, then fill each partial record's missing time from the first row with it for that visitor and day."""
    return _merge_halves_partitioned(
        staging, members, gyms, hot or find_hot_keys(staging, CARD_DAY_KEYS)
    ).drop(SPLIT_COL)


def _merge_halves_partitioned(
    staging: DataFrame, members: DataFrame, gyms: DataFrame, hot: HotKeys
) -> DataFrame:
    """Merge partial records. A large input without hot keys is shuffled once by card, with tasks sized by row count."""
    if hot.pieces or not is_large(staging):
        repaired = repair_names(staging, members, gyms)
    else:
        num_tasks = estimate_task_count(
            staging.sparkSession,
            ROW_COPIES_PER_TASK * staging.count() + members.count(),
        )
        repaired = _resolve_visitor_names(
            *co_partition(with_gym(staging, gyms), members, *CARD_DAY_KEYS, num_tasks)
        )
    merge_keys = keys_with_split(repaired, VISITOR_DAY_KEYS)
    return cleaning.merge_split_records(
        repaired, merge_keys, *TIME_COLUMNS, col("split_feed"), "v_id", hot
    )


def pair_halves(staging: DataFrame, members: DataFrame, gyms: DataFrame) -> DataFrame:
    """Repair names, then pair partial records that are adjacent in time, which keeps same-day visits separate."""
    repaired = materialize_if_large(repair_names(staging, members, gyms))
    return cleaning.pair_split_records(
        repaired, VISITOR_GYM_DAY_KEYS, *TIME_COLUMNS, col("split_feed"), "v_id"
    )


def derive_measures(staging: DataFrame) -> DataFrame:
    """Derive the duration and day part for unflagged rows that have no measures yet."""
    needs_measures = (
        (col(REVIEW_FLAG_COL) == 0)
        & col("visit_duration").isNull()
        & col("day_part").isNull()
    )
    visits = staging.withColumn("_unmeasured", needs_measures)
    visits = cleaning.derive_duration(
        visits, *TIME_COLUMNS, col("_unmeasured"), "visit_duration"
    )
    visits = cleaning.derive_day_part(
        visits,
        "time_in",
        DAY_PART_BANDS,
        DEFAULT_DAY_PART,
        col("_unmeasured"),
        "day_part",
    )
    return visits.drop("_unmeasured")


def validate(completed: DataFrame) -> DataFrame:
    """Derive measures for rows with valid times, and flag invalid intervals and identity mismatches."""
    flagged = cleaning.flag_invalid_interval(completed, *TIME_COLUMNS, REVIEW_FLAG_COL)
    return update_where(
        derive_measures(flagged), col("bad_identity"), {REVIEW_FLAG_COL: lit(1)}
    )


def deduplicate_visits(completed: DataFrame) -> DataFrame:
    """Keep the first row per deduplication key. Reset measures, as a correction may have changed a retried row's times."""
    deduplicated = dedupe_keep_first(
        completed.drop(*MEASURE_COLUMNS, "donor"),
        keys_with_split(completed, DEDUP_KEYS),
        "v_id",
    )
    return add_columns(deduplicated.drop(SPLIT_COL), MEASURE_COLUMNS)


def clean_merged(
    staging: DataFrame, members: DataFrame, gyms: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Repair names, merge partial records, deduplicate and flag rows for manual review.

    Hot keys are processed separately, so all other rows need only one shuffle for name repair, merging and deduplication.
    """
    subsets = (hot or find_hot_keys(staging, CARD_DAY_KEYS)).split(staging)
    return validate(
        union_all(
            deduplicate_visits(
                _merge_halves_partitioned(subset, members, gyms, hot_keys)
            )
            for subset, hot_keys in subsets
        )
    )


def clean_paired(
    staging: DataFrame, members: DataFrame, gyms: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Clean visits like :func:`clean_merged`, but pair partial records chronologically. ``hot`` is ignored."""
    return validate(deduplicate_visits(pair_halves(staging, members, gyms)))


CLEANING_STRATEGIES = {
    strategy.__name__: strategy for strategy in (clean_merged, clean_paired)
}


def may_change_on_retry(strategy: CleaningStrategy, had_no_times: Column) -> Column:
    """Return whether a retry could fill a cleaned row's missing time, given no new rows and unchanged dimensions.

    Merging exhausts all donor rows in one pass, except that a row missing both times uses only one donor per pass.
    Pairing may match a partial record with a new neighbour once the pairs between them have left staging.
    """
    is_partial = col("split_feed") & cleaning.is_partial_interval(
        VISITOR_DAY_KEYS, *TIME_COLUMNS
    )
    return is_partial & had_no_times if strategy is clean_merged else is_partial


def select_split_gym_halves(raw: DataFrame, gyms: DataFrame) -> DataFrame:
    """Select raw rows from split-feed gyms that have exactly one parseable time and no null keys."""
    split_feed_rows = raw.join(gyms.filter("split_feed"), "gym_code", "left_semi")
    return (
        parse_times(split_feed_rows)
        .filter(cleaning.is_partial_interval(VISITOR_GYM_DAY_KEYS, *TIME_COLUMNS))
        .select("v_id", *DEDUP_KEYS)
    )


def match_visit_halves(partial_records: DataFrame) -> DataFrame:
    """Match each distinct partial record with its corresponding check-in or check-out, if any."""
    return cleaning.match_partial_intervals(
        partial_records, VISITOR_GYM_DAY_KEYS, *TIME_COLUMNS, "v_id"
    )


def list_pairs(matched: DataFrame) -> DataFrame:
    """Return one row per matched pair and one per unmatched partial record."""
    is_check_in = col("opens")
    return matched.filter(is_check_in | col("partner").isNull()).select(
        when(is_check_in, col("v_id")).alias("in_v_id"),
        when(is_check_in, col("partner")).otherwise(col("v_id")).alias("out_v_id"),
        "gym_code",
        "personal_code",
        "visit_date",
        *TIME_COLUMNS,
    )
