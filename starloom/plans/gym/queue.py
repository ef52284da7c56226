"""Incremental staging table, designed so that the cost of a pass scales with new rows rather than the backlog.

Logically, every flagged row is retried in every pass. However, rows only affect each other within a
*card-day* (same card and visit date), so a retry is a no-op unless the card-day is *due*: it has a new
row, one of its rows was corrected or is still changing, or its member or gym has changed. Only due
card-days are reprocessed. For all other rows, the pass count is derived from the number of elapsed passes.

Flagged rows are therefore only appended to ``staging``. A row with a null ``pass_no`` is pending its first
pass; any other is a flagged row as written by that pass. ``retries`` holds tombstones for rows that a later
pass reprocessed, and :func:`compact_staging` physically deletes them. Read the table with :func:`read_staged_rows`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    size,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.operators.cleaning import flag_invalid_interval
from starloom.operators.joins import id_join, filter_by_keys
from starloom.operators.rows import union_all
from starloom.plans.gym.rules import (
    CARD_DAY_KEYS,
    REVIEW_FLAG_COL,
    PASS_COUNT_COL,
    TIME_COLUMNS,
    derive_measures,
)
from starloom.sources.rewrite import remove_where
from starloom.sources.store import Snapshot, Transaction

STAGING_SCHEMA = (
    "v_id bigint, batch_no int, visit_date date, gym_code string, personal_code string, visitor_name string, "
    f"time_in int, time_out int, {REVIEW_FLAG_COL} int, {PASS_COUNT_COL} int, day_part string, visit_duration int"
)
# Partition column: the visit month. Null for dates missing from the date dimension and for pending rows.
MONTH_COL = "visit_month"
SCHEMAS = {
    "staging": f"{STAGING_SCHEMA}, pass_no int, {MONTH_COL} date",
    "retries": f"v_id bigint, personal_code string, visit_date date, left_by int, pass_no int, {MONTH_COL} date",
    "due_days": "personal_code string, visit_date date",
}


def create_queue_tables(transaction: Transaction) -> None:
    """Create the empty queue tables and initialise their metadata."""
    for table, schema in SCHEMAS.items():
        transaction.declare(
            table,
            StructType.fromDDL(schema),
            [MONTH_COL] if MONTH_COL in schema else [],
        )
    for name, value in {
        "waiting": 0,
        "under_review": 0,
        "folded_at": 0,
        "due_months": [],
    }.items():
        transaction.set(name, value)


def card_day_hash() -> Column:
    """Hash the card-day key. Collisions are harmless: the colliding card-days are just retried together."""
    return xxhash64(*CARD_DAY_KEYS)


def collect_months(days: Column | str) -> Column:
    """Aggregate a date column into an array of distinct month start dates, as strings."""
    return collect_set(trunc(days, "month")).cast("array<string>")


def in_months(months: Collection[str]) -> Column:
    """Return a partition filter that matches the given months and the null partition."""
    month_literals = "".join(f", '{month}'" for month in sorted(months))
    return expr(f"coalesce(string({MONTH_COL}), '') IN (''{month_literals})")


def stage(transaction: Transaction, rows: DataFrame, **measures: Column) -> dict:
    """Append rows to staging as pending and return the write metrics."""
    if transaction.has("staging"):
        rows = rows.to(transaction.schema("staging"))
    metrics = transaction.append("staging", rows, arranged=True, **measures)
    transaction.set("waiting", transaction.get("waiting", 0) + metrics["rows"])
    return metrics


def read_pending_rows(snapshot: Snapshot) -> DataFrame:
    """Return the staged rows that no pass has processed yet."""
    return snapshot.read("staging").filter(_is_pending()).drop("pass_no", MONTH_COL)


def purge_pending_rows(transaction: Transaction, taken: Column) -> None:
    """Delete pending rows that match ``taken``. They are stored in separate files, so no flagged rows are rewritten."""
    if transaction.get("waiting") and remove_where(
        transaction, "staging", _is_pending() & taken
    ):
        transaction.set("waiting", read_pending_rows(transaction).count())


def read_current_rows(snapshot: Snapshot) -> DataFrame:
    """Return the staging rows that have no tombstone, with their pass counts as stored."""
    return _exclude_retried(
        snapshot.read("staging"), _read_retries(snapshot), _count_retries(snapshot)
    )


def read_staged_rows(snapshot: Snapshot) -> DataFrame:
    """Return the logical view of staging: pending rows, plus flagged rows with current pass counts and measures."""
    return with_review_columns(snapshot, read_current_rows(snapshot))


def with_review_columns(snapshot: Snapshot, stored: DataFrame) -> DataFrame:
    """Bring pass counts up to date and derive measures for processed rows that have valid times."""
    with_counts = exclude_withdrawn_passes(
        snapshot, advance_pass_counter(stored, snapshot.get("passes"))
    )
    pending_flagged = with_counts.withColumns(
        {
            "_flag": col(REVIEW_FLAG_COL),
            REVIEW_FLAG_COL: col("pass_no").isNull().cast("int"),
        }
    )
    with_measures = derive_measures(
        flag_invalid_interval(pending_flagged, *TIME_COLUMNS, REVIEW_FLAG_COL)
    )
    return with_measures.withColumn(REVIEW_FLAG_COL, col("_flag")).drop(
        "_flag", "pass_no", MONTH_COL
    )


def advance_pass_counter(stored: DataFrame, pass_no: int) -> DataFrame:
    """Advance flagged rows to ``pass_no``, incrementing their pass counts as if every pass had retried them."""
    is_processed = col("pass_no").isNotNull()
    pass_count = when(
        is_processed, col(PASS_COUNT_COL) + pass_no - col("pass_no")
    ).otherwise(col(PASS_COUNT_COL))
    return stored.withColumns(
        {PASS_COUNT_COL: pass_count, "pass_no": when(is_processed, pass_no)}
    )


def exclude_withdrawn_passes(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    """Subtract the passes whose batches were withdrawn from each row's pass count."""
    if not (void_passes := snapshot.get("void_passes")):
        return rows
    first_pass = col("pass_no") - col(PASS_COUNT_COL) + 1
    last_pass = col("pass_no")
    return rows.withColumn(
        PASS_COUNT_COL,
        col(PASS_COUNT_COL)
        - size(F.filter(lit(void_passes), lambda x: x.between(first_pass, last_pass))),
    )


def find_rows_to_retry(
    snapshot: Snapshot,
    new_rows: DataFrame,
    months: Collection[str],
    new_row_count: int = 0,
) -> DataFrame:
    """Return the flagged rows whose card-day is in ``new_rows`` or is marked as due.

    ``months`` must cover all these card-days, as other month partitions are pruned. Non-matching rows are
    filtered out before any shuffle, unless the whole table has at most ``new_row_count`` rows.
    """
    due_keys = union_all(
        df.select(card_day_hash().alias("key"))
        for df in (new_rows, snapshot.read("due_days"))
    )
    flagged = snapshot.read("staging").filter(col("pass_no").isNotNull())
    retry_count = _count_retries(snapshot)
    tables_with_counts = (flagged, snapshot.get("under_review") + retry_count), (
        _read_retries(snapshot),
        retry_count,
    )
    matches = (
        filter_by_keys(
            df.filter(in_months(months)),
            card_day_hash(),
            due_keys,
            new_row_count,
            row_count,
        )
        for df, row_count in tables_with_counts
    )
    return _exclude_retried(*matches, retry_count)


def for_retry(leftovers: DataFrame, pass_no: int) -> DataFrame:
    """Prepare flagged rows for retry in ``pass_no`` by advancing their pass counts to the preceding pass."""
    return advance_pass_counter(leftovers, pass_no - 1).drop("pass_no", MONTH_COL)


def build_retry_records(leftovers: DataFrame, pass_no: int) -> DataFrame:
    """Build the ``retries`` tombstones that mark these flagged rows as reprocessed by ``pass_no``."""
    source_pass = col("pass_no").alias("left_by")
    return leftovers.select(
        "v_id", *CARD_DAY_KEYS, source_pass, lit(pass_no).alias("pass_no"), MONTH_COL
    )


def mark_due(transaction: Transaction, rows: DataFrame) -> None:
    """Mark the card-days of these rows for retry in the next pass."""
    metrics = transaction.append(
        "due_days",
        rows.select(*CARD_DAY_KEYS).distinct(),
        months=collect_months("visit_date"),
    )
    transaction.set(
        "due_months", sorted({*transaction.get("due_months"), *metrics["months"]})
    )


def mark_for_retry_by_code(transaction: Transaction, codes: DataFrame) -> None:
    """Mark rows for retry if they match ``codes``, which has a single column: ``personal_code`` or ``gym_code``."""
    if transaction.get("under_review"):
        (code_col,) = codes.columns
        mark_due(
            transaction,
            filter_by_keys(transaction.read("staging"), col(code_col), codes),
        )


def compact_staging(transaction: Transaction, rows: DataFrame) -> None:
    """Overwrite the staging table with ``rows``, which must be derived from :func:`read_current_rows`."""
    current_pass = transaction.get("passes")
    transaction.relist("staging", [])
    metrics = transaction.append(
        "staging", advance_pass_counter(rows, current_pass), tried=count("pass_no")
    )
    transaction.set("waiting", metrics["rows"] - metrics["tried"])
    transaction.set("under_review", metrics["tried"])
    transaction.set("folded_at", current_pass)


def has_outdated_rows(snapshot: Snapshot) -> bool:
    """Return whether staging has tombstoned rows that :func:`compact_staging` would remove."""
    return not _read_retries(snapshot).isEmpty()


def _is_pending() -> Column:
    return col(MONTH_COL).isNull() & col("pass_no").isNull()


def _read_retries(snapshot: Snapshot) -> DataFrame:
    return snapshot.read("retries").filter(col("pass_no") > snapshot.get("folded_at"))


def _count_retries(snapshot: Snapshot) -> int:
    return sum(
        entry["retried"]
        for entry in snapshot.get("pass_log", [])[snapshot.get("folded_at") :]
    )


def _exclude_retried(
    stored: DataFrame, retries: DataFrame, max_retry_rows: int
) -> DataFrame:
    tombstones = retries.select("v_id", "left_by", col("left_by").alias("pass_no"))
    joined = id_join(stored, tombstones, ["v_id", "pass_no"], "left", max_retry_rows)
    return joined.filter(isnull("left_by")).select(stored.columns)
