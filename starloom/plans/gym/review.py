"""The manual review queue, and helpers for resolving flagged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    least,
    levenshtein,
    lit,
    lower,
    nullif,
    struct,
)

from starloom.functions.logic import all_not_null
from starloom.functions.text import edit_distance_join_keys, concat_with_space
from starloom.operators.cleaning import is_invalid_interval, is_partial_interval
from starloom.operators.constraints import require_keys, require_none
from starloom.operators.joins import skew_join
from starloom.operators.layout import materialize_if_large, spread
from starloom.operators.ordering import asof_join_forward, sort_rows
from starloom.operators.rows import delete_where, update_where
from starloom.plans.gym import queue, rules
from starloom.plans.gym.intake import VISIT_COLUMNS
from starloom.plans.gym.rules import REVIEW_FLAG_COL, PASS_COUNT_COL, TIME_COLUMNS
from starloom.sources.scratch import materialize
from starloom.sources.store import TableStore, Transaction, publish_tables
from starloom.sources.tables import read_tables

CORRECTABLE_COLUMNS = ("visitor_name", *TIME_COLUMNS)
MAX_NAME_DISTANCE = 2


def find_flagged_visits(
    raw: DataFrame, members: DataFrame, gyms: DataFrame
) -> DataFrame:
    """Run one cleaning pass and return the flagged rows, with reason columns ``bad_times`` and ``bad_identity``."""
    flagged = rules.clean_merged(rules.to_staging(raw), members, gyms).filter(
        col(REVIEW_FLAG_COL) == 1
    )
    return flagged.select(
        "v_id",
        *VISIT_COLUMNS,
        is_invalid_interval(*TIME_COLUMNS).alias("bad_times"),
        "bad_identity",
        "visit_duration",
        "day_part",
        lit(1).alias(PASS_COUNT_COL),
    )


def visit_review_queue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows that one cleaning pass flags for manual review, in arrival order."""
    flagged = find_flagged_visits(
        *read_tables(spark, input_dir, "staged_visits", "gym_members", "gyms")
    )
    sorted_rows = sort_rows(materialize(flagged), ["v_id"])
    return publish_tables(spark, output_dir, review_queue=sorted_rows).read(
        "review_queue"
    )


def apply_corrections(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply deletes and updates by ``v_id``. An update sets the name and times and clears the review flag."""
    joined = df.join(
        corrections.select("v_id", "action", struct(*CORRECTABLE_COLUMNS).alias("new")),
        "v_id",
        "left",
    )
    updates = {name: col("new")[name] for name in CORRECTABLE_COLUMNS}
    remaining = delete_where(joined, col("action") == "delete")
    return update_where(
        remaining, col("action") == "update", {**updates, REVIEW_FLAG_COL: lit(0)}
    ).select(df.columns)


def merge_corrections(
    store: TableStore, corrections: DataFrame, table: str = "staging"
) -> DataFrame:
    """Atomically merge corrections into a warehouse's staging table or another stored queue; return the updated queue.

    A correction's ``action`` is ``delete``, or ``update`` with the corrected name and times. Updated
    rows are requeued. Duplicate corrections for the same ``v_id`` raise an error.
    """
    is_warehouse_staging = table == "staging" and store.has("fact_visit")
    with store.transaction() as transaction:
        transaction.replace(
            "corrections", corrections.select("v_id", "action", *CORRECTABLE_COLUMNS)
        )
        corrections = transaction.read("corrections")
        require_keys({"corrections": corrections.select("v_id")})
        require_none(
            delete_where(corrections, col("action").isin("update", "delete")),
            "Unknown actions",
        )
        if is_warehouse_staging:
            _correct_staging(transaction, corrections)
        else:
            transaction.replace(
                table, apply_corrections(store.read(table), corrections)
            )
    return queue.read_staged_rows(store) if is_warehouse_staging else store.read(table)


def _correct_staging(transaction: Transaction, corrections: DataFrame) -> None:
    """Apply corrections, mark their card-days for retry, and log them for replay when a batch is withdrawn."""
    merge_no = transaction.get("correction_merges", 0) + 1
    queue.compact_staging(
        transaction,
        apply_corrections(queue.read_current_rows(transaction), corrections),
    )
    queue.mark_due(
        transaction, transaction.read("staging").join(corrections, "v_id", "left_semi")
    )
    sequence_cols = {
        "after_pass": lit(transaction.get("passes")),
        "merge_no": lit(merge_no),
    }
    transaction.append("correction_log", corrections.withColumns(sequence_cols))
    transaction.set("correction_merges", merge_no)


def review_superseded_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find incomplete rows that are superseded by a later, complete row for the same visit.

    The later row must match on gym, card, date and the incomplete row's only non-null time.
    """
    raw, gyms = read_tables(spark, input_dir, "staged_visits", "gyms")
    visit_keys = ["gym_code", "personal_code", "visit_date"]
    visits = rules.parse_times(
        raw.filter(all_not_null(visit_keys)).join(
            gyms.filter("split_feed"), "gym_code", "left_anti"
        )
    )
    time_entries = array(
        *[
            struct(lit(name).alias("side"), col(name).alias("time"))
            for name in TIME_COLUMNS
        ]
    )

    def unpivot_times(df: DataFrame) -> DataFrame:
        return df.select(*visit_keys, "v_id", "batch_no", inline(time_entries)).filter(
            col("time").isNotNull()
        )

    incomplete = visits.filter(is_partial_interval(visit_keys, *TIME_COLUMNS))
    complete = visits.filter(~is_invalid_interval(*TIME_COLUMNS))
    superseded = asof_join_forward(
        unpivot_times(incomplete),
        unpivot_times(complete),
        [*visit_keys, "side", "time"],
        "v_id",
        "later",
    )
    return superseded.select(
        "v_id",
        col("later.v_id").alias("superseded_by"),
        (col("later.batch_no") - col("batch_no")).alias("batches_waited"),
    )


def review_member_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fuzzy-match unknown cards to members, ignoring case: code within edit distance 1 and name within 2.

    Codes are joined on single-edit blocking keys, so each row is compared only with members that have a similar code.
    """
    raw, members = read_tables(spark, input_dir, "staged_visits", "gym_members")
    identity_cols = ["personal_code", "visitor_name"]
    visits = raw.filter(all_not_null(identity_cols)).select("v_id", *identity_cols)
    unmatched = materialize_if_large(
        skew_join(visits, members.select("personal_code"), "personal_code", "left_anti")
    )
    identities = unmatched.select(identity_cols).distinct()

    def with_blocking_keys(codes: DataFrame) -> DataFrame:
        lowercased = codes.withColumn("code", lower("personal_code"))
        return lowercased.withColumn(
            "key", explode(edit_distance_join_keys(col("code")))
        )

    member_keys = with_blocking_keys(spread(members, "member_id")).select(
        "key", "member_id"
    )
    unmatched_keys = with_blocking_keys(identities.select("personal_code").distinct())
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might otherwise broadcast the keys.
    candidates = (
        unmatched_keys.join(member_keys.hint("merge"), "key").drop("key").distinct()
    )
    candidates = skew_join(
        candidates,
        members.withColumnRenamed("personal_code", "member_code"),
        "member_id",
    )

    name_variants = [
        concat_with_space("last_name", "first_name"),
        concat_with_space("first_name", "last_name"),
    ]
    distances = [
        levenshtein(lower("visitor_name"), lower(name), MAX_NAME_DISTANCE)
        for name in name_variants
    ]
    scored = skew_join(identities, candidates, "personal_code").withColumns(
        {
            "code_distance": levenshtein("code", lower("member_code"), 1),
            "name_distance": least(
                *[nullif(distance, lit(-1)) for distance in distances]
            ),
        }
    )
    best_matches = (
        scored.filter((col("code_distance") >= 0) & col("name_distance").isNotNull())
        .groupBy(identity_cols)
        .agg(
            F.min(struct("code_distance", "name_distance", "member_id")).alias("best"),
            count("*").alias("candidates"),
        )
    )
    return skew_join(unmatched, best_matches, identity_cols).select(
        "v_id",
        "best.member_id",
        "best.code_distance",
        "best.name_distance",
        "candidates",
    )
