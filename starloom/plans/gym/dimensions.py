"""Jobs that extend, upsert and deduplicate the dimension tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    levenshtein,
    lit,
    struct,
    when,
)

from starloom.functions.logic import all_not_null
from starloom.functions.text import edit_distance_join_keys, word
from starloom.operators.connectivity import connected_components
from starloom.operators.constraints import IntegrityError, require_keys, require_none
from starloom.operators.joins import mark_matches, skew_join
from starloom.operators.layout import spread
from starloom.operators.ordering import highest, add_row_numbers
from starloom.operators.rows import dedupe_keep_first, select_as, union_all
from starloom.operators.warehouse import find_missing_dates
from starloom.plans.gym import queue
from starloom.plans.gym.rules import LOAD_PERIOD, with_gym
from starloom.plans.gym.warehouse import Star, open_warehouse, invalidate_months
from starloom.sources.scratch import materialize, materialize_with_metrics
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table, read_tables

# The (surrogate key, natural key) columns of each refreshable dimension.
DIMENSION_KEYS = {
    "dim_gym": ("gym_id", "gym_code"),
    "dim_member": ("member_id", "personal_code"),
}
TWO_WORDS = r"^[^ ]+ [^ ]+\z"


def calendar_fill(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    start: date = LOAD_PERIOD[0],
    end: date = LOAD_PERIOD[1],
) -> DataFrame:
    """Append the missing dates in a range to the date dimension; ``added`` flags the new rows."""
    store = TableStore(spark, warehouse_dir)
    with store.transaction() as transaction:
        existing_dates = transaction.read_or_create(
            "dim_date", read_table(spark, input_dir, "calendar_days")
        )
        transaction.append("dim_date", find_missing_dates(existing_dates, start, end))
    all_dates = mark_matches(
        store.read("dim_date"), existing_dates.select("date_key"), "known"
    )
    return all_dates.withColumn("added", ~col("known")).drop("known")


def find_unenrolled_cards(
    raw: DataFrame, members: DataFrame, gyms: DataFrame
) -> DataFrame:
    """Return each card with no matching member, with its first staged two-word name and that row's ``v_id``."""
    with_valid_name = raw.filter(
        col("personal_code").isNotNull() & col("visitor_name").rlike(TWO_WORDS)
    )
    unmatched = skew_join(
        with_valid_name, members.select("personal_code"), "personal_code", "left_anti"
    )
    first_per_card = dedupe_keep_first(unmatched, ["personal_code"], "v_id")
    is_split_feed = col("split_feed")
    first_word = word("visitor_name", 1)
    second_word = word("visitor_name", 2)
    return with_gym(first_per_card, gyms).select(
        "v_id",
        "personal_code",
        when(is_split_feed, second_word).otherwise(first_word).alias("last_name"),
        when(is_split_feed, first_word).otherwise(second_word).alias("first_name"),
    )


def member_key_append(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert staged cards that are missing from the member dimension, assigning sequential surrogate keys.

    Returns the full dimension; ``added`` flags the new members.
    """
    raw, members, gyms = read_tables(
        spark, input_dir, "staged_visits", "gym_members", "gyms"
    )
    store = TableStore(spark, warehouse_dir)
    with store.transaction() as transaction:
        members = transaction.read_or_create("dim_member", members)
        max_id = highest(members, "member_id")
        new_members = add_row_numbers(
            find_unenrolled_cards(raw, members, gyms), ["v_id"], "member_id", max_id
        )
        transaction.append("dim_member", new_members.drop("v_id"))
        queue.mark_for_retry_by_code(transaction, new_members.select("personal_code"))
        require_keys(
            {
                "dim_member": transaction.read("dim_member").select(
                    "member_id", "personal_code"
                )
            }
        )
    return store.read("dim_member").withColumn("added", col("member_id") > max_id)


def merge_dimensions(
    store: TableStore, gyms: DataFrame, members: DataFrame
) -> DataFrame:
    """Upsert gyms and members by id and return each inserted or updated row as (table_name, row_id, change).

    Rows absent from the sources are retained, since facts may reference them, and members already merged
    into others are not reinserted. Null or duplicate ids and codes raise an error, and nothing is committed.
    Pending staged rows that match an old or new code of a changed row are retried on the next pass.
    """
    sources = {"dim_gym": gyms, "dim_member": members}
    require_keys(
        {table: sources[table].select(*keys) for table, keys in DIMENSION_KEYS.items()}
    )
    if store.has("member_cards"):
        merged_members = store.read("member_cards").filter(
            "member_id != kept_member_id"
        )
        sources["dim_member"] = members.join(merged_members, "member_id", "left_anti")
    changes = []
    with store.transaction() as transaction:
        for table, (id_col, code_col) in DIMENSION_KEYS.items():
            target = store.read(table)
            diff = sources[table].select(target.columns).subtract(target)
            upserts = mark_matches(diff, target.select(id_col), "known")
            upserts, metrics = materialize_with_metrics(
                upserts, changed=count_if("known")
            )
            if metrics["rows"]:
                transaction.replace(
                    table,
                    target.join(upserts, id_col, "left_anti").unionByName(
                        upserts.drop("known")
                    ),
                )
                code_lookup = (
                    Star.of(store).members if table == "dim_member" else target
                )
                old_codes = code_lookup.join(upserts, id_col, "left_semi").select(
                    code_col
                )
                queue.mark_for_retry_by_code(
                    transaction, upserts.select(code_col).union(old_codes)
                )
            updated_count = metrics["changed"]
            transaction.report(
                f"{table}_refresh",
                inserted=metrics["rows"] - updated_count,
                changed=updated_count,
            )
            change_type = when(col("known"), "changed").otherwise("inserted")
            changes.append(
                select_as(
                    upserts, table_name=lit(table), row_id=id_col, change=change_type
                )
            )
        require_keys(
            {
                table: transaction.read(table).select(*keys)
                for table, keys in DIMENSION_KEYS.items()
            }
        )
    return union_all(changes)


def refresh_dimensions(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the gym and member dimensions so that their visits load on the next pass.

    Facts and the review queue are left unchanged. Returns the inserted and updated rows.
    """
    store = open_warehouse(spark, input_dir, warehouse_dir)
    return merge_dimensions(
        store, *read_tables(spark, input_dir, "gyms", "gym_members")
    )


def find_duplicate_member_links(members: DataFrame) -> DataFrame:
    """Return edges (src, dst) connecting members with the same name and card codes within edit distance 1.

    Cards that share a blocking key are all within one edit of each other, so each only needs an
    edge to the lowest member id in its block.
    """
    block_keys = ["last_name", "first_name", "key"]
    keyed = spread(members.filter(all_not_null(members.columns)), "member_id")
    keyed = keyed.withColumn(
        "key", explode(edit_distance_join_keys(col("personal_code")))
    )
    first_member = when(count("*") > 1, F.min(struct("member_id", "personal_code")))
    blocks = materialize(
        keyed.groupBy(block_keys)
        .agg(first_member.alias("first"))
        .dropna(subset="first")
    )
    matches = skew_join(keyed, blocks, block_keys).filter(
        levenshtein("personal_code", "first.personal_code", 1) >= 0
    )
    return select_as(matches, src="member_id", dst="first.member_id")


def member_duplicate_merge(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge duplicate members with similar card codes and reassign their visits to the surviving record.

    Members with the same name whose cards are transitively linked by single edits are merged into the
    lowest id. The ``member_cards`` table maps every card to that id, so later visits on an old card still load.
    Returns every original member with the surviving id and fact counts before and after the merge.
    """
    store = open_warehouse(spark, input_dir, warehouse_dir)
    members = store.read("dim_member")
    facts = store.read("fact_visit")
    clusters = connected_components(
        members.withColumnRenamed("member_id", "id"),
        find_duplicate_member_links(members),
    )
    clusters = materialize(
        clusters.withColumnsRenamed({"id": "member_id", "group_id": "kept_member_id"})
    )
    duplicates = clusters.filter("member_id != kept_member_id")
    duplicates = materialize(
        select_as(duplicates, "member_id", survivor="kept_member_id")
    )

    def remap_ids(df: DataFrame, id_col: str) -> DataFrame:
        joined = skew_join(
            df, duplicates.withColumnRenamed("member_id", id_col), id_col, "left"
        )
        return joined.withColumn(id_col, coalesce("survivor", id_col)).select(
            df.columns
        )

    cards = clusters.select("personal_code", "member_id", "kept_member_id")
    if store.has("member_cards"):
        previously_merged = store.read("member_cards").filter(
            "member_id != kept_member_id"
        )
        cards = cards.unionByName(remap_ids(previously_merged, "kept_member_id"))
    with store.transaction() as transaction:
        survivors = clusters.filter("member_id = kept_member_id").select(
            members.columns
        )
        transaction.replace_all(dim_member=survivors, member_cards=cards)
        transaction.relist("fact_visit", [])
        metrics = transaction.append(
            "fact_visit",
            remap_ids(facts, "member_id"),
            months=queue.collect_months(queue.MONTH_COL),
        )
        invalidate_months(transaction, metrics["months"])
        if metrics["rows"] != (expected_count := facts.count()):
            raise IntegrityError(
                f"{metrics['rows']} facts after the merge, {expected_count} before"
            )
        orphans = skew_join(
            transaction.read("fact_visit").select("member_id"),
            duplicates,
            "member_id",
            "left_semi",
        )
        require_none(orphans, "Facts of removed members")

    report = clusters.select(
        "member_id", "personal_code", "kept_member_id", "group_size"
    )
    for count_col, df in {
        "facts_before": facts,
        "facts_after": store.read("fact_visit"),
    }.items():
        counts = df.groupBy("member_id").agg(count("*").alias(count_col))
        report = report.join(counts, "member_id", "left").fillna(0, count_col)
    return report
