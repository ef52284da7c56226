"""Incrementally maintained summary of visit facts per gym and month.

Counts and sums are additive, but distinct member counts are not. ``summary_parts`` therefore stores partial
aggregates with each group's member IDs as bitmaps, and a refresh merges new facts into the affected months.
``visit_summary`` holds the current result and ``summary_history`` holds a snapshot from every refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_count, bitmap_or_agg, col, count, count_if, lit
from pyspark.sql.types import StructType

from starloom.operators.bitmaps import id_bitmap_agg, id_bucket
from starloom.operators.joins import SPLIT_COL, repartition_groups, keys_with_split
from starloom.operators.layout import fits_in_task, estimate_task_count
from starloom.plans.gym import warehouse
from starloom.plans.gym.queue import MONTH_COL, in_months, collect_months
from starloom.sources.data_files import collect_file_paths, with_file_path
from starloom.sources.rewrite import drop_files
from starloom.sources.scratch import materialize_with_metrics, release_materialized
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import read_table

PARTIAL_AGG_KEYS = ("gym_id", MONTH_COL, "bucket")
# Each partial aggregate's bitmap uses 4 KiB of memory regardless of cardinality, equivalent to this many fact rows.
ROWS_PER_PARTIAL_AGG = 64
TOTAL_COLUMNS = ("new_visits", "visits", "total_minutes")
PARTIAL_AGG_SCHEMA = f"gym_id bigint, bucket bigint, bitmap binary, {' bigint, '.join(TOTAL_COLUMNS)} bigint, {MONTH_COL} date"
SUMMARY_SCHEMA = (
    "refresh_no int, gym_id bigint, month_start date, new_visits bigint, visits bigint, members bigint, "
    "total_minutes bigint"
)


def update_summary(store: TableStore) -> None:
    """Aggregate the facts loaded since the last refresh in one commit. No-op without new passes or restatements.

    Previously aggregated facts are reread only for months restated by a withdrawal or a member merge.
    """
    if store.has("visit_summary") and store.get("summary")["passes"] == store.get(
        "passes"
    ):
        if not store.get("restated_months"):
            return
    with store.transaction() as transaction:
        if not transaction.has("visit_summary"):
            transaction.declare(
                "summary_parts", StructType.fromDDL(PARTIAL_AGG_SCHEMA), [MONTH_COL]
            )
            for table in ("visit_summary", "summary_history"):
                transaction.declare(table, StructType.fromDDL(SUMMARY_SCHEMA))
            transaction.set(
                "summary", {"refresh_no": -1, "paths": [], "last_visit_id": None}
            )
        refresh_no = transaction.get("summary")["refresh_no"] + 1
        _publish_summary(transaction, _merge_new_facts(transaction), refresh_no)
        watermarks = {name: store.get(name) for name in ("passes", "last_visit_id")}
        transaction.set(
            "summary",
            {
                "refresh_no": refresh_no,
                "paths": store.paths("fact_visit"),
                **watermarks,
            },
        )
        transaction.set("restated_months", [])


def refresh_visit_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh and return the summary of the warehouse in ``input_dir``, covering all passes since the last refresh."""
    store = TableStore(spark, input_dir)
    update_summary(store)
    return store.read("visit_summary")


def visit_summary_refresh(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load pending batches in order, refreshing the visit totals and exact distinct member counts after each.

    Returns one row per refresh, gym and month; ``new_visits`` counts the facts added by that refresh.
    """
    store = warehouse.open_warehouse(spark, input_dir, warehouse_dir)
    raw = read_table(spark, input_dir, "staged_visits")
    update_summary(store)
    warehouse.stage_late_rows(store, raw)
    for batch_no in warehouse.pending_batches(store, raw):
        warehouse.load_delivery(store, raw, [batch_no])
        update_summary(store)
    return store.read("summary_history")


def _merge_new_facts(transaction: Transaction) -> set[str]:
    """Rewrite the partial aggregates for months with new or restated facts, and return those months."""
    last_refresh = transaction.get("summary")
    restated_months = transaction.get("restated_months")
    # New facts are always in new files. Compaction also creates new files, so exclude its old facts by visit ID.
    is_new = (
        lit(True)
        if last_refresh["last_visit_id"] is None
        else col("visit_id") > last_refresh["last_visit_id"]
    )
    new_paths = sorted(
        set(transaction.paths("fact_visit")).difference(last_refresh["paths"])
    )
    facts = transaction.read_paths("fact_visit", new_paths).filter(is_new)
    is_restated = in_months(restated_months) if restated_months else lit(False)
    if restated_months:
        facts = facts.filter(~is_restated).union(
            transaction.read("fact_visit").filter(is_restated)
        )
    # Spark sorts the input to a bitmap aggregation, so without repartitioning a task would buffer its whole file split.
    facts = repartition_groups(
        facts.select("*", id_bucket("member_id")), PARTIAL_AGG_KEYS, "visit_id"
    )
    new_partials = facts.groupBy(*keys_with_split(facts, PARTIAL_AGG_KEYS)).agg(
        id_bitmap_agg("member_id"),
        count_if(is_new).alias("new_visits"),
        count("*").alias("visits"),
        F.sum("visit_duration").alias("total_minutes"),
    )
    new_partials, metrics = materialize_with_metrics(
        new_partials.drop(SPLIT_COL), months=collect_months(MONTH_COL)
    )
    affected_months = {*metrics["months"], *restated_months}

    stale_paths = collect_file_paths(
        with_file_path(transaction.read("summary_parts")).filter(
            in_months(affected_months)
        )
    )
    existing_partials = (
        drop_files(transaction, "summary_parts", stale_paths)
        .filter(~is_restated)
        .withColumn("new_visits", lit(0))
    )
    _write_merged_partials(transaction, existing_partials.unionByName(new_partials))
    release_materialized(new_partials)
    return affected_months


def _write_merged_partials(transaction: Transaction, partials: DataFrame) -> None:
    """Append one merged row per key. Size tasks by bitmap count, since sparse bitmaps have negligible shuffle size."""
    equivalent_row_count = ROWS_PER_PARTIAL_AGG * partials.count()
    needs_repartition = not fits_in_task(transaction.spark, equivalent_row_count)
    if needs_repartition:
        partials = partials.repartition(
            estimate_task_count(transaction.spark, equivalent_row_count),
            *PARTIAL_AGG_KEYS,
        )
    totals = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    merged = partials.groupBy(*PARTIAL_AGG_KEYS).agg(
        bitmap_or_agg("bitmap").alias("bitmap"), *totals
    )
    transaction.append("summary_parts", merged, arranged=needs_repartition)


def _publish_summary(
    transaction: Transaction, affected_months: set[str], refresh_no: int
) -> None:
    refreshed = (
        transaction.read("summary_parts")
        .filter(in_months(affected_months))
        .groupBy("gym_id", MONTH_COL)
    )
    member_count = F.sum(bitmap_count("bitmap")).alias("members")
    refreshed = refreshed.agg(
        member_count, *[F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    )
    previous = (
        transaction.read("visit_summary")
        .withColumnRenamed("month_start", MONTH_COL)
        .drop("refresh_no")
    )
    combined = refreshed.unionByName(
        previous.filter(~in_months(affected_months)).withColumn("new_visits", lit(0))
    )
    summary = combined.withColumns(
        {"refresh_no": lit(refresh_no), "month_start": col(MONTH_COL)}
    )
    transaction.relist("visit_summary", [])
    transaction.route(
        summary, {"visit_summary": lit(True), "summary_history": lit(True)}
    )
