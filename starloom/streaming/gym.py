"""Streaming jobs for gym turnstile events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, trunc, when

from starloom.functions.logic import all_not_null
from starloom.operators.layout import materialize_if_large
from starloom.plans.gym import queue, rules, warehouse
from starloom.plans.gym.loads import load_each_delivery
from starloom.plans.gym.rules import (
    MEASURE_COLUMNS,
    PASS_COUNT_COL,
    VISITOR_GYM_DAY_KEYS,
)
from starloom.plans.gym.warehouse import FACT_VALUE_COLUMNS
from starloom.sources.scratch import release_materialized
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import read_table
from starloom.streaming.counting import (
    MONTH_COLUMN,
    maintain_distinct_counts,
    materialize_with_month_filter,
)
from starloom.streaming.runner import (
    process_available,
    process_available_into_store,
    stream_table_to_store,
)

CHECKIN_HOUR_KEY = ("gym_id", "visit_date", "hour_of_day")


def run_stream(source: DataFrame, warehouse_dir: str, checkpoint_dir: str) -> None:
    """Run one load pass into an existing warehouse per delivery. Deliveries must arrive complete and in order.

    The persisted staging table holds the stream's state. The warehouse tracks completed deliveries,
    so reprocessing a micro-batch is idempotent.
    """

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        load_each_delivery(
            TableStore(source.sparkSession, warehouse_dir), materialize_if_large(batch)
        )

    process_available(source, checkpoint_dir, load_batch)


def visit_etl_stream(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Run the incremental load as a stream and return the loaded rows and those still under review."""
    warehouse_root = warehouse.open_warehouse(spark, input_dir, warehouse_dir).root
    store = stream_table_to_store(
        spark,
        "staged_visits",
        run_stream,
        input_dir,
        inbox_dir,
        warehouse_root,
        max_bytes=None,
    )
    last_batch = lit(max(store.get("finished_batches"), default=None)).cast("int")
    loaded = warehouse.read_loaded_facts(store).withColumns(
        {"state": lit("loaded"), "last_batch": col("loaded_batch")}
    )
    flagged = queue.read_staged_rows(store).withColumns(
        {"state": lit("review"), "last_batch": last_batch}
    )
    combined = loaded.unionByName(
        flagged.drop(*MEASURE_COLUMNS), allowMissingColumns=True
    )
    return combined.select(
        "v_id",
        "state",
        "last_batch",
        col(PASS_COUNT_COL).alias("passes"),
        *FACT_VALUE_COLUMNS,
    )


def keep_halves_paired(
    gyms: DataFrame, source: DataFrame, store_dir: str, checkpoint_dir: str
) -> None:
    """Incrementally update the ``halves`` table: each distinct check-in or check-out and its match, if any.

    Each micro-batch recomputes pairs only for the affected visitor-days, so a late event can both
    complete a pair and invalidate earlier ones. The table is partitioned by month, and unaffected months are pruned.
    """
    is_checkin = col("opens")
    visitor_day_keys = [*VISITOR_GYM_DAY_KEYS, MONTH_COLUMN]

    def pair_halves(halves: DataFrame) -> DataFrame:
        event_time = when(is_checkin, col("time_in")).otherwise(col("time_out"))
        paired = rules.match_visit_halves(halves.drop(MONTH_COLUMN))
        return paired.withColumns(
            {"time": event_time, MONTH_COLUMN: trunc("visit_date", "month")}
        )

    def upsert_pairs(transaction: Transaction, batch: DataFrame) -> None:
        halves, month_filter = materialize_with_month_filter(
            rules.select_split_gym_halves(batch, gyms), "visit_date"
        )
        if not transaction.has("halves"):
            transaction.declare("halves", pair_halves(halves).schema, [MONTH_COLUMN])
        affected_days = halves.select(visitor_day_keys).distinct()
        existing = (
            transaction.read("halves")
            .filter(month_filter)
            .join(affected_days, visitor_day_keys, "left_semi")
        )
        original_times = {
            "time_in": when(is_checkin, col("time")),
            "time_out": when(~is_checkin, col("time")),
        }
        combined = halves.unionByName(
            existing.withColumns(original_times).select(halves.columns)
        )
        transaction.upsert(
            "halves", pair_halves(combined), [*visitor_day_keys, "opens", "time"]
        )
        release_materialized(halves)

    process_available_into_store(source, store_dir, checkpoint_dir, upsert_pairs)


def visit_half_pairing_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Pair check-ins with check-outs as they arrive and return the final pairs and unmatched events."""
    consumer = partial(keep_halves_paired, read_table(spark, input_dir, "gyms"))
    store = stream_table_to_store(
        spark, "staged_visits", consumer, input_dir, inbox_dir, output_dir
    )
    return rules.list_pairs(store.read("halves"))


def keep_checkins_counted(
    gyms: DataFrame, source: DataFrame, store_dir: str, checkpoint_dir: str
) -> None:
    """Incrementally update the ``hourly_checkins`` table, deduplicating check-ins however late they arrive."""
    checkins = (
        rules.parse_times(source)
        .filter(all_not_null(["visit_date", "time_in"]))
        .join(gyms, "gym_code")
        .withColumn("hour_of_day", floor(col("time_in") / 3600).cast("int"))
        .select(*CHECKIN_HOUR_KEY, "personal_code", "time_in")
    )
    maintain_distinct_counts(
        checkins,
        CHECKIN_HOUR_KEY,
        "visit_date",
        "checkins",
        "hourly_checkins",
        store_dir,
        checkpoint_dir,
    )


def gym_hourly_checkins_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Count check-ins per gym, day and hour as they arrive and return the final counts."""
    consumer = partial(keep_checkins_counted, read_table(spark, input_dir, "gyms"))
    store = stream_table_to_store(
        spark, "staged_visits", consumer, input_dir, inbox_dir, output_dir
    )
    return store.read("hourly_checkins").drop(MONTH_COLUMN)
