"""Ingestion and schema evolution for the staging table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from starloom.functions.temporal import is_malformed_time
from starloom.operators.warehouse import stage_batch
from starloom.plans.gym import queue
from starloom.plans.gym.rules import (
    REVIEW_FLAG_COL,
    TIME_COLUMNS,
    WORKING_COLUMNS,
    parse_times,
)
from starloom.plans.gym.warehouse import empty_staging
from starloom.session import run_in_parallel
from starloom.sources.deliveries import list_deliveries, read_deliveries
from starloom.sources.store import TableStore

DELIVERY_SCHEMA = (
    "source_no bigint, visit_date date, gym_code string, personal_code string, visitor_name string, "
    "time_in string, time_out string, batch_no int"
)
VISIT_COLUMNS = (
    "visit_date",
    "gym_code",
    "personal_code",
    "visitor_name",
    *TIME_COLUMNS,
)


def stage_delivery_files(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append a directory's CSV batches to staging with sequential ids, skipping batches already staged.

    Ids continue from a stored high-water mark, so the ids of purged rows are never reused. The
    ``intake_log`` table maps each id to its source record and preserves the raw text of malformed times.
    Returns the rows staged by this run.
    """
    store = TableStore(spark, warehouse_dir)
    staged_batches = store.get("staged_batches", [])
    new_batches = [
        batch_no
        for batch_no in list_deliveries(spark, input_dir)
        if batch_no not in staged_batches
    ]
    records = read_deliveries(spark, input_dir, new_batches, DELIVERY_SCHEMA)
    malformed_cols = {
        f"unreadable_{name}": when(is_malformed_time(col(name)), col(name))
        for name in TIME_COLUMNS
    }
    template = empty_staging(spark)
    last_id = store.get("last_v_id", 0)
    staged = stage_batch(
        template,
        parse_times(records.withColumns(malformed_cols)),
        ["batch_no", "source_no"],
        last_id,
        "v_id",
        REVIEW_FLAG_COL,
    )
    with store.transaction() as transaction:
        metrics, _ = run_in_parallel(
            spark,
            partial(queue.stage, transaction, staged.select(template.columns)),
            partial(
                transaction.append,
                "intake_log",
                staged.select("v_id", "source_no", *malformed_cols),
            ),
        )
        transaction.set("last_v_id", last_id + metrics["rows"])
        transaction.set("staged_batches", staged_batches + new_batches)
        transaction.report("last_intake", batches=new_batches, staged=metrics["rows"])
    has_malformed_time = coalesce(*malformed_cols).isNotNull().alias("bad_time")
    return staged.select(
        "v_id",
        "batch_no",
        "source_no",
        *VISIT_COLUMNS,
        has_malformed_time,
        REVIEW_FLAG_COL,
    )


def upgrade_staging(store: TableStore, new_rows: DataFrame) -> DataFrame:
    """Add the working columns to the staging schema, append rows that include them, and return the full table."""
    with store.transaction() as transaction:
        transaction.widen("staging", WORKING_COLUMNS)
        transaction.append("staging", new_rows)
    return store.read("staging")
