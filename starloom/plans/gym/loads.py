"""Jobs that create the warehouse and load staged visits into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starloom.operators.constraints import require_keys
from starloom.operators.rows import union_all
from starloom.plans.gym import queue, warehouse
from starloom.plans.gym.rules import (
    PASS_COUNT_COL,
    TIME_COLUMNS,
    CleaningStrategy,
    to_staging,
    clean_merged,
    clean_paired,
)
from starloom.plans.gym.warehouse import FACT_VALUE_COLUMNS
from starloom.sources.growing import NewFiles
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table, read_tables

TABLE_ID_COLUMNS = {
    "dim_gym": "gym_id",
    "dim_member": "member_id",
    "dim_date": None,
    "fact_visit": "visit_id",
    "staging": "v_id",
}


def warehouse_setup(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the star schema and the staging table from scratch, overwriting any existing tables.

    Returns the row count and maximum ID of each table, read back after the write.
    """
    store = TableStore(spark, warehouse_dir)
    *sources, raw = read_tables(
        spark, input_dir, *warehouse.WAREHOUSE_SOURCES, "staged_visits"
    )
    warehouse.create_warehouse(store, *sources, to_staging(raw))
    return union_all(
        store.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            (F.max(id_col) if id_col else lit(None).cast("bigint")).alias("last_id"),
        )
        for table, id_col in TABLE_ID_COLUMNS.items()
    )


def visit_etl_load(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean all staged visits in one pass, load the valid rows and flag the rest for review.

    On an existing warehouse, reads only new or modified files and processes the rows added since the
    last run, including late rows of completed batches. Returns the facts loaded by this run, each with
    its source ``v_id``. New fact IDs are greater than all existing IDs but are not consecutive.
    """
    return _load_in_single_pass(spark, input_dir, warehouse_dir, clean_merged)


def visit_etl_paired_load(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load visits, pairing check-ins and check-outs chronologically so that same-day visits are not merged."""
    return _load_in_single_pass(spark, input_dir, warehouse_dir, clean_paired)


def visit_etl_incremental(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Load each pending batch in order, or only ``batch_no``, retrying flagged rows with each batch.

    Late-arriving check-ins and check-outs complete earlier visits, and duplicate visits are skipped. Late rows
    of a completed batch are counted and staged for the next pass. Returns the facts loaded by this run.
    """
    store = warehouse.open_warehouse(spark, input_dir, warehouse_dir)
    source = NewFiles(store, input_dir, "staged_visits")
    passes_before = store.get("passes")
    if batch_no is None:
        load_each_delivery(store, source.rows)
        with store.transaction() as transaction:
            source.finish(transaction)
    else:
        raw = source.rows.filter(col("batch_no") == batch_no)
        warehouse.stage_late_rows(store, raw)
        warehouse.load_delivery(
            store, raw, {batch_no}.intersection(warehouse.pending_batches(store, raw))
        )
    return warehouse.read_loaded_facts(store, passes_before).select(
        "v_id", "visit_id", "loaded_batch", *FACT_VALUE_COLUMNS
    )


def visit_etl_restart(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Simulate a failure during an incremental load, resume the load and validate the result.

    The second pass is aborted after its facts are written but before the commit that would purge
    staging. The load then resumes from persisted state only, and the last batch is replayed to check
    idempotency. Returns the review queue, which matches that of an uninterrupted load.
    """
    store = warehouse.open_warehouse(spark, input_dir, warehouse_dir)
    raw = read_table(spark, input_dir, "staged_visits")
    batches = warehouse.pending_batches(store, raw)
    if batches:
        *completed_batches, interrupted_batch = batches[:2]
        warehouse.load_delivery(store, raw, completed_batches)
        warehouse.write_pass(store.transaction(), raw, {interrupted_batch})

    resumed_store = TableStore(spark, store.root)
    load_each_delivery(resumed_store, raw)
    warehouse.load_delivery(resumed_store, raw, batches[-1:])
    require_keys(
        {
            "fact_visit": resumed_store.read("fact_visit").select("visit_id"),
            "loaded facts": warehouse.read_loaded_facts(resumed_store).select("v_id"),
        }
    )
    return queue.read_staged_rows(resumed_store).select(
        "v_id", "batch_no", "visitor_name", *TIME_COLUMNS, PASS_COUNT_COL
    )


def review_queue_archive(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    max_passes: int = 3,
) -> DataFrame:
    """Load each pending batch in order, moving rows that have failed ``max_passes`` passes to ``review_archive``.

    Archiving prevents unbounded queue growth. The trade-off is that a late check-in or check-out can no
    longer be matched once its counterpart is archived. Returns the archive.
    """
    store = warehouse.open_warehouse(spark, input_dir, warehouse_dir)
    raw = read_table(spark, input_dir, "staged_visits")
    warehouse.stage_late_rows(store, raw)
    for batch_no in warehouse.pending_batches(store, raw):
        with store.transaction() as transaction:
            warehouse.write_pass(transaction, raw, {batch_no})
            warehouse.archive_exhausted_rows(transaction, max_passes)
    return store.read_or("review_archive", warehouse.empty_staging(spark))


def load_each_delivery(store: TableStore, raw: DataFrame) -> None:
    """Load each pending batch in ``raw`` in a separate pass, in ascending order."""
    warehouse.stage_late_rows(store, raw)
    for batch_no in warehouse.pending_batches(store, raw):
        warehouse.load_delivery(store, raw, [batch_no])


def _load_in_single_pass(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None,
    clean: CleaningStrategy,
) -> DataFrame:
    store = warehouse.open_warehouse(spark, input_dir, warehouse_dir)
    passes_before = store.get("passes")
    warehouse.load_new_rows(store, NewFiles(store, input_dir, "staged_visits"), clean)
    return warehouse.read_loaded_facts(store, passes_before).select(
        "v_id", "visit_id", *FACT_VALUE_COLUMNS
    )
