"""Star schema storage and the ETL pass that loads staged visits into it.

A warehouse is a :class:`~starloom.sources.store.TableStore` with the tables ``dim_gym``,
``dim_member``, ``dim_date``, ``fact_visit`` and ``unresolved``, plus the tables of :mod:`queue`. In addition,
``arrivals`` stores every row as it entered its first pass, ``seen_ids`` the set of their ids, and
``pass_fates`` the outcome of rows that produced no fact. A pass commits all of these atomically, so it takes
effect exactly once even if it is interrupted or rerun. New rows are identified by ``v_id`` alone.

A pass is append-only and reads only the fact partitions for the months in its input. A large fact table is
bucketed by the columns that identify a visit, so existing facts are not shuffled. The exception is a pass that
would exceed the per-task row limit in a bucket, which shuffles them to split each bucket across several tasks.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, trunc, when
from pyspark.sql.types import StructType

from starloom.functions.logic import first_matching_label, is_true
from starloom.operators.bitmaps import build_id_set, exclude_known_ids
from starloom.operators.constraints import require_keys
from starloom.operators.joins import HotKeys, find_hot_keys, id_join, skew_join
from starloom.operators.layout import (
    repartition_for_write,
    estimate_bucket_count,
    is_large,
    materialize_if_large,
    repartition_by_key,
    get_shuffle_partitions,
    estimate_task_count,
)
from starloom.operators.ordering import add_surrogate_keys
from starloom.operators.rows import add_columns, select_as
from starloom.operators.warehouse import (
    increment_attempt_count,
    fill_date_dimension,
    find_missing_dates,
    requeue,
)
from starloom.plans.gym import queue
from starloom.plans.gym.queue import MONTH_COL, STAGING_SCHEMA
from starloom.plans.gym.rules import (
    CARD_DAY_KEYS,
    REVIEW_FLAG_COL,
    LOAD_PERIOD,
    MEASURE_COLUMNS,
    PASS_COUNT_COL,
    TIME_COLUMNS,
    CleaningStrategy,
    to_staging,
    clean_merged,
    may_change_on_retry,
)
from starloom.session import run_in_parallel
from starloom.sources.buckets import Buckets
from starloom.sources.data_files import path_in_store
from starloom.sources.growing import FINISHED_FILES, NewFiles
from starloom.sources.store import Snapshot, TableStore, Transaction
from starloom.sources.tables import read_tables

WAREHOUSE_SOURCES = ("gyms", "gym_members", "calendar_days", "visit_facts")
# Natural key of a visit: facts that match on these columns are duplicates.
FACT_VALUE_COLUMNS = (
    "gym_id",
    "member_id",
    "visit_date_key",
    "visit_duration",
    "day_part",
)
# Lineage of a loaded fact: its staging row, the pass and batch that loaded it, and the number of passes it needed.
FACT_LINEAGE_TYPES = {
    "v_id": "bigint",
    "pass_no": "int",
    "loaded_batch": "int",
    PASS_COUNT_COL: "int",
}
# Tables added by downstream jobs, which must be dropped when the warehouse is recreated.
DOWNSTREAM_TABLES = (
    "member_cards",
    "correction_log",
    "review_archive",
    "withdrawn_rows",
    "visit_summary",
    FINISHED_FILES,
)
# Multiplier on a new fact table's estimated bucket count, leaving headroom in each bucket for the rows of a pass.
BUCKETS_PER_PARTITION = 8


class Star(NamedTuple):
    """The dimensions and facts read by a pass, and the number of fact ``buckets`` if the facts are bucketed."""

    gyms: DataFrame
    members: DataFrame
    dates: DataFrame
    facts: DataFrame
    buckets: int | None = None

    @classmethod
    def of(cls, warehouse: Snapshot) -> Star:
        """Read the stored star schema, mapping the cards of merged members to the surviving member."""
        gyms, members, dates, facts = map(
            warehouse.read, ("dim_gym", "dim_member", "dim_date", "fact_visit")
        )
        if warehouse.has("member_cards"):
            merged = warehouse.read("member_cards").filter(
                "member_id != kept_member_id"
            )
            cards = select_as(merged, "personal_code", member_id="kept_member_id")
            cards = cards.join(
                members.select("personal_code"), "personal_code", "left_anti"
            )
            members = members.unionByName(
                skew_join(cards, members.drop("personal_code"), "member_id")
            )
        return cls(gyms, members, dates, facts)

    def in_buckets(self, num_buckets: int) -> Star:
        """Return a copy with the facts repartitioned into ``num_buckets`` buckets, each of which must fit in one task."""
        return self._replace(
            facts=self.facts.repartition(num_buckets, *FACT_VALUE_COLUMNS),
            buckets=num_buckets,
        )


@contextmanager
def star_for_months(
    warehouse: Snapshot, months: Collection[str], pass_rows: int = 0
) -> Iterator[Star]:
    """Yield the star schema with facts pruned to ``months``, preserving any bucketing; valid only inside the block.

    Buckets are split until each fits in one task together with its share of ``pass_rows``. The new bucket count is
    a multiple of the stored one, so every task still writes to a single stored bucket. Unbucketed facts are
    repartitioned into buckets if the pass is too large for one task.
    """
    star = Star.of(warehouse)
    bucket_spec = warehouse.buckets("fact_visit")
    month_facts = star.facts.filter(queue.in_months(months))
    if not bucket_spec and estimate_task_count(warehouse.spark, pass_rows, 1) == 1:
        yield star._replace(facts=month_facts)
        return
    num_tasks = estimate_task_count(
        warehouse.spark,
        pass_rows + month_facts.count(),
        bucket_spec and bucket_spec.number,
    )
    if not bucket_spec or num_tasks > bucket_spec.number:
        yield star._replace(facts=month_facts).in_buckets(num_tasks)
        return
    partition_dirs = {
        path_in_store(file).rpartition("/")[0] for file in star.facts.inputFiles()
    }
    month_dirs = sorted(
        path for path in partition_dirs if path.rpartition("=")[2] in months
    )
    with bucket_spec.scan(
        warehouse.spark, warehouse.root, month_dirs, star.facts.drop(MONTH_COL).schema
    ) as facts:
        yield star._replace(facts=facts, buckets=bucket_spec.number)


def empty_staging(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the staging schema."""
    return spark.range(1).to(StructType.fromDDL(STAGING_SCHEMA)).limit(0)


def warehouse_key_columns(
    gyms: DataFrame,
    members: DataFrame,
    dates: DataFrame,
    facts: DataFrame,
    staging: DataFrame,
) -> dict[str, DataFrame]:
    """Select each table's key columns, which must be non-null and unique."""
    return {
        "dim_gym": gyms.select("gym_id", "gym_code"),
        "dim_member": members.select("member_id", "personal_code"),
        "dim_date": dates.select("date_key"),
        "fact_visit": facts.select("visit_id"),
        "staging": staging.select("v_id"),
    }


def fact_bucket_spec(num_buckets: int) -> Buckets | None:
    """Return the fact table's bucket spec, or ``None`` for a single bucket, which is equivalent to no bucketing."""
    return Buckets(num_buckets, FACT_VALUE_COLUMNS) if num_buckets > 1 else None


def with_month_partition(facts: DataFrame) -> DataFrame:
    """Add the fact table's month partition column."""
    return facts.withColumn(MONTH_COL, trunc("visit_date_key", "month"))


def create_warehouse(
    store: TableStore,
    gyms: DataFrame,
    members: DataFrame,
    dates: DataFrame,
    facts: DataFrame,
    staging: DataFrame | None = None,
) -> None:
    """Write the star schema and ``staging``, overwriting existing tables unless a key is null or duplicated."""
    empty_df = empty_staging(store.spark)
    keys = warehouse_key_columns(gyms, members, dates, facts, staging or empty_df)
    calendar = fill_date_dimension(dates, *LOAD_PERIOD)
    num_buckets = (
        min(
            BUCKETS_PER_PARTITION * estimate_bucket_count(facts),
            get_shuffle_partitions(store.spark),
        )
        if is_large(facts)
        else 1
    )
    facts = with_month_partition(add_columns(facts, FACT_LINEAGE_TYPES))
    bucket_spec = fact_bucket_spec(num_buckets)
    with store.transaction() as transaction:
        fact_metrics, *_ = run_in_parallel(
            store.spark,
            partial(
                transaction.replace,
                "fact_visit",
                facts,
                [MONTH_COL],
                bucket_spec,
                last=F.max("visit_id"),
            ),
            partial(
                transaction.replace_all,
                dim_gym=gyms,
                dim_member=members,
                dim_date=calendar,
            ),
            partial(require_keys, keys),
        )
        queue.create_queue_tables(transaction)
        staging_metrics = {"last": 0, "batches": []}
        if staging:
            staging_metrics = queue.stage(
                transaction,
                staging,
                last=F.max("v_id"),
                batches=collect_set("batch_no"),
            )
        transaction.declare("unresolved", empty_df.drop(*MEASURE_COLUMNS).schema)
        transaction.declare(
            "arrivals", StructType.fromDDL(f"{STAGING_SCHEMA}, pass_no int")
        )
        transaction.declare(
            "seen_ids", StructType.fromDDL("bucket bigint, bitmap binary")
        )
        transaction.declare(
            "pass_fates", StructType.fromDDL("v_id bigint, pass_no int, fate string")
        )
        transaction.drop(*DOWNSTREAM_TABLES)
        transaction.set("passes", 0)
        transaction.set("last_visit_id", fact_metrics["last"] or 0)
        transaction.set("last_v_id", staging_metrics["last"] or 0)
        transaction.set("staged_batches", sorted(staging_metrics["batches"]))
        for name in ("finished_batches", "pass_log", "void_passes", "restated_months"):
            transaction.set(name, [])


def open_warehouse(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None
) -> TableStore:
    """Open the warehouse, creating it on first use, and ensure that ``dim_date`` covers the load period."""
    store = TableStore(spark, warehouse_dir)
    if not store.has("fact_visit"):
        staging = store.read("staging") if store.has("staging") else None
        create_warehouse(
            store, *read_tables(spark, input_dir, *WAREHOUSE_SOURCES), staging
        )
        return store
    missing_dates = find_missing_dates(store.read("dim_date"), *LOAD_PERIOD)
    if not missing_dates.isEmpty():
        with store.transaction() as transaction:
            transaction.append("dim_date", missing_dates)
    return store


def pending_batches(warehouse: Snapshot, raw: DataFrame) -> list[int]:
    """Return the unprocessed batch numbers in ``raw`` or in staging, in ascending order."""
    raw_batches = {row.batch_no for row in raw.select("batch_no").distinct().collect()}
    return sorted(
        raw_batches.union(warehouse.get("staged_batches")).difference(
            warehouse.get("finished_batches")
        )
    )


def classify_rows(
    validated: DataFrame,
    dates: DataFrame,
    facts: DataFrame,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add ``visit_date_key`` and the outcome column ``fate``.

    The outcome is ``review`` if the row is flagged, ``unresolved`` if its gym or date is unknown, ``present`` if
    a matching fact exists, and otherwise ``loaded``. If ``num_buckets`` is set, the result is bucketed like the facts.
    """
    calendar = dates.select(
        col("date_key").alias("visit_date"), col("date_key").alias("visit_date_key")
    )
    is_unresolved = col("gym_id").isNull() | col("visit_date_key").isNull()
    reject_reason = first_matching_label(
        {"review": col(REVIEW_FLAG_COL) == 1, "unresolved": is_unresolved}
    )
    # Rejected rows need no match, so join them on v_id to keep their null keys from skewing one partition.
    member_key = when(reject_reason.isNull(), col("member_id")).otherwise(col("v_id"))
    fact_keys = (
        facts.select(*FACT_VALUE_COLUMNS)
        .distinct()
        .withColumnRenamed("member_id", "_member")
    )
    keyed = validated.join(calendar, "visit_date", "left").withColumn(
        "_member", member_key
    )
    if num_buckets:
        # Each fact bucket fits in one task, so a shuffle hash join avoids sorting the much wider input rows.
        keyed = keyed.repartition(num_buckets, *fact_keys.columns)
        fact_keys = fact_keys.hint("shuffle_hash")
    return (
        keyed.join(
            fact_keys.withColumn("fate", lit("present")), fact_keys.columns, "left"
        )
        .withColumn("fate", coalesce(reject_reason, "fate", lit("loaded")))
        .drop("_member")
    )


def run_etl(
    star: Star, staging: DataFrame, clean: CleaningStrategy = clean_merged
) -> DataFrame:
    """Run one pass: clean and deduplicate the rows, increment their pass count, and add their month and ``fate``.

    A flagged row is marked ``unsettled`` if a retry could change it even with no other changes to the data.
    """
    hot_keys = (
        find_hot_keys(staging, CARD_DAY_KEYS)
        if is_large(staging)
        else HotKeys(queue.card_day_hash())
    )
    cleaned = clean(
        staging.withColumn("timeless", coalesce(*TIME_COLUMNS).isNull()),
        star.members,
        star.gyms,
        hot_keys,
    )
    classified = increment_attempt_count(
        classify_rows(cleaned, star.dates, star.facts, star.buckets), PASS_COUNT_COL
    )
    needs_retry = (col("fate") == "review") & may_change_on_retry(
        clean, col("timeless")
    )
    return with_month_partition(
        classified.withColumn("unsettled", needs_retry).drop("timeless")
    )


def run_incremental(
    star: Star,
    review_rows: DataFrame,
    arrived: DataFrame,
    clean: CleaningStrategy = clean_merged,
) -> DataFrame:
    """Run one pass over newly staged rows and requeued review rows."""
    return run_etl(
        star, requeue(review_rows, REVIEW_FLAG_COL).unionByName(arrived), clean
    )


def with_load_metadata(classified: DataFrame, pass_no: int, batch_no: int) -> DataFrame:
    """Add the pass and batch numbers. Measures are kept only for facts; other rows can recompute them from their times."""
    measures = {
        name: when(col("fate") == "loaded", col(name)) for name in MEASURE_COLUMNS
    }
    return classified.withColumns(
        {"pass_no": lit(pass_no), "loaded_batch": lit(batch_no), **measures}
    )


def table_routing_conditions() -> dict[str, Column]:
    """Return the filter that routes a pass's classified rows and retry records to each target table."""
    outcome = col("fate")
    return {
        "fact_visit": outcome == "loaded",
        "staging": outcome == "review",
        "unresolved": outcome == "unresolved",
        "pass_fates": outcome != "loaded",
        "due_days": col("unsettled"),
        "retries": outcome.isNull(),
    }


def get_unprocessed_rows(warehouse: Snapshot, raw: DataFrame) -> DataFrame:
    """Return the raw rows that are neither pending in staging nor already processed."""
    if warehouse.paths("seen_ids"):
        raw = exclude_known_ids(raw, "v_id", warehouse.read("seen_ids"))
    if warehouse.get("waiting"):
        raw = raw.join(queue.read_pending_rows(warehouse), "v_id", "left_anti")
    return raw


def write_pass(
    transaction: Transaction,
    raw: DataFrame,
    batches: set[int] | None,
    clean: CleaningStrategy = clean_merged,
) -> None:
    """Write one pass over the review rows and the given batches, including their staged rows and unseen ``raw`` rows.

    If ``batches`` is ``None``, process the new rows of all batches, and skip the pass if there are none.
    """
    pass_no = transaction.get("passes") + 1
    finished_batches = set(transaction.get("finished_batches"))
    arrived, ingest_metrics = _ingest_arrivals(transaction, raw, batches, pass_no)
    if batches is None:
        if not ingest_metrics["rows"]:
            return
        batches = set(ingest_metrics["batches"])
    pass_log = transaction.get("pass_log")
    last_batch = max(batches or finished_batches, default=0)
    if pass_log and pass_log[-1]["rules"] != clean.__name__:
        queue.mark_due(transaction, transaction.read("staging"))
    months = {*ingest_metrics["months"], *transaction.get("due_months")}
    write_metrics, _ = run_in_parallel(
        transaction.spark,
        partial(
            _decide_and_store,
            transaction,
            arrived,
            ingest_metrics["rows"],
            months,
            last_batch,
            clean,
        ),
        partial(transaction.append, "seen_ids", build_id_set(arrived, "v_id")),
    )

    retry_count = write_metrics.get("retries", 0)
    review_count = (
        transaction.get("under_review") - retry_count + write_metrics["staging"]
    )
    counts = {
        "loaded": write_metrics["fact_visit"],
        "review": review_count,
        "unresolved": write_metrics["unresolved"],
    }
    transaction.set("passes", pass_no)
    transaction.set("under_review", review_count)
    transaction.set("due_months", write_metrics["due_months"])
    if counts["loaded"]:
        transaction.set("last_visit_id", write_metrics["last"])
    transaction.set("finished_batches", sorted(finished_batches | batches))
    transaction.set(
        "pass_log",
        [
            *pass_log,
            {
                "batches": sorted(batches),
                "rules": clean.__name__,
                "retried": retry_count,
            },
        ],
    )
    transaction.set(f"pass_{last_batch}", counts)
    transaction.report(
        "last_pass", pass_no=pass_no, taken=ingest_metrics["rows"], **counts
    )


def _ingest_arrivals(
    transaction: Transaction, raw: DataFrame, batches: set[int] | None, pass_no: int
) -> tuple[DataFrame, dict]:
    """Move rows entering their first pass into ``arrivals``; return them with their row count, months and batches."""
    staged_batches = set(transaction.get("staged_batches"))
    finished_batches = set(transaction.get("finished_batches"))
    batch_no = col("batch_no")
    deferred_batches = set()
    if batches is not None:
        raw = raw.filter(batch_no.isin(batches))
        deferred_batches = staged_batches - finished_batches - batches
    if batches is None or batches & (staged_batches | finished_batches):
        raw = get_unprocessed_rows(transaction, raw)
    new_rows = to_staging(raw)
    if transaction.get("waiting"):
        new_rows = new_rows.unionByName(
            queue.read_pending_rows(transaction).filter(
                ~batch_no.isin(deferred_batches)
            )
        )
    prior_path_count = len(transaction.paths("arrivals"))
    metric_exprs = {
        "months": queue.collect_months("visit_date"),
        "batches": collect_set("batch_no"),
    }
    metrics = transaction.append(
        "arrivals", new_rows.withColumn("pass_no", lit(pass_no)), **metric_exprs
    )
    queue.purge_pending_rows(transaction, ~batch_no.isin(deferred_batches))
    return (
        transaction.read_paths(
            "arrivals", transaction.paths("arrivals")[prior_path_count:]
        ).drop("pass_no"),
        metrics,
    )


def _decide_and_store(
    transaction: Transaction,
    arrived: DataFrame,
    arrivals: int,
    months: set[str],
    batch_no: int,
    clean: CleaningStrategy,
) -> dict:
    """Clean and classify the new rows and the review rows due for retry, and store all outputs in a single write."""
    pass_no = transaction.get("passes") + 1
    review_count = transaction.get("under_review")
    retry_rows = (
        materialize_if_large(
            queue.find_rows_to_retry(transaction, arrived, months, arrivals)
        )
        if review_count
        else None
    )
    transaction.relist("due_days", [])
    with star_for_months(transaction, months, arrivals + review_count) as star:
        if retry_rows:
            classified = run_incremental(
                star, queue.for_retry(retry_rows, pass_no), arrived, clean
            )
        else:
            classified = run_etl(star, arrived, clean)
        partitioned = with_load_metadata(
            (
                classified
                if star.buckets
                else repartition_for_write(classified, [MONTH_COL])
            ),
            pass_no,
            batch_no,
        )
        output = add_surrogate_keys(
            partitioned,
            "visit_id",
            transaction.get("last_visit_id"),
            arrivals + review_count,
        )
        routes = table_routing_conditions()
        if retry_rows:
            output = output.unionByName(
                queue.build_retry_records(retry_rows, pass_no), allowMissingColumns=True
            )
        else:
            del routes["retries"]
        due_months = queue.collect_months(
            when(transaction.goes_to("due_days"), col("visit_date"))
        )
        return transaction.route(
            output, routes, arranged=True, last=F.max("visit_id"), due_months=due_months
        )


def archive_exhausted_rows(transaction: Transaction, max_passes: int) -> None:
    """Move rows that have reached ``max_passes`` passes from staging to ``review_archive``.

    The filter is evaluated only once, and staging is rewritten only if any rows match.
    """
    current_rows = queue.read_current_rows(transaction)
    exhausted = queue.with_review_columns(transaction, current_rows).filter(
        is_true(col(PASS_COUNT_COL) >= max_passes)
    )
    if archived_count := transaction.append("review_archive", exhausted)["rows"]:
        archived = transaction.read_paths(
            "review_archive", transaction.paths("review_archive")[-1:]
        )
        queue.compact_staging(
            transaction,
            id_join(
                current_rows,
                archived.select("v_id"),
                ["v_id"],
                "left_anti",
                archived_count,
            ),
        )


def load_delivery(
    store: TableStore,
    raw: DataFrame,
    batches: Iterable[int],
    clean: CleaningStrategy = clean_merged,
) -> None:
    """Run and commit one pass over the given batches, skipping any that are already finished."""
    unfinished_batches = set(batches).difference(store.get("finished_batches"))
    if unfinished_batches:
        with store.transaction() as transaction:
            write_pass(transaction, raw, unfinished_batches, clean)


def load_new_rows(
    store: TableStore, source: NewFiles, clean: CleaningStrategy = clean_merged
) -> None:
    """Run and commit one pass over the unprocessed rows of all batches. Skip the pass if there are none."""
    transaction = store.transaction()
    jobs = partial(source.finish, transaction), partial(
        write_pass, transaction, source.rows, None, clean
    )
    new_files, _ = run_in_parallel(store.spark, *jobs)
    if new_files or transaction.get("passes") > store.get("passes"):
        transaction.commit()


def stage_late_rows(store: TableStore, raw: DataFrame) -> None:
    """Stage late-arriving rows of finished batches for the next pass, and report their count."""
    if finished_batches := store.get("finished_batches"):
        late_rows = get_unprocessed_rows(
            store, raw.filter(col("batch_no").isin(finished_batches))
        )
        transaction = store.transaction()
        if queued_count := queue.stage(transaction, to_staging(late_rows))["rows"]:
            transaction.report("last_stragglers", queued=queued_count)
            transaction.commit()


def invalidate_months(transaction: Transaction, months: Iterable[str]) -> None:
    """Mark the facts of these months as restated so that data derived from them is rebuilt."""
    transaction.set(
        "restated_months", sorted({*transaction.get("restated_months"), *months})
    )


def read_loaded_facts(warehouse: Snapshot, after_pass: int = 0) -> DataFrame:
    """Read the facts loaded from staging, optionally only those from passes after ``after_pass``."""
    return queue.exclude_withdrawn_passes(
        warehouse, warehouse.read("fact_visit").filter(col("pass_no") > after_pass)
    )


def get_row_history(warehouse: Snapshot) -> DataFrame:
    """Return each processed row's ``first_pass``, ``last_pass``, latest outcome (``fate``) and fact, if any."""
    arrivals = warehouse.read("arrivals").select("v_id", "pass_no")
    attempts = repartition_by_key(
        arrivals.union(warehouse.read("retries")["v_id", "pass_no"]), "v_id"
    )
    attempts = attempts.groupBy("v_id").agg(
        F.min("pass_no").alias("first_pass"), F.max("pass_no").alias("pass_no")
    )
    facts = select_as(
        read_loaded_facts(warehouse),
        "v_id",
        "pass_no",
        "visit_id",
        *FACT_VALUE_COLUMNS,
        fate=lit("loaded"),
    )
    outcomes = warehouse.read("pass_fates").unionByName(facts, allowMissingColumns=True)
    still_flagged = select_as(
        queue.read_current_rows(warehouse),
        "v_id",
        last_pass=lit(warehouse.get("passes")),
    )
    last_attempts = repartition_by_key(
        attempts.join(still_flagged, "v_id", "left"), "v_id", "pass_no", like=arrivals
    )
    history = last_attempts.join(outcomes, ["v_id", "pass_no"], "left")
    history = history.fillna({"fate": "duplicate"}).withColumn(
        "last_pass", coalesce("last_pass", "pass_no")
    )
    return history.select(
        "v_id", "first_pass", "last_pass", "fate", "visit_id", *FACT_VALUE_COLUMNS
    )
