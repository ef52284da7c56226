"""Roll back a loaded delivery batch from the warehouse.

Rows affect each other only within the same member and day, so only the days affected by the batch are
replayed, using the original input rows minus the batch's own. All other data stays in its existing
files. Pass counts need no update because they are derived from the passes that have not been voided.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from starloom.functions.logic import first_matching_label
from starloom.operators.joins import fanout_join, filter_by_keys, skew_join
from starloom.operators.layout import (
    is_large,
    materialize_if_large,
    repartition_by_key,
    estimate_task_count,
)
from starloom.operators.ordering import add_row_numbers
from starloom.operators.rows import select_as, union_all
from starloom.plans.gym import queue, warehouse
from starloom.plans.gym.loads import load_each_delivery
from starloom.plans.gym.review import CORRECTABLE_COLUMNS, apply_corrections
from starloom.plans.gym.rules import CARD_DAY_KEYS, CLEANING_STRATEGIES
from starloom.plans.gym.warehouse import FACT_VALUE_COLUMNS, Star
from starloom.session import run_in_parallel
from starloom.sources.rewrite import delete_by_key, remove_where
from starloom.sources.scratch import materialize, materialize_with_metrics
from starloom.sources.store import Snapshot, TableStore, Transaction
from starloom.sources.tables import read_table

# Tables in which passes record row outcomes, in addition to the fact table and the queue.
AUDIT_TABLES = ("unresolved", "pass_fates", "retries")


class ReplayResult(NamedTuple):
    """The new rows for ``fact_visit`` and the ``AUDIT_TABLES``, and the rows still in review after the last pass."""

    rows: dict[str, DataFrame]
    leftovers: DataFrame


def roll_back_delivery(store: TableStore, batch_no: int) -> DataFrame:
    """Atomically restate the warehouse as if a batch had never been loaded; return the :func:`compare_facts` diff.

    Affected days are reprocessed against the current dimensions. Reviewer corrections are reapplied,
    and archived rows for those days are requeued. The batch's rows move to ``withdrawn_rows`` but
    remain marked as seen, so later loads skip them. This is a no-op if the batch has no loaded
    rows or has already been rolled back.
    """
    facts_before = warehouse.read_loaded_facts(store)
    is_withdrawn = col("batch_no") == batch_no
    withdrawn = store.read("arrivals").filter(is_withdrawn)
    if withdrawn.isEmpty():
        return compare_facts(facts_before, facts_before)

    pass_log = store.get("pass_log")
    voided_passes = [
        pass_no
        for pass_no, entry in enumerate(pass_log, start=1)
        if entry["batches"] == [batch_no]
    ]
    affected_rows = filter_by_keys(
        store.read("arrivals"),
        queue.card_day_hash(),
        _find_affected_days(store, withdrawn, voided_passes),
    )
    arrival_passes = collect_set(when(~is_withdrawn, col("pass_no")))
    affected_rows, metrics = materialize_with_metrics(
        affected_rows, months=queue.collect_months("visit_date"), passes=arrival_passes
    )
    with store.transaction() as transaction:
        transaction.set("void_passes", sorted(store.get("void_passes") + voided_passes))
        transaction.set(
            "pass_log",
            [
                {**entry, "batches": sorted({*entry["batches"]} - {batch_no})}
                for entry in pass_log
            ],
        )
        star = _star_excluding_rows(store, affected_rows, metrics["months"])
        replay = _replay_passes(
            transaction,
            star,
            affected_rows.filter(~is_withdrawn),
            set(metrics["passes"]),
        )
        facts = _with_visit_ids(
            replay.rows["fact_visit"],
            facts_before.filter(queue.in_months(metrics["months"])),
            store,
        )

        def replace_affected_rows(table: str, new_rows: DataFrame | None) -> None:
            delete_by_key(transaction, table, affected_rows.select("v_id"), "v_id")
            if new_rows:
                transaction.append(table, new_rows)

        replacements = {
            **replay.rows,
            "fact_visit": facts,
            "staging": replay.leftovers,
            "review_archive": None,
        }
        last_visit_id, *_ = run_in_parallel(
            store.spark,
            lambda: facts.agg(
                greatest(F.max("visit_id"), lit(store.get("last_visit_id")))
            ).first()[0],
            partial(remove_where, transaction, "arrivals", is_withdrawn),
            partial(transaction.append, "withdrawn_rows", withdrawn),
            partial(queue.mark_due, transaction, replay.leftovers),
            *[
                partial(replace_affected_rows, table, new_rows)
                for table, new_rows in replacements.items()
                if store.has(table)
            ],
        )
        transaction.set("last_visit_id", last_visit_id)
        transaction.set(
            "under_review",
            queue.read_current_rows(transaction).count() - store.get("waiting"),
        )
        warehouse.invalidate_months(transaction, metrics["months"])
        transaction.report(
            "last_withdrawal", batch_no=batch_no, rows_reconsidered=metrics["rows"]
        )
    return compare_facts(facts_before, warehouse.read_loaded_facts(store))


def compare_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two sets of facts by ``v_id``, labeling each as removed, added, changed or kept, with its latest values."""
    old, new = (
        select_as(
            facts,
            "v_id",
            **{id_col: "visit_id", struct_col: struct(*FACT_VALUE_COLUMNS)},
        )
        for facts, id_col, struct_col in (
            (before, "old_visit_id", "old"),
            (after, "visit_id", "new"),
        )
    )
    outcomes = {
        "removed": isnull("new"),
        "added": isnull("old"),
        "changed": col("old") != col("new"),
    }
    diff = (
        repartition_by_key(old, "v_id")
        .join(new, "v_id", "full")
        .withColumns(
            {
                "outcome": first_matching_label(outcomes).otherwise("kept"),
                "fact": coalesce("new", "old"),
            }
        )
    )
    return diff.select("v_id", "outcome", "old_visit_id", "visit_id", "fact.*")


def withdraw_delivery(
    spark: SparkSession, input_dir: str, batch_no: int | None = None
) -> DataFrame:
    """Roll back batch ``batch_no`` from the warehouse in ``input_dir`` and return the outcome for every loaded fact."""
    if batch_no is None:
        raise ValueError("Name the delivery to withdraw")
    return roll_back_delivery(TableStore(spark, input_dir), batch_no)


def visit_delivery_withdrawal(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    batch_no: int = 4,
) -> DataFrame:
    """Load all batches, then roll one back and restate the facts and review rows that depended on it.

    Partial visits that it completed return to review, and visits skipped because of it are loaded with new ids.
    """
    store = warehouse.open_warehouse(spark, input_dir, warehouse_dir)
    load_each_delivery(store, read_table(spark, input_dir, "staged_visits"))
    return roll_back_delivery(store, batch_no)


def _find_affected_days(
    store: Snapshot, withdrawn: DataFrame, voided_passes: list[int]
) -> DataFrame:
    """Return the card-day hashes of rows withdrawn or retried in ``voided_passes``, for all cards of their members."""
    retried = store.read("retries").filter(col("pass_no").isin(voided_passes))
    card_days = (
        withdrawn.select(*CARD_DAY_KEYS)
        .union(retried.select(*CARD_DAY_KEYS))
        .distinct()
    )
    if store.has("member_cards"):
        cards = store.read("member_cards").select("personal_code", "kept_member_id")
        member_days = skew_join(card_days, cards, "personal_code").drop("personal_code")
        card_days = card_days.union(
            fanout_join(member_days, cards, "kept_member_id").select(*CARD_DAY_KEYS)
        )
    return materialize(select_as(card_days, key=queue.card_day_hash()))


def _star_excluding_rows(store: Snapshot, rows: DataFrame, months: list[str]) -> Star:
    """Return the star schema with only the facts that ``rows`` could match, excluding those loaded from ``rows``."""
    star = Star.of(store)
    member_days = skew_join(
        rows.select(*CARD_DAY_KEYS).distinct(), star.members, "personal_code"
    )
    member_days = materialize(
        select_as(member_days, key=xxhash64("member_id", "visit_date"))
    )
    facts = filter_by_keys(
        star.facts.filter(queue.in_months(months)),
        xxhash64("member_id", "visit_date_key"),
        member_days,
    )
    other_facts = skew_join(
        materialize_if_large(facts), rows.select("v_id"), "v_id", "left_anti"
    )
    return star._replace(facts=materialize(other_facts.select(*FACT_VALUE_COLUMNS)))


def _replay_passes(
    transaction: Transaction, star: Star, rows: DataFrame, arrival_passes: set[int]
) -> ReplayResult:
    """Replay the logged passes over ``rows`` only, skipping passes that are voided or cannot affect them."""
    routes = warehouse.table_routing_conditions()
    parts_by_table = {
        table: [transaction.read(table).limit(0)]
        for table in ("fact_visit", *AUDIT_TABLES)
    }
    review_rows = transaction.read("staging").limit(0)
    needs_retry = False
    corrections = _latest_corrections_by_pass(transaction, rows)
    num_buckets = (
        estimate_task_count(transaction.spark, rows.count() + star.facts.count())
        if is_large(rows)
        else None
    )
    for pass_no, entry in enumerate(transaction.get("pass_log"), start=1):
        if pass_no in arrival_passes or (
            needs_retry and pass_no not in transaction.get("void_passes")
        ):
            arrived = rows.filter(col("pass_no") == pass_no).drop("pass_no")
            retry_rows = queue.for_retry(review_rows, pass_no)
            bucketed_star = star.in_buckets(num_buckets) if num_buckets else star
            classified = warehouse.run_incremental(
                bucketed_star, retry_rows, arrived, CLEANING_STRATEGIES[entry["rules"]]
            )
            output = warehouse.with_load_metadata(
                classified, pass_no, max(entry["batches"], default=0)
            )
            output = output.unionByName(
                queue.build_retry_records(review_rows, pass_no),
                allowMissingColumns=True,
            )
            output, metrics = materialize_with_metrics(
                output, unsettled=count_if("unsettled")
            )
            for table, parts in parts_by_table.items():
                parts.append(output.filter(routes[table]).to(parts[0].schema))
            star = star._replace(
                facts=star.facts.union(
                    parts_by_table["fact_visit"][-1].select(*FACT_VALUE_COLUMNS)
                )
            )
            review_rows = output.filter(routes["staging"]).select(review_rows.columns)
            needs_retry = metrics["unsettled"]
        if pass_no in corrections:
            review_rows = apply_corrections(review_rows, corrections[pass_no])
            needs_retry = True
    return ReplayResult(
        {table: union_all(parts) for table, parts in parts_by_table.items()},
        review_rows,
    )


def _latest_corrections_by_pass(
    store: Snapshot, rows: DataFrame
) -> dict[int, DataFrame]:
    """Map pass numbers to the latest correction made to each of ``rows`` between that pass and the next."""
    if not store.has("correction_log"):
        return {}
    grouped = (
        store.read("correction_log")
        .join(rows, "v_id", "left_semi")
        .groupBy("v_id", "after_pass")
    )
    latest = grouped.agg(
        max_by(struct("action", *CORRECTABLE_COLUMNS), "merge_no").alias("last")
    )
    latest, metrics = materialize_with_metrics(
        latest.select("v_id", "after_pass", "last.*"), at=collect_set("after_pass")
    )
    return {
        pass_no: latest.filter(col("after_pass") == pass_no)
        for pass_no in metrics["at"]
    }


def _with_visit_ids(
    facts: DataFrame, previous_facts: DataFrame, store: Snapshot
) -> DataFrame:
    """Reuse each row's previous ``visit_id`` if it had one; otherwise assign a new id above the high-water mark."""
    existing_ids = filter_by_keys(
        previous_facts.select("v_id", "visit_id"), col("v_id"), facts.select("v_id")
    )
    joined = materialize(facts.drop("visit_id").join(existing_ids, "v_id", "left"))
    new_facts = add_row_numbers(
        joined.filter("visit_id IS NULL"),
        ["v_id"],
        "visit_id",
        store.get("last_visit_id"),
    )
    return joined.filter("visit_id IS NOT NULL").unionByName(new_facts)
