"""Tests for warehouse maintenance: incremental summary refresh, batch withdrawal and compaction."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from starloom.operators.constraints import IntegrityError
from starloom.plans.gym import (
    loads,
    queue,
    review,
    summary,
    upkeep,
    warehouse,
    withdrawal,
)
from starloom.plans.gym.rules import PASS_COUNT_COL, TIME_COLUMNS
from starloom.plans.gym.warehouse import FACT_VALUE_COLUMNS, WAREHOUSE_SOURCES
from starloom.sources import compaction
from starloom.sources.store import TableStore, Transaction
from tests.support.awkward import write_tables
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    tuples_of,
)
from tests.support.files import get_input_files, unreadable
from tests.support.one_by_one import incremental_load
from tests.test_gym_loads import CORRECTIONS_SCHEMA
from tests.test_load_costs import GYMS, MEMBERS, row


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "warehouse")


def expected_monthly_summary(old_facts, new_facts):
    groups = defaultdict(list)
    for is_new, fact in [(False, fact) for fact in old_facts] + [
        (True, fact) for fact in new_facts
    ]:
        groups[fact["gym_id"], fact["visit_date_key"].replace(day=1)].append(
            (is_new, fact)
        )
    return [
        {
            "gym_id": gym_id,
            "month_start": month,
            "new_visits": sum(is_new for is_new, _ in facts),
            "visits": len(facts),
            "members": len({fact["member_id"] for _, fact in facts}),
            "total_minutes": sum(fact["visit_duration"] for _, fact in facts),
        }
        for (gym_id, month), facts in groups.items()
    ]


def write_tables_excluding_batches(tables, output_dir, *excluded_batches):
    rows_by_table = {
        name: read_table_rows(tables, name)
        for name in (*WAREHOUSE_SOURCES, "staged_visits")
    }
    rows_by_table["staged_visits"] = [
        visit
        for visit in rows_by_table["staged_visits"]
        if visit["batch_no"] not in excluded_batches
    ]
    return write_tables(
        output_dir,
        **{
            name: [tuple(record.values()) for record in rows]
            for name, rows in rows_by_table.items()
        },
    )


def assert_warehouse_matches_reference(store, tables):
    loaded, flagged, unresolved = incremental_load(tables)
    lineage_cols = col(PASS_COUNT_COL).alias("passes"), col("loaded_batch").alias(
        "last_batch"
    )
    assert_same_rows(
        warehouse.read_loaded_facts(store).select(
            "v_id", *FACT_VALUE_COLUMNS, *lineage_cols
        ),
        loaded,
    )
    assert_same_rows(
        queue.read_staged_rows(store).select(
            "v_id", "visitor_name", *TIME_COLUMNS, lineage_cols[0]
        ),
        flagged,
    )
    assert_same_rows(store.read("unresolved").select("v_id"), unresolved)
    assert store.get("under_review") == len(flagged)


def test_incremental_summary_matches_full_rebuild_after_every_pass(spark, tables):
    facts, loaded = read_table_rows(tables, "visit_facts"), incremental_load(tables)[0]
    expected = [
        {**group, "refresh_no": 0} for group in expected_monthly_summary([], facts)
    ]
    for refresh_no, batch_no in enumerate(
        sorted(
            {visit["batch_no"] for visit in read_table_rows(tables, "staged_visits")}
        ),
        1,
    ):
        new_facts = [fact for fact in loaded if fact["last_batch"] == batch_no]
        expected += [
            {**group, "refresh_no": refresh_no}
            for group in expected_monthly_summary(facts, new_facts)
        ]
        facts += new_facts
    assert_same_rows(summary.visit_summary_refresh(spark, tables), expected)


def test_refresh_skips_aggregated_facts_and_handles_compaction_and_withdrawal(
    spark, tmp_path, folder
):
    existing_facts = [
        (5, 2, -7, date(2025, 3, 1), 10, "Day"),
        (6, 2, 1, date(2024, 3, 1), 10, "Day"),
    ]
    visits = [
        row(n, n, member, "9:00", f"9:{n}0") for n, member in ((1, 1), (2, 2), (3, 1))
    ]
    tables = write_tables(
        tmp_path / "input",
        gyms=GYMS,
        gym_members=MEMBERS,
        visit_facts=existing_facts,
        staged_visits=visits,
    )

    def refresh_and_read_march():
        march_df = summary.refresh_visit_summary(spark, folder).filter(
            "month_start = '2025-03-01'"
        )
        return tuples_of(
            march_df, "refresh_no", "new_visits", "visits", "members", "total_minutes"
        )

    aggregated_files = get_input_files(
        warehouse.open_warehouse(spark, tables, folder).read("fact_visit")
    )
    assert refresh_and_read_march() == [(0, 1, 1, 1, 10)]
    loads.visit_etl_incremental(spark, tables, folder)
    with unreadable(aggregated_files):
        assert (
            refresh_and_read_march() == refresh_and_read_march() == [(1, 3, 4, 3, 70)]
        )
    upkeep.compact_warehouse(spark, folder)
    withdrawal.withdraw_delivery(spark, folder, 2)
    assert refresh_and_read_march() == [(2, 0, 3, 2, 50)]


@pytest.mark.also_on("awkward+huge")
def test_withdrawal_matches_load_of_remaining_batches(spark, tables, tmp_path, folder):
    outcomes = collect_rows(
        withdrawal.visit_delivery_withdrawal(spark, tables, folder, batch_no=2)
    )
    remaining_tables = write_tables_excluding_batches(tables, tmp_path / "others", 2)
    assert_warehouse_matches_reference(TableStore(spark, folder), remaining_tables)

    before, after = (
        {fact["v_id"]: fact for fact in incremental_load(source)[0]}
        for source in (tables, remaining_tables)
    )
    assert sorted(outcome["v_id"] for outcome in outcomes) == sorted(before | after)
    max_old_id = max((outcome["old_visit_id"] or 0 for outcome in outcomes), default=0)
    for outcome in outcomes:
        facts = before.get(outcome["v_id"]), after.get(outcome["v_id"])
        old, new = (
            fact and [fact[name] for name in FACT_VALUE_COLUMNS] for fact in facts
        )
        assert [outcome[name] for name in FACT_VALUE_COLUMNS] == (new or old)
        if old and new:
            assert outcome["outcome"] == ("kept" if old == new else "changed")
            assert outcome["visit_id"] == outcome["old_visit_id"]
        elif new:
            assert (outcome["outcome"], outcome["old_visit_id"]) == (
                "added",
                None,
            ) and outcome["visit_id"] > max_old_id
        else:
            assert (outcome["outcome"], outcome["visit_id"]) == ("removed", None)


def test_withdrawals_of_last_and_first_batch_are_cumulative_and_permanent(
    spark, tables, tmp_path, folder
):
    withdrawal.visit_delivery_withdrawal(spark, tables, folder, batch_no=5)
    assert_warehouse_matches_reference(
        TableStore(spark, folder),
        write_tables_excluding_batches(tables, tmp_path / "one", 5),
    )
    upkeep.compact_warehouse(spark, folder)
    withdrawal.withdraw_delivery(spark, folder, 1)
    files = set(Path(folder).rglob("*"))
    assert (
        withdrawal.withdraw_delivery(spark, folder, 1)
        .filter("outcome != 'kept'")
        .isEmpty()
    )
    assert set(Path(folder).rglob("*")) == files
    assert loads.visit_etl_load(spark, tables, folder).isEmpty()
    assert_warehouse_matches_reference(
        TableStore(spark, folder),
        write_tables_excluding_batches(tables, tmp_path / "two", 1, 5),
    )


def test_withdrawal_replays_corrections_and_reverts_side_effects_of_its_pass(
    spark, tmp_path, folder
):
    incomplete_visits = [
        row(4, 2, 4, None, None),
        row(5, 2, 4, "8:00", None, "Whole"),
        row(6, 2, 4, None, "8:30", "Whole"),
    ]
    visits = [
        row(1, 1, 1, "10:00", "9:00"),
        *incomplete_visits,
        row(7, 3, 1, "18:00", "19:30"),
    ]
    tables = write_tables(
        tmp_path / "input", gyms=GYMS, gym_members=MEMBERS, staged_visits=visits
    )
    loads.visit_etl_incremental(spark, tables, folder, batch_no=1)
    corrections_df = spark.createDataFrame(
        [(1, "update", "N1 N1", 32400, 36000)], CORRECTIONS_SCHEMA
    )
    review.merge_corrections(TableStore(spark, folder), corrections_df)
    outcomes_df = withdrawal.visit_delivery_withdrawal(
        spark, tables, folder, batch_no=3
    )
    assert tuples_of(outcomes_df, "v_id", "outcome") == [
        (1, "kept"),
        (4, "removed"),
        (7, "removed"),
    ]
    assert tuples_of(
        queue.read_staged_rows(TableStore(spark, folder)), "v_id", PASS_COUNT_COL
    ) == [(4, 1), (5, 1), (6, 1)]


@pytest.mark.parametrize("buckets", [1, 3])
def test_compaction_does_not_affect_subsequent_loads(spark, tables, folder, buckets):
    loads.visit_etl_incremental(spark, tables, folder, batch_no=1)
    upkeep.rebucket_facts(spark, folder, buckets)
    loads.visit_etl_incremental(spark, tables, folder, batch_no=2)
    file_counts = {
        table: (before, after)
        for table, before, after in tuples_of(upkeep.compact_warehouse(spark, folder))
    }
    store = TableStore(spark, folder)
    assert (
        file_counts["fact_visit"][1]
        <= buckets * store.read("fact_visit").select(queue.MONTH_COL).distinct().count()
    )
    assert all(
        file_counts[table][1] <= 1
        for table in ("arrivals", "seen_ids", "pass_fates", "unresolved")
    )

    files = set(Path(folder).rglob("*.parquet"))
    assert all(
        before == after
        for _, before, after in tuples_of(upkeep.compact_warehouse(spark, folder))
    )
    assert set(Path(folder).rglob("*.parquet")) == files
    unused_files = {
        Path(record.file).name
        for record in upkeep.list_unused_files(spark, folder).collect()
    }
    assert unused_files == {
        file.name
        for file in files.difference(
            *(get_input_files(store.read(table)) for table in file_counts)
        )
    }
    loads.visit_etl_incremental(spark, tables, folder)
    assert_warehouse_matches_reference(TableStore(spark, folder), tables)


@pytest.fixture
def fragmented(spark, folder):
    """Return a store whose table has one large and several small files in one partition, and one small file in another."""
    store = TableStore(spark, folder)
    df = spark.range(0, 12_000, numPartitions=12)
    with store.transaction() as transaction:
        transaction.replace(
            "items",
            df.selectExpr("xxhash64(id) AS id", "0 AS side").coalesce(1),
            ["side"],
        )
        transaction.append(
            "items", df.selectExpr("xxhash64(id) AS id", "int(id = 0) AS side")
        )
        transaction.append("items", spark.sql("SELECT 7L AS id, 0 AS side"))
    return store


def test_compaction_merges_small_files_skips_others_and_deletes_replaced_files(
    fragmented, folder
):
    rows = tuples_of(fragmented.read("items"))
    files_before = get_input_files(fragmented.read("items"))
    skipped_files = {
        file
        for file in files_before
        if file.stat().st_size > 20_000 or file.parent.name == "side=1"
    }
    compaction.compact(fragmented, small_bytes=20_000, target_bytes=40_000)
    files_after = get_input_files(fragmented.read("items"))
    assert tuples_of(fragmented.read("items")) == rows
    assert len(skipped_files) == 2 and files_before & files_after == skipped_files
    assert [
        20_000 <= file.stat().st_size <= 40_000 for file in files_after - skipped_files
    ] == [True] * 3
    assert (
        set(Path(folder).rglob("*.parquet")) == files_after
        and len(list(Path(folder, "data").iterdir())) == 3
    )


def test_compaction_aborts_on_data_loss(spark, fragmented, folder, monkeypatch):
    files_before = get_input_files(fragmented.read("items"))
    original_append = Transaction.append
    monkeypatch.setattr(
        Transaction,
        "append",
        lambda transaction, table, df, **_: original_append(
            transaction, table, df.filter("id != 7")
        ),
    )
    with pytest.raises(IntegrityError, match="would change"):
        compaction.compact(fragmented)
    assert get_input_files(TableStore(spark, folder).read("items")) == files_before
