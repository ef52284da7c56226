"""Load cost scales with new data: what each pass reads, shuffles and writes, and what it skips."""

import re
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col

from starloom.operators import bitmaps
from starloom.operators.joins import filter_by_keys
from starloom.plans.gym import dimensions, loads, queue, upkeep, warehouse
from starloom.plans.gym.rules import PASS_COUNT_COL, to_staging
from starloom.sources.scratch import materialize
from starloom.sources.store import TableStore, publish_tables
from starloom.sources.tables import SCHEMAS, read_table
from tests.support.awkward import write_tables
from tests.support.compare import tuples_of
from tests.support.files import get_input_files, unreadable
from tests.support.plans import sum_plan_metric, physical_plan

GYMS = [(1, "Whole", False), (2, "Split", True)]
MEMBERS = [(n, f"P{n}", f"N{n}", f"N{n}") for n in range(1, 10)]


def row(v_id, batch_no, member, time_in, time_out, gym="Split", month=3):
    return (
        v_id,
        batch_no,
        date(2025, month, 5),
        gym,
        f"P{member}",
        f"N{member} N{member}",
        time_in,
        time_out,
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "ware house")


@pytest.fixture
def source(spark, tmp_path):
    """Return a function that appends rows to staged_visits and returns the source directory."""
    tables = write_tables(tmp_path / "in put", gyms=GYMS, gym_members=MEMBERS)

    def append_visits(*rows):
        batch_df = spark.createDataFrame(list(rows), SCHEMAS["staged_visits"]).coalesce(
            1
        )
        batch_df.write.mode("append").parquet(f"{tables}/staged_visits.parquet")
        return tables

    return append_visits


def retried(spark, folder):
    return [entry["retried"] for entry in TableStore(spark, folder).get("pass_log")]


def test_only_pending_rows_due_for_retry_are_reprocessed_and_rewritten(
    spark, source, folder
):
    open_visits = [row(n, 1, n, "9:00", None) for n in (1, 2, 3)]
    null_times = [
        row(4, 1, 4, None, None),
        row(5, 1, 4, "8:00", None, "Whole"),
        row(6, 1, 4, None, "8:30", "Whole"),
    ]
    tables = source(
        *open_visits,
        *null_times,
        row(7, 2, 9, "7:00", "8:00"),
        row(8, 3, 1, None, "9:40"),
    )
    loaded_df = loads.visit_etl_incremental(spark, tables, folder)
    assert tuples_of(loaded_df, "v_id", "loaded_batch", "visit_duration") == [
        (1, 3, 40),
        (4, 2, 30),
        (7, 2, 60),
    ]
    assert retried(spark, folder) == [0, 3, 1]
    store = TableStore(spark, folder)
    assert tuples_of(queue.read_staged_rows(store), "v_id", PASS_COUNT_COL) == [
        (2, 3),
        (3, 3),
        (5, 3),
        (6, 3),
    ]
    assert tuples_of(
        store.read("staging").filter("v_id IN (2, 3)"), "v_id", "pass_no"
    ) == [(2, 1), (3, 1)]
    assert tuples_of(warehouse.read_loaded_facts(store), "v_id", PASS_COUNT_COL) == [
        (1, 3),
        (4, 2),
        (7, 1),
    ]


def test_catch_up_load_skips_processed_files_and_unaffected_months(
    spark, source, folder, as_if_huge
):
    old_rows = (
        row(1, 1, 1, "9:00", "9:30"),
        row(2, 1, 2, "9:00", None),
        row(3, 1, 3, "9:00", None, month=4),
    )
    tables = source(*old_rows)
    loads.visit_etl_load(spark, tables, folder)
    store = TableStore(spark, folder)
    march_files = [
        file
        for file in Path(folder).rglob("*.parquet")
        if file.parent.name == "visit_month=2025-03-01"
    ]
    old_files = get_input_files(
        read_table(spark, tables, "staged_visits")
    ) | get_input_files(store.read("arrivals"))
    assert len(march_files) == 2
    with unreadable([*march_files, *old_files]):
        loaded_df = loads.visit_etl_load(
            spark, source(old_rows[0], row(4, 1, 3, None, "9:50", month=4)), folder
        )
    assert tuples_of(loaded_df, "v_id", "visit_duration") == [(3, 50)]
    assert TableStore(spark, folder).get("last_pass") == {
        "pass_no": 2,
        "taken": 1,
        "loaded": 1,
        "review": 1,
        "unresolved": 0,
    }


def test_dimension_changes_requeue_only_affected_pending_rows(
    spark, source, folder, tmp_path
):
    partial_visits = row(3, 1, 3, "8:00", None, "Whole"), row(
        4, 1, 3, None, "8:20", "Whole"
    )
    unknown_member_visits = [
        row(v_id, 1, member, "9:00", "9:30") for v_id, member in ((1, 21), (2, 22))
    ]
    loads.visit_etl_load(
        spark,
        source(*unknown_member_visits, *partial_visits, row(5, 1, 5, "9:00", None)),
        folder,
    )
    new_tables = write_tables(
        tmp_path / "newer",
        gyms=[(1, "Whole", True)],
        gym_members=[(21, "P21", "N21", "N21")],
    )
    dimensions.refresh_dimensions(spark, new_tables, folder)
    loaded_df = loads.visit_etl_load(
        spark, source(row(6, 2, 6, "7:00", "8:00")), folder
    )
    assert tuples_of(loaded_df, "v_id") == [(1,), (3,), (6,)]

    patched_dim_df = (
        TableStore(spark, folder)
        .read("dim_member")
        .union(spark.sql("SELECT 22L, 'P22', 'N22', 'N22'"))
    )
    publish_tables(spark, folder, dim_member=patched_dim_df)
    upkeep.requeue_review_rows(spark, folder)
    assert tuples_of(
        loads.visit_etl_load(spark, source(row(7, 3, 7, "7:00", "8:00")), folder),
        "v_id",
    ) == [(2,), (7,)]
    assert retried(spark, folder) == [0, 3, 2]


def test_outer_check_in_and_check_out_are_paired_after_inner_pair_loads(
    spark, source, folder
):
    times = [("8:00", None), ("9:00", None), (None, "9:10"), (None, "9:30")]
    loads.visit_etl_paired_load(
        spark, source(*[row(n, 1, 1, *pair) for n, pair in enumerate(times)]), folder
    )
    loaded_df = loads.visit_etl_paired_load(
        spark, source(row(9, 2, 2, "7:00", "7:05")), folder
    )
    assert tuples_of(loaded_df, "v_id", "visit_duration") == [(0, 90), (9, 5)]


def test_stored_facts_are_joined_without_a_shuffle(
    spark, tables_named, folder, as_if_huge
):
    tables = tables_named("awkward")
    loads.visit_etl_incremental(spark, tables, folder, batch_no=1)
    store = TableStore(spark, folder)
    staging_df = to_staging(read_table(spark, tables, "staged_visits"))
    with warehouse.star_for_months(
        store, ["2024-12-01", "2025-01-01", "2025-02-01"]
    ) as star:
        classified_df = warehouse.run_etl(star, staging_df)
        plan_tree = physical_plan(classified_df).partition("\n\n")[0]
        stored_side = [line for line in plan_tree.splitlines() if ":" not in line]
        assert "Scan parquet spark_catalog" in stored_side[-1]
        assert not any("Exchange" in line for line in stored_side)
        statuses = tuples_of(classified_df, "v_id", "fate")
    assert statuses == tuples_of(
        warehouse.run_etl(warehouse.Star.of(store), staging_df), "v_id", "fate"
    )
    assert "present" in dict(statuses).values() and not spark.catalog.listTables()


def test_filter_by_keys_drops_unmatched_rows_before_the_shuffle(spark, as_if_huge):
    keys_df = materialize(spark.range(0, 200_000, 2000))
    matched_df = filter_by_keys(spark.range(200_000), col("id"), keys_df)
    assert sorted(row.id for row in matched_df.collect()) == list(
        range(0, 200_000, 2000)
    )
    assert sum_plan_metric(matched_df, "Exchange", "shuffleRecordsWritten") < 500


def test_id_set_is_exact_and_pushes_down_bucket_filters(spark):
    rng = Random(1)
    ids = {
        base + rng.randrange(70_000)
        for base in (-(2**63), -35_000, 2**40, 2**63 - 70_000)
        for _ in range(500)
    }
    ids |= {-(2**63), -1, 0, 32_767, 32_768, 2**63 - 1}
    samples = [
        spark.createDataFrame(zip(rng.sample(sorted(ids), 700)), "id bigint")
        for _ in range(2)
    ]
    known_df = materialize(
        bitmaps.build_id_set(samples[0], "id").union(
            bitmaps.build_id_set(samples[1], "id")
        )
    )
    unknown_df = bitmaps.exclude_known_ids(
        spark.createDataFrame(zip(ids), "id bigint"), "id", known_df
    )
    assert set(tuples_of(unknown_df)) == set(zip(ids)).difference(
        *map(tuples_of, samples)
    )
    plan = physical_plan(
        bitmaps.load_matching_buckets(known_df, spark.range(2**40, 2**40 + 9), "id")
    )
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\(bucket,{2**25}\), LessThanOrEqual\(bucket,{2**25}\)",
        plan,
    )
