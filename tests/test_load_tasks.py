"""Load jobs keep rows per task bounded, even when the fact table has few buckets."""

from datetime import date

import pytest
from pyspark.sql.functions import input_file_name

from starloom.operators.layout import LARGE_INPUT_SETTING, TASK_ROWS_SETTING
from starloom.plans.gym import loads
from starloom.plans.gym.dimensions import refresh_dimensions
from starloom.plans.gym.summary import visit_summary_refresh
from starloom.plans.gym.withdrawal import visit_delivery_withdrawal
from starloom.sources.store import TableStore
from starloom.streaming.gym import visit_etl_stream
from tests.support.awkward import write_tables

VISITS, TASK_ROWS = 120, 20
# The members and their visits are synthetic test data.
MEMBERS = [(n, f"P{n}", "Last", "First") for n in range(VISITS)]


@pytest.fixture
def folder(configure, tmp_path):
    """Configure Spark for a two-bucket fact table and return the warehouse path."""
    configure(LARGE_INPUT_SETTING, 0)
    configure(TASK_ROWS_SETTING, TASK_ROWS)
    configure("spark.sql.shuffle.partitions", 2)
    return str(tmp_path / "warehouse")


def visits(batch_no, day=5):
    fields = "Last First", "9:00", "9:30"
    return [
        (batch_no * VISITS + n, batch_no, date(2025, 3, day), "Whole", f"P{n}", *fields)
        for n in range(VISITS)
    ]


def source(path, rows, members=MEMBERS):
    return write_tables(
        path, gyms=[(1, "Whole", False)], gym_members=members, staged_visits=rows
    )


def assert_load_tasks_balanced(spark, folder):
    facts_df = TableStore(spark, folder).read("fact_visit")
    rows_per_task = [
        count for _, count in facts_df.groupBy(input_file_name()).count().collect()
    ]
    assert (
        sum(rows_per_task) == facts_df.select("visit_id").distinct().count() == VISITS
    )
    assert max(rows_per_task) <= 2 * TASK_ROWS


@pytest.mark.parametrize(
    "job",
    [
        loads.visit_etl_paired_load,
        loads.visit_etl_load,
        loads.visit_etl_incremental,
        visit_etl_stream,
        visit_summary_refresh,
        loads.review_queue_archive,
        loads.visit_etl_restart,
    ],
)
def test_large_load_splits_buckets_across_tasks(spark, folder, tmp_path, job):
    job(spark, source(tmp_path / "input", visits(1)), folder)
    assert_load_tasks_balanced(spark, folder)


def test_resent_visits_are_deduplicated_against_facts_from_split_buckets(
    spark, folder, tmp_path, configure
):
    loads.visit_etl_load(spark, source(tmp_path / "first", visits(1)), folder)
    configure(TASK_ROWS_SETTING, 2 * VISITS)
    assert loads.visit_etl_load(
        spark, source(tmp_path / "resent", visits(2)), folder
    ).isEmpty()
    assert TableStore(spark, folder).get("last_pass")["taken"] == VISITS
    assert_load_tasks_balanced(spark, folder)


def test_catch_up_load_splits_buckets_after_small_initial_load(spark, folder, tmp_path):
    loads.visit_etl_load(spark, source(tmp_path / "early", visits(1)[:1]), folder)
    loads.visit_etl_load(spark, source(tmp_path / "grown", visits(1)), folder)
    assert_load_tasks_balanced(spark, folder)


def test_load_tasks_are_balanced_for_late_arriving_members(spark, folder, tmp_path):
    loads.visit_etl_load(
        spark, source(tmp_path / "early", visits(1), members=[]), folder
    )
    new_tables = source(tmp_path / "later", visits(2)[:1])
    refresh_dimensions(spark, new_tables, folder)
    loads.visit_etl_load(spark, new_tables, folder)
    assert_load_tasks_balanced(spark, folder)


def test_load_tasks_are_balanced_for_facts_remaining_after_withdrawal(
    spark, folder, tmp_path
):
    visit_delivery_withdrawal(
        spark, source(tmp_path / "input", visits(1) + visits(4, day=6)[:1]), folder
    )
    assert_load_tasks_balanced(spark, folder)
