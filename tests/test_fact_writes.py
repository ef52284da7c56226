"""Tests that the parallelism of full fact table writes scales with the data size."""

import pytest

from starloom.operators.layout import LARGE_INPUT_SETTING
from starloom.plans.gym.dimensions import member_duplicate_merge
from starloom.plans.gym.loads import warehouse_setup
from starloom.plans.gym.upkeep import rebucket_facts
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table
from tests.support.files import get_input_files

pytestmark = pytest.mark.usefixtures("many_partitions")


def get_writer_task_ids(store):
    return {
        file.name.split("-")[1] for file in get_input_files(store.read("fact_visit"))
    }


def test_member_merge_rewrites_facts_with_more_tasks_than_buckets(
    spark, tables_named, tmp_path
):
    data_dir = tables_named("awkward")
    store_dir = str(tmp_path)
    warehouse_setup(spark, data_dir, store_dir)
    rebucket_facts(spark, store_dir, 2)
    member_duplicate_merge(spark, data_dir, store_dir)
    assert len(get_writer_task_ids(TableStore(spark, store_dir))) > 4


def test_facts_at_large_input_threshold_use_many_buckets_and_tasks(
    spark, tables_named, tmp_path, configure
):
    data_dir = tables_named("awkward")
    store_dir = str(tmp_path)
    files = get_input_files(read_table(spark, data_dir, "visit_facts"))
    configure(LARGE_INPUT_SETTING, sum(file.stat().st_size for file in files))
    warehouse_setup(spark, data_dir, store_dir)
    store = TableStore(spark, store_dir)
    assert (
        store.buckets("fact_visit").number == 8 and len(get_writer_task_ids(store)) > 4
    )
